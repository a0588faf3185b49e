"""Date expressions: length of stay, discharge period and the month after."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stay_days(date_in: str | Column, date_out: str | Column) -> Column:
    """Inclusive day count ``date_out - date_in + 1``; may be 0 or negative, NULL if a date is."""
    return F.datediff(F.col(date_out) if isinstance(date_out, str) else date_out,
                      F.col(date_in) if isinstance(date_in, str) else date_in) + F.lit(1)


def next_period(month: str | Column, year: str | Column) -> tuple[Column, Column]:
    """English month name and year of the month after ``month``/``year``."""
    m = F.col(month) if isinstance(month, str) else month
    y = F.col(year) if isinstance(year, str) else year
    following = F.add_months(F.make_date(y, m, F.lit(1)), 1)
    return F.date_format(following, "MMMM"), F.year(following)
