"""Parsing the feed's free text into typed values.

A *number* is text that, after trimming spaces, is an optional sign, digits and
an optional decimal point followed by digits. Anything else (``NaN``, ``1,234``,
``$45,000.00``, ``1 strip``, empty text) is not a number. Spark's own casts are
more lenient (they trim tabs and accept ``1.`` or exponents), so every parser
here checks the pattern first and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

MONEY = T.DecimalType(19, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel_to_null(c, token: str = "-") -> Column:
    """NULL when the whole value equals ``token``; ``Analgon-D`` or ``-150000`` stay."""
    c = _col(c)
    return F.when(c == F.lit(token), F.lit(None).cast(T.StringType())).otherwise(c)


def is_number(c) -> Column:
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def to_decimal(c, dtype: T.DecimalType = MONEY) -> Column:
    """Number text to a decimal; anything else, or an overflow, gives NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(dtype))


def to_whole(c, dtype: T.DataType = T.IntegerType()) -> Column:
    """Number text holding a whole value (``2`` or ``2.0``) to an integer type.

    ``2.5``, junk and values outside the type's range give NULL.
    """
    text = F.trim(_col(c))
    digits = F.regexp_replace(text, r"\.0+\z", "")
    return F.when(text.rlike(WHOLE_PATTERN), digits.try_cast(dtype))


def to_integer_strict(c, dtype: T.DataType = T.IntegerType()) -> Column:
    """Text that is a whole number with no decimal point (sign allowed), else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def money_text_to_decimal(c, dtype: T.DecimalType = MONEY) -> Column:
    """Price text such as ``$172,500.00`` to a decimal.

    Every ``$`` and ``,`` is removed; what remains must be a number, otherwise
    (``Rp240.000,00``, NULL) the price is 0.
    """
    stripped = F.translate(_col(c), "$,", "")
    return F.coalesce(to_decimal(stripped, dtype), F.lit(0).cast(dtype))
