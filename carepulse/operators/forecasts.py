"""Forecasts of short monthly series, with the error that such forecasts have had.

A series is forecast by exponential smoothing: a level that moves towards each
new value by a fixed share of the gap. A share of 1 repeats the last value. Every
series picks the share that would have served it best in the last twelve months,
each of those months being forecast from earlier ones only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Repeating the last value comes first, so it is kept where smoothing gains nothing.
SMOOTHING = [1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05]
TESTED_MONTHS = 12


def month_number(year: str = "year", month: str = "month") -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.col(year) * 12 + F.col(month) - 1


def smoothed(values: Column, share: float) -> Column:
    """The level after all ``values``, oldest first; NULL without any."""
    return F.aggregate(values, F.lit(None).cast("double"),
                       lambda level, value: F.coalesce(level + share * (value - level), value))


def forecast_next(series: DataFrame, keys: list[str], value: str, last_month: int) -> DataFrame:
    """Per series, the value expected in the month after ``last_month`` and past errors.

    ``largest_excess`` is how far a tested month's value exceeded its forecast at most.

    ``series`` holds one row per ``keys`` and ``_month`` (a month number). Months
    without a value are skipped; a series without any is left out. The history of
    one series is one array, as long as the calendar at most.
    """
    known = series.filter(F.col(value).isNotNull())
    point = F.struct(F.col("_month").alias("month"), F.col(value).cast("double").alias("value"))
    history = known.groupBy(*keys).agg(F.array_sort(F.collect_list(point)).alias("_history"))

    def before(month: Column) -> Column:
        return F.transform(F.filter("_history", lambda p: p["month"] < month), lambda p: p["value"])

    tested = F.filter("_history", lambda p: (p["month"] > last_month - TESTED_MONTHS)
                      & (p["month"] > F.element_at("_history", 1)["month"]))
    history = history.withColumn("_tested", tested)

    def misses(share: float) -> Column:
        return F.transform("_tested", lambda p: p["value"] - smoothed(before(p["month"]), share))

    def mean_error(share: float) -> Column:
        total = F.aggregate(misses(share), F.lit(0.0), lambda a, b: a + F.abs(b))
        return F.when(F.size("_tested") > 0, total / F.size("_tested"))

    values = F.transform("_history", lambda p: p["value"])
    options = F.array(*[F.struct(mean_error(s).alias("error"), F.lit(i).alias("place"),
                                 smoothed(values, s).alias("prediction"),
                                 F.array_max(misses(s)).alias("excess")) for i, s in enumerate(SMOOTHING)])
    best = history.withColumn("_options", options).withColumn("_best", F.array_min("_options"))
    year, month = divmod(last_month + 1, 12)
    return best.select(*keys, F.lit(month + 1).alias("month"), F.lit(year).alias("year"),
                       F.col("_best.prediction").alias("prediction"), F.col("_best.error").alias("backtest_mae"),
                       F.element_at("_options", 1)["error"].alias("naive_mae"),
                       F.greatest(F.col("_best.excess"), F.lit(0.0)).alias("largest_excess"))


def forecast_index(index: DataFrame) -> DataFrame:
    """Each branch's performance index expected in the month after the latest one.

    All branches share that month; the scores lie in [0, 1], so their smoothed
    levels do too.
    """
    months = index.withColumn("_month", month_number())
    last = months.agg(F.max("_month")).first()[0]
    return forecast_next(months, ["branch_name"], "score", 0 if last is None else last).drop("largest_excess")


def forecast_demand(visits: DataFrame) -> DataFrame:
    """Units of each drug brand that every branch needs next month, and the stock to hold.

    Demand is what visits of a month were given, by admission; negative quantities
    count as none, and so do months without such a visit. All series share one calendar, from the
    first to the last month of any visit. Visits with swapped dates are left out.
    ``stock_level`` covers the largest shortfall of the last year's forecasts.
    """
    keys = ["branch_name", "drug_brand"]
    given = visits.dropna(subset=[*keys, "date_in"]).filter("date_out IS NULL OR date_out >= date_in")
    units = F.greatest(F.coalesce("drug_qty", F.lit(0)), F.lit(0))
    month = month_number("_year", "_number")
    demand = (given.withColumns({"_year": F.year("date_in"), "_number": F.month("date_in")})
              .groupBy(*keys, month.alias("_month")).agg(F.sum(units).alias("units")).checkpoint())
    first, last = demand.agg(F.coalesce(F.min("_month"), F.lit(0)), F.coalesce(F.max("_month"), F.lit(0))).first()
    by_month = F.map_from_entries(F.collect_list(F.struct("_month", "units")))
    series = (demand.groupBy(*keys).agg(by_month.alias("_units"))
              .select(*keys, "_units", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("_month"))
              .select(*keys, "_month", F.coalesce(F.try_element_at("_units", "_month"), F.lit(0)).alias("units")))
    found = forecast_next(series, keys, "units", last)
    stock = F.col("prediction") + F.coalesce("largest_excess", F.lit(0.0))
    return found.select(*keys, "month", "year", "prediction", stock.alias("stock_level"), "backtest_mae", "naive_mae")
