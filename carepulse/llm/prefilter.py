"""A small bitmap that keeps most rows without a join partner out of a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def _slot(column: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(BITS))


def _marked(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``__possible``, whether the column may be among the wanted values."""
    value = wanted.columns[0]
    slots = wanted.where(F.col(value).isNotNull()).select(_slot(value).alias("slot"))
    words = slots.groupBy(F.shiftright("slot", 6).alias("__word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("__bits")
    )
    marked = rows.withColumn("__slot", _slot(column))
    found = marked.join(F.broadcast(words), F.shiftright("__slot", 6) == F.col("__word"), "left")
    bit = F.expr("shiftright(__bits, cast(__slot & 63 AS int)) & 1")
    possible = F.coalesce(bit == 1, F.lit(False)) & F.col(column).isNotNull()
    return found.withColumn("__possible", possible).drop("__slot", "__word", "__bits")


def possible_matches(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``column`` may be among the values of ``wanted``'s only column.

    No row with a wanted value is lost; some others stay, more as ``wanted`` grows.
    Each value sets one of ``BITS`` bits, so the table sent to every task never
    exceeds ``BITS / 64`` rows. Null values match nothing.
    """
    return _marked(rows, column, wanted).where("__possible").drop("__possible")


def without_matches(rows: DataFrame, column: str, unwanted: DataFrame) -> DataFrame:
    """Exactly the rows whose ``column`` is not among the values of ``unwanted``'s only column.

    Only rows that the bitmap cannot clear are shuffled. Rows with a null value stay.
    """
    marked = _marked(rows, column, unwanted)
    name = unwanted.columns[0]
    doubtful = marked.where("__possible").join(
        unwanted.withColumnRenamed(name, "__value"), F.col(column) == F.col("__value"), "left_anti"
    )
    return marked.where("NOT __possible").union(doubtful).drop("__possible")


def without_repeats(rows: DataFrame, column: str) -> DataFrame:
    """One row of each value of ``column``, which has no nulls.

    Only rows whose value may repeat are shuffled, after each task has folded its own.
    """
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("__rows"))
    repeated = counts.where("__rows > 1").select(column).checkpoint()
    if repeated.isEmpty():
        return rows
    marked = _marked(rows, column, repeated)
    once = marked.where("__possible").dropDuplicates([column])
    return marked.where("NOT __possible").union(once).drop("__possible")
