"""Invoice versions in the raw feed: current rows, superseded rows and key checks.

The feed may send an invoice several times: an unchanged repeat, or a later
correction with a greater ``recorded_at``. Rows equal in id and recorded_at are
identical, so a version is identified by ``(id, recorded_at)``.

The feed's rows are wide and few invoices are sent twice, so only the rows of
those move, each once, to the other rows of its invoice, and are sorted there.
All other rows are current where they are read. The copies of an invoice that is
sent very often are folded before they move, so it does not fill one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# An invoice sent more often than this has its copies folded before they move.
FREQUENT_ROWS = 100_000
# Ids are told apart by this many hash values, marked in bitmaps of 16 MB in all.
HASH_VALUES = 1 << 27


def split_repeated(feed: DataFrame, key: str = "id", hash_values: int = HASH_VALUES) -> tuple[DataFrame, DataFrame]:
    """The rows that are the only one of their invoice, and those that may not be.

    One bit per hash value marks the ids that occur in several rows, so what every
    task gets does not grow with the feed. An id that shares its hash value with
    such an id is among the second rows too.
    """
    place = F.pmod(F.xxhash64(key), F.lit(hash_values))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    repeated = feed.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    marks = repeated.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.expr("substring(_marks, CAST(_bit DIV 8 AS INT) + 1, 1)")
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("_bit") % 8).cast("int")) == 1
    placed = feed.withColumns({"_bucket": bucket, "_bit": bit}).join(F.broadcast(marks), "_bucket", "left")
    several = F.coalesce(marked, F.lit(False))
    return placed.filter(~several).select(*feed.columns), placed.filter(several).select(*feed.columns)


def with_copies(feed: DataFrame, key: str = "id", frequent_rows: int = FREQUENT_ROWS) -> DataFrame:
    """The feed with ``copies``: how many equal rows a row stands for.

    That is 1, except for invoices with more than ``frequent_rows`` rows. Few
    invoices can have that many; of their equal rows one stays and a second
    stands for all others.
    """
    counts = feed.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > frequent_rows)
    return folded_copies(feed, key, [r[key] for r in counts.collect()])


def folded_copies(feed: DataFrame, key: str, frequent: list) -> DataFrame:
    """As ``with_copies``, when the invoices with very many rows are known."""
    single = feed.withColumn("copies", F.lit(1).cast("bigint"))
    if not frequent:
        return single
    often = F.coalesce(F.col(key).isin(frequent), F.lit(False))
    folded = feed.filter(often).groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_rows"))
    folded = folded.withColumn("copies", F.explode(F.array(F.lit(1).cast("bigint"), F.col("_rows") - 1)))
    return single.filter(~often).unionByName(folded.filter("copies > 0").drop("_rows"))


def newest_rows(rows: DataFrame, key: str, *order, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """The first row of each ``key`` in the given order; every row moves once.

    Rows are dealt to tasks by their key, or by ``dealt_by``, columns that follow from the key.
    """
    invoice = Window.partitionBy(*dealt_by, key).orderBy(*order)
    return rows.repartition(*(dealt_by or (key,))).withColumn("_rank", F.row_number().over(invoice)).filter("_rank = 1").drop("_rank")


def tag_versions(feed: DataFrame, key: str = "id", version: str = "recorded_at") -> DataFrame:
    """Every row with its ``copies`` and its ``reason``.

    One row of each invoice is ``current``; an older version is ``superseded``
    and an extra copy of the current one ``repeated``.
    """
    single, repeated = split_repeated(feed, key)
    invoice = Window.partitionBy(key)
    newest_first = invoice.orderBy(F.col(version).desc(), "copies")
    tagged = with_copies(repeated, key).repartition(key).withColumns({
        "_rank": F.row_number().over(newest_first), "_latest": F.first(version).over(newest_first)})
    reason = F.when(F.col(version) < F.col("_latest"), "superseded").when(F.col("_rank") > 1, "repeated")
    tagged = tagged.withColumn("reason", reason.otherwise("current")).select(*feed.columns, "reason", "copies")
    return tagged.unionByName(single.withColumns({"reason": F.lit("current"), "copies": F.lit(1).cast("bigint")}))


def current_versions(feed: DataFrame, key: str = "id", version: str = "recorded_at") -> DataFrame:
    """One row per key: the version with the greatest ``version``, columns as stored."""
    single, repeated = split_repeated(feed, key)
    return single.unionByName(newest_versions(repeated, key, version))


def newest_versions(rows: DataFrame, key: str = "id", version: str = "recorded_at") -> DataFrame:
    """As ``current_versions``, for narrow rows that are costly to compute: all move, none is computed twice."""
    return newest_rows(with_copies(rows, key), key, F.col(version).desc()).select(*rows.columns)


def count_copies(set_aside: DataFrame) -> DataFrame:
    """One row per distinct version and reason, with the sum of its ``copies``."""
    keys = [c for c in set_aside.columns if c != "copies"]
    return set_aside.groupBy(*keys).agg(F.sum("copies").alias("copies"))


def set_aside_versions(feed: DataFrame, key: str = "id", version: str = "recorded_at") -> DataFrame:
    """The rows a load does not keep, one row per distinct version with its reason.

    ``reason`` is ``superseded`` for an older version (all its ``copies`` are set
    aside) or ``repeated`` for extra copies of the current version (``copies``
    counts only the extra ones).
    """
    return count_copies(tag_versions(feed, key, version).filter("reason <> 'current'"))


def key_violations(feed: DataFrame, key: str = "id", version: str = "recorded_at") -> DataFrame:
    """Keys occurring in more than one row, with row and distinct-version counts.

    A NULL key is grouped like any other value, so NULL keys show up as one row.
    """
    return (
        feed.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(version).alias("version_count"),
        )
        .filter(F.col("row_count") > 1)
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Total rows, distinct rows (NULLs equal) and repeats after the first copy."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeats", F.col("total_rows") - F.col("distinct_rows"))
