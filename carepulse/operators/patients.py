"""The patient dimension: distinct (name, gender, age) with dense surrogate ids.

Dense ids in natural-key order need a global rank. Instead of a window with no
partition (which funnels every row through one task) the distinct keys are
range-partitioned and sorted, checkpointed so that every later pass sees the
same partitions, and numbered as ``offset of the partition + position inside
it``. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.text import to_integer_strict


def dense_ids(df: DataFrame, order_by: list, name: str, num_partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1, 2, 3, ... without gaps in the order of ``order_by``.

    ``order_by`` holds sort columns (ascending, NULL first unless given otherwise).
    The input should already be distinct on its sort keys for ties to be stable.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(*order_by)
    ordered = ordered.checkpoint(eager=True)
    indexed = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    counts = indexed.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    ).collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets[row["_part"]] = (running, row["_first"])
        running += row["_n"]
    if not offsets:
        return indexed.drop("_part", "_mono").withColumn(name, F.lit(None).cast(T.LongType()))
    pairs = []
    for part, (offset, first) in offsets.items():
        pairs += [F.lit(part), F.lit(offset - first)]
    shift = F.element_at(F.create_map(*pairs), F.col("_part"))
    return indexed.withColumn(name, (F.col("_mono") + shift + F.lit(1)).cast(T.LongType())).drop(
        "_part", "_mono"
    )


def patient_age(c: str = "age"):
    """Age text to int: a whole number after trimming spaces (sign allowed), else NULL."""
    return to_integer_strict(c, T.IntegerType())


def patient_dimension(visits: DataFrame) -> DataFrame:
    """One row per distinct (name, gender, age) of the visits, ids in natural-key order.

    NULL is a value here: a NULL name is one patient per gender and age. Strings
    order by code point, NULL first.
    """
    triples = visits.select(
        F.col("name").alias("patient_name"),
        F.col("gender"),
        patient_age("age").alias("age"),
    ).distinct()
    order = [F.col("patient_name").asc_nulls_first(), F.col("gender").asc_nulls_first(),
             F.col("age").asc_nulls_first()]
    numbered = dense_ids(triples, order, "patient_id")
    return numbered.select("patient_id", "patient_name", "gender", "age")


def patient_match_keys(patients: DataFrame) -> DataFrame:
    """For each (name, gender) with neither NULL, the smallest patient id."""
    return (
        patients.filter(F.col("patient_name").isNotNull() & F.col("gender").isNotNull())
        .groupBy("patient_name", "gender")
        .agg(F.min("patient_id").alias("match_id"), F.count(F.lit(1)).alias("records"))
    )


def patient_key_conflicts(patients: DataFrame) -> DataFrame:
    """Match keys shared by several patient records and the id their visits get."""
    return (
        patient_match_keys(patients)
        .filter(F.col("records") > 1)
        .select("patient_name", "gender", "records", F.col("match_id").alias("min_patient_id"))
    )


def encode_patients(visits: DataFrame, patients: DataFrame, output: str = "id_patient") -> DataFrame:
    """Replaces the patient by the lowest id of its name and gender, else the raw name.

    The patient table grows with the data, so this is a shuffle join; a
    placeholder name that carries a large share of visits is split by adaptive
    execution's skew-join handling (the other side has one row per key).
    """
    keys = patient_match_keys(patients).select(
        F.col("patient_name").alias("_pm_name"), F.col("gender").alias("_pm_gender"), "match_id"
    )
    joined = visits.join(
        keys,
        (visits["name"] == keys["_pm_name"]) & (visits["gender"] == keys["_pm_gender"]),
        "left",
    )
    return joined.withColumn(
        output, F.coalesce(F.col("match_id").cast(T.StringType()), F.col("name"))
    ).drop("_pm_name", "_pm_gender", "match_id")


def with_first_record(visits: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Each visit with the ``patient_name``, ``gender`` and ``age`` of its first patient record.

    That is the record of its name and gender with the lowest age, an unknown
    age first. Visits without a name or gender get none. Records are those of the
    visits in ``among``, by default the same visits.
    """
    among = visits if among is None else among
    known = F.col("name").isNotNull() & F.col("gender").isNotNull()
    age = patient_age("age")
    first = (among.filter(known).groupBy(F.col("name").alias("patient_name"), F.col("gender").alias("_gender"))
             .agg(F.min(age).alias("_age"), F.count(F.lit(1)).alias("_n"), F.count(age).alias("_aged")))
    first = first.select("patient_name", "_gender", F.when(F.col("_n") == F.col("_aged"), F.col("_age")).alias("_age"))
    joined = visits.join(first, (visits["name"] == first["patient_name"]) & (visits["gender"] == first["_gender"]),
                         "left")
    return joined.drop("gender", "age").withColumnsRenamed({"_gender": "gender", "_age": "age"})
