"""The nightly export: the raw visit feed and its lookup and tariff tables.

Each table is one Parquet data set named ``<table>.parquet`` inside a folder
given by the caller. The visit feed is read against its declared schema and a
missing column or a changed type stops the job at once instead of producing
silent NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_TABLE = "hospital_visits"
SCENARIO_TABLE = "scenario_requests"

# Declared layout of the raw visit feed: every field after the dates is text.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date_in", T.DateType()),
        T.StructField("date_out", T.DateType()),
        T.StructField("branch", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("hospital_care", T.StringType()),
        T.StructField("room", T.StringType()),
        T.StructField("doctor", T.StringType()),
        T.StructField("surgery", T.StringType()),
        T.StructField("lab", T.StringType()),
        T.StructField("drug_types", T.StringType()),
        T.StructField("drug_brands", T.StringType()),
        T.StructField("drug_qty", T.StringType()),
        T.StructField("food", T.StringType()),
        T.StructField("admin", T.StringType()),
        T.StructField("cogs", T.StringType()),
        T.StructField("payment", T.StringType()),
        T.StructField("review", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("jumlah_pasien", T.LongType()),
        T.StructField("avg_review", T.DoubleType()),
        T.StructField("total_revenue", T.DecimalType(19, 2)),
        T.StructField("cogs", T.DecimalType(19, 2)),
    ]
)

# Lookup and tariff tables with their key, label and price columns.
LOOKUP_SCHEMAS = {
    "doctor_tariffs": "doctor_id int, doctor_type string, doctor_price string",
    "surgery_tariffs": "surgery_id int, surgery_type string, surgery_price string",
    "lab_tariffs": "lab_id int, lab_name string, lab_price string",
    "room_tariffs": "room_id int, room_type string, room_price string, food_price string",
    "drug_brands": "drug_id int, drug_brand string, drug_type_id int",
    "drug_type_tariffs": "drug_type_id int, drug_type string, drug_price string",
    "care_types": "hospitalcare_id int, hospital_care string, infusion_cost string",
    "branches": "branch_id int, branch_name string",
    "payment_methods": "payment_id int, payment_name string",
    "review_labels": "review_id int, review_name string",
}
LOOKUP_TABLES = list(LOOKUP_SCHEMAS)


_SIMPLE_TYPES = {"int": T.IntegerType(), "string": T.StringType()}


def _schema_from_pairs(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[kind]))
    return T.StructType(fields)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _checked(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))
    return df.select([field.name for field in expected.fields])


def read_declared(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Reads a Parquet data set and checks it against a declared schema."""
    return _checked(spark.read.parquet(path), schema, name)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartitions a scan that yields fewer splits than the cluster has cores.

    A large feed arrives as many files and is left alone; a feed stored as a
    single row group would otherwise be decoded and pre-aggregated in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the raw visit feed, all versions and repeats included."""
    feed = read_declared(spark, table_path(tables_dir, FEED_TABLE), FEED_SCHEMA, FEED_TABLE)
    return spread(feed)


def read_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_declared(
        spark, table_path(tables_dir, SCENARIO_TABLE), SCENARIO_SCHEMA, SCENARIO_TABLE
    ))


def read_lookups(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The ten fixed lookup and tariff tables, keyed by table name.

    They are read with their declared schemas (no footer inference); a column
    stored with another type fails the first job that scans it.
    """
    out = {}
    for name, ddl in LOOKUP_SCHEMAS.items():
        schema = _schema_from_pairs(ddl)
        out[name] = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return out
