"""Full extraction of the operational tables over JDBC, in parallel key ranges.

Each table is read with ``spark.read.jdbc``. Tables with an integer key are
split into ``partitions`` ranges between the key's minimum and maximum, so
executors fetch slices concurrently instead of one connection pulling the
whole table; small tables are read in one piece. A table that cannot be read
stops the extraction at once unless ``on_error="skip"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Operational tables of the hospital database and the integer key each is split on.
SOURCE_TABLES = {
    "HospitalTrx": "id_trx",
    "Doctor": "doctor_id",
    "Surgery": "surgery_id",
    "Lab": "lab_id",
    "Room": "room_id",
    "Drugs": "drug_id",
    "DrugType": "drug_type_id",
    "Patient": "patient_id",
    "Payment": "payment_id",
    "Review": "review_id",
    "HospitalCare": "hospitalcare_id",
    "Branch": "branch_id",
}


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple:
    query = f'(SELECT MIN("{key}") AS lo, MAX("{key}") AS hi FROM "{table}") bounds'
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row[0], row[1]


def extract_tables(spark: SparkSession, url: str, tables: dict[str, str] | None = None,
                   properties: dict | None = None, partitions: int = 16,
                   split_threshold: int = 100_000, on_error: str = "raise") -> dict[str, DataFrame]:
    """Reads every table in full; tables whose key range exceeds ``split_threshold`` are
    read in ``partitions`` parallel ranges of that key."""
    tables = SOURCE_TABLES if tables is None else tables
    properties = dict(properties or {})
    out = {}
    for table, key in tables.items():
        try:
            lo, hi = key_bounds(spark, url, table, key, properties)
            if lo is not None and hi is not None and hi - lo > split_threshold:
                df = spark.read.jdbc(url, f'"{table}"', column=key, lowerBound=int(lo),
                                     upperBound=int(hi) + 1, numPartitions=partitions,
                                     properties=properties)
            else:
                df = spark.read.jdbc(url, f'"{table}"', properties=properties)
            df.schema
            out[table] = df
        except Exception:
            if on_error != "skip":
                raise
    return out
