"""Where jobs keep their outputs.

Every job reads its locations from the Spark session so that one cluster-wide
configuration decides them:

* ``carepulse.database``: catalog database for written tables (default ``carepulse``).
* ``carepulse.output.dir``: shared folder for tables, CSV exports, models and
  streaming progress; defaults to a folder inside ``spark.sql.warehouse.dir``.
* ``spark.checkpoint.dir``: shared folder used to cut lineage. It must be set by the cluster (or by tests).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_DATABASE = "carepulse"


def database(spark: SparkSession) -> str:
    return spark.conf.get("carepulse.database", DEFAULT_DATABASE)


def ensure_database(spark: SparkSession) -> str:
    name = database(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def qualified(spark: SparkSession, table: str) -> str:
    return f"`{ensure_database(spark)}`.`{table}`"


def output_dir(spark: SparkSession) -> str:
    configured = spark.conf.get("carepulse.output.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/carepulse_outputs"


def table_path(spark: SparkSession, table: str) -> str:
    return f"{output_dir(spark)}/tables/{database(spark)}/{table}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; fails when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )
