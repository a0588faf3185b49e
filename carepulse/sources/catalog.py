"""Writing and reading the jobs' catalog tables.

A table is replaced in one step. Its new rows go to a folder of their own; only
once they are all there does a line in the version log, and then the catalog,
point to that folder. A run that dies while it writes leaves the former rows in
place, and a reader that began before the switch finishes on the rows it began
with. Superseded folders are left to the storage's retention rule.

Every entry of the version log has a folder of its own below its table's name, as
jobs that run at the same time would clear away each other's half-written files
in a shared one.

The files lie below the output folder, so a new process finds the tables of
earlier ones even where the catalog lives only as long as its session: a table
that the catalog lacks is attached from its newest logged folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse import settings

VERSION_LOG = "table_versions"
VERSION_SCHEMA = "table_name string, folder string, published_at bigint"


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                columns: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Replaces table ``name`` (or with mode ``append`` adds to it) and returns it read back.

    Reading the written table cuts the lineage: later steps start from the
    stored files, and a lost executor only costs the step that was running.
    """
    spark = df.sparkSession
    target = settings.qualified(spark, name)
    if mode == "append":
        table_exists(spark, name)
        writer = df.write.mode(mode).format("parquet").option("path", settings.table_path(spark, name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(target)
    else:
        folder = new_folder(spark, name)
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(folder)
        publish(spark, name, folder, df.schema, partition_by)
    out = spark.table(target)
    return out.select(*columns) if columns else out


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder for the next rows of table ``name``, not used before."""
    return f"{settings.table_path(spark, name)}_versions/{uuid.uuid4().hex}"


def publish(spark: SparkSession, name: str, folder: str, schema: T.StructType,
            partition_by: list[str] | None = None) -> None:
    """Makes a completely written folder the content of table ``name``."""
    log_folders(spark, {name: folder})
    _attach(spark, name, folder, schema, partition_by)


def _log_path(spark: SparkSession, name: str) -> str:
    """Where the log entries of a table, or of the parts named ``table/part``, are kept."""
    return f"{settings.table_path(spark, VERSION_LOG)}/{name.partition('/')[0]}"


def log_folders(spark: SparkSession, folders: dict[str, str]) -> None:
    """Notes the newest folder of a table or of several of its parts; one file, so all of them count or none."""
    now = time.time_ns()
    entries = spark.createDataFrame([(n, f, now) for n, f in folders.items()], VERSION_SCHEMA)
    entries.coalesce(1).write.parquet(f"{_log_path(spark, next(iter(folders)))}/{uuid.uuid4().hex}")


def _attach(spark: SparkSession, name: str, folder: str, schema: T.StructType,
            partition_by: list[str] | None = None) -> None:
    target = settings.qualified(spark, name)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitioned = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    spark.sql(f"CREATE TABLE {target} ({columns}) USING parquet {partitioned} LOCATION '{folder}'")
    if partition_by:
        spark.catalog.recoverPartitions(target)


def newest_folders(spark: SparkSession, prefix: str) -> dict[str, str]:
    """The newest logged folder of a table, or of each of its parts whose name starts with ``prefix``."""
    entries = [f"{_log_path(spark, prefix)}/*/*.parquet", f"{settings.table_path(spark, VERSION_LOG)}/*.parquet"]
    logs = [path for path in entries if not _problem(spark, path)]  # the second holds entries of former releases
    if not logs:
        return {}
    versions = spark.read.schema(VERSION_SCHEMA).parquet(*logs).where(F.col("table_name").startswith(prefix))
    newest = versions.groupBy("table_name").agg(F.max_by("folder", "published_at").alias("folder"))
    return {r["table_name"]: r["folder"] for r in newest.collect()}


def ensure_partitioned_table(spark: SparkSession, name: str, schema: T.StructType, partition: str) -> str:
    """The full name of a table partitioned by its column ``partition``, created empty if new."""
    target = settings.qualified(spark, name)
    if spark.catalog.tableExists(target.replace("`", "")):
        return target
    if _problem(spark, settings.table_path(spark, name)) == "PATH_NOT_FOUND":
        write_table(spark.createDataFrame([], schema), name, partition_by=[partition], mode="append")
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {target} ({columns}) USING parquet PARTITIONED BY ({partition}) "
                  f"LOCATION '{settings.table_path(spark, name)}'")
        spark.catalog.recoverPartitions(target)
    return target


def read_table(spark: SparkSession, name: str) -> DataFrame:
    table_exists(spark, name)
    return spark.table(settings.qualified(spark, name))


def _problem(spark: SparkSession, path: str) -> str | None:
    """Why a folder cannot be read as a table: it is missing or holds no rows' files."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return error.getCondition()
        raise
    return None


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether an unpartitioned table exists; attaches one that an earlier process wrote."""
    target = settings.qualified(spark, name)
    if spark.catalog.tableExists(target.replace("`", "")):
        return True
    path = newest_folders(spark, name).get(name) or settings.table_path(spark, name)
    if _problem(spark, path):
        return False
    spark.sql(f"CREATE TABLE {target} USING parquet LOCATION '{path}'")
    return True
