"""The nightly rebuild: raw feed to current visits, patients, fact table and billed visits.

Each stage is a lazy DataFrame plan; only the patient dimension is materialised
(dense ids need a stable sort). Jobs that must leave a table behind write it to
the catalog database named by ``carepulse.database`` and continue from the
written table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import billing, cleaning, patients, versions
from carepulse.operators.lookups import broadcastable
from carepulse import settings
from carepulse.sources import catalog, csv_files, tables
from carepulse.sources.tables import FEED_COLUMNS

VISITS_TABLE = "visits"
CURRENT_TABLE = "current_visits"
VISIT_QUARANTINE_TABLE = "visit_quarantine"
PATIENT_TABLE = "patients"
FACT_TABLE = "visits_fact"
BILLED_TABLE = "visits_billed"
WIDE_EXPORT_DIR = "exports/visits_billed_csv"
SLICED_TABLE = "visits_billed_by_month"
SLICE_LOG_TABLE = "visits_billed_slices"
OPEN_STAY_SLICE = "open"


def stored_once(spark: SparkSession, tables_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` of this export, built and written by the first job that needs it."""
    table = f"{name}_{input_fingerprint(spark, tables_dir)}"
    if catalog.table_exists(spark, table):
        return catalog.read_table(spark, table)
    return catalog.write_table(build(), table)


@dataclass
class Stages:
    """The lazily built stages of one rebuild, sharing their inputs."""

    spark: SparkSession
    tables_dir: str
    _visits: DataFrame | None = None
    _dims: dict | None = None
    _patients: DataFrame | None = None
    _small: dict | None = None
    _inline: dict | None = None

    @property
    def dims(self) -> dict[str, DataFrame]:
        if self._dims is None:
            self._dims = tables.read_lookups(self.spark, self.tables_dir)
        return self._dims

    @property
    def small(self) -> dict[str, bool]:
        """Which lookup tables were counted small enough to broadcast (one job)."""
        if self._small is None:
            self._small = broadcastable(self.dims)
        return self._small

    @property
    def inline(self) -> dict[str, list[dict]]:
        """Rows of the small lookup tables, fetched once for literal-map lookups."""
        if self._inline is None:
            self._inline = billing.inline_dimensions(self.dims)
        return self._inline

    @property
    def feed(self) -> DataFrame:
        return tables.read_feed(self.spark, self.tables_dir)

    @property
    def visits(self) -> DataFrame:
        """Current visits, stored once per export: every job of that export starts from them."""
        if self._visits is None:
            self._visits = stored_once(self.spark, self.tables_dir, CURRENT_TABLE,
                                       lambda: versions.current_versions(self.feed))
        return self._visits

    @property
    def patients(self) -> DataFrame:
        if self._patients is None:
            self._patients = patients.patient_dimension(self.visits)
        return self._patients

    def fact(self) -> DataFrame:
        return billing.normalize_visits(self.visits, self.dims, self.patients,
                                        inline=self.inline)

    def clean_fact(self) -> DataFrame:
        return cleaning.clean_fact(self.fact())

    def billed(self) -> DataFrame:
        return billing.bill_current_visits(self.visits, self.dims, self.inline)

    def billed_for_kpis(self) -> DataFrame:
        """The billed visits for reports that only count their patients: visits are not moved to patient records."""
        return billing.with_countable_patients(billing.bill_as_recorded(self.visits, self.dims, self.inline))


def current_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every invoice, as a lazy plan."""
    return Stages(spark, tables_dir).visits


def load_raw_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the feed into the visit table (one current row per invoice).

    Superseded versions and extra copies go to the quarantine table with their
    reason and copy count.
    """
    feed = tables.read_feed(spark, tables_dir)
    catalog.write_table(versions.set_aside_versions(feed), VISIT_QUARANTINE_TABLE)
    return catalog.write_table(versions.current_versions(feed), VISITS_TABLE, columns=FEED_COLUMNS)


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.key_violations(tables.read_feed(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.duplicate_rows(tables.read_feed(spark, tables_dir))


def patient_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the patient table derived from current visits and returns it."""
    stages = Stages(spark, tables_dir)
    return catalog.write_table(stages.patients, PATIENT_TABLE)


def patient_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.patient_key_conflicts(Stages(spark, tables_dir).patients)


def unmatched_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carepulse.operators.lookups import unmatched_labels as unmatched

    stages = Stages(spark, tables_dir)
    return unmatched(stages.visits, stages.dims, small=all(stages.small.values()))


def tariff_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.tariff_catalog(tables.read_lookups(spark, tables_dir))


def normalize_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the patient and fact tables; returns the fact table."""
    stages = Stages(spark, tables_dir)
    stages._patients = catalog.write_table(stages.patients, PATIENT_TABLE)
    return catalog.write_table(stages.fact(), FACT_TABLE, columns=billing.FACT_COLUMNS)


def clean_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Stages(spark, tables_dir).clean_fact()


def billed_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The billed visit table as a lazy plan (nothing written)."""
    return Stages(spark, tables_dir).billed()


def refresh_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds and writes the billed visit table, replacing the previous one."""
    return catalog.write_table(billed_visits(spark, tables_dir), BILLED_TABLE,
                               columns=billing.BILLED_COLUMNS)


def export_path(spark: SparkSession) -> str:
    return f"{settings.output_dir(spark)}/{WIDE_EXPORT_DIR}"


def export_wide_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the billed visit table as a headed CSV folder and returns it read back."""
    path = export_path(spark)
    csv_files.write_csv(billed_visits(spark, tables_dir), path, billing.BILLED_COLUMNS)
    return csv_files.read_csv(spark, path, billing.BILLED_SCHEMA)


def csv_read_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the billed visits, then reads the export back with inferred types."""
    path = export_path(spark)
    csv_files.write_csv(billed_visits(spark, tables_dir), path, billing.BILLED_COLUMNS)
    return csv_files.read_csv_inferred(spark, path)


def _leading_visits(spark: SparkSession, tables_dir: str, order: Column, n: int) -> DataFrame:
    """The first ``n`` current visits in the given order, chosen before any is billed; sorted by invoice id."""
    settings.checkpoint_dir(spark)
    stages = Stages(spark, tables_dir)
    few = stages.visits.orderBy(order).limit(n).checkpoint()
    return billing.bill_few_visits(few, stages.visits, stages.dims, stages.inline).orderBy("id_trx")


def first_visits(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` billed visits with the smallest invoice ids (a top-k, no full sort)."""
    return _leading_visits(spark, tables_dir, F.col("id").asc(), n)


def last_visits(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` billed visits with the largest invoice ids, in ascending order."""
    return _leading_visits(spark, tables_dir, F.col("id").desc(), n)


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly job: load, patients, normalise, clean, bill and export, replacing outputs.

    Every step writes its table and the next step starts from it; a source table
    that cannot be read fails the job before anything is written.
    """
    tables.read_feed(spark, tables_dir)
    dims = tables.read_lookups(spark, tables_dir)
    for name, df in dims.items():
        df.schema  # resolves the files now, so a missing table fails here
    visits = load_raw_visits(spark, tables_dir)
    stages = Stages(spark, tables_dir, _visits=visits, _dims=dims)
    stages._patients = catalog.write_table(stages.patients, PATIENT_TABLE)
    fact = catalog.write_table(stages.fact(), FACT_TABLE, columns=billing.FACT_COLUMNS)
    billed = billing.bill_visits(cleaning.clean_fact(fact), stages.dims, stages.patients,
                                 inline=stages.inline)
    written = catalog.write_table(billed, BILLED_TABLE, columns=billing.BILLED_COLUMNS)
    csv_files.write_csv(written, export_path(spark), billing.BILLED_COLUMNS)
    return written


def discharge_slice(date_out: str = "date_out") -> F.Column:
    """``YYYY-MM`` of the discharge date; open stays form the ``open`` slice."""
    return F.coalesce(F.date_format(F.col(date_out), "yyyy-MM"), F.lit(OPEN_STAY_SLICE))


def resume_refresh(spark: SparkSession, tables_dir: str, slices_per_job: int = 12,
                   stop_after_jobs: int | None = None) -> DataFrame:
    """Rebuilds the billed table slice by slice (discharge month), resuming after a stop.

    Slices are written with dynamic partition overwrite, ``slices_per_job`` at
    a time, and each job's slices are recorded in a log table once the job has
    committed. Each input has its own table. A restart skips logged slices and rewrites any slice whose job
    did not finish, so after the last run every visit is present exactly once.
    ``stop_after_jobs`` stops early (used to exercise restarts).
    """
    run = input_fingerprint(spark, tables_dir)
    billed = billed_visits(spark, tables_dir).withColumn("slice", discharge_slice())
    billed = billed.checkpoint(eager=True)
    wanted = sorted(r["slice"] for r in billed.select("slice").distinct().collect())
    done = set(committed_slices(spark, run))
    columns = billed.select(*billing.BILLED_COLUMNS, "slice").schema
    target = catalog.ensure_partitioned_table(spark, f"{SLICED_TABLE}_{run}", columns, "slice")
    todo = [s for s in wanted if s not in done]
    jobs = 0
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for start in range(0, len(todo), slices_per_job):
            if stop_after_jobs is not None and jobs >= stop_after_jobs:
                break
            batch = todo[start:start + slices_per_job]
            part = billed.filter(F.col("slice").isin(batch))
            part.select(*billing.BILLED_COLUMNS, "slice").write.insertInto(target, overwrite=True)
            log = spark.createDataFrame([(run, s) for s in batch], "run string, slice string")
            catalog.write_table(log, SLICE_LOG_TABLE, mode="append")
            jobs += 1
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    committed = committed_slices(spark, run)
    spark.catalog.refreshTable(target)
    return spark.table(target).filter(F.col("slice").isin(committed)).select(*billing.BILLED_COLUMNS)


def input_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """Identifies one input: name, size and time of every source file, hashed."""
    import hashlib

    files = sorted(tables.read_feed(spark, tables_dir).inputFiles())
    for df in tables.read_lookups(spark, tables_dir).values():
        files += sorted(df.inputFiles())
    found = spark.read.format("binaryFile").load(files).select("path", "length", F.unix_micros("modificationTime"))
    rows = sorted(map(str, found.collect()))
    return hashlib.sha256("\n".join(rows).encode()).hexdigest()[:16]


def committed_slices(spark: SparkSession, run: str) -> list[str]:
    if not catalog.table_exists(spark, SLICE_LOG_TABLE):
        return []
    log = catalog.read_table(spark, SLICE_LOG_TABLE)
    return sorted({r["slice"] for r in log.filter(F.col("run") == run).collect()})


VISIT_REJECTS_TABLE = "visit_rejects"
ACCEPTED_VISITS_TABLE = "visits_accepted"


def quarantine_bad_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes current visits failing any field check, with their failures, to a quarantine
    table and the accepted visits to their own table; returns the rejected ids and failures."""
    from carepulse.operators.lookups import LABEL_LOOKUPS
    from carepulse.operators.validation import split_valid

    stages = Stages(spark, tables_dir)
    labels = {}
    for lk in LABEL_LOOKUPS:
        rows = stages.inline.get(f"raw:{lk.table}")
        if rows is None:
            rows = [r.asDict() for r in stages.dims[lk.table].select(lk.label).distinct().collect()]
        labels[lk.visit_column] = sorted({r[lk.label] for r in rows if r[lk.label] is not None})
    rejected, accepted = split_valid(stages.visits, labels)
    written = catalog.write_table(rejected, VISIT_REJECTS_TABLE)
    catalog.write_table(accepted, ACCEPTED_VISITS_TABLE)
    return written.select("id", "failures")
