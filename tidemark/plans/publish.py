"""Publishing manifests and snapshots, and the run that ties them together.

``run_and_publish`` is the scheduled job: it lower-cases and checks the mode,
computes that mode's manifest, publishes it as one CSV with a header (also
when empty) at one location shared by all modes, and emits the end-of-process
status when there is nothing to load.  The new file replaces the published one in a
single rename, so a stopped run leaves the earlier file whole and a restarted
run simply publishes again.

Every ``*_job(spark, tables_dir)`` writes under the session's shared work
area (``session.work_area``) and returns what a reader of the written data
sees.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import audits
from tidemark.plans import full_manifest as fm
from tidemark.plans import incremental as inc
from tidemark.schemas import (
    END_PROCESS_MESSAGE,
    INCREMENTAL_COLUMNS,
    INCREMENTAL_SCHEMA,
    MANIFEST_COLUMNS,
    MANIFEST_CSV_COLUMNS,
    MANIFEST_SCHEMA,
    STUDENT,
    check_mode,
)
from tidemark.session import work_area
from tidemark.sources import csv, snapshot, versions
from tidemark.sources.tables import Tables

MANIFEST_CSV_SCHEMA = T.StructType([MANIFEST_SCHEMA[c] for c in MANIFEST_CSV_COLUMNS])


def manifest_order() -> list:
    """Published row order: district, then file type, NULL last."""
    return [F.col("district"), F.col("file_type")]


# Default locations inside the shared work area.
PUBLISHED_MANIFEST = ("published", "files_to_process")
PUBLISHED_INCREMENTAL = ("published", "incremental_files_to_process")


def manifest_csv_frame(manifest: DataFrame) -> DataFrame:
    """Manifest rows in the published CSV's column order."""
    return manifest.select(*MANIFEST_CSV_COLUMNS)


def write_manifest_csv(manifest: DataFrame, path: str) -> int:
    """Write a manifest as one CSV with a header into the new folder ``path``."""
    return csv.write_csv(manifest_csv_frame(manifest), path, manifest_order())


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    return csv.read_csv(spark, path, MANIFEST_CSV_SCHEMA).select(*MANIFEST_COLUMNS)


def publish_manifest(
    manifest: DataFrame, location: str, on_written: Callable[[str], None] | None = None
) -> versions.Version:
    """Make ``manifest`` the CSV published at ``location``, replacing the previous one."""
    return csv.publish_csv(manifest_csv_frame(manifest), location, manifest_order(), on_written)


def read_published_manifest(spark: SparkSession, location: str) -> DataFrame:
    return csv.read_published(spark, location, MANIFEST_CSV_SCHEMA).select(*MANIFEST_COLUMNS)


def ordered_import_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of mode ``import``, returned in district order like the published CSV."""
    return fm.import_manifest_job(spark, tables_dir).orderBy(*[c.asc_nulls_last() for c in manifest_order()])


@dataclass(frozen=True)
class RunResult:
    mode: str
    published: versions.Version
    n_files: int
    status: str | None


def _record_status(spark: SparkSession, location: str, run: versions.Version, mode: str, message: str) -> None:
    """Append the end-of-process status of one run next to the published manifest."""
    record = spark.createDataFrame(
        [(run.version, mode, 0, message)], "version string, mode string, n_files bigint, message string"
    )
    record.coalesce(1).write.mode("errorifexists").json(f"{location.rstrip('/')}/_status/{run.version}")


def run_and_publish(
    spark: SparkSession,
    tables_dir: str,
    mode_text: str,
    location: str,
    on_empty: Callable[[str], None] | None = None,
) -> RunResult:
    """Compute the manifest of ``mode_text`` (lower-cased) and publish it at ``location``.

    An unknown mode raises ``ValueError`` before anything is read or
    written.  When the manifest is empty, the end-of-process status is
    recorded under ``<location>/_status`` after the CSV is published, and
    passed to ``on_empty`` (for example a workflow callback).
    """
    mode = check_mode(mode_text.lower())
    t = Tables(spark, tables_dir)
    manifest = fm.mode_manifest(t.inventory(), t.students(), t.grades(), mode)
    published = publish_manifest(manifest, location)
    n_files = int(published.n_rows or 0)
    status = END_PROCESS_MESSAGE if n_files == 0 else None
    if status is not None:
        _record_status(spark, location, published, mode, status)
        if on_empty is not None:
            on_empty(status)
    return RunResult(mode, published, n_files, status)


def read_status(spark: SparkSession, location: str) -> DataFrame:
    """Every end-of-process status recorded at ``location``."""
    return (
        spark.read.schema("version string, mode string, n_files bigint, message string")
        .option("recursiveFileLookup", "true")
        .json(f"{location.rstrip('/')}/_status")
    )


# Jobs ----------------------------------------------------------------------------


def write_manifest_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the import manifest as CSV into a new folder and read it back."""
    manifest = fm.import_manifest_job(spark, tables_dir)
    path = versions.attempt_path(work_area(spark, "manifest_csv"), versions.new_version_id())
    write_manifest_csv(manifest, path)
    return read_manifest_csv(spark, path)


def publish_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the import manifest at the fixed location; return what readers see there."""
    location = work_area(spark, *PUBLISHED_MANIFEST)
    publish_manifest(fm.import_manifest_job(spark, tables_dir), location)
    return read_published_manifest(spark, location)


def run_and_publish_job(spark: SparkSession, tables_dir: str, mode_text: str = "import") -> DataFrame:
    """The scheduled run for ``mode_text``; returns the published CSV read back."""
    location = work_area(spark, *PUBLISHED_MANIFEST)
    run_and_publish(spark, tables_dir, mode_text, location)
    return read_published_manifest(spark, location)


def publish_incremental_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the incremental manifest as CSV at its fixed location and read it back."""
    location = work_area(spark, *PUBLISHED_INCREMENTAL)
    manifest = inc.incremental_manifest_job(spark, tables_dir)
    csv.publish_csv(manifest.select(*INCREMENTAL_COLUMNS), location, manifest_order())
    return csv.read_published(spark, location, INCREMENTAL_SCHEMA)


def snapshot_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freeze the archive listing (every row, six columns) and read the snapshot back."""
    listing = inc.archive_listing(Tables(spark, tables_dir).inventory())
    location = work_area(spark, "snapshots", "archive")
    written = snapshot.write_snapshot(listing, location)
    return snapshot.read_snapshot(spark, location, written)


def split_quarantine(inventory: DataFrame, location: str) -> versions.Version:
    """Write usable rows and quarantined rows (with their reason) to separate folders.

    One write, partitioned by ``quarantined``, so the two sets land apart
    without computing the inventory twice.
    """
    rows = audits.with_rejection_reason(inventory).withColumn("quarantined", F.col("reason").isNotNull())

    def write(path: str) -> None:
        rows.write.mode("errorifexists").partitionBy("quarantined").parquet(path)

    return versions.write_version(inventory.sparkSession, location, write)


def validate_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the inventory into usable and quarantined rows; return both, read back."""
    written = split_quarantine(Tables(spark, tables_dir).inventory(), work_area(spark, "validated_inventory"))
    columns = "mode string, district string, file_type string, key string, last_modified timestamp_ntz, reason string"
    # The folder a row lies in adds a column of its own.
    return spark.read.schema(columns).parquet(written.path).drop("quarantined")


def record_loaded(manifest: DataFrame, location: str) -> DataFrame:
    """Record a manifest's files as loaded; returns the recorded ``(ledger, mode, key)`` rows.

    The rows are written as a new version under ``location`` and read back,
    so a rerun reads exactly what was recorded.
    """
    spark = manifest.sparkSession
    rows = manifest.select(
        F.when(F.col("file_type") == STUDENT, F.lit("students")).otherwise(F.lit("grades")).alias("ledger"),
        F.col("bucket_type").alias("mode"),
        "key",
    )
    written = versions.write_version(spark, location, lambda path: rows.write.mode("errorifexists").parquet(path))
    return spark.read.schema("ledger string, mode string, key string").parquet(written.path)


def rerun_after_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record the manifest as loaded in copies of the ledgers, then run the manifest again.

    The given ledgers stay unchanged: the copies are the given rows plus the
    recorded ones.  The second manifest is empty when loaded winners are
    never replaced by runners-up.
    """
    t = Tables(spark, tables_dir)
    inventory, students, grades = t.inventory(), t.students(), t.grades()
    first = fm.full_manifest(inventory, students, grades)
    recorded = record_loaded(first, work_area(spark, "recorded_loads"))

    def extended(ledger_rows: DataFrame, label: str) -> DataFrame:
        added = recorded.where(F.col("ledger") == label).select("mode", "key")
        return ledger_rows.select("mode", "key").unionByName(added)

    return fm.full_manifest(inventory, extended(students, "students"), extended(grades, "grades"))
