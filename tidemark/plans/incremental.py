"""The incremental manifest: what to load from archive rows changed since a snapshot.

The current archive listing is frozen first (written and read back), then
compared on whole rows with an earlier snapshot, which is only read.  Within
the change set a student file qualifies when its district is NULL or the
change set has any marker of its district; a course-grade file needs a
strictly later marker of its (non-NULL) district.  Per district and type
(NULL districts forming one group) the newest qualifying row wins unless its
time is NULL, in which case the group yields nothing.

No ledger, district exclusion or mode tag applies.  Marker facts per district
come from one small aggregate over the change set that the data rows join;
the winner is a partial aggregate, so neither a large district nor the NULL
district is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes as chg
from tidemark.operators import topn
from tidemark.schemas import (
    COURSE_GRADE,
    DATA_FILE_TYPES,
    FILE_COLUMNS,
    INCREMENTAL_COLUMNS,
    MARKER,
    SNAPSHOT_SCHEMA,
    STUDENT,
)
from tidemark.session import work_area
from tidemark.sources import snapshot
from tidemark.sources.tables import Tables

ARCHIVE = "archive"


def _time() -> Column:
    return F.col("last_modified")


def incremental_candidates(changes: DataFrame) -> DataFrame:
    """Rows of a change set that qualify under the incremental marker rules."""
    marker_facts = (
        changes.where((F.col("file_type") == MARKER) & F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.lit(True).alias("_has_marker"), F.max(_time()).alias("_latest_marker"))
    )
    data = changes.where(F.col("file_type").isin(list(DATA_FILE_TYPES)))
    student_ok = (F.col("file_type") == STUDENT) & (F.col("district").isNull() | F.col("_has_marker").isNotNull())
    grade_ok = (
        (F.col("file_type") == COURSE_GRADE) & F.col("district").isNotNull() & (_time() < F.col("_latest_marker"))
    )
    return (
        data.join(marker_facts, on="district", how="left")
        .where(F.coalesce(student_ok | grade_ok, F.lit(False)))
        .select(*FILE_COLUMNS)
    )


def incremental_manifest_from_changes(changes: DataFrame) -> DataFrame:
    """Winners per (district, file_type) among qualifying changed rows."""
    winners = topn.latest_per_group(incremental_candidates(changes), ["district", "file_type"], drop_null_time=True)
    return winners.select(*INCREMENTAL_COLUMNS)


def incremental_manifest(current: DataFrame, previous: DataFrame) -> DataFrame:
    """The incremental manifest of ``current`` rows against the ``previous`` snapshot."""
    return incremental_manifest_from_changes(chg.change_set(current, previous))


def archive_rows(inventory: DataFrame) -> DataFrame:
    """The archive mode's rows of the inventory."""
    return inventory.where(F.col("mode") == ARCHIVE)


def archive_listing(inventory: DataFrame) -> DataFrame:
    """The archive mode's rows of the inventory, on the six file columns."""
    return archive_rows(inventory).select(*FILE_COLUMNS)


def frozen_archive(spark: SparkSession, inventory: DataFrame, location: str | None = None) -> DataFrame:
    """Freeze the comparable archive rows at ``location`` and return the frozen copy."""
    location = location or work_area(spark, "snapshots", "archive_changes")
    return snapshot.freeze(chg.comparable(archive_listing(inventory)), location)


def empty_snapshot(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SNAPSHOT_SCHEMA)


def incremental_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freeze the current archive listing, then compare it with the earlier snapshot."""
    t = Tables(spark, tables_dir)
    return incremental_manifest(frozen_archive(spark, t.inventory()), t.prior())


def first_run_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental manifest with no earlier snapshot: every archive row is a change."""
    t = Tables(spark, tables_dir)
    return incremental_manifest(frozen_archive(spark, t.inventory()), empty_snapshot(spark))


def archive_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change set of the archive listing against the earlier snapshot."""
    t = Tables(spark, tables_dir)
    return chg.change_set(archive_listing(t.inventory()), t.prior())
