"""Incremental runs in a chain: each compares the listing with the one that the last run left.

A run writes its listing, the manifest of what changed, and then one commit
record for both.  Only then is the earlier listing superseded.  A run stopped
before its commit changes nothing, and the next one reports its changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes
from tidemark.plans.incremental import archive_rows, incremental_manifest_from_changes
from tidemark.schemas import FILE_COLUMNS, INCREMENTAL_SCHEMA, SNAPSHOT_SCHEMA
from tidemark.session import work_area
from tidemark.sources import bucketed, versions
from tidemark.sources.files import OwnFolders
from tidemark.sources.stages import write_once
from tidemark.sources.tables import Tables


class IncrementalSeries:
    """The runs whose listings and manifests lie under ``location``.

    ``buckets`` must stay the same from run to run.  A superseded listing is
    removed if this object wrote it.  One left by an earlier process stays:
    ``superseded`` names its folder, for the operator to delete.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 32):
        self.spark, self.location, self.buckets = spark, location, buckets
        self.own, self.superseded = OwnFolders(spark), []

    def run(self, listing: DataFrame) -> DataFrame:
        """The manifest of ``listing`` (six file columns) against the last run's; everything is new to the first run."""
        spark, version = self.spark, versions.new_version_id()
        before = versions.latest(spark, self.location)
        path = versions.attempt_path(self.location, version)
        current = bucketed.write_bucketed(changes.comparable(listing), self.own.add(f"{path}/listing"), self.buckets)
        if before is None:
            changed = current.select(*FILE_COLUMNS)
        else:
            previous = bucketed.read_bucketed(spark, f"{before.path}/listing", SNAPSHOT_SCHEMA, self.buckets)
            changed = write_once(bucketed.rows_only_in(current, previous), "changes")
        incremental_manifest_from_changes(changed).write.parquet(f"{path}/manifest")
        versions.commit(spark, self.location, versions.Version(version, path))
        if before is not None and not self.own.remove(f"{before.path}/listing"):
            self.superseded.append(f"{before.path}/listing")
        return spark.read.schema(INCREMENTAL_SCHEMA).parquet(f"{path}/manifest")


def listed_by(rows: DataFrame, year: int, column: str = "listed_at") -> DataFrame:
    """Rows whose ``column`` lies before the end of ``year``."""
    return rows.where(F.col(column) < F.expr(f"TIMESTAMP_NTZ'{year + 1:04d}-01-01 00:00:00'"))


def years_in(*columns: DataFrame) -> list[int]:
    """The calendar years in frames of one time column each, ascending."""
    found = None
    for df in columns:
        years = df.select(F.year(df.columns[0]).alias("year"))
        found = years if found is None else found.unionByName(years)
    return sorted(r.year for r in found.where("year IS NOT NULL").distinct().collect())


def incremental_series(series: IncrementalSeries, inventory: DataFrame) -> DataFrame:
    """One run for each calendar year in which archive rows were listed: ``run_year`` and the run's manifest."""
    archive = archive_rows(inventory)
    found = series.spark.createDataFrame([], INCREMENTAL_SCHEMA).select(F.lit(0).alias("run_year"), "*")
    for year in years_in(archive.select("listed_at")):
        manifest = series.run(listed_by(archive, year).select(*FILE_COLUMNS))
        found = found.unionByName(manifest.select(F.lit(year).alias("run_year"), "*"))
    return found


def incremental_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly incremental runs over the archive listing, from a first run on."""
    location = work_area(spark, "incremental_series", versions.new_version_id())
    return incremental_series(IncrementalSeries(spark, location), Tables(spark, tables_dir).inventory())
