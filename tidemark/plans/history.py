"""Manifests over successive runs: published versions that stay readable, and rebuilt load histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import filters, markers
from tidemark.operators.ordering import newest_first_struct
from tidemark.plans import full_manifest as fm
from tidemark.plans import publish
from tidemark.plans.incremental_series import listed_by, years_in
from tidemark.schemas import FILE_COLUMNS, MANIFEST_COLUMNS
from tidemark.session import work_area
from tidemark.sources import csv, versions
from tidemark.sources.stages import write_once
from tidemark.sources.tables import Tables


def publish_version(manifest: DataFrame, location: str, run: str) -> versions.Version:
    """Publish ``manifest`` as the CSV of ``run`` under ``location``, beside those of earlier runs.

    Runs sort by their name.  Publishing a run again replaces what readers see of it.
    """
    return versions.write_version(manifest.sparkSession, location, lambda path: publish.write_manifest_csv(manifest, path), run)


def published_versions(spark: SparkSession, location: str) -> DataFrame:
    """Every published manifest row with its ``run`` and ``run_no`` (from 0).

    Runs with an empty manifest count in ``run_no``.  Empty text reads back as NULL.
    """
    commits = versions.committed_versions(spark, location)
    newest = commits.groupBy("version").agg(F.max_by("path", "committed_at").alias("path")).orderBy("version").collect()
    rows = csv.read_csv(spark, [r.path for r in newest], publish.MANIFEST_CSV_SCHEMA)
    runs = spark.createDataFrame([(r.path.rsplit("/", 1)[1], r.version, i) for i, r in enumerate(newest)], "_folder string, run string, run_no int")
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    empty_as_null = [F.nullif(F.col(c), F.lit("")).alias(c) if c != "last_modified" else F.col(c) for c in MANIFEST_COLUMNS]
    return rows.select(*empty_as_null, folder.alias("_folder")).join(F.broadcast(runs), "_folder").select("run", "run_no", *MANIFEST_COLUMNS)


def manifest_changes(published: DataFrame, runs: list[str]) -> DataFrame:
    """What each run ``added``, ``kept`` or ``dropped`` against the run before it, on whole rows.

    ``published`` is the output of ``published_versions`` and ``runs`` names all
    runs in order.  The first run adds everything.  Each row is offered to its
    own run and the next, so one grouping compares all runs.
    """
    row = F.struct(*MANIFEST_COLUMNS).alias("_row")
    now = published.select("run_no", row, F.lit(True).alias("_now"))
    before = published.where(F.col("run_no") < len(runs) - 1).select((F.col("run_no") + 1).alias("run_no"), row, F.lit(False).alias("_now"))
    seen = now.unionByName(before).groupBy("run_no", "_row").agg(F.bool_or("_now").alias("_now"), F.bool_and("_now").alias("_new"))
    change = F.when(F.col("_new"), "added").when(F.col("_now"), "kept").otherwise("dropped")
    names = F.array(*map(F.lit, runs)) if runs else F.array().cast("array<string>")
    return seen.select(F.get(names, F.col("run_no")).alias("run"), change.alias("change"), "_row.*")


def manifest_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the full manifest as of each calendar year's end and compare each version with the one before."""
    t = Tables(spark, tables_dir)
    inventory, students, grades = t.inventory(), t.students(), t.grades()
    years = years_in(inventory.select("listed_at"), students.select("loaded_at"), grades.select("loaded_at"))
    location = work_area(spark, "manifest_history", versions.new_version_id())
    for year in years:
        ledgers = (listed_by(ledger, year, "loaded_at") for ledger in (students, grades))
        publish_version(fm.full_manifest(listed_by(inventory, year), *ledgers), location, f"{year:04d}")
    if not years:
        return manifest_changes(spark.createDataFrame([], publish.MANIFEST_SCHEMA).withColumn("run_no", F.lit(0)), []).select(
            F.col("run").cast("int").alias("run_year"), "change", *MANIFEST_COLUMNS
        )
    changed = manifest_changes(published_versions(spark, location), [f"{year:04d}" for year in years])
    return changed.select(F.col("run").cast("int").alias("run_year"), "change", *MANIFEST_COLUMNS)


def backfill_loads(inventory: DataFrame) -> DataFrame:
    """What monthly manifest runs would have handed out, had each recorded its files as loaded for the next.

    Returns ``run_month`` and the manifest columns.  A file can win from the
    month in which both it and a marker that backs it are listed.  The winner
    of a group after each month is then a running minimum over the months in
    which something changed.  A key goes out in the first month in which it wins
    anywhere in its mode, and the ledger hides it from all later runs.  So the
    runs need no loop: the history comes from one pass over the inventory.
    """
    group = ["mode", "district", "file_type"]
    files = filters.exclude_districts(filters.data_files(inventory))
    listed = files.groupBy("mode", *FILE_COLUMNS).agg(F.min("listed_at").alias("listed_at"))
    ready = F.trunc(F.greatest("listed_at", "backed_at").cast("date"), "month")
    usable = markers.first_backing(listed, inventory).where("backed_at IS NOT NULL").withColumn("run_month", ready)
    carry = ["file_name", "last_modified", "key"]
    monthly = usable.groupBy(*group, "run_month").agg(F.min(newest_first_struct(exclude=group, carry=carry)).alias("_best"))
    so_far = Window.partitionBy(*group).orderBy("run_month")
    winners = monthly.withColumn("_best", F.min("_best").over(so_far)).select(
        "run_month", F.col("mode").alias("bucket_type"), "district", F.col("_best.file_name").alias("file_name"), "file_type",
        F.col("_best.last_modified").alias("last_modified"), F.col("_best.key").alias("key"),
    )
    winners = write_once(winners, "monthly_winners").withColumn("_file", F.struct("bucket_type", "key"))
    first = winners.groupBy("_file").agg(F.min("run_month").alias("run_month"))
    return winners.join(first, ["_file", "run_month"]).select("run_month", *MANIFEST_COLUMNS)


def backfill_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the load history month by month, record it as a table of loads and read it back."""
    return write_once(backfill_loads(Tables(spark, tables_dir).inventory()), "backfilled_loads")
