"""What became of single files: their versions, their loads, and where they stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import month_index
from tidemark.operators import filters, markers
from tidemark.operators.rows import distinct_rows
from tidemark.schemas import DATA_FILE_TYPES, EXCLUDED_DISTRICTS, FILE_COLUMNS
from tidemark.sources.stages import write_once
from tidemark.sources.tables import loaded_keys


def version_history(current: DataFrame, earlier: DataFrame) -> DataFrame:
    """Every version of every object over two listings, numbered by time within its key.

    A version is a distinct ``key, last_modified, size``; rows without a key
    are left out.  ``status`` is ``deleted`` for all versions of a key that the
    current listing lacks, ``current`` for the last version it still has, and
    ``replaced`` for the others.
    """
    columns = ["key", "last_modified", "size"]
    both = current.select(*columns, F.lit(True).alias("listed")).unionByName(earlier.select(*columns, F.lit(False).alias("listed")))
    versions = both.where("key IS NOT NULL").groupBy(*columns).agg(F.bool_or("listed").alias("listed"))
    of_key = Window.partitionBy("key")
    in_order = of_key.orderBy(F.col("last_modified").asc_nulls_first(), "listed", F.col("size").asc_nulls_first())
    numbered = versions.select(
        *columns, "listed", F.row_number().over(in_order).alias("version_no"), F.lead("last_modified").over(in_order).alias("_next")
    ).withColumn("_current", F.max(F.when(F.col("listed"), F.col("version_no"))).over(of_key))
    status = F.when(F.col("_current").isNull(), "deleted").when(F.col("version_no") == F.col("_current"), "current").otherwise("replaced")
    return numbered.select(
        "key", "version_no", "last_modified", "size", F.when(status != "current", F.col("_next")).alias("replaced_at"), status.alias("status")
    )


def files_to_reload(inventory: DataFrame, students: DataFrame, grades: DataFrame) -> DataFrame:
    """Loaded files that should be loaded again: ``replaced`` since their last load, or cut ``short`` in it.

    Only versions that a marker backs count.  A last load is short if another
    load of the same version holds more records.
    """
    columns = ["mode", "key", "load_id", "record_no", "loaded_at"]
    records = students.select(*columns).unionByName(grades.select(*columns)).where("key IS NOT NULL")
    # Repeated records fall away in the first grouping, which runs before any shuffle.
    loads = (
        records.groupBy("mode", "key", "load_id", "record_no").agg(F.min("loaded_at").alias("loaded_at"))
        .groupBy("mode", "key", "load_id").agg(F.min("loaded_at").alias("loaded_at"), F.count("record_no").alias("n_records"))
    )
    files = filters.exclude_districts(filters.data_files(inventory)).where("key IS NOT NULL").select("mode", *FILE_COLUMNS)
    newest = markers.backed_files(files, inventory).groupBy("mode", "key").agg(F.max("last_modified").alias("newest_version"))
    of_version = F.when(F.col("loaded_at") >= F.col("newest_version"), F.col("n_records"))
    judged = loads.join(newest, ["mode", "key"]).groupBy("mode", "key", "newest_version").agg(
        F.max(F.struct("loaded_at", "load_id", "n_records")).alias("last"), F.max(of_version).alias("_most")
    )
    reason = F.when(F.col("newest_version") > F.col("last.loaded_at"), "replaced").when(F.col("_most") > F.col("last.n_records"), "short")
    return judged.select(
        "mode", "key", reason.alias("reason"), "newest_version", F.col("last.loaded_at").alias("loaded_at"), F.col("last.n_records").alias("n_records")
    ).where("reason IS NOT NULL")


def file_status(inventory: DataFrame, winners: DataFrame, students: DataFrame, grades: DataFrame) -> DataFrame:
    """Every distinct data file with its ``status`` and, if a newer file took its place, that file's ``winner_key``.

    ``winners`` has the newest backed file per (mode, district, type).  The
    first that applies counts: ``loaded``, ``unusable`` (no district or time),
    ``excluded`` district, ``waiting`` for a marker, ``next`` to load,
    ``overtaken``.
    """
    group = ["mode", "district", "file_type"]
    files = distinct_rows(filters.filter_file_types(inventory, DATA_FILE_TYPES).select("mode", *FILE_COLUMNS))
    # Both tables are small next to the files and written first, so that they can go to them.
    reach = write_once(markers.marker_reach(inventory).withColumnRenamed("file_month", "_month"), "reach")
    best = write_once(winners.select(*group, F.struct("file_name", "last_modified", "key", "size").alias("_winner")), "winners")
    match = F.struct("mode", "key").alias("_match")
    loaded = loaded_keys(students, grades).select(match).distinct().withColumn("_loaded", F.lit(True))
    rated = (
        files.withColumn("_month", month_index(F.col("last_modified")))
        .join(reach, ["mode", "district", "_month"], "left")
        .join(best, group, "left")
        .withColumn("_match", match)
        .join(loaded, "_match", "left")
    )
    wins = F.struct("file_name", "last_modified", "key", "size").eqNullSafe(F.col("_winner"))
    backed = F.coalesce(F.col("last_modified") < F.col("backed_until"), F.lit(False))
    status = (
        F.when(F.col("_loaded"), "loaded")
        .when(F.col("district").isNull() | F.col("last_modified").isNull(), "unusable")
        .when(F.col("district").isin(*EXCLUDED_DISTRICTS), "excluded")
        .when(~backed, "waiting")
        .when(wins, "next")
        .otherwise("overtaken")
    )
    return rated.withColumn("status", status).select(
        *group, "file_name", "last_modified", "key", "size", "status", F.when(F.col("status") == "overtaken", F.col("_winner.key")).alias("winner_key")
    )


def compare_manifests(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Per district and file type, what two manifests hand out and whether they agree.

    NULL is one district.  One grouping of both manifests stands in for a full
    outer join.
    """
    group = F.struct("district", "file_type").alias("_group")
    file = F.struct("file_name", "last_modified", "key")
    none = F.lit(None).cast("struct<file_name:string,last_modified:timestamp_ntz,key:string>")
    both = full.select(group, file.alias("full"), none.alias("incremental")).unionByName(
        incremental.select(group, none.alias("full"), file.alias("incremental"))
    )
    pairs = both.groupBy("_group").agg(F.max("full").alias("full"), F.max("incremental").alias("incremental"))
    verdict = (
        F.when(F.col("incremental").isNull(), "full_only")
        .when(F.col("full").isNull(), "incremental_only")
        .when(F.col("full") == F.col("incremental"), "same")
        .otherwise("different")
    )
    return pairs.select(
        "_group.*", verdict.alias("verdict"),
        F.col("full.key").alias("full_key"), F.col("full.last_modified").alias("full_modified"),
        F.col("incremental.key").alias("incremental_key"), F.col("incremental.last_modified").alias("incremental_modified"),
    )
