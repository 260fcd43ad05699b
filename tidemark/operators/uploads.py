"""Uploads and their loads, judged by completion markers.

A district's upload is closed by the first marker after its files.  A file
must not be loaded before a marker that backs it has been listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import month_boundary_diff
from tidemark.operators.filters import data_files, filter_file_types
from tidemark.operators.markers import first_backing, least_later, marker_rows
from tidemark.operators.rows import distinct_rows
from tidemark.schemas import COURSE_GRADE, DATA_FILE_TYPES, FILE_COLUMNS, MAX_MARKER_MONTHS, STUDENT
from tidemark.sources.stages import write_once


def loads(students: DataFrame, grades: DataFrame) -> DataFrame:
    """One row per load of a file: ``mode, key, load_id, loaded_at, n_records``, from both ledgers together.

    Records without a key belong to no file and are left out.
    """
    columns = ["mode", "key", "load_id", "loaded_at"]
    records = students.select(*columns).unionByName(grades.select(*columns)).where("key IS NOT NULL")
    return records.groupBy("mode", "key", "load_id").agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_records")
    )


def premature_loads(
    inventory: DataFrame, students: DataFrame, grades: DataFrame, max_months: int = MAX_MARKER_MONTHS
) -> DataFrame:
    """Loads made before any marker that backs the file was listed.

    Returns ``mode, key, load_id, loaded_at, n_records`` and ``backed_at``,
    when the first such marker was listed, NULL if there is none to this day.
    A key may have several versions; a marker for any of them counts.  Keys
    that no data file has are not judged.
    """
    files = filter_file_types(inventory, DATA_FILE_TYPES).where("key IS NOT NULL")
    versions = files.select("mode", "key", "district", "last_modified").distinct()
    backed = first_backing(versions, inventory, max_months=max_months).groupBy("mode", "key").agg(F.min("backed_at").alias("backed_at"))
    early = F.col("backed_at").isNull() | (F.col("backed_at") > F.col("loaded_at"))
    return (
        loads(students, grades)
        .join(backed, ["mode", "key"])
        .where(early)
        .select("mode", "key", "load_id", "loaded_at", "n_records", "backed_at")
    )


def upload_completeness(inventory: DataFrame, max_months: int = MAX_MARKER_MONTHS) -> DataFrame:
    """Every upload with the number and size of its files: ``complete``, ``partial``, ``empty`` or still ``open``.

    A file belongs to the first marker after it if that is at most
    ``max_months`` calendar-month boundaries away, else to the district's open
    upload (``closed_at`` NULL).  Markers without files are empty uploads.
    Files are summed per instant before they meet their marker, so the join
    moves one row per instant and not one per file.
    """
    keys = ["mode", "district"]
    files = distinct_rows(data_files(inventory).select("mode", *FILE_COLUMNS))
    count = lambda file_type: F.count_if(F.col("file_type") == file_type)
    # A file of unknown size counts 0; a sum over markers alone is 0 as well.
    sums = [count(STUDENT).alias("n_students"), count(COURSE_GRADE).alias("n_course_grades"), F.sum(F.coalesce("size", F.lit(0))).alias("total_size")]
    instants = files.groupBy(*keys, "last_modified").agg(*sums).withColumn("marker", F.lit(None).cast("timestamp_ntz"))
    nothing = [F.lit(0).cast("bigint").alias(c) for c in ("n_students", "n_course_grades", "total_size")]
    closing = marker_rows(inventory).select(*keys, "last_modified").distinct().select("*", *nothing, F.col("last_modified").alias("marker"))
    total = [F.sum(c).alias(c) for c in ("n_students", "n_course_grades", "total_size")]
    times = instants.unionByName(closing).groupBy(*keys, "last_modified").agg(*total, F.max("marker").alias("marker"))
    following = least_later(write_once(times, "times"), keys, "marker", "next_marker")
    near = month_boundary_diff(F.col("last_modified"), F.col("next_marker")) <= max_months
    filled = following.where(F.col("n_students") + F.col("n_course_grades") > 0).select(
        *keys, F.when(near, F.col("next_marker")).alias("closed_at"), "n_students", "n_course_grades", "total_size"
    )
    uploads = filled.unionByName(closing.select(*keys, F.col("marker").alias("closed_at"), "n_students", "n_course_grades", "total_size"))
    has_students, has_grades = F.col("n_students") > 0, F.col("n_course_grades") > 0
    status = (
        F.when(F.col("closed_at").isNull(), "open")
        .when(has_students & has_grades, "complete")
        .when(has_students | has_grades, "partial")
        .otherwise("empty")
    )
    return uploads.groupBy(*keys, "closed_at").agg(*total).withColumn("status", status)
