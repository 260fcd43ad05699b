"""Differences between the current listing and an earlier snapshot.

Rows are compared on all six file columns with NULL equal to NULL, and each
distinct row counts once (``EXCEPT`` semantics).  Both sides are
de-duplicated first, which Spark does as a map-side partial aggregate, so
even a row repeated millions of times reaches the anti join once, and the
anti join reuses the partitioning of that de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.flags import INVALID, VALID, number_as_boolean, validity_flag
from tidemark.operators.filters import filter_file_types
from tidemark.operators.pairing import pair_with_times, times_by_day
from tidemark.schemas import COURSE_GRADE, DATA_FILE_TYPES, FILE_COLUMNS, KNOWN_FILE_TYPES, MARKER, STUDENT
from tidemark.sources.stages import write_once


def comparable(df: DataFrame) -> DataFrame:
    """The six file columns, in one order, of rows of the three known types."""
    return filter_file_types(df, KNOWN_FILE_TYPES).select(*FILE_COLUMNS)


def distinct_except(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` with no equal row (NULL equal to NULL) in ``right``.

    Each side becomes one struct column per row.  Struct equality treats NULL
    fields as equal, so the join needs no NULL-handling key expressions, and
    the hash partitioning that de-duplicates each side is the one the anti
    join needs: every row crosses the network once.
    """
    cols = left.columns

    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.struct(*[F.col(c) for c in cols]).alias("_row")).distinct()

    return rows(left).join(rows(right.select(*cols)), on="_row", how="left_anti").select("_row.*")


def change_set(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Distinct rows of ``current`` with no equal row in ``previous``: new or altered files.

    Deleted files (only in ``previous``) are not reported.  ``previous`` may be
    empty, in which case every distinct current row is a change.
    """
    return distinct_except(comparable(current), comparable(previous))


def removed_rows(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Distinct rows of ``previous`` that ``current`` no longer has, with their old values."""
    return distinct_except(comparable(previous), comparable(current))


def changed_districts(changes: DataFrame) -> DataFrame:
    """Per district of a change set (NULL being one district), changed rows by type."""

    def count_type(t: str):
        return F.count_if(F.col("file_type") == t).cast("bigint")

    return changes.groupBy("district").agg(
        count_type(STUDENT).alias("n_students"),
        count_type(COURSE_GRADE).alias("n_course_grades"),
        count_type(MARKER).alias("n_markers"),
    )


def change_marker_join(changes: DataFrame) -> DataFrame:
    """Changed data files paired with changed markers under the incremental rules.

    A student row pairs with every marker of its non-NULL district at any
    time (NULL times included); a course-grade row only with strictly later
    markers; a student row with a NULL district appears once with a NULL
    ``legacy_date``.  Distinct marker times are taken first, so repeated
    markers do not multiply the pairs; ``changes`` has no repeated rows.

    The pairs of a large district are made by many tasks, see ``pairing``.
    """
    changes = write_once(changes, "changes")
    markers = changes.where((F.col("file_type") == MARKER) & F.col("district").isNotNull())
    any_time = F.col("file_type") == STUDENT
    files = changes.where((any_time | (F.col("file_type") == COURSE_GRADE)) & F.col("district").isNotNull())
    pairs = (
        pair_with_times(files, times_by_day(markers, ["district"]), ["district"])
        .where(any_time | (F.col("legacy_date") > F.col("last_modified")))
        .select(*FILE_COLUMNS, "legacy_date")
    )
    homeless = changes.where(any_time & F.col("district").isNull()).select(
        *FILE_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("legacy_date")
    )
    return pairs.unionByName(homeless)


def partner_validity(ranked: DataFrame) -> DataFrame:
    """Which changed files of its district can vouch for a changed data file.

    ``ranked`` is a change set numbered oldest first within each district as
    ``rank_row``.  A data file gets one row per file type its district has
    (``partner_type``), with the arrival rank of the newest such partner and
    ``is_transcript``: ``valid`` if the partner is a completion marker, else
    ``invalid``.  Only strictly later partners count for a course-grade file.
    A student file without a district stands alone and is valid.

    The files with a valid row are those the incremental manifest chooses
    from.  Partners are reduced to one row per district and type before files
    meet them, so nothing grows with the pairs.
    """
    dated = F.col("last_modified").isNotNull()
    partners = (
        ranked.where(F.col("district").isNotNull())
        .groupBy("district", F.col("file_type").alias("partner_type"))
        .agg(
            F.max("rank_row").alias("_newest"),
            F.max(F.when(dated, F.col("rank_row"))).alias("_newest_dated"),
            F.max("last_modified").alias("_latest"),
        )
    )
    any_time = F.col("file_type") == STUDENT
    rank = F.when(any_time, F.col("_newest")).otherwise(F.col("_newest_dated"))
    no_marker = number_as_boolean(F.col("rank_row")) & (F.col("partner_type") != MARKER)
    return (
        filter_file_types(ranked, DATA_FILE_TYPES)
        .drop("rank_row")
        .join(partners, "district", "left")
        .where(any_time | (F.col("last_modified") < F.col("_latest")))
        .select(*FILE_COLUMNS, "partner_type", rank.alias("rank_row"))
        .withColumn("is_transcript", validity_flag(no_marker, INVALID, VALID))
    )
