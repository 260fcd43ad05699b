"""Completion markers and the data files they back.

A ``legacy_transcript`` row marks a district's upload complete.  It backs a
data file of the same scope (the mode) and district when it is strictly later
than the file and at most ``max_months`` calendar-month boundaries later.

Pairing every file with every marker of its district is quadratic in the
district's size.  Instead, because the month distance only grows as a marker
gets later, a file in month ``M`` is backed exactly when the latest marker in
months ``M .. M + max_months`` is later than the file.  That latest time is a
small table keyed by (scope, district, month) built from per-month maxima;
files reach it by an equi-join, which splits a large district by month and
lets adaptive execution broadcast the small side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import month_boundary_diff, month_index
from tidemark.operators.pairing import pair_with_times, times_by_day
from tidemark.operators.rows import distinct_rows
from tidemark.schemas import MARKER, MAX_MARKER_MONTHS
from tidemark.sources.stages import write_once


def _time() -> Column:
    return F.col("last_modified")


def marker_rows(inventory: DataFrame) -> DataFrame:
    """Markers that can back a file: exact type, a district and a time."""
    return inventory.where(
        (F.col("file_type") == MARKER) & F.col("district").isNotNull() & _time().isNotNull()
    )


def marker_reach(
    inventory: DataFrame, scope: Sequence[str] = ("mode",), max_months: int = MAX_MARKER_MONTHS
) -> DataFrame:
    """Per (scope, district, file_month): ``backed_until``, the latest marker time
    in months ``file_month .. file_month + max_months``.

    A data file of that month is backed exactly when it is older than
    ``backed_until``.  The table has at most ``max_months + 1`` rows per
    (scope, district, marker month), independent of how many rows each
    month holds.
    """
    # Reduce to the latest marker per month first, then offer each month's
    # latest to the file months it can back.  Spreading the already reduced
    # rows is cheaper than spreading every marker row before aggregating.
    per_month = (
        marker_rows(inventory)
        .groupBy(*scope, "district", month_index(_time()).alias("marker_month"))
        .agg(F.max(_time()).alias("latest_marker"))
    )
    spread = per_month.select(
        *scope,
        "district",
        F.explode(F.sequence(F.col("marker_month") - F.lit(max_months), F.col("marker_month"))).alias(
            "file_month"
        ),
        "latest_marker",
    )
    return spread.groupBy(*scope, "district", "file_month").agg(F.max("latest_marker").alias("backed_until"))


def backed_files(
    files: DataFrame,
    inventory: DataFrame,
    scope: Sequence[str] = ("mode",),
    max_months: int = MAX_MARKER_MONTHS,
) -> DataFrame:
    """The rows of ``files`` that some marker of ``inventory`` backs.

    ``files`` must have ``district`` and ``last_modified`` non-NULL (see
    ``filters.data_files``).  A newer unbacked file does not affect an older
    backed one.
    """
    # Written first: with its size known, the small marker table goes to the files, which stay where they are.
    reach = write_once(marker_reach(inventory, scope, max_months).withColumnRenamed("file_month", "_file_month"), "reach")
    return (
        files.withColumn("_file_month", month_index(_time()))
        .join(reach, on=[*scope, "district", "_file_month"], how="inner")
        .where(_time() < F.col("backed_until"))
        .select(*files.columns)
    )


def marker_interval_join(
    files: DataFrame,
    inventory: DataFrame,
    scope: Sequence[str] = ("mode",),
    max_months: int = MAX_MARKER_MONTHS,
) -> DataFrame:
    """Each distinct file paired with every distinct backing marker time as ``legacy_date``.

    A range join done as an equi-join on (scope, district, month): the marker
    times of each day are offered to the ``max_months + 1`` file months they
    can back, then the exact condition is checked.
    """
    keys = [*scope, "district"]
    month = month_index(F.col("_day"))
    days = times_by_day(marker_rows(inventory), keys).withColumn("_file_month", F.explode(F.sequence(month - F.lit(max_months), month)))
    dated = files.where(F.col("district").isNotNull() & _time().isNotNull())
    once = write_once(distinct_rows(dated).withColumn("_file_month", month_index(_time())), "files")
    return (
        pair_with_times(once, days, [*keys, "_file_month"])
        .where(F.col("legacy_date") > _time())
        .select(*files.columns, "legacy_date")
    )


def least_later(times: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """``times`` plus ``name``: the least ``value`` among strictly later rows with the same ``keys``.

    ``times`` has one row per keys and ``last_modified``, and is read twice.
    A running minimum covers the rest of the row's own hour; the hours after
    it come from a table with one row per keys and hour.  So no sort covers
    more than one hour of a district, however many rows that district has.
    """
    hour = (F.unix_date(_time().cast("date")) * 24 + F.hour(_time())).alias("_hour")
    hourly = times.select("*", hour)
    after = Window.partitionBy(*keys).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hourly.groupBy(*keys, "_hour").agg(F.min(value).alias("_least")).withColumn("_after", F.min("_least").over(after))
    inside = Window.partitionBy(*keys, "_hour").orderBy(_time().desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        hourly.withColumn("_inside", F.min(value).over(inside))
        .join(hours.drop("_least"), [*keys, "_hour"])
        .select(*times.columns, F.least("_inside", "_after").alias(name))
    )


def next_marker(files: DataFrame, inventory: DataFrame, scope: Sequence[str] = ("mode",)) -> DataFrame:
    """Distinct ``files`` plus ``next_marker``: the earliest marker time strictly later than
    the file's, in the same scope and district (NULL if none).

    An as-of join over the distinct times of files and markers, so a district
    whose files cluster at midnight costs one row per instant.
    """
    keys = [*scope, "district"]
    never = F.lit(None).cast("timestamp_ntz")
    instants = files.select(*keys, _time(), never.alias("marker")).unionByName(
        marker_rows(inventory).select(*keys, _time(), _time().alias("marker"))
    )
    times = write_once(instants.groupBy(*keys, "last_modified").agg(F.max("marker").alias("marker")), "times")
    nearest = least_later(times, keys, "marker", "next_marker").drop("marker")
    return distinct_rows(files).join(nearest, on=[*keys, "last_modified"], how="left")


def first_backing(
    files: DataFrame,
    inventory: DataFrame,
    scope: Sequence[str] = ("mode",),
    max_months: int = MAX_MARKER_MONTHS,
) -> DataFrame:
    """``files`` plus ``backed_at``: when the first marker that backs the file was listed (NULL if none backs it).

    The latest marker decides whether a file is backed, but any later marker
    in reach may have been listed first.  The file's own month needs the
    markers after the file, the following months only their least listing time.
    """
    keys = [*scope, "district"]
    listed = marker_rows(inventory).select(*keys, _time(), "listed_at")
    instants = files.where(F.col("district").isNotNull() & _time().isNotNull()).select(
        *keys, _time(), F.lit(None).cast("timestamp_ntz").alias("listed_at")
    )
    times = instants.unionByName(listed).groupBy(*keys, "last_modified").agg(F.min("listed_at").alias("listed_at"))
    times = write_once(times.withColumn("_month", month_index(_time())), "times")
    following = (
        times.groupBy(*keys, "_month")
        .agg(F.min("listed_at").alias("_listed"))
        .where("_listed IS NOT NULL")
        .select(*keys, F.explode(F.sequence(F.col("_month") - F.lit(max_months), "_month")).alias("_earlier"), "_month", "_listed")
        .where("_earlier < _month")
        .groupBy(*keys, F.col("_earlier").alias("_month"))
        .agg(F.min("_listed").alias("_following"))
    )
    backed = (
        least_later(times, [*keys, "_month"], "listed_at", "_same_month")
        .join(following, [*keys, "_month"], "left")
        .select(*keys, "last_modified", F.least("_same_month", "_following").alias("backed_at"))
    )
    return files.join(backed, [*keys, "last_modified"], "left")


def unbacked_files(
    files: DataFrame,
    inventory: DataFrame,
    scope: Sequence[str] = ("mode",),
    max_months: int = MAX_MARKER_MONTHS,
) -> DataFrame:
    """Distinct ``files`` no marker backs, with ``reason``.

    ``no_later_marker`` when the district has no marker later than the file
    at all, ``marker_too_far`` when every later marker is more than
    ``max_months`` month boundaries away.
    """
    keys = [*scope, "district"]
    reach = marker_reach(inventory, scope, max_months).withColumnRenamed("file_month", "_file_month")
    last_marker = marker_rows(inventory).groupBy(*keys).agg(F.max(_time()).alias("_last_marker"))
    distinct_files = distinct_rows(files)
    return (
        distinct_files.withColumn("_file_month", month_index(_time()))
        .join(reach, on=[*keys, "_file_month"], how="left")
        .where(~F.coalesce(_time() < F.col("backed_until"), F.lit(False)))
        .join(last_marker, on=keys, how="left")
        .withColumn(
            "reason",
            F.when(F.col("_last_marker") > _time(), F.lit("marker_too_far")).otherwise(F.lit("no_later_marker")),
        )
        .select(*distinct_files.columns, "reason")
    )


def months_to_next_marker(files: DataFrame, inventory: DataFrame, scope: Sequence[str] = ("mode",)) -> DataFrame:
    """Distinct ``files`` with ``next_marker`` and ``months``, the month boundaries to it."""
    with_next = next_marker(files, inventory, scope)
    return with_next.withColumn("months", month_boundary_diff(_time(), F.col("next_marker")).cast("int"))
