"""Pairs of files and marker times: complete, and spread over tasks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.changes import change_marker_join
from tidemark.operators.markers import marker_interval_join
from tidemark.schemas import FILE_COLUMNS

N_FILES, N_MARKERS = 2_000, 7_500


@pytest.fixture(scope="module")
def one_large_district(spark):
    """All files in one month, all markers in the next."""
    time = lambda start: F.expr(f"TIMESTAMP_NTZ '{start}' + make_dt_interval(0, 0, 0, id * 300)")
    rows = lambda n, kind, start: spark.range(n).select(
        F.lit("import").alias("mode"),
        F.lit("d").alias("district"),
        F.lit(kind).alias("file_type"),
        F.concat(F.lit(kind), "id").alias("file_name"),
        time(start).alias("last_modified"),
        F.col("id").cast("string").alias("key"),
        F.col("id").alias("size"),
    )
    return rows(N_FILES, "student", "2024-01-01 00:00:00").union(rows(N_MARKERS, "legacy_transcript", "2024-02-01 00:00:00"))


def _pairs_by_task(pairs):
    return [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]


def test_markers_of_a_large_district_meet_its_files_in_many_tasks(one_large_district):
    files = one_large_district.where("file_type = 'student'")
    made = _pairs_by_task(marker_interval_join(files, one_large_district))
    assert sum(made) == N_FILES * N_MARKERS
    assert max(made) < sum(made) / 2


def test_changes_of_a_large_district_meet_in_many_tasks(one_large_district):
    made = _pairs_by_task(change_marker_join(one_large_district.select(*FILE_COLUMNS)))
    assert sum(made) == N_FILES * N_MARKERS
    assert max(made) < sum(made) / 2


def test_a_marker_without_a_time_pairs_with_students_only(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("d", "student", "s", day, "s", 1), ("d", "course_grade", "g", day, "g", 1), ("d", "legacy_transcript", "m", None, "m", 1),
            ("d", "legacy_transcript", "n", day, "n", 1), (None, "student", "t", None, "t", None)]
    schema = "district string, file_type string, file_name string, last_modified timestamp_ntz, key string, size long"
    got = change_marker_join(spark.createDataFrame(rows, schema)).select("key", "legacy_date").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [("s", None), ("s", day), ("t", None)]))
