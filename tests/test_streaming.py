"""Streaming manifest and change feed on rows that arrive in several files.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.plans.full_manifest import full_manifest
from tidemark.operators.changes import change_set
from tidemark.schemas import INVENTORY_SCHEMA, LEDGER_SCHEMA, SNAPSHOT_SCHEMA
from tidemark.session import work_area
from tidemark.streaming.change_feed import read_change_feed, start_change_feed
from tidemark.streaming.manifest import StreamingManifest, inventory_stream


def t(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def row(district, file_type, key, modified, size, mode="import", listed=None):
    return (district, file_type, f"{key}.csv", modified, key, size, mode, listed or dt.datetime(2024, 9, 1))


# Arrival files, in order.  The marker that backs b1 arrives last (a late row),
# and a1 is listed twice.
ARRIVALS = [
    [row("A", "student", "a1", t(1), 10), row("B", "student", "b1", t(2), 5), row("A", "course_grade", "a2", t(1), 3)],
    [row("A", "legacy_transcript", "a3", t(4), 1), row("A", "student", "a4", t(5), 10), row("A", "student", "a1", t(1), 10)],
    [row("A", "student", "a5", t(3), None), row("opsadmin", "student", "x1", t(1), 1), row("opsadmin", "legacy_transcript", "x2", t(2), 1)],
    [row("B", "legacy_transcript", "b2", dt.datetime(2024, 9, 30), 1), row("A", "legacy_transcript", "a6", t(6), 1, mode="review")],
]


def stage(spark, folder):
    for rows in ARRIVALS:
        spark.createDataFrame(rows, INVENTORY_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return spark.createDataFrame([r for rows in ARRIVALS for r in rows], INVENTORY_SCHEMA)


@pytest.fixture()
def run_dir(spark):
    return work_area(spark, "tests", "stream", uuid.uuid4().hex)


def ledgers(spark):
    return (
        spark.createDataFrame([("a5", "import", "A", 1, 1, dt.datetime(2024, 9, 1))], LEDGER_SCHEMA),
        spark.createDataFrame([], LEDGER_SCHEMA),
    )


def test_streaming_manifest_equals_batch(spark, run_dir):
    everything = stage(spark, f"{run_dir}/in")
    job = StreamingManifest(f"{run_dir}/state")
    job.start(inventory_stream(spark, f"{run_dir}/in", 1), f"{run_dir}/ckpt").awaitTermination()
    students, grades = ledgers(spark)
    got = sorted(job.manifest(spark, students, grades).collect())
    assert got == sorted(full_manifest(everything, students, grades).collect())
    assert {r["key"] for r in got} == {"a2", "b1"}
    changes = job.changes(spark, students, grades).collect()
    assert {r["batch_id"] for r in changes} <= {0, 1, 2, 3}
    assert ("cleared", "a5") in {(r["change"], r["key"]) for r in changes}


def test_streaming_manifest_restart(spark, run_dir):
    everything = stage(spark, f"{run_dir}/in")
    job = StreamingManifest(f"{run_dir}/state")
    first = job.start(inventory_stream(spark, f"{run_dir}/in", 2), f"{run_dir}/ckpt")
    first.awaitTermination()
    # Replaying a committed batch is a no-op.
    job.merge_batch(job.relevant_rows(everything), 0)
    second = job.start(inventory_stream(spark, f"{run_dir}/in", 1), f"{run_dir}/ckpt")
    second.awaitTermination()
    students, grades = ledgers(spark)
    assert sorted(job.manifest(spark, students, grades).collect()) == sorted(
        full_manifest(everything, students, grades).collect()
    )


def test_change_feed_reports_each_change_once(spark, run_dir):
    everything = stage(spark, f"{run_dir}/in").withColumn("mode", F.lit("archive"))
    folder = f"{run_dir}/archive_in"
    everything.coalesce(1).write.parquet(folder)
    everything.coalesce(1).write.mode("append").parquet(folder)
    previous = spark.createDataFrame([("A", "student", "a1.csv", t(1), "a1", 10)], SNAPSHOT_SCHEMA)
    start_change_feed(inventory_stream(spark, folder, 1), previous, f"{run_dir}/out", f"{run_dir}/ckpt").awaitTermination()
    got = sorted(read_change_feed(spark, f"{run_dir}/out").collect())
    assert got == sorted(change_set(everything, previous).collect())


def test_streaming_state_drops_superseded_files(spark, run_dir):
    stage(spark, f"{run_dir}/in")
    job = StreamingManifest(f"{run_dir}/state")
    job.start(inventory_stream(spark, f"{run_dir}/in", 1), f"{run_dir}/ckpt").awaitTermination()
    kept = {(r["key"], r["is_winner"]) for r in job.candidates(spark).collect()}
    # a1 is backed but older than the backed a5, so it can never win again and is gone;
    # a4 is newer than a5 but not backed yet, so it waits for a later marker.
    assert kept == {("a5", True), ("a4", False), ("a2", True), ("b1", True)}


def test_a_batch_of_one_district_rewrites_one_part(spark, run_dir):
    job = StreamingManifest(f"{run_dir}/state")
    many = [row(f"D{i}", kind, f"{kind}{i}", t(day), 1) for i in range(40) for kind, day in (("student", 1), ("legacy_transcript", 2))]
    late = [row("D7", "student", "late", t(3), 1), row("D7", "legacy_transcript", "later", t(4), 1)]
    indexes = []
    for batch_id, rows in enumerate([many, late, []]):
        job.merge_batch(job.relevant_rows(spark.createDataFrame(rows, INVENTORY_SCHEMA)), batch_id)
        indexes.append(job.state_index(spark, job.last_committed(spark)))
    first, second, third = indexes
    assert len(first) > 10 and first.keys() == second.keys() and third == second
    assert sum(first[p] != second[p] for p in first) == 1
    everything = spark.createDataFrame(many + late, INVENTORY_SCHEMA)
    none = spark.createDataFrame([], LEDGER_SCHEMA)
    assert sorted(job.manifest(spark, none, none).collect()) == sorted(full_manifest(everything, none, none).collect())
    changes = job.changes(spark, none, none)
    assert changes.count() == 41 and [r.key for r in changes.where("batch_id > 0").collect()] == ["late"]
    with pytest.raises(ValueError):
        StreamingManifest(f"{run_dir}/state", parts=8).candidates(spark)
