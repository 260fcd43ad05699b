"""Messages, repair, snapshots in buckets and chained runs on made-up rows."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.test_plans import formatted
from tidemark.operators import batching, histories, repair, uploads
from tidemark.plans.full_manifest import full_manifest_job
from tidemark.plans.incremental_series import IncrementalSeries
from tidemark.plans.upkeep import write_repaired
from tidemark.schemas import FILE_COLUMNS, INCREMENTAL_SCHEMA, INVENTORY_SCHEMA, LEDGER_SCHEMA, SNAPSHOT_SCHEMA
from tidemark.session import work_area
from tidemark.sources import bucketed, catalog


def day(n, month=3):
    return dt.datetime(2024, month, n)


def fresh(spark, name):
    return work_area(spark, "tests", name, uuid.uuid4().hex)


def exists(spark, path):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


# Made-up names with everything that could shift a cell: spaces, line breaks, commas, quotes, other scripts.
AWKWARD = [
    ("d one", "a  b \n c.csv", "student", dt.datetime(2024, 3, 1, 4, 5, 6, 789012), "k 1 "),
    ("d,two", 'say "hi".csv', "student", day(2), "inbound/名簿/é.csv"),
    ("d3", "\n\n", "student", day(3), None),
    ("d4", "", "course_grade", day(4), "😀 key"),
    ("d5", "key", "course_grade", None, "district file_name"),
]


def test_messages_read_back_what_was_sent(spark):
    rows = spark.createDataFrame(AWKWARD, INCREMENTAL_SCHEMA)
    sent = batching.batch_messages(rows, [F.col("district")], rows.columns, size=2)
    back = batching.read_messages(sent.select("label", "payload"), INCREMENTAL_SCHEMA)
    got = sorted(tuple(r) for r in back.collect())
    labels = [("students_0", 0), ("students_0", 1), ("students_1", 0), ("course_grades_0", 0), ("course_grades_0", 1)]
    assert got == sorted((*label, *row) for label, row in zip(labels, AWKWARD))


def test_a_text_that_is_no_message_fails(spark):
    broken = spark.createDataFrame([("students_0", "district key\n      d1")], "label string, payload string")
    with pytest.raises(Exception, match="not a batch message: students_0"):
        batching.read_messages(broken, INCREMENTAL_SCHEMA).collect()


def test_repair_changes_only_spelling_and_only_once(spark):
    # district, file type, key; then the repaired district and file type.
    cases = [
        ("ABC ", " Student\t", "inbound/abc/x", "abc", "student"),
        (None, "course_grades", "inbound/ABC/x", "ABC", "course_grades"),
        ("abd", "LEGACY_TRANSCRIPT", "inbound/abc/x", "abd", "legacy_transcript"),
        ("Abc", None, "inbound//x", "Abc", None),
        ("abc", "student", "outbound/inbound/ABC/x", "abc", "student"),
        (None, "student", None, None, "student"),
    ]
    rows = [(d, t, "f", day(1), k, 1, "import", day(2)) for d, t, k, _, _ in cases]
    once = repair.repair_inventory(spark.createDataFrame(rows, INVENTORY_SCHEMA))
    got = [(r.district, r.file_type, r.repaired) for r in once.collect()]
    assert got == [(d2, t2, (d, t) != (d2, t2)) for d, t, _, d2, t2 in cases]
    twice = repair.repair_inventory(once).collect()
    assert [(r.district, r.file_type, r.repaired) for r in twice] == [(d, t, False) for d, t, _ in got]


def test_manifests_run_on_a_repaired_inventory(spark):
    rows = [("D ", "Student", "s", day(1), "inbound/D/s", 5, "import", day(9)), ("D", "legacy_transcript", "m", day(2), "inbound/D/m", 1, "import", day(9))]
    tables, folder = fresh(spark, "tables"), fresh(spark, "repaired")
    inventory = spark.createDataFrame(rows, INVENTORY_SCHEMA)
    inventory.write.parquet(f"{tables}/file_inventory.parquet")
    for name in ("loaded_students", "loaded_grades"):
        spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(f"{tables}/{name}.parquet")
    write_repaired(inventory, folder)
    assert full_manifest_job(spark, tables).count() == 0
    assert [r.key for r in full_manifest_job(spark, tables, inventory_dir=folder).collect()] == ["inbound/D/s"]


SNAPSHOT = [("D", "student", "s", day(1), "k1", None), ("D", "student", "s", day(1), "k1", None), (None, "student", "s", None, "k2", 3), ("D", "legacy_transcript", "m", day(2), "k3", 1)]


def test_snapshots_in_buckets_are_compared_without_a_shuffle(spark):
    before = spark.createDataFrame(SNAPSHOT, SNAPSHOT_SCHEMA)
    # One row changed its size, one is new; equal rows with NULLs count as equal.
    now = before.where("key <> 'k3'").union(spark.createDataFrame([("D", "legacy_transcript", "m", day(2), "k3", 2), (None, None, None, None, None, None)], SNAPSHOT_SCHEMA))
    path = fresh(spark, "buckets")
    current = bucketed.write_bucketed(now, f"{path}/now", 8)
    bucketed.write_bucketed(before, f"{path}/before", 8)
    previous = bucketed.read_bucketed(spark, f"{path}/before", SNAPSHOT_SCHEMA, 8)
    assert previous.count() == 3
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changed = bucketed.rows_only_in(current, previous)
        assert sorted((r.key or "", r.size or 0) for r in changed.collect()) == [("", 0), ("k3", 2)]
        assert "Exchange" not in formatted(changed)
        # A listing that is not in buckets is dealt to those of the snapshot, which stays in place.
        plain = before.withColumn(bucketed.HASH, F.xxhash64(*before.columns))
        assert formatted(bucketed.rows_only_in(plain, previous)).count("\nArguments: hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_chained_runs_replace_their_snapshot(spark):
    location = fresh(spark, "series")
    series = IncrementalSeries(spark, location, buckets=4)
    first = spark.createDataFrame(SNAPSHOT, SNAPSHOT_SCHEMA)
    assert [r.key for r in series.run(first).orderBy("key").collect()] == ["k1"]
    assert series.run(first).count() == 0
    more = first.union(spark.createDataFrame([("E", "student", "s", day(5), "k4", 1), ("E", "legacy_transcript", "m", day(6), "k5", 1)], SNAPSHOT_SCHEMA))
    # A run in another process finds the last snapshot, and leaves removing it to whoever wrote it.
    other = IncrementalSeries(spark, location, buckets=4)
    assert [r.key for r in other.run(more).collect()] == ["k4"]
    assert len(other.superseded) == 1 and exists(spark, other.superseded[0])
    data = spark._jvm.org.apache.hadoop.fs.Path(f"{location}/data/*/listing")
    assert len(data.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(data)) == 2


def test_a_load_is_premature_until_the_first_backing_marker_is_listed(spark):
    inventory = [
        ("D", "student", "s", day(10), "k", 1, "import", day(10)),
        ("D", "legacy_transcript", "m0", day(9), "m0", 1, "import", day(9)),  # before the file
        ("D", "legacy_transcript", "m1", day(11), "m1", 1, "import", day(25)),  # next, but listed late
        ("D", "legacy_transcript", "m2", day(1, 9), "m2", 1, "import", day(20)),  # six months on, listed first
        ("D", "legacy_transcript", "m3", day(1, 10), "m3", 1, "import", day(12)),  # seven months on
        ("E", "student", "s", None, "no time", 1, "import", day(10)),
    ]
    ledger = [(k, "import", "D", 1, n, day(at)) for k, n, at in (("k", 1, 15), ("k", 1, 16), ("k", 2, 20), ("no time", 3, 30), ("gone", 4, 1), (None, 5, 1))]
    early = uploads.premature_loads(
        spark.createDataFrame(inventory, INVENTORY_SCHEMA), spark.createDataFrame(ledger, LEDGER_SCHEMA), spark.createDataFrame([], LEDGER_SCHEMA)
    )
    assert sorted((r.key, r.load_id, r.loaded_at, r.n_records, r.backed_at) for r in early.collect()) == [
        ("k", 1, day(15), 2, day(20)),
        ("no time", 3, day(30), 1, None),
    ]


def test_uploads_keep_empty_and_open_ones(spark):
    rows = [
        ("D", "student", "a", day(1), "a", 5, "import", day(1)),
        ("D", "course_grade", "b", day(1), "b", None, "import", day(1)),
        ("D", "legacy_transcript", "m", day(2), "m", 1, "import", day(1)),
        ("D", "student", "c", day(2), "c", 7, "import", day(1)),  # at the marker's own instant: too late for it
        ("D", "legacy_transcript", "m", day(3), "n", 1, "import", day(1)),
        ("D", "legacy_transcript", "m", day(4), "o", 1, "import", day(1)),
        ("D", "student", "d", day(5), "d", 9, "import", day(1)),
        (None, "student", "e", day(5), "e", 9, "import", day(1)),
    ]
    got = uploads.upload_completeness(spark.createDataFrame(rows, INVENTORY_SCHEMA)).collect()
    assert {(r.closed_at, r.n_students, r.n_course_grades, r.total_size, r.status) for r in got} == {
        (day(2), 1, 1, 5, "complete"), (day(3), 1, 0, 7, "partial"), (day(4), 0, 0, 0, "empty"), (None, 1, 0, 9, "open"),
    }


def test_catalog_tables_are_replaced_and_modes_checked(spark):
    name, location = f"default.t{uuid.uuid4().hex}", fresh(spark, "catalog")
    rows = spark.createDataFrame(SNAPSHOT, SNAPSHOT_SCHEMA)
    catalog.save_table(rows, name, location)
    catalog.save_table(rows.limit(1), name, location)
    assert spark.table(name).count() == 1
    with pytest.raises(ValueError, match="unknown mode"):
        catalog.read_mode_tables(spark, "archives")


def test_versions_of_deleted_and_replaced_files(spark):
    listing = lambda *rows: spark.createDataFrame([("D", "student", "f", t, k, s) for k, t, s in rows], SNAPSHOT_SCHEMA).select(*FILE_COLUMNS)
    now, before = listing(("a", day(2), 1), ("a", day(2), 1), (None, day(1), 1)), listing(("a", None, 1), ("a", day(3), 2), ("b", day(1), 1), ("b", day(2), 1))
    got = histories.version_history(now, before).collect()
    assert {(r.key, r.version_no, r.last_modified, r.replaced_at, r.status) for r in got} == {
        ("a", 1, None, day(2), "replaced"), ("a", 2, day(2), None, "current"), ("a", 3, day(3), None, "replaced"),
        ("b", 1, day(1), day(2), "deleted"), ("b", 2, day(2), None, "deleted"),
    }
