"""Hand-worked inventory rows, one district per rule, for both manifests.

Every row below is made up for the test.  ``file_name`` is the key plus
``.csv``; the student ledger is empty and the grade ledger holds ``g2``.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans.full_manifest import full_manifest, mode_manifest
from tidemark.plans.incremental import incremental_manifest
from tidemark.schemas import INVENTORY_SCHEMA, LEDGER_SCHEMA, SNAPSHOT_SCHEMA


def d(text):
    return None if text is None else dt.datetime.fromisoformat(text)


# key, district, file_type, last_modified, size, in earlier snapshot (None: absent, "same", or its size),
# in the full manifest, in the incremental manifest
CASES = [
    ("a1", "A", "student", "2024-03-01", 100, None, False, False),  # newer beats larger
    ("a2", "A", "student", "2024-03-05", 50, None, False, False),  # the smaller file loses a time tie
    ("a3", "A", "student", "2024-03-05", 90, None, True, True),
    ("a4", "A", "course_grade", "2024-03-02", 10, None, True, True),  # one winner per type
    ("a5", "A", "legacy_transcript", "2024-03-10", 1, None, False, False),  # markers are never output
    ("a6", "A", "other", "2024-03-03", 999, None, False, False),  # unknown type
    ("b1", "B", "student", "2024-03-01", 10, None, True, False),
    ("b2", "B", "course_grade", "2024-03-01", 10, None, True, True),
    ("b3", "B", "legacy_transcript", "2024-03-02", 1, None, False, False),
    ("b4", "B", "student", "2024-03-03", 10, None, False, True),  # incremental students need no later marker
    ("b5", "B", "course_grade", "2024-03-03", 10, None, False, False),  # grades after the marker
    ("c1", "C", "student", "2024-01-01", 10, None, True, True),  # 6 month boundaries
    ("c2", "C", "legacy_transcript", "2024-07-31", 1, None, False, False),
    ("d1", "D", "course_grade", "2024-01-31", 10, None, False, True),  # 7 month boundaries
    ("d2", "D", "legacy_transcript", "2024-08-01", 1, None, False, False),
    ("e1", "E", "student", "2024-03-01", 10, None, False, True),  # same instant as the marker
    ("e2", "E", "course_grade", "2024-03-01", 10, None, False, False),
    ("e3", "E", "legacy_transcript", "2024-03-01", 1, None, False, False),
    ("f1", "F", "student", "2024-03-01", 10, None, False, False),  # no marker
    ("g1", "G", "student", "2024-03-01", 10, None, False, False),  # no fallback to an older file
    ("g2", "G", "student", "2024-03-02", 10, None, False, True),  # either ledger suppresses any type
    ("g3", "G", "legacy_transcript", "2024-03-03", 1, None, False, False),
    ("h1", "H", "student", "2024-03-01", 500, None, False, False),
    ("h2", "H", "student", "2024-03-01", None, None, True, True),  # NULL size sorts first
    ("h3", "H", "legacy_transcript", "2024-03-02", 1, None, False, False),
    ("i1", "I", "student", "2024-03-01", 10, None, True, False),  # hidden by i2 in the incremental manifest
    ("i2", "I", "student", None, 10, None, False, False),
    ("i3", "I", "legacy_transcript", "2024-03-02", 1, None, False, False),
    ("j1", "J", "student", "2024-03-01", 10, None, True, False),  # the marker is not a change
    ("j2", "J", "legacy_transcript", "2024-03-02", 1, "same", False, False),
    ("k1", "K", "student", "2024-03-01", 20, 10, True, True),  # a resized file is a change
    ("k2", "K", "legacy_transcript", "2024-03-02", 1, None, False, False),
    ("l1", "L", "student", "2024-03-01", None, "same", True, False),  # the comparison is NULL-safe
    ("l2", "L", "legacy_transcript", "2024-03-02", 1, None, False, False),
    ("n1", None, "student", "2024-03-01", 10, None, False, True),  # NULL district needs no marker
    ("n2", None, "course_grade", "2024-03-01", 10, None, False, False),
    ("x1", "opsadmin", "student", "2024-03-01", 10, None, False, True),  # only the full manifest excludes
    ("x2", "opsadmin", "legacy_transcript", "2024-03-02", 1, None, False, False),
]

LISTED = dt.datetime(2024, 9, 1)


@pytest.fixture(scope="module")
def inventory(spark):
    rows = [(c[1], c[2], f"{c[0]}.csv", d(c[3]), c[0], c[4], "import", LISTED) for c in CASES]
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


@pytest.fixture(scope="module")
def previous(spark):
    rows = []
    for key, district, file_type, modified, size, prior, _, _ in CASES:
        if prior is not None:
            rows.append((district, file_type, f"{key}.csv", d(modified), key, size if prior == "same" else prior))
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


@pytest.fixture(scope="module")
def ledgers(spark):
    students = spark.createDataFrame([], LEDGER_SCHEMA)
    grades = spark.createDataFrame([("g2", "import", "G", 1, 7, LISTED)], LEDGER_SCHEMA)
    return students, grades


def test_full_manifest_cases(inventory, ledgers):
    got = full_manifest(inventory, *ledgers)
    assert sorted(r["key"] for r in got.collect()) == sorted(c[0] for c in CASES if c[6])
    assert {r["bucket_type"] for r in got.collect()} == {"import"}


def test_incremental_manifest_cases(inventory, previous):
    current = inventory.select("district", "file_type", "file_name", "last_modified", "key", "size")
    got = incremental_manifest(current, previous)
    assert sorted(r["key"] for r in got.collect()) == sorted(c[0] for c in CASES if c[7])


def test_modes_are_computed_alone(spark, inventory, ledgers):
    # A marker in another mode must not back a file, and another mode's ledger must not suppress it.
    other = inventory.where(F.col("key") == "a5").withColumn("mode", F.lit("review")).withColumn(
        "last_modified", F.lit(dt.datetime(2024, 3, 20)).cast("timestamp_ntz")
    )
    files = inventory.where(F.col("key").isin("f1"))
    got = mode_manifest(files.unionByName(other), *ledgers, mode="import")
    assert got.count() == 0


def test_ledger_applies_after_choosing(spark, inventory):
    students = spark.createDataFrame([("a3", "import", "A", 1, 1, LISTED)], LEDGER_SCHEMA)
    grades = spark.createDataFrame([], LEDGER_SCHEMA)
    got = {r["key"] for r in full_manifest(inventory, students, grades).collect()}
    assert "a3" not in got and "a2" not in got and "a1" not in got


def test_null_key_matches_null_ledger_key(spark):
    rows = [
        ("Q", "student", "q1.csv", d("2024-03-01"), None, 5, "import", LISTED),
        ("Q", "legacy_transcript", "q2.csv", d("2024-03-02"), "q2", 1, "import", LISTED),
    ]
    inv = spark.createDataFrame(rows, INVENTORY_SCHEMA)
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    with_null = spark.createDataFrame([(None, "import", "Q", 1, 1, LISTED)], LEDGER_SCHEMA)
    assert full_manifest(inv, empty, empty).count() == 1
    assert full_manifest(inv, with_null, empty).count() == 0
