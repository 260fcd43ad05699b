"""Work units: counts, labels, selectors and text payloads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import batching
from tidemark.schemas import MANIFEST_SCHEMA


def manifest(spark, n_students: int, n_grades: int, mode: str = "import"):
    rows = [(mode, f"d{i:03d}", f"s{i}.csv", "student", dt.datetime(2024, 1, 1), f"k/s{i}") for i in range(n_students)]
    rows += [
        (mode, f"d{i:03d}", f"g{i}.csv", "course_grade", dt.datetime(2024, 1, 1), f"k/g{i}") for i in range(n_grades)
    ]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


@pytest.mark.parametrize("rows, batches", [(0, 0), (1, 1), (10, 1), (11, 2), (25, 3)])
def test_batch_count(spark, rows, batches):
    got = {r["dataset"]: (r["n_rows"], r["n_batches"]) for r in batching.batch_count(manifest(spark, rows, 0)).collect()}
    assert got == {"students": (rows, batches), "course_grades": (0, 0)}


def messages(spark, n_students, n_grades, selector):
    return batching.batch_messages(
        manifest(spark, n_students, n_grades),
        [F.col("district").asc_nulls_last()],
        ["district", "file_name", "file_type", "last_modified", "key"],
        selector,
    ).collect()


def test_labels_in_message_order(spark):
    got = messages(spark, 11, 1, "all")
    assert [r["label"] for r in got] == ["students_0", "students_1", "course_grades_0"]
    assert [r["n_rows"] for r in got] == [10, 1, 1]


@pytest.mark.parametrize(
    "selector, datasets",
    [
        ("students", {"students"}),
        ("course_grades", {"course_grades"}),
        ("students,course_grades", {"students", "course_grades"}),
        ("ALL", set()),
        ("student", set()),
        ("import", set()),
    ],
)
def test_selector(spark, selector, datasets):
    assert {r["dataset"] for r in messages(spark, 3, 3, selector)} == datasets


def test_batches_cover_every_row_once(spark):
    df = batching.with_dataset(manifest(spark, 23, 7))
    batched = batching.assign_batches(df, [F.col("district").asc()]).collect()
    assert len(batched) == 30
    per_dataset = {}
    for r in batched:
        per_dataset.setdefault(r["dataset"], []).append(r["batch_no"] * 10 + r["batch_row"])
    assert sorted(per_dataset["students"]) == list(range(23))
    assert sorted(per_dataset["course_grades"]) == list(range(7))


def test_payload_text(spark):
    # Made-up rows: a NULL key and a non-ASCII district.
    rows = [("import", "ab", None, "student"), ("import", "zürich_unified", "k/1", "student")]
    df = spark.createDataFrame(rows, "bucket_type string, district string, key string, file_type string")
    batched = batching.assign_batches(batching.with_dataset(df), [F.col("district").asc()])
    got = batching.render_batches(batched, ["bucket_type", "district", "key"]).first()
    assert got["payload"] == (
        "bucket_type       district  key\n"
        "     import             ab None\n"
        "     import zürich_unified  k/1"
    )
    assert got["label"] == "students_0" and got["n_rows"] == 2
