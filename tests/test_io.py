"""Scans, CSV round trips, publishing and snapshots."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import types as T

from tests.conftest import tables_dir
from tidemark.plans import publish
from tidemark.schemas import INVENTORY_SCHEMA, MANIFEST_SCHEMA
from tidemark.session import work_area
from tidemark.sources import snapshot
from tidemark.sources.tables import SchemaMismatch, check_schema, scan_by_mode


def fresh(spark, name):
    return work_area(spark, "tests", name, uuid.uuid4().hex)


def test_unknown_mode_fails_before_reading(spark):
    with pytest.raises(ValueError, match="unknown mode"):
        scan_by_mode(spark, "/nonexistent/folder", "IMPORT")


def test_run_and_publish_lower_cases_and_checks_mode(spark, data_root):
    location = fresh(spark, "run")
    with pytest.raises(ValueError):
        publish.run_and_publish(spark, tables_dir(data_root, "sf0.001"), "imports", location)
    run = publish.run_and_publish(spark, tables_dir(data_root, "sf0.001"), "IMPORT", location)
    assert run.mode == "import" and run.n_files == publish.read_published_manifest(spark, location).count()


def test_schema_check_names_the_column():
    stored = T.StructType([f for f in INVENTORY_SCHEMA.fields if f.name != "size"])
    with pytest.raises(SchemaMismatch, match="'size'"):
        check_schema(stored, INVENTORY_SCHEMA, "file_inventory")
    retyped = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == "listed_at" else f.dataType) for f in INVENTORY_SCHEMA]
    )
    with pytest.raises(SchemaMismatch, match="listed_at"):
        check_schema(retyped, INVENTORY_SCHEMA, "file_inventory")


AWKWARD = [
    ("import", "d1", 'grades, "final" v2.csv', "course_grade", dt.datetime(2024, 3, 1, 4, 5, 6, 789012), "k/1"),
    ("import", " edge ", "  spaced  .csv", "student", dt.datetime(2024, 3, 1), "k/2"),
    ("import", "d3", "line\nbreak.csv", "student", dt.datetime(2024, 3, 1), "k/3"),
    ("import", "d4", "名簿_élèves.csv", "student", dt.datetime(2024, 3, 1), None),
]


def test_csv_round_trip(spark):
    # Made-up names with commas, quotes, edge spaces, a line break and non-ASCII text.
    df = spark.createDataFrame(AWKWARD, MANIFEST_SCHEMA)
    path = fresh(spark, "csv")
    assert publish.write_manifest_csv(df, path) == len(AWKWARD)
    back = publish.read_manifest_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_text_is_quoted_and_sorted(spark):
    # Made-up names; the rows come in reverse order.
    df = spark.createDataFrame(AWKWARD[:2][::-1], MANIFEST_SCHEMA)
    path = fresh(spark, "csv_text")
    publish.write_manifest_csv(df, path)
    assert [r[0] for r in spark.read.text(path).collect()] == [
        "district,file_name,file_type,last_modified,key,bucket_type",
        '" edge ","  spaced  .csv",student,2024-03-01 00:00:00.000000,k/2,import',
        'd1,"grades, ""final"" v2.csv",course_grade,2024-03-01 04:05:06.789012,k/1,import',
    ]


def test_empty_csv_has_header(spark):
    path = fresh(spark, "empty_csv")
    assert publish.write_manifest_csv(spark.createDataFrame([], MANIFEST_SCHEMA), path) == 0
    text = spark.read.text(path).collect()
    assert [r[0] for r in text] == ["district,file_name,file_type,last_modified,key,bucket_type"]
    assert publish.read_manifest_csv(spark, path).count() == 0


def test_publish_replaces_and_ignores_unfinished_attempts(spark):
    location = fresh(spark, "publish")
    first = spark.createDataFrame(AWKWARD[:1], MANIFEST_SCHEMA)
    second = spark.createDataFrame(AWKWARD[1:3], MANIFEST_SCHEMA)
    publish.publish_manifest(first, location)
    publish.publish_manifest(second, location)
    plain = spark.read.option("header", True).option("multiLine", True).csv(location)
    assert {r["key"] for r in plain.collect()} == {"k/2", "k/3"}

    # A run that stops after writing leaves the published file whole.
    def stop(staged):
        raise InterruptedError(staged)

    with pytest.raises(InterruptedError):
        publish.publish_manifest(first, location, on_written=stop)
    assert sorted(publish.read_published_manifest(spark, location).collect()) == sorted(second.collect())


def test_snapshot_is_frozen(spark):
    rows = spark.createDataFrame([(None, "student", "a.csv", None, "k", None)], "district string, file_type string, file_name string, last_modified timestamp_ntz, key string, size bigint")
    location = fresh(spark, "snapshot")
    frozen = snapshot.freeze(rows, location)
    snapshot.write_snapshot(rows.union(rows), location)
    assert frozen.count() == 1
    assert snapshot.read_snapshot(spark, location).count() == 2


def test_empty_manifest_status(spark):
    from tidemark.plans.reports import run_status

    got = {r["bucket_type"]: (r["n_files"], r["message"]) for r in run_status(spark.createDataFrame([], MANIFEST_SCHEMA)).collect()}
    assert got == {m: (0, '"end process"') for m in ("archive", "review", "import")}
    one = spark.createDataFrame(AWKWARD[:1], MANIFEST_SCHEMA)
    got = {r["bucket_type"]: (r["n_files"], r["message"]) for r in run_status(one).collect()}
    assert got["import"] == (1, None)


def test_read_checked_rejects_a_table_missing_a_column(spark, data_root):
    from tidemark.sources.tables import read_checked

    good = f"{tables_dir(data_root, 'sf0.001')}/file_inventory.parquet"
    read_checked(spark, good, INVENTORY_SCHEMA, "file_inventory")
    bad = fresh(spark, "bad_table")
    spark.read.parquet(good).drop("size").write.parquet(bad)
    with pytest.raises(SchemaMismatch, match="'size'"):
        read_checked(spark, bad, INVENTORY_SCHEMA, "file_inventory")


def test_a_table_rewritten_under_the_same_name_is_checked_again(spark, tmp_path):
    import pyarrow.parquet as pq

    from tidemark.sources.tables import read_checked

    row = ("D", "student", "s.csv", dt.datetime(2024, 3, 1), "k", 5, "import", dt.datetime(2024, 3, 2))
    file = str(tmp_path / "table.parquet")
    table = spark.createDataFrame([row], INVENTORY_SCHEMA).toArrow()
    pq.write_table(table, file)
    assert read_checked(spark, file, INVENTORY_SCHEMA, "file_inventory").count() == 1
    pq.write_table(table.drop_columns(["size"]), file)
    with pytest.raises(SchemaMismatch, match="'size'"):
        read_checked(spark, file, INVENTORY_SCHEMA, "file_inventory")


def test_an_empty_inventory_validates_to_no_rows(spark):
    folder = fresh(spark, "no_rows")
    write_tables(spark, folder, [])
    assert publish.validate_inventory_job(spark, folder).count() == 0


def test_late_listing_counts_elapsed_time(spark):
    from tidemark.plans.reports import late_listings

    changed = dt.datetime(2024, 3, 1, 0, 30)
    rows = [("D", "student", "s.csv", changed, str(h), 5, "import", changed + dt.timedelta(hours=h)) for h in (24, 47, 49)]
    got = late_listings(spark.createDataFrame(rows, INVENTORY_SCHEMA)).collect()
    assert {r["key"]: r["lag_days"] for r in got} == {"47": 1, "49": 2}


def write_tables(spark, folder, inventory_rows):
    """Write the four input tables (made up for the test) under ``folder``."""
    from tidemark.schemas import LEDGER_SCHEMA, SNAPSHOT_SCHEMA

    spark.createDataFrame(inventory_rows, INVENTORY_SCHEMA).write.parquet(f"{folder}/file_inventory.parquet")
    spark.createDataFrame([], SNAPSHOT_SCHEMA).write.parquet(f"{folder}/file_inventory_prior.parquet")
    for table in ("loaded_students", "loaded_grades"):
        spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(f"{folder}/{table}.parquet")


def test_status_is_emitted_only_for_an_empty_manifest(spark):
    listed = dt.datetime(2024, 9, 1)
    # A student file with no completion marker: nothing to load.
    unbacked = [("D", "student", "s.csv", dt.datetime(2024, 3, 1), "k/s", 5, "import", listed)]
    backed = unbacked + [("D", "legacy_transcript", "m.txt", dt.datetime(2024, 3, 2), "k/m", 1, "import", listed)]
    empty_tables, full_tables = fresh(spark, "empty_tables"), fresh(spark, "full_tables")
    write_tables(spark, empty_tables, unbacked)
    write_tables(spark, full_tables, backed)
    location = fresh(spark, "status")
    signals = []

    run = publish.run_and_publish(spark, empty_tables, "import", location, on_empty=signals.append)
    assert (run.n_files, run.status, signals) == (0, '"end process"', ['"end process"'])
    assert publish.read_published_manifest(spark, location).count() == 0

    run = publish.run_and_publish(spark, full_tables, "import", location, on_empty=signals.append)
    assert (run.n_files, run.status, len(signals)) == (1, None, 1)
    assert [r["key"] for r in publish.read_published_manifest(spark, location).collect()] == ["k/s"]
    assert [r["message"] for r in publish.read_status(spark, location).collect()] == ['"end process"']
