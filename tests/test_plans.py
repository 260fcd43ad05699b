"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.conftest import tables_dir
from tidemark.plans import full_manifest, incremental, publish, reports
from tidemark.schemas import FILE_COLUMNS
from tidemark.sources.tables import Tables


def formatted(df) -> str:
    """The text of ``df.explain("formatted")``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def winners(spark, tables):
    """The part of the full manifest that is written before the ledgers are read."""
    return full_manifest.group_winners(Tables(spark, tables).inventory())


JOBS = {
    "winners": winners,
    "full_manifest": full_manifest.full_manifest_job,
    "incremental_manifest": incremental.incremental_manifest_job,
    "pending_backlog": reports.pending_backlog_job,
    "recency_rank": reports.recency_rank_job,
    "months_to_next_marker": reports.months_to_next_marker_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_nested_loops_or_python(spark, data_root, name):
    plan = formatted(JOBS[name](spark, tables_dir(data_root, "sf0.001")))
    for forbidden in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan, forbidden


@pytest.mark.parametrize("name", ["winners", "full_manifest", "incremental_manifest"])
def test_manifests_use_no_window(spark, data_root, name):
    plan = formatted(JOBS[name](spark, tables_dir(data_root, "sf0.001")))
    assert "Window" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = formatted(winners(spark, tables_dir(data_root, "sf0.001")))
    assert "PushedFilters: [In(file_type" in plan or "PushedFilters: [IsNotNull(file_type)" in plan
    scans = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema:") and "listed_at" in line]
    assert not scans, scans


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_valid_partners_name_the_incremental_candidates(spark, data_root, folder):
    tables = tables_dir(data_root, folder)
    valid = reports.partner_validity_job(spark, tables).where("is_transcript = 'valid'").select(*FILE_COLUMNS)
    candidates = incremental.incremental_candidates(incremental.archive_changes(spark, tables))
    assert sorted(valid.collect(), key=repr) == sorted(candidates.collect(), key=repr)


def test_the_returned_manifest_is_in_district_order(spark, data_root):
    rows = publish.ordered_import_manifest_job(spark, tables_dir(data_root, "sf0.01")).collect()
    keys = [(r.district, r.file_type) for r in rows]
    assert len(keys) > 1 and keys == sorted(keys)


def test_data_files_stay_where_they_are_to_meet_the_markers(spark, data_root):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "300k")
    try:
        plan = formatted(full_manifest.manifest_candidates(Tables(spark, tables_dir(data_root, "sf0.1")).inventory()))
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange") == plan.count("BroadcastExchange")
