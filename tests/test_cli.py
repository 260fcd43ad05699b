"""The command line runs a report and the scheduled publish."""

from __future__ import annotations

import uuid

from tests.conftest import tables_dir
from tidemark.__main__ import REPORTS, main
from tidemark.plans import publish
from tidemark.session import work_area


def test_list(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(REPORTS)


def test_report_and_publish(spark, data_root):
    tables = tables_dir(data_root, "sf0.001")
    out = work_area(spark, "tests", "cli", uuid.uuid4().hex)
    assert main(["report", "full_manifest", "--tables", tables, "--output", f"{out}/report"]) == 0
    assert spark.read.parquet(f"{out}/report").count() == publish.fm.full_manifest_job(spark, tables).count()
    assert main(["publish", "--tables", tables, "--mode", "Import", "--location", f"{out}/published"]) == 0
    assert publish.read_published_manifest(spark, f"{out}/published").count() == (
        publish.fm.import_manifest_job(spark, tables).count()
    )
