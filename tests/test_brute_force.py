"""Queries without a plain-SQL statement, checked against brute-force computations."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.conftest import duck_rows, tables_dir
from tidemark.plans import reports

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_files_within_five_percent(spark, data_root, folder):
    tables = tables_dir(data_root, folder)
    exact = duck_rows(tables, "SELECT mode, count(DISTINCT key) AS n FROM file_inventory GROUP BY mode")
    exact = dict(zip(exact["mode"], exact["n"]))
    got = {r["mode"]: r["approx_files"] for r in reports.approx_distinct_files_job(spark, tables).collect()}
    assert set(got) == {"archive", "review", "import"}
    for mode, n in exact.items():
        assert abs(got[mode] - n) <= 0.05 * n, (mode, got[mode], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_size_quantiles_rank_error(spark, data_root, folder):
    tables = tables_dir(data_root, folder)
    sizes = duck_rows(
        tables,
        "SELECT mode, file_type, size FROM file_inventory WHERE size IS NOT NULL "
        "AND file_type IN ('student', 'course_grade', 'legacy_transcript')",
    )
    got = reports.approx_size_quantiles_job(spark, tables).collect()
    assert len(got) == len(sizes.groupby(["mode", "file_type"]))
    for r in got:
        group = sizes[(sizes["mode"] == r["mode"]) & (sizes["file_type"] == r["file_type"])]["size"].sort_values()
        values = group.to_numpy()
        n = len(values)
        for q, v in ((0.5, r["p50_size"]), (0.9, r["p90_size"])):
            assert v in set(values)
            # Positions holding v, as 1-based ranks; one of them must be near q * n.
            lo = (values < v).sum() + 1
            hi = (values <= v).sum()
            target = q * n
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n + 1, (r, q, v, lo, hi, target)


def spark_text(v) -> str:
    """How Spark casts a value to text in payloads."""
    if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
        return "None"
    if isinstance(v, pd.Timestamp):
        text = v.strftime("%Y-%m-%d %H:%M:%S")
        if v.microsecond:
            text += f".{v.microsecond:06d}".rstrip("0")
        return text
    return str(v)


def render(rows: pd.DataFrame, columns) -> str:
    cells = [[spark_text(v) for v in row] for row in rows[list(columns)].itertuples(index=False)]
    widths = [max([len(c)] + [len(r[i]) for r in cells]) for i, c in enumerate(columns)]
    lines = [" ".join(c.rjust(w) for c, w in zip(columns, widths))]
    lines += [" ".join(v.rjust(w) for v, w in zip(r, widths)) for r in cells]
    return "\n".join(lines)


def expected_messages(manifest: pd.DataFrame) -> list[tuple]:
    columns = ["district", "file_name", "file_type", "last_modified", "key"]
    out = []
    for dataset, file_type in (("students", "student"), ("course_grades", "course_grade")):
        rows = manifest[manifest["file_type"] == file_type].copy()
        rows["_null"] = rows["district"].isna()
        rows = rows.sort_values(["_null", "district"], kind="stable")
        for b in range(0, len(rows), 10):
            chunk = rows.iloc[b : b + 10]
            out.append((dataset, b // 10, f"{dataset}_{b // 10}", len(chunk), render(chunk, columns)))
    return out
