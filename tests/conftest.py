"""Shared fixtures: a local Spark session, the test tables and a DuckDB checker."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

TABLES = ("file_inventory", "file_inventory_prior", "loaded_students", "loaded_grades")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(data_root: str, name: str) -> str:
    return f"{data_root}/{name}"


def _cell(v):
    if v is None:
        return "\0NULL"
    if isinstance(v, float) and math.isnan(v):
        return "\0NULL"
    if v is pd.NaT:
        return "\0NULL"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
        return repr([_cell(x) for x in v])
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def canonical_rows(pdf: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples of text, NULLs and types normalised, for multiset comparison."""
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted(tuple(_cell(v) for v in row) for row in pdf.itertuples(index=False))


def duck_rows(tables: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con.execute(sql).df()


def assert_same_rows(df: DataFrame, expected: pd.DataFrame) -> None:
    got = df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = canonical_rows(got), canonical_rows(expected)
    if a != b:
        only_got = sorted(set(a) - set(b))[:5]
        only_expected = sorted(set(b) - set(a))[:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in result: {only_got}; only expected: {only_expected}"
        )
