"""Scalar helpers: month boundaries, flags and increments."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidemark.functions import increment, month_boundary_diff, number_as_boolean, validity_flag


@pytest.mark.parametrize(
    "start, end, expected",
    [
        ("2024-01-31", "2024-08-01", 7),
        ("2024-01-01", "2024-07-31", 6),
        ("2023-12-31 23:59:59", "2024-01-01 00:00:00", 1),
        ("2024-03-01", "2024-03-31", 0),
        ("2024-05-01", "2024-03-01", -2),
    ],
)
def test_month_boundary_diff(spark, start, end, expected):
    df = spark.createDataFrame(
        [(dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(month_boundary_diff(F.col("a"), F.col("b"))).first()[0] == expected


def test_month_boundary_diff_null(spark):
    df = spark.createDataFrame([(None, dt.datetime(2024, 1, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(month_boundary_diff(F.col("a"), F.col("b"))).first()[0] is None


@pytest.mark.parametrize("number, expected", [(1, 2), (3, 4), (5, 6), (-1, 0), (None, None)])
def test_increment(spark, number, expected):
    df = spark.createDataFrame([(number,)], "n bigint")
    assert df.select(increment(F.col("n"))).first()[0] == expected


def test_increment_overflow_fails(spark):
    df = spark.createDataFrame([(9223372036854775807,)], "n bigint")
    with pytest.raises(PySparkException):
        df.select(increment(F.col("n"))).collect()


def test_validity_flag_null_takes_else(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "n int")
    got = [r[0] for r in df.select(validity_flag(number_as_boolean(F.col("n")))).collect()]
    assert got == ["valid", "invalid", "invalid"]
