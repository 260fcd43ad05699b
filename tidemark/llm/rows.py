"""Helpers for whole rows of any columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(df: DataFrame) -> Column:
    """A 128-bit key of a row over all its columns; it tells where a NULL stands.

    Rows with equal keys are equal, so they are interchangeable.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    holes = [c.isNull() for c in columns]
    return F.struct(F.xxhash64(*columns, *holes).alias("high"), F.xxhash64(F.lit("row"), *holes, *columns).alias("low"))


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
