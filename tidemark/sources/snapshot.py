"""Frozen snapshots of a listing, written as parquet versions.

A temporary view is lazy and freezes nothing: reading it later sees later
changes.  A snapshot is written once to a new version folder under the shared
work area and read back from there, which also cuts the lineage to the live
inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import FILE_COLUMNS, SNAPSHOT_SCHEMA
from tidemark.sources import versions


def _write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def write_snapshot(df: DataFrame, location: str) -> versions.Version:
    """Write the six file columns of ``df`` as the new current snapshot at ``location``."""
    spark = df.sparkSession
    return versions.write_version(spark, location, lambda path: _write_parquet(df.select(*FILE_COLUMNS), path))


def read_snapshot(spark: SparkSession, location: str, version: versions.Version | None = None) -> DataFrame:
    """Read a snapshot version (the current one by default)."""
    version = version or versions.latest(spark, location)
    if version is None:
        raise FileNotFoundError(f"no snapshot has been written at {location}")
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(version.path)


def freeze(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as a snapshot and return the frozen copy read back."""
    version = write_snapshot(df, location)
    return read_snapshot(df.sparkSession, location, version)
