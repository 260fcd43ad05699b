"""Listing snapshots that lie in buckets by row hash, so that comparing two needs no shuffle.

Equal rows have equal hashes and so lie in buckets of the same number.  A
snapshot is a folder of bucketed parquet files; a catalog table over it tells
the planner how they lie.  The folder can be declared again in any later
session, whatever its catalog.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASH = "row_hash"


def _name() -> str:
    return f"tidemark_snapshot_{uuid.uuid4().hex}"


def write_bucketed(df: DataFrame, path: str, buckets: int) -> DataFrame:
    """The distinct rows of ``df`` with their ``row_hash``, written to the new folder ``path`` and read back.

    Repeated rows are dropped before the one shuffle.
    """
    rows = df.select(F.xxhash64(*df.columns).alias(HASH), F.struct(*df.columns).alias("row"))
    # A set for each hash keeps different rows that share one.
    distinct = rows.groupBy(HASH).agg(F.collect_set("row").alias("rows")).select(HASH, F.inline("rows"))
    name = _name()
    distinct.write.format("parquet").bucketBy(buckets, HASH).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def read_bucketed(spark: SparkSession, path: str, schema: T.StructType, buckets: int) -> DataFrame:
    """Rows written by ``write_bucketed`` with the same ``schema`` and number of ``buckets``."""
    name, columns = _name(), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({HASH} bigint, {columns}) USING parquet CLUSTERED BY ({HASH}) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(name)


def rows_only_in(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` with no equal row in ``right``, NULL equal to NULL; both have a ``row_hash``.

    The hash is the only join key, so bucketed sides stay where they are.
    Whole rows are compared inside an array, because the planner would take a
    plain equality for a second key and shuffle both sides.
    """
    columns = [c for c in left.columns if c != HASH]
    mine = left.select(F.col(HASH).alias("_hash"), F.struct(*columns).alias("_row"))
    other = right.select(HASH, F.struct(*columns).alias("_other"))
    same = (F.col("_hash") == F.col(HASH)) & F.array_contains(F.array("_other"), F.col("_row"))
    return mine.join(other, same, "left_anti").select("_row.*")
