"""Exact top-k search by inner product over vectors grouped by length.

Vectors are sorted into buckets of similar length and packed into blocks.  A
first pass over the longest vectors gives every query a score that its k-th
best result reaches at least, and with it the length that a vector needs to
reach this score at any angle.  Queries that need similar lengths form groups.
Which groups meet which blocks is settled on their lengths alone, before any
vector is sent.  There, each block has a local cosine threshold: the query's
score bound divided by the lengths of the query and of the longest vector.

* Above one, the whole block is passed over.
* Low thresholds leave only the lengths to prune by.
* High ones prune by the coordinate in which the query is largest: a vector
  whose normalised value there is too far from the query's cannot reach the
  cosine.

What is left is multiplied out exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.stages import write_once

_BLOCK = 4096
_QUERIES = 512
# Groups of queries that one task compares with a block.
_GROUPS = 32
_COORDINATE_FROM = 0.7
_ROUNDING = 1e-9
_PACKED = "dims int, bucket int, block int, longest double, need double, ids binary, vectors binary, lengths binary, bounds binary"


def _pack(table: pa.Table) -> pa.Table:
    """One group of vectors as byte strings, longest first, in the smallest integer type that holds them."""
    vectors = np.array(table["vector"].to_pylist(), dtype=np.int64)
    ids, lengths, bounds = (table[c].to_numpy() for c in ("vec_id", "length", "bound"))
    order = np.lexsort((ids, -lengths))
    kind = np.min_scalar_type(min(int(vectors.min()), -1 - int(vectors.max())))
    row = {c: [table[c][0].as_py()] for c in ("dims", "bucket", "block")}
    row |= {"longest": [lengths.max()], "need": [table["need"].to_numpy().min()]}
    row |= {"ids": [ids[order].tobytes()], "vectors": [vectors[order].astype(kind).tobytes()]}
    row |= {"lengths": [lengths[order].tobytes()], "bounds": [bounds[order].tobytes()]}
    numbers = [("dims", pa.int32()), ("bucket", pa.int32()), ("block", pa.int32()), ("longest", pa.float64()), ("need", pa.float64())]
    return pa.table(row, pa.schema(numbers + [(c, pa.binary()) for c in ("ids", "vectors", "lengths", "bounds")]))


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and lengths of a packed row."""
    ids, lengths = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"], np.float64)
    width = len(row["vectors"]) // (len(ids) * row["dims"])
    return ids, np.frombuffer(row["vectors"], f"i{width}").reshape(len(ids), -1).astype(np.int64), lengths


def _best(k: int):
    """The ``k`` best vectors of one block for each query of some groups that can still be among its best."""

    def run(groups: pa.Table, blocks: pa.Table) -> pa.Table:
        out = []
        for block in blocks.to_pylist():
            ids, vectors, lengths = _unpacked(block)
            floats = vectors.astype(np.float64)
            unit = floats / np.maximum(lengths, 1e-300)[:, None]
            largest = np.abs(floats).max()
            for batch in groups.to_batches(max_chunksize=1):
                group = batch.to_pylist()[0]
                bounds = np.frombuffer(group["bounds"], np.float64)
                for q, query, length, bound in zip(*_unpacked(group), bounds):
                    keep = slice(None)
                    if bound > 0 and length > 0:
                        cosine = bound / (length * max(lengths[0], 1e-300)) * (1 - _ROUNDING)
                        if cosine > 1:
                            continue
                        # Shorter vectors than this cannot reach the bound at any angle.
                        keep = slice(0, int(np.searchsorted(-lengths, -bound / length * (1 - _ROUNDING), side="right")))
                        if cosine >= _COORDINATE_FROM:
                            # For unit vectors, (u_j - q_j)**2 <= 2 - 2 * cosine in every coordinate j.
                            j = int(np.abs(query).argmax())
                            keep = np.flatnonzero(np.abs(unit[keep, j] - query[j] / length) <= np.sqrt(2 - 2 * cosine) + _ROUNDING)
                    # Floating point is exact as long as no sum passes 2**53.
                    exact = largest * np.abs(query.astype(np.float64)).max() * len(query) < 2**53
                    scores = (floats[keep] @ query.astype(np.float64)).astype(np.int64) if exact else vectors[keep] @ query
                    near = ids[keep]
                    scores, near = scores[near != q], near[near != q]
                    if len(scores) > k:
                        least = np.partition(scores, len(scores) - k)[len(scores) - k]
                        scores, near = scores[scores >= least], near[scores >= least]
                    top = np.lexsort((near, -scores))[:k]
                    out.append((np.full(len(top), q), near[top], scores[top]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def _dealt(df: DataFrame, rows: int, by: Column) -> DataFrame:
    """Packed groups of about ``rows`` vectors that are alike in ``by``."""
    df = write_once(df.withColumn("bucket", F.floor(4 * F.log2(by + 1)).cast("int")), "vectors")
    sizes = df.groupBy("dims", "bucket").agg(F.ceil(F.count("*") / rows).alias("blocks"))
    dealt = df.join(F.broadcast(sizes), ["dims", "bucket"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    return write_once(dealt.groupBy("dims", "bucket", "block").applyInArrow(_pack, _PACKED), "packed")


def _meet(groups: DataFrame, blocks: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """The best vectors for each query of the groups, from the blocks that ``pairs`` names for them.

    A block goes once to each task that needs it.  The rows are few and the
    work on them is long, so they go to all shuffle partitions, however small.
    """
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ["dims", "bucket", "block", "part"]
    asking = pairs.join(groups.select("dims", F.col("bucket").alias("level"), F.col("block").alias("group"), "ids", "vectors", "lengths", "bounds"), ["dims", "level", "group"])
    asked = pairs.select(place).distinct().join(blocks.select("dims", "bucket", "block", "ids", "vectors", "lengths"), place[:3])
    # Both sides come from ``pairs``; new names for the columns of one keep them apart.
    sides = [side.repartition(tasks, *place).groupBy(*place) for side in (asking, asked.toDF(*asked.columns))]
    return sides[0].cogroup(sides[1]).applyInArrow(_best(k), "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of every query.

    Both tables have ``vec_id long, vector array<long>``; a query finds
    vectors of its own dimension only.  A query does not find rows with its
    own id; ties go to the smaller ``vec_id``.  With fewer than ``k`` other
    rows, all are returned.  Rows with a NULL id, vector or element, or without
    elements, take no part; identical rows count once.  Other columns are
    ignored.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select("vec_id", "vector").where("vec_id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)").distinct()
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
        return df.select("*", F.size("vector").alias("dims"), length.alias("length"))

    def named(groups: DataFrame) -> DataFrame:
        """Groups of queries without their vectors, dealt over parts of about ``_GROUPS``."""
        part = F.pmod(F.xxhash64("bucket", "block"), F.lit(parts(groups))).cast("int")
        return groups.select("dims", F.col("bucket").alias("level"), F.col("block").alias("group"), "need", part.alias("part"))

    parts = lambda groups: groups.count() // _GROUPS + 1
    free = {"bound": F.lit(0.0), "need": F.lit(0.0)}
    blocks = _dealt(usable(vectors).withColumns(free), _BLOCK, F.col("length"))
    asked = write_once(usable(queries), "queries")

    # The block with the longest vectors sets the bounds.
    groups = _dealt(asked.withColumns(free), _QUERIES, F.lit(0.0))
    first = blocks.groupBy("dims").agg(F.max_by(F.struct("bucket", "block"), F.struct("longest", "block")).alias("first"))
    seeds = _meet(groups, blocks, named(groups).join(first, "dims").select("*", "first.*").drop("first"), k)
    bounds = seeds.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("bound"))
    bound = F.greatest(F.coalesce("bound", F.lit(0.0)), F.lit(0.0))
    asked = asked.join(bounds.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").withColumn("bound", bound)
    need = F.when(F.col("length") > 0, F.col("bound") / F.col("length")).otherwise(0.0)

    groups = _dealt(asked.withColumn("need", need), _QUERIES, F.col("need"))
    every = F.explode(F.sequence(F.lit(0), F.lit(parts(groups) - 1))).alias("part")
    lengths = blocks.select("dims", "bucket", "block", "longest", every)
    pairs = named(groups).join(lengths, ["dims", "part"]).where(F.col("longest") >= F.col("need") * (1 - _ROUNDING))
    found = _meet(groups, blocks, write_once(pairs.drop("need", "longest"), "pairs"), k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best other vectors for each vector whose id is divisible by 100, on components scaled to integers."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = "NOT exists(x, v -> v IS NULL OR isnan(v) OR abs(v) = double('Infinity'))"
    whole = rows.where(finite).select("vec_id", F.transform("x", lambda v: F.floor(v * 1024)).alias("vector"))
    return top_products(whole, whole.where("vec_id % 100 = 0"))
