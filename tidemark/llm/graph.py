"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.stages import write_once


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """Each neighbour ``v`` of ``u`` and ``u`` itself point at the least of them all.

    ``edges`` has columns ``u, v``.  The minimum is a partial aggregate and
    the join back can be split, so a node with very many neighbours does not
    burden one task.
    """
    least = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("root"))
    pointed = edges.join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
    return pointed.union(least.select("u", F.col("root").alias("v"))).where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``u, v``); component is its least node.

    Edges to itself, repeated edges and either direction are fine.  Rounds
    alternate between pointing all larger neighbours of a node, and then all
    smaller ones, at the least neighbour; their number grows with the
    logarithm of the longest path.  Nodes whose every edge is a self-loop are
    their own component.
    """
    edges = edges.where("u IS NOT NULL AND v IS NOT NULL")
    nodes = edges.select(F.col("u").alias("node")).union(edges.select("v")).distinct()
    current, seen = write_once(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges"), None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("root"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
        current = write_once(_towards_minimum(larger.distinct()), "edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
