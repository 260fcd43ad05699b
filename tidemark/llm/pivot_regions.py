"""Links inside neighbourhoods of n-gram sets that are too large for one task.

All sets of a neighbourhood are first compared with a few pivots, in parts that
fit a task.  Links to pivots settle most of a large group of near copies: its
sets need no comparison with each other.  What stays outside the largest
linked group asks all others.  Distances to the first pivot order the sets
into regions, and by the triangle inequality a set goes only to the regions
that can hold a partner.  Regions are compared in blocks, so memory in a task
has a bound however large a region is; no set or candidate is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import connected_components
from tidemark.sources.stages import write_once

_PIVOTS = 32
_PART_GRAMS = 500_000
_ASKING_GRAMS = 100_000
_ROUNDING = 1e-9


def _compare(percent: int):
    """Compares the asking sets of one task with all others: ``component, u, v, away``.

    ``v`` is the least set that links found in this task reach from ``u``, and
    ``away`` its distance to the first pivot, if that asks.
    """

    def run(table: pa.Table) -> pa.Table:
        keys, asks = table["set_key"].to_numpy(), table["asks"].to_numpy()
        home = table["component"].to_numpy()
        sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table["grams"]]
        size = np.array([len(s) for s in sets])
        first = np.concatenate(([0], np.cumsum(size)))
        grams, flat = np.unique(np.concatenate(sets), return_inverse=True)
        known, who = np.unique(keys, return_inverse=True)
        label, away = np.arange(len(known)), np.full(len(keys), np.nan)
        others = np.flatnonzero(~asks)
        # Which of the others have each n-gram: a list for each, end to end.
        pool = flat[np.repeat(~asks, size)]
        owners = np.repeat(np.arange(len(others)), size[others])[np.argsort(pool, kind="stable")]
        ends = np.concatenate(([0], np.cumsum(np.bincount(pool, minlength=len(grams)))))
        for q in np.flatnonzero(asks) if len(others) else ():
            own = flat[first[q] : first[q + 1]]
            having = np.concatenate([owners[lo:hi] for lo, hi in zip(ends[own], ends[own + 1])])
            shared = np.bincount(having, minlength=len(others))
            either = size[others] + size[q] - shared
            if keys[q] == home[q]:
                away[others] = 1 - shared / either
            partners = who[others[100 * shared >= percent * either]]
            joined = np.unique(label[np.append(partners, who[q])])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
        return pa.table({"component": home, "u": keys, "v": known[label[who]], "away": pa.array(away, from_pandas=True)})

    return run


def _dealt(asking: DataFrame, others: DataFrame, region: list[str], percent: int) -> DataFrame:
    """Compares both sides region by region; each task gets one block of either side."""
    count = lambda df, grams, name: df.groupBy(*region).agg(F.ceil(F.sum(F.octet_length("grams")) / (8 * grams)).cast("int").alias(name))
    blocks = write_once(count(asking, _ASKING_GRAMS, "blocks").join(count(others, _PART_GRAMS, "parts"), region), "blocks")
    mine = lambda n: F.pmod(F.xxhash64("set_key"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def side(df: DataFrame, block: Column, part: Column, asks: bool) -> DataFrame:
        dealt = df.join(blocks, region).withColumn("block", block).withColumn("part", part)
        return dealt.select(*region, "block", "part", "set_key", "grams", F.lit(asks).alias("asks"))

    both = side(asking, mine("blocks"), every("parts"), True).union(side(others, every("blocks"), mine("parts"), False))
    return write_once(both.groupBy(*region, "block", "part").applyInArrow(_compare(percent), "component long, u long, v long, away double"), "compared")


def links_by_regions(members: DataFrame, percent: int) -> DataFrame:
    """``u, v`` for each set of ``members`` (``component, set_key, grams``): the least set that links reach.

    ``component`` is the least ``set_key`` of its neighbourhood, which serves
    as the first pivot.  ``grams`` holds the sorted distinct 64-bit n-grams.
    """
    reach = 1 - percent / 100
    width = max(reach, 0.05)
    counts = members.groupBy("component").agg(F.count("*").alias("n"))
    pivot = (F.pmod(F.xxhash64("set_key", F.lit("pivot")), F.col("n")) < _PIVOTS) | (F.col("set_key") == F.col("component"))
    pivots = members.join(counts, "component").where(pivot).drop("n")
    first = _dealt(pivots, members, ["component"], percent)

    linked = connected_components(first.select("u", "v")).select(F.col("node").alias("set_key"), F.col("component").alias("label"))
    placed = first.where("away IS NOT NULL").select("component", F.col("u").alias("set_key"), "away").distinct().join(linked, "set_key")
    placed = write_once(placed, "placed")
    sizes = placed.groupBy("component", "label").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("component").agg(F.max_by("label", F.struct("n", "label")).alias("largest"))
    open_ = placed.join(largest, "component").where("label <> largest").select("component", "set_key", F.floor(F.col("away") / width).alias("region"))
    edge = lambda shift: F.floor((F.col("away") + shift) / width)
    near = placed.select("component", "set_key", F.explode(F.sequence(edge(-reach - _ROUNDING), edge(reach + _ROUNDING))).alias("region"))
    asked = open_.select("component", "region").distinct()
    key = ["component", "set_key"]
    second = _dealt(members.join(open_, key), members.join(near.join(asked, ["component", "region"]), key), ["component", "region"], percent)
    links = connected_components(first.select("u", "v").union(second.select("u", "v")))
    return links.select(F.col("node").alias("u"), F.col("component").alias("v"))
