"""Mix documents of several sources to target weights.

The mix is a schedule of equal slots.  Slot ``i`` sits at the ``i``-th golden
ratio point of the unit interval, and the source whose part of the cumulative
targets holds that point fills it.  Such points are spread so evenly that every
stretch of the schedule is close to the targets.  The ``r``-th slot of a source
takes the ``r``-th block of its shuffled documents, cut into blocks of equally
many words, and starts over when the blocks are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import row_key, unused
from tidemark.operators.ranking import running_total
from tidemark.sources.stages import write_once

_GOLDEN = 0.6180339887498949
_CHUNK = 1 << 16
_LEAST_SLOTS = 8
_ROWS_PER_BUCKET = 50_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def share_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Targets that share the total of ``sizes`` by weight, none above ``most`` times its size.

    What a source cannot take is shared among the others by weight, until none is above.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / weight
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def _point(slot: Column) -> Column:
    """The slot's golden ratio point, from two parts so that large numbers keep their fraction."""
    high, low = F.floor(slot / _CHUNK), slot % _CHUNK
    return (high * ((_CHUNK * _GOLDEN) % 1) % 1 + low * _GOLDEN % 1) % 1


def take_words(
    sized: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, block: int = 32
) -> DataFrame:
    """``sized`` (``key, source, size``) plus ``source_size, target, taken``.

    Sources in code point order, NULL last, get ``weights`` in turn.  ``taken``
    counts the words that the schedule takes from a row, repeats included, at
    most ``most`` times its ``size``.  Rows of size 0 give nothing.  There is
    one driver-side row per source.  The result depends only on the rows.
    """
    spark = sized.sparkSession
    sized = write_once(sized.select("key", "source", "size"), "sized")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = share_targets([r.size for r in found], [weights[i % len(weights)] for i in range(len(found))], most)
    total = sum(targets)
    schema = "source string, source_no int, source_size long, target double, low double, high double, blocks long"
    rows, low = [], 0.0
    for i, (r, target) in enumerate(zip(found, targets)):
        high = low + (target / total if total else 0.0)
        rows.append((r.source, i, r.size, target, low, high if i + 1 < len(found) else 1.0, -(-r.size // block)))
        low = high
    sources = spark.createDataFrame(rows, schema)

    # The schedule: which source fills each slot, and how many of its slots came before.
    lows = F.array(*[F.lit(r[4]) for r in rows]) if rows else F.array().cast("array<double>")
    slots = spark.range(round(total / block)).select(
        F.col("id").alias("slot"),
        F.floor(F.col("id") / _CHUNK).alias("chunk"),
        (F.size(F.filter(lows, lambda x: x <= _point(F.col("id")))) - 1).alias("source_no"),
    )
    ranked = running_total(slots, ["source_no"], "chunk", [F.col("slot")], F.lit(1), "rank")
    times = (
        ranked.join(F.broadcast(sources.select("source_no", "blocks")), "source_no")
        .where(F.col("rank") < most * F.col("blocks"))
        .groupBy("source_no", (F.col("rank") % F.col("blocks")).alias("block"))
        .agg(F.count("*").alias("times"))
    )

    # Every source's documents in shuffled order, laid end to end and cut into blocks.
    numbered = sized.withColumn("_source", F.struct("source")).join(
        F.broadcast(sources.drop("low", "high", "blocks").withColumn("_source", F.struct("source")).drop("source")), "_source"
    )
    buckets = max((r.rows for r in found), default=0) // _ROWS_PER_BUCKET + 1
    numbered = numbered.drop("_source").withColumn("_bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    order = [F.xxhash64("key", F.lit("order")), F.col("key"), F.col("size")]
    laid = write_once(running_total(numbered, ["source_no"], "_bucket", order, F.col("size"), "begins"), "laid")
    last = F.col("begins") + F.col("size")
    pieces = laid.where("size > 0").select(
        "source_no", "begins", "size", F.explode(F.sequence(F.floor(F.col("begins") / block), F.floor((last - 1) / block))).alias("block")
    )
    covered = F.least(F.col("begins") + F.col("size"), (F.col("block") + 1) * block) - F.greatest(F.col("begins"), F.col("block") * block)
    taken = pieces.join(times, ["source_no", "block"]).groupBy("source_no", "begins").agg(F.sum(covered * F.col("times")).alias("words"))
    # A source with few slots could miss its target by far; it gives exactly that many words, from the start of its row.
    wanted = F.round("target").cast("long")
    rounds = F.floor(wanted / F.col("source_size"))
    rest = F.greatest(F.least(last + 1, wanted - rounds * F.col("source_size")) - F.col("begins"), F.lit(0))
    words = F.when(F.col("target") < _LEAST_SLOTS * block, rounds * F.col("size") + rest).otherwise(F.coalesce("words", F.lit(0)))
    # A row of size 0 begins where the next one does, so it must not find that one's words.
    return laid.join(taken, ["source_no", "begins"], "left").select(
        "key", "source", "size", "source_size", "target", F.when(F.col("size") > 0, words).otherwise(0).cast("long").alias("taken")
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the schedule takes it whole.

    A row that is taken in part counts if at least half is taken.  Rows
    without words have no share in a mix by words and stay once.  All columns
    pass through; only ``text`` and ``source`` are looked at.
    """
    key, copies = unused(docs, "_key"), unused(docs, "_copies")
    keyed = docs.withColumn(key, row_key(docs))
    taken = take_words(keyed.select(F.col(key).alias("key"), F.col("source"), word_count(F.col("text")).alias("size")), weights, most)
    # Rows equal in every column share a key and are interchangeable.
    repeats = taken.groupBy("key").agg(F.when(F.max("size") == 0, 1).otherwise(F.round(F.sum("taken") / F.sum("size"))).cast("int").alias(copies))
    kept = keyed.join(repeats.where(F.col(copies) > 0).withColumnRenamed("key", key), key)
    return kept.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*[f"`{c}`" for c in docs.columns])


def mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = docs.select(F.col("doc_id").alias("key"), "source", word_count(F.col("text")).alias("size"))
    return take_words(sized).select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")
