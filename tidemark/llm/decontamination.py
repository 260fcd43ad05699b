"""Find benchmark items that leaked into documents, with column expressions only.

A leak is a window of a document, as long as the item in words, whose word
n-grams resemble the item's: the weighted Jaccard similarity (each n-gram
weighs as often as it occurs) is at least ``similarity``.

1. Every n-gram of every document is looked up among the items' n-grams.  A
   window without a hit has similarity zero; a hit tells where in the document
   the item would start.
2. The exact similarity of every window so placed decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.stages import keep_matching, write_once

WHITE_SPACE = "[ \\t-\\r]+"


def _given(value: Column, result) -> Column:
    """``result(value)`` with ``value`` computed once, however often ``result`` uses it."""
    return F.transform(F.array(value), result)[0]


def word_list(text: Column) -> Column:
    """Lower-case words of a text, split at ASCII white space; none for NULL."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WHITE_SPACE), lambda w: w != "")


def _grams(words: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words in order; shorter texts give one hash of all their words."""

    def runs(words: Column) -> Column:
        last = F.greatest(F.size(words) - n, F.lit(0))
        hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))
        return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>"))

    return _given(words, runs)


def _weighted_similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists of n-grams."""
    count = lambda grams, g: F.size(F.filter(grams, lambda x: x == g))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, g: n + F.least(count(a, g), count(b, g)))
    return common / (F.size(a) + F.size(b) - common)


# So many item n-grams (some 24 bytes each) may be sent to every task.
_MOST_SENT = 2_000_000


def find_leaks(docs: DataFrame, items: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, start_word, similarity``: the best window for each leaked item and document.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other
    columns are ignored.  Words compare in lower case.  An item of fewer than
    ``n`` words counts as one n-gram and is found only as a whole text.  Empty
    and NULL texts never match.  Rows that repeat a ``doc_id`` are searched
    together and reported once, likewise rows that repeat an ``item_id``; rows
    with a NULL id are left out.  Ties go to the earliest window.
    """
    known = items.select("item_id", word_list(F.col("text")).alias("words")).where((F.size("words") > 0) & F.col("item_id").isNotNull())
    known = known.select("item_id", F.size("words").alias("length"), _grams(F.col("words"), n).alias("item_grams"))
    known = write_once(known, "items")
    places = known.select("item_id", "length", F.posexplode("item_grams").alias("item_at", "gram"))
    if places.count() <= _MOST_SENT:
        places = F.broadcast(places)
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", word_list(F.col("text")).alias("words")).select("doc_id", _grams(F.col("words"), n).alias("grams"))
    # Each document n-gram against the items' n-grams; only hits go on, with the place where the item would start.
    hits = (
        texts.select("doc_id", F.posexplode("grams").alias("at", "gram"))
        .join(places, "gram")
        .select("doc_id", "length", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("start_word"), F.col("item_id").alias("hit"))
        .distinct()
    )
    hits = write_once(hits, "hits")
    texts = keep_matching(texts, hits.select("doc_id").distinct())
    placed = hits.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "length", "hit")).alias("windows"))
    windows = (
        texts.join(placed, "doc_id")
        .select("doc_id", "grams", F.explode("windows").alias("w"))
        .select(
            "doc_id",
            "w.*",
            F.slice("grams", F.col("w.start_word") + 1, F.greatest(F.col("w.length") - (n - 1), F.lit(1))).alias("grams"),
        )
        .where(F.size("grams") > 0)
    )
    alike = (
        windows.join(known.select(F.col("item_id").alias("hit"), "item_id", "length", "item_grams"), ["hit", "length"])
        .withColumn("similarity", _weighted_similarity(F.col("grams"), F.col("item_grams")))
        .where(F.col("similarity") >= similarity)
    )
    best = F.max_by(F.struct("start_word", "similarity"), F.struct("similarity", -F.col("start_word"))).alias("best")
    return alike.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All benchmark items found in all documents."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return find_leaks(read("documents"), read("benchmark"))
