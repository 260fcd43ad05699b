"""Remove passages that an earlier document already has.

A passage repeats if a window of ``width`` consecutive words also occurs in a
document with a smaller ``doc_id``; every word that such a window covers goes.

The repeats are the deep inner nodes of a suffix tree over all documents.  No
task holds that tree.  It is cut into subtrees by prefixes of variable length:

1. Each window is represented by the word run of ``_GRAM`` words in it that has
   the least hash.  Neighbouring windows mostly share theirs and form one short
   segment.  Equal windows have equal representatives, so a segment whose run
   occurs in a single document repeats nothing and is dropped before any text
   moves.
2. Segments meet by that run.  Where a run is too frequent for one task, the
   prefix grows to the whole window.
3. A subtree is the sorted list of its suffixes.  Neighbours that agree in
   ``width`` words hang below one inner node, which knows its least document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import Words, words_of
from tidemark.sources.stages import keep_matching, write_once

_GRAM = 16
_LONGEST_RUN = 64
_SEGMENTS_PER_SUBTREE = 8_000


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def _segments(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same representative: row, first window, number of windows, representative."""
    grams, first = words.grams(_GRAM)
    inside = width - _GRAM + 1
    counts = np.maximum(np.diff(first) - inside + 1, 0)
    if not counts.sum():
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),)
    begin = np.concatenate(([0], np.cumsum(counts)))
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(begin[-1]) - begin[row]
    least = _least_in_windows(grams, inside)[first[row] + at]
    starts = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (row[1:] != row[:-1]))))
    lengths = np.diff(np.append(starts, len(least)))
    # A text that repeats itself can keep one representative for long.
    parts = -(-lengths // _LONGEST_RUN)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + part * _LONGEST_RUN
    lengths = np.minimum(np.repeat(lengths, parts) - part * _LONGEST_RUN, _LONGEST_RUN)
    return row[starts], at[starts], lengths, least[starts]


def _find_segments(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch["row_key"].to_numpy(), batch["doc_order"].to_numpy()
            for words in words_of(batch["text"]):
                row, at, n, least = _segments(words, width)
                row = row + words.rows.start
                columns = [least.view(np.int64), ids[row], keys[row], at.astype(np.int32), n.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run", "doc_order", "row_key", "at", "n"])

    return run


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word count and checksum of each text as it is."""
    for batch in batches:
        words = [(t or "").encode().split() for t in batch["text"].to_pylist()]
        sums = [hashlib.sha256(b" ".join(w)).hexdigest() for w in words]
        columns = [batch["doc_id"], batch["row_key"], pa.array([len(w) for w in words], pa.int64()), pa.array(sums, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "n_words", "full_sha256"])


def _cut_segments(width: int):
    """The words of each segment that is listed in ``spots``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words = batch["text"][i].as_py().encode().split()
                spots = batch["spots"][i].values
                at = spots.field("at").to_pylist()
                texts = [b" ".join(words[a : a + n + width - 1]) for a, n in zip(at, spots.field("n").to_pylist())]
                same = lambda name: pa.array([batch[name][i].as_py()] * len(at), pa.int64())
                columns = [spots.field("run"), same("doc_order"), same("row_key"), pa.array(at, pa.int32()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["run", "doc_order", "row_key", "at", "words"])

    return run


def _windows(words: bytes, width: int) -> list[bytes]:
    """Every run of ``width`` words of a segment."""
    spaces = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == 0x20)
    begins, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(words)]
    return [words[a:b] for a, b in zip(begins, ends[width - 1 :])]


def _subtree(width: int):
    """Inner nodes of ``width`` words: for each segment, runs of windows with the least document that has them."""

    def run(table: pa.Table) -> pa.Table:
        suffixes, owner = [], []
        for i, words in enumerate(table["words"].to_pylist()):
            found = _windows(words, width)
            suffixes += found
            owner += [i] * len(found)
        docs = table["least"].to_numpy()[owner]
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        new = [i == 0 or suffixes[order[i]] != suffixes[order[i - 1]] for i in range(len(order))]
        starts = np.flatnonzero(new)
        least = np.empty(len(order), dtype=np.int64)
        least[order] = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff(np.append(starts, len(order))))
        owner = np.array(owner)
        runs = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]))))
        begins = np.searchsorted(owner, owner[runs])
        columns = {"segment": table["segment"].to_numpy()[owner[runs]], "offset": runs - begins}
        return pa.table(columns | {"n": np.diff(np.append(runs, len(owner))), "least": least[runs]})

    return run


def _split_windows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, least, words in zip(*(batch[c].to_pylist() for c in ("segment", "least", "words"))):
                found = _windows(words, width)
                same = lambda x: pa.array([x] * len(found), pa.int64())
                columns = [same(segment), pa.array(range(len(found)), pa.int64()), same(least), pa.array(found, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["segment", "offset", "least", "window"])

    return run


def _without(width: int):
    """Drop the words under the listed windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, sums, texts = [], [], []
            for text, windows in zip(batch["text"].to_pylist(), batch["windows"].to_pylist()):
                words = text.encode().split()
                change = np.zeros(len(words) + 1, dtype=np.int64)
                for w in windows:
                    change[w["from"]] += 1
                    change[w["from"] + w["n"] + width - 1] -= 1
                stays = np.cumsum(change[:-1]) == 0
                kept = b" ".join([words[i] for i in np.flatnonzero(stays)])
                removed.append(len(words) - int(stays.sum()))
                sums.append(hashlib.sha256(kept).hexdigest())
                texts.append(kept.decode())
            columns = [batch["row_key"], pa.array(removed, pa.int64()), pa.array(sums, pa.string()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["row_key", "n_removed", "kept_sha256", "kept_text"])

    return run


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> tuple[DataFrame, DataFrame]:
    """What stays of each document once repeated passages are gone, as two tables.

    The first has a row for each row of ``docs`` (``doc_id, text``):
    ``doc_id, row_key, n_words, n_removed, kept_sha256``, the checksum being
    that of the kept words joined by single spaces.  The second has
    ``row_key, kept_text`` for the texts that lost words.

    Words are runs of bytes other than ASCII white space, compared as they
    are.  Windows are judged on the input, not on what is left.  Texts of
    fewer than ``width`` words, empty and NULL ones stay whole.  Rows with the
    same ``doc_id`` do not count as earlier than each other; a NULL ``doc_id``
    counts as later than any other.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).select(
        "*", F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_order")
    )
    summary = write_once(docs.select("doc_id", "row_key", "text").mapInArrow(_summary, "doc_id long, row_key long, n_words long, full_sha256 string"), "summary")
    found = docs.select("doc_order", "row_key", "text").mapInArrow(_find_segments(width), "run long, doc_order long, row_key long, at int, n int")
    found = write_once(found, "segments")
    shared = found.groupBy("run").agg(F.min("doc_order").alias("a"), F.max("doc_order").alias("b")).where("a < b").select("run")
    spots = found.join(shared, "run").groupBy("row_key").agg(F.collect_set(F.struct("run", "at", "n")).alias("spots"))
    spots = write_once(spots, "spots")
    single = keep_matching(docs.where("text IS NOT NULL"), spots.select("row_key")).join(spots, "row_key").dropDuplicates(["row_key"])
    texts = write_once(single, "texts")
    cut = texts.mapInArrow(_cut_segments(width), "run long, doc_order long, row_key long, at int, words binary")
    cut = write_once(cut.withColumn("segment", F.xxhash64("run", "words")), "cut")

    # Copies of a segment count once, with their least document.
    distinct = write_once(cut.groupBy("segment", "run").agg(F.min("doc_order").alias("least"), F.first("words").alias("words")), "distinct")
    sizes = distinct.groupBy("run").agg((F.count("*") > _SEGMENTS_PER_SUBTREE // 4).alias("frequent"))
    sized = distinct.join(sizes, "run")
    subtrees = distinct.count() // _SEGMENTS_PER_SUBTREE + 1
    nodes = (
        sized.where("NOT frequent")
        .select("segment", "least", "words", F.pmod(F.xxhash64("run"), F.lit(subtrees)).alias("subtree"))
        .groupBy("subtree")
        .applyInArrow(_subtree(width), "segment long, offset long, n long, least long")
    )
    windows = sized.where("frequent").select("segment", "least", "words").mapInArrow(_split_windows(width), "segment long, offset long, least long, window binary")
    windows = windows.select("segment", "offset", "least", F.sha2("window", 256).alias("window"))
    earliest = windows.groupBy("window").agg(F.min("least").alias("earliest"))
    deep = windows.join(earliest, "window").select("segment", "offset", F.lit(1).cast("long").alias("n"), F.col("earliest").alias("least"))

    repeats = (
        cut.select("segment", "doc_order", "row_key", "at")
        .join(write_once(nodes.union(deep), "nodes"), "segment")
        .where("least < doc_order")
        .groupBy("row_key")
        .agg(F.collect_set(F.struct((F.col("at") + F.col("offset")).alias("from"), "n")).alias("windows"))
    )
    cleaned = texts.select("row_key", "text").join(repeats, "row_key")
    cleaned = write_once(cleaned.mapInArrow(_without(width), "row_key long, n_removed long, kept_sha256 string, kept_text string"), "cleaned")
    result = summary.join(cleaned.drop("kept_text"), "row_key", "left").select(
        "doc_id", "row_key", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("kept_sha256", "full_sha256").alias("kept_sha256")
    )
    return result, cleaned.select("row_key", "kept_text")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for all documents."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))[0].drop("row_key")
