"""Exact near-duplicate join on word n-gram sets.

Two texts link when their sets of distinct word n-grams have a Jaccard
similarity of at least ``percent`` / 100, that is a distance of at most
``1 - percent / 100``.  Jaccard distance is a metric, so distances to a pivot
text bound distances between other texts.  Unrelated texts are all at distance
one from every pivot, so pivots cannot tell them apart; the join therefore
runs in two steps.

1. **Shared rare n-grams.**  A text may miss at most ``(100 - percent) %`` of
   its n-grams in a partner.  A text with more n-grams than that which no other
   text has cannot have a partner and is left out.  The others meet in the
   regions of their rarest shared n-grams; two texts that link always have one
   such region in common.  A common line or passage is never among the rarest
   n-grams of a text that has enough of its own.
2. **Pivots.**  Texts that regions connect form neighbourhoods.  Inside one,
   a first pivot orders the texts by distance; for each further pivot only the
   window of texts that the triangle inequality allows is compared exactly.
   Neighbourhoods too large for one task are spread over many, see
   ``pivot_regions``.

No step caps a group or drops a candidate, and equal sets are joined once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import connected_components
from tidemark.llm.pivot_regions import links_by_regions
from tidemark.llm.words import Words, give_back, mix, words_of
from tidemark.sources.stages import keep_matching, write_once

# Sets of up to this many n-grams are compared on all of them, larger ones on a
# fixed part of the hash space; sizes near the limit take part in both ways.
_SMALL = 64
_PART = 0.3
_PART_END = np.uint64(int(_PART * 2**64))
_SMALL_SALT = np.uint64(0x5851F42D4C957F2D)
# N-grams that one group sorts or compares at a time.
_BUCKET_GRAMS = 300_000
# N-grams that a packed row holds on average, and that a task packs at a time at most.
_ROW_GRAMS = 64
_PACKED_GRAMS = 1_000_000
# Sets that a task remembers, to send equal ones once.
_SEEN = 100_000
_REGION_GRAMS = 1_000_000
# Sets times n-grams of a neighbourhood that one task compares.
_REGION_WORK = 500_000_000


def _sets(words: Words, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each row."""
    grams, first = words.grams(k)
    for r in range(len(first) - 1):
        if first[r] < first[r + 1]:
            yield np.unique(grams[first[r] : first[r + 1]])
        else:
            few = words.hash[words.first[r] : words.first[r + 1]]
            yield mix(np.array([int.from_bytes(few.tobytes(), "little") % (2**64 - 59)], dtype=np.uint64)) if len(few) else few


def _key(grams: np.ndarray) -> int:
    """A 64-bit key of a set; equal sets have equal keys."""
    return int(mix(np.add.reduce(mix(grams ^ _SMALL_SALT), keepdims=True) + np.uint64(len(grams)))[0].astype(np.int64))


def _sizes(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (len(s), int(np.searchsorted(s, _PART_END)), _key(s))
                for words in words_of(batch["text"], lower=True)
                for s in _sets(words, k)
            ]
            n, part, key = zip(*rows) if rows else ((), (), ())
            columns = [batch["doc_id"], pa.array(n, pa.int64()), pa.array(part, pa.int64()), pa.array(key, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "n_part", "set_key"])
        give_back()

    return run


def _dealt(k: int, percent: int, buckets: int):
    """N-grams packed by bucket: ``bucket, grams, keys, counts``; key ``i`` owns the next ``counts[i]`` n-grams.

    The more buckets there are, the more n-grams are packed at a time, so that
    a row holds enough of them to be worth its own size.
    """
    enough = min(buckets * _ROW_GRAMS, _PACKED_GRAMS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        grams, owners, held = [], [], 0
        for batch in batches:
            for words in words_of(batch["text"], lower=True):
                if len(seen) > _SEEN:
                    seen.clear()
                for s in _sets(words, k):
                    key = _key(s) if len(s) else None
                    if key is None or key in seen:
                        continue
                    seen.add(key)
                    if len(s) * 100 >= _SMALL * percent:
                        # A copy, since a view would keep the whole set in memory.
                        grams.append(s[: np.searchsorted(s, _PART_END)].copy())
                        owners.append(key)
                        held += len(grams[-1])
                    if len(s) <= _SMALL:
                        grams.append(mix(s ^ _SMALL_SALT))
                        owners.append(~key)
                        held += len(s)
                if held >= enough:
                    yield packed(grams, np.array(owners, dtype=np.int64))
                    grams, owners, held = [], [], 0
        if grams:
            yield packed(grams, np.array(owners, dtype=np.int64))
        give_back()

    def packed(grams: list[np.ndarray], owners: np.ndarray) -> pa.RecordBatch:
        flat = np.concatenate(grams)
        owner = np.repeat(np.arange(len(owners)), [len(g) for g in grams])
        bucket = (mix(flat) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        flat, owner, bucket = flat[order], owner[order], bucket[order]
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        out = []
        for b in np.flatnonzero(np.diff(cuts)):
            part = owner[cuts[b] : cuts[b + 1]]
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            counts = np.diff(np.append(starts, len(part))).astype(np.int32)
            out.append((int(b), flat[cuts[b] : cuts[b + 1]].tobytes(), owners[part[starts]].tobytes(), counts.tobytes()))
        kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
        columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else ((),) * 4, kinds)]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "grams", "keys", "counts"])

    return run


def _shared(table: pa.Table) -> pa.Table:
    """The n-grams of one bucket that at least two sets have: ``view_key, gram, owners``."""
    join = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), dtype=kind) for x in table[name]])
    gram, key = join("grams", np.uint64), np.repeat(join("keys", np.int64), join("counts", np.int32))
    order = np.lexsort((key, gram))
    gram, key = gram[order], key[order]
    new = np.concatenate(([True], (gram[1:] != gram[:-1]) | (key[1:] != key[:-1])))
    gram, key = gram[new], key[new]
    starts = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1])))
    owners = np.diff(np.append(starts, len(gram)))
    owners = np.repeat(owners, owners)
    keep = owners > 1
    give_back()
    return pa.table({"view_key": key[keep], "gram": gram[keep].view(np.int64), "owners": owners[keep]})


def _neighbourhoods(docs: DataFrame, sets: DataFrame, k: int, percent: int) -> DataFrame:
    """``node, component`` for every set that may have a partner; partners are in one component."""
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = int(total * _PART // _BUCKET_GRAMS) + 1
    shared = (
        docs.select("text")
        .mapInArrow(_dealt(k, percent, buckets), "bucket int, grams binary, keys binary, counts binary")
        .groupBy("bucket")
        .applyInArrow(_shared, "view_key long, gram long, owners long")
    )
    distinct = sets.where("n_shingles > 0").groupBy("set_key").agg(F.first("n_shingles").alias("n"), F.first("n_part").alias("n_part"))
    views = distinct.where(F.col("n") * 100 >= _SMALL * percent).select("set_key", "n", "n_part", F.col("set_key").alias("view_key")).union(
        distinct.where(F.col("n") <= _SMALL).select("set_key", "n", F.col("n").alias("n_part"), F.bitwise_not("set_key").alias("view_key"))
    )
    missing = F.floor(F.col("n") * (100 - percent) / 100)
    own = F.col("n_part") - F.size("found")
    regions = (
        shared.groupBy("view_key")
        .agg(F.array_sort(F.collect_list(F.struct("owners", "gram"))).alias("found"))
        .join(views, "view_key")
        .where(own <= missing)
        .select("set_key", F.explode(F.slice("found", F.lit(1), (missing + 1 - own).cast("int"))).alias("rare"))
        .select("set_key", F.col("rare.gram").alias("gram"))
    )
    regions = write_once(regions, "regions")
    hubs = regions.groupBy("gram").agg(F.min("set_key").alias("hub"), F.count("*").alias("members")).where("members > 1")
    edges = regions.join(hubs, "gram").select(F.col("set_key").alias("u"), F.col("hub").alias("v")).distinct()
    return connected_components(edges)


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the least set that links reach from it."""
    n = len(sets)
    size = np.array([len(s) for s in sets])
    grams, flat = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.concatenate(([0], np.cumsum(size)))
    marked = np.zeros(len(grams), dtype=bool)

    def common(p: int, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
        marked[at(p)] = True
        shared = np.add.reduceat(marked[flat], starts, dtype=np.int64)
        marked[at(p)] = False
        return shared

    own = flat
    at = lambda p: own[first[p] : first[p + 1]]
    # Order by distance to the largest set, the first pivot.
    pivot = int(np.argmax(size))
    shared = common(pivot, flat, first[:-1])
    away = 1 - shared / (size + size[pivot] - shared)
    order = np.argsort(away, kind="stable")
    near = away[order]
    flat = np.concatenate([own[first[i] : first[i + 1]] for i in order])
    starts = np.concatenate(([0], np.cumsum(size[order])))
    label = np.arange(n)
    reach = 1 - percent / 100 + 1e-9
    done = np.zeros(n, dtype=bool)
    while True:
        # Comparing every text outside the largest linked group settles all links between groups.
        largest = np.bincount(label, minlength=n).argmax()
        open_ = np.flatnonzero(~done & (label != largest))
        if not len(open_):
            return label
        p = int(open_[0]) if done.any() else pivot
        done[p] = True
        lo, hi = np.searchsorted(near, away[p] - reach), np.searchsorted(near, away[p] + reach, side="right")
        shared = common(p, flat[starts[lo] : starts[hi]], starts[lo:hi] - starts[lo])
        other = order[lo:hi]
        partner = other[100 * shared >= percent * (size[other] + size[p] - shared)]
        joined = np.unique(label[partner])
        label[np.isin(label, joined)] = joined.min()


def _wanted(rows: pa.Table | pa.RecordBatch, k: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Neighbourhood, key and n-grams of the rows whose text has the set that ``set_key`` names."""
    named = zip(rows["component"].to_pylist(), rows["set_key"].to_pylist())
    for words in words_of(rows["text"], lower=True):
        for s in _sets(words, k):
            component, key = next(named)
            if len(s) and _key(s) == key:
                yield component, key, s


def _packed(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(component, key, s.tobytes()) for component, key, s in _wanted(batch, k)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["component", "set_key", "grams"])

    return run


def _region_links(k: int, percent: int):
    """Links of one bin of neighbourhoods as ``u, v`` pairs of set keys, one pair for each set."""

    def run(table: pa.Table) -> pa.Table:
        found: dict[int, dict[int, np.ndarray]] = {}
        for component, key, s in _wanted(table, k):
            found.setdefault(component, {})[key] = s
        u, v = [], []
        for members in found.values():
            keys = list(members)
            u += keys
            v += [keys[i] for i in _linked(list(members.values()), percent)]
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return run


def near_duplicate_groups(docs: DataFrame, k: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  ``n_shingles`` counts the distinct runs of ``k`` words; a text of
    fewer words has its whole sequence as the only one.  ``component_id`` is
    the least ``doc_id`` that links reach.

    An empty, blank or NULL text has no n-grams and links with nothing.  Rows
    that repeat a ``doc_id`` are judged each by their own text.  A row without
    ``doc_id`` gets its count and a NULL component.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = write_once(docs.mapInArrow(_sizes(k), "doc_id long, n_shingles long, n_part long, set_key long"), "sets")
    known = sets.where("doc_id IS NOT NULL AND n_shingles > 0")
    near = write_once(_neighbourhoods(docs.where("doc_id IS NOT NULL"), known, k, percent), "near")
    first = known.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    chosen = first.join(near.withColumnRenamed("node", "set_key"), "set_key")
    total, work = F.sum("n"), F.sum("n").cast("double") * F.count("*")
    sizes = chosen.groupBy("component").agg(((total > _REGION_GRAMS) | (work > _REGION_WORK)).alias("large"))
    chosen = write_once(chosen.join(sizes, "component"), "chosen")
    large = F.col("large")
    bins = int((chosen.where(~large).agg(F.sum("n")).first()[0] or 0) // _BUCKET_GRAMS) + 1
    texts = keep_matching(docs, chosen.select("doc_id")).join(chosen.drop("n"), "doc_id")
    links = (
        texts.where(~large)
        .withColumn("bin", F.pmod(F.xxhash64("component"), F.lit(bins)))
        .groupBy("bin")
        .applyInArrow(_region_links(k, percent), "u long, v long")
    )
    if not chosen.where(large).isEmpty():
        members = texts.where(large).select("component", "set_key", "text").mapInArrow(_packed(k), "component long, set_key long, grams binary")
        links = links.union(links_by_regions(write_once(members.dropDuplicates(["set_key"]), "members"), percent))
    # Within a neighbourhood every set already points at one set of its group.
    groups = write_once(links, "links").join(first.select(F.col("set_key").alias("u"), "doc_id"), "u")
    least = groups.groupBy("v").agg(F.min("doc_id").alias("least"))
    linked = groups.join(least, "v").select(F.col("u").alias("set_key"), "least")
    return (
        sets.join(first.select("set_key", F.col("doc_id").alias("own")), "set_key", "left")
        .join(linked, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNull(), None)
            .when(F.col("n_shingles") == 0, F.col("doc_id"))
            .otherwise(F.coalesce("least", "own"))
            .alias("component_id"),
        )
    )


def near_duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
