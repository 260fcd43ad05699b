"""Centroids, fingerprints and conversation repair against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import centroids, conversations, winnowing


def plain_clusters(rows, k, dims, scale, rounds):
    usable = {i: [math.floor(scale * x) for x in v] for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)}
    at = [usable[i] for i in sorted(usable, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((away(v, c), n) for n, c in enumerate(at))
    for _ in range(rounds):
        members = {n: [v for v in usable.values() if nearest(v)[1] == n] for n in range(len(at))}
        at = [[sum(x) // len(m) for x in zip(*m)] if (m := members[n]) else c for n, c in enumerate(at)]
    return {i: nearest(v)[::-1] for i, v in usable.items()}, at


@pytest.mark.parametrize("k", [1, 5, 40])
def test_clusters_equal_comparing_all_centroids(spark, k):
    draw = random.Random(k)
    # Few different values, so that distances tie; some rows are unusable.
    rows = [(i, [draw.choice([-1.5, -0.26, 0.0, 0.3, 2.0]) for _ in range(4)]) for i in range(60)]
    rows += [(100, None), (101, [1.0] * 3), (102, [1.0, None, 1.0, 1.0]), (103, [1.0, math.nan, 1.0, 1.0]), (104, [math.inf] * 4), (105, []), (106, rows[0][1])]
    vectors = spark.createDataFrame(rows, "id long, vector array<float>").withColumn("cluster", F.lit("clash")).repartition(3)
    # Components are floats, so the plain version rounds them alike.
    rounded = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    expected, at = plain_clusters(rounded, k, 4, 64, 3)
    assigned, found = centroids.cluster_vectors(vectors, k=k, dims=4)
    assert {r.id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    assert found == at
    assert centroids.cluster_vectors(vectors.limit(0), k=k, dims=4)[0].count() == 0


def plain_winnow(text, k, window, value):
    words = (text or "").split()
    hashed = [value[tuple(words[i : i + k])] for i in range(max(1, len(words) - k + 1))] if words else []
    chosen = set()
    for start in range(max(1, len(hashed) - window + 1) if hashed else 0):
        part = hashed[start : start + window]
        chosen.add(max((-h, i) for i, h in enumerate(part, start + 1))[1])
    return {(hashed[i - 1], i) for i in chosen}


def test_fingerprints_choose_the_last_least_hash_of_each_window(spark):
    draw = random.Random(7)
    # Made-up texts of few words, so that grams repeat within a window.
    texts = [" ".join(draw.choice("abc") for _ in range(n)) for n in (0, 1, 2, 3, 9, 40, 400)] + [None, " \t\n", "  a\tb\n\nc a ", "名 簿 é 😀 x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = docs.select("id", winnowing.grams(winnowing.winnow(F.col("text"), k=3, window=4)).alias("grams")).collect()
    every = {tuple(w[i : i + 3]) for t in texts for w in [(t or "").split()] for i in range(max(1, len(w) - 2)) if w}
    one = spark.createDataFrame([(list(g),) for g in every], "words array<string>")
    one = one.select("words", winnowing.hashes(winnowing.winnow(F.array_join("words", " "), k=3))[0].alias("hash")).collect()
    signed = lambda h: h - (1 << 33) if h >> 32 else h
    value = {tuple(r.words): signed(r.hash) for r in one}
    assert {r.id: {(signed(g["hash"]), g["at"]) for g in r.grams} for r in rows} == {i: plain_winnow(t, 3, 4, value) for i, t in enumerate(texts)}


def test_a_shared_passage_leaves_a_common_hash(spark):
    word = lambda n: f"w{n}"
    shared = " ".join(map(word, range(12)))
    pairs = [(" ".join(map(word, range(100, 100 + n))) + " " + shared, shared + " " + " ".join(map(word, range(200, 230 - n)))) for n in range(30)]
    df = spark.createDataFrame(pairs + [("", None), ("a", "")], "a string, b string")
    alike = [r[0] for r in df.select(winnowing.likeness(*(winnowing.hashes(winnowing.winnow(F.col(c))) for c in "ab"))).collect()]
    assert all(0 < x < 1 for x in alike[:-2]) and alike[-2:] == [1.0, 0.0]


def plain_edits(initials, faults):
    """Dijkstra over all edit sequences, least cost and then least text first."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(queue)
        if i == len(initials) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        heapq.heappush(queue, (cost + 2, audit + "I", i, follow[last]))
        if i < len(initials):
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last))
            if faults[i] != "D":
                cut = faults[i] == "T"
                heapq.heappush(queue, (cost + 2 + cut, audit + "R", i + 1, follow[last]))
                if initials[i] == follow[last] or (last == "" and initials[i] == "s"):
                    heapq.heappush(queue, (cost + cut, audit + "K", i + 1, initials[i]))


def test_repairs_are_the_cheapest_and_first():
    for n in range(5):
        for initials in itertools.product("sua ", repeat=n):
            for faults in itertools.product(" DT", repeat=n):
                case = "".join(initials), "".join(faults)
                assert conversations.cheapest_edits(*case) == plain_edits(*case), case
    draw = random.Random(3)
    for n in (8, 12, 40):
        for _ in range(60):
            case = "".join(draw.choice("suauaua") for _ in range(n)), "".join(draw.choice("    DT") for _ in range(n))
            assert conversations.cheapest_edits(*case) == plain_edits(*case), case


def test_conversations_with_odd_rows(spark):
    # Made-up turns: a doubled one, a missing one, NULLs, a conversation without turns.
    rows = [
        (1, 0, "user", "Hi there.", "x"), (1, 0, "user", "Hi there.", "x"), (1, 3, "assistant", "And then", "x"),
        (2, None, None, None, "x"), (None, 1, "user", None, "x"), (3, 0, "system", "Be brief.", "x"), (3, 1, "user", "So?", "x"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    got = {r.conv_id: r for r in conversations.repair_conversations(df).collect()}
    assert len(got) == 4
    assert tuple(got[1])[1:8] == (2, 0, 1, 1, 1, 4, "DKK") or tuple(got[1])[1:8] == (2, 0, 1, 1, 1, 4, "KDK")
    assert [tuple(t) for t in got[1].repaired] == [("user", "Hi there."), ("assistant", "And then")]
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert (got[None].blank, got[None].audit) == (1, "D")
    assert (got[3].cost, got[3].audit, got[3].repaired[-1].role) == (2, "KKI", "assistant")
    assert conversations.repair_conversations(df.limit(0)).count() == 0
