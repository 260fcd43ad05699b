"""What the text operators send between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tidemark.llm.jaccard_join import _dealt
from tidemark.sources.stages import keep_matching, write_once


def test_rows_without_a_match_are_dropped_however_many_keys_there_are(spark):
    keys = write_once(spark.range(0, 3_600_000, 3).withColumnRenamed("id", "doc_id"), "keys")
    kept = keep_matching(spark.range(3_600_000).withColumnRenamed("id", "doc_id"), keys)
    assert kept.where("doc_id % 3 = 0").count() == 1_200_000
    assert kept.where("doc_id % 3 > 0").count() < 2_400_000 / 20


def test_no_keys_match_nothing(spark):
    keys = write_once(spark.range(0), "keys")
    assert keep_matching(spark.range(100), keys).count() == 0


def test_packed_rows_stay_full_with_many_buckets():
    # Invented texts of 500 words each, in batches of one text.
    batches = [pa.record_batch({"text": [" ".join(f"w{t * 500 + i}" for i in range(500))]}) for t in range(400)]
    rows = [n for out in _dealt(4, 85, 300)(iter(batches)) for n in (len(g.as_py()) // 8 for g in out["grams"])]
    assert sum(rows) > 400 * 497 * 0.25
    assert np.mean(rows) > 32
