"""Odd rows in operators on whole documents, and the pipeline from end to end.  All rows are made up."""

from __future__ import annotations

import random
import uuid

import pytest
from pyspark.sql import functions as F
from tidemark.llm import mixing, sharding, surrogates


def replaced(spark, *texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("_key", F.lit("own"))
    rows = surrogates.replace_personal_data(df, "secret").orderBy("doc_id").collect()
    assert all(r["_key"] == "own" for r in rows)
    return [r.text for r in rows]


def test_shapes_with_too_few_surrogates_grow(spark):
    # Made-up entities: nothing to change in the first two, and every one-letter mailbox taken.
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = ["password=***", "mail ___@example.com now", *(f"{c}@example.com" for c in letters)]
    got = replaced(spark, *texts)
    assert len(set(got)) == len(texts) and not set(got) & set(texts)
    assert got[0].startswith("password=") and got[1].endswith("___@example.com now") and all(t.endswith("@example.com") for t in got[2:])


def test_a_surname_alone_means_the_same_person(spark):
    first, second = replaced(spark, "Mr. John Doe came. Mr. Doe left. MRS. DOE stayed.", "Mr. James Doe and Mr. John Roe")
    john, surname = first.split()[1], first.split()[2]
    assert first == f"Mr. {john} {surname} came. Mr. {surname} left. MRS. {surname.upper()} stayed."
    assert second.split()[2] == surname and second.split()[5] == john and second.split()[1] != john and second.split()[6] != surname


ODD = [("a", None, None), (None, "a", None), (None, None, "a b"), (None, None, "a b"), ("a", "a", ""), ("b", "a", "c " * 3000), ("b", None, "one")]


@pytest.mark.parametrize("job", [sharding.shard_documents, mixing.mix_documents])
def test_rows_that_differ_only_in_where_a_null_stands_stay_apart(spark, job):
    df = spark.createDataFrame([(*r, "own") for r in ODD], "source string, lang string, text string, _key string")
    got = [tuple(r)[:4] for r in job(df).collect()]
    if job is sharding.shard_documents:
        assert sorted(got, key=repr) == sorted(((*r, "own") for r in ODD), key=repr)
    else:
        assert {(None, "a", None, "own"), ("a", None, None, "own")} <= set(got)


def test_a_source_of_few_words_gets_its_share(spark):
    rows = [(1, "big", 10_000), (2, "small", 3), (3, None, 0)]
    got = {r.key: r for r in mixing.take_words(spark.createDataFrame(rows, "key long, source string, size long")).collect()}
    assert got[2].taken == round(got[2].target) == 9 and got[3].taken == 0
    alone = mixing.take_words(spark.createDataFrame([(1, "s", 3)], "key long, source string, size long")).collect()
    assert [r.taken for r in alone] == [3]


def text(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("bcdfglmnprst") + draw.choice("aeiou") for _ in range(3)) for _ in range(n))
