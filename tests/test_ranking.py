"""Distributed row numbers equal ``row_number()`` over a window, whatever the skew."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import number_rows
from tidemark.operators.topn import latest_per_group

GROUPS = st.sampled_from(["hot", "hot", "hot", "b", "c", None])
ROWS = st.lists(
    st.tuples(GROUPS, st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 10_000)),
    min_size=0,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.sampled_from([1, 3, 8]))
def test_number_rows_equals_window(spark, rows, parts):
    df = spark.createDataFrame([(g, t, i) for i, (g, t, _) in enumerate(rows)], "g string, t int, id int")
    order = [F.col("t").desc_nulls_first(), F.col("id").asc()]
    got = sorted((tuple(r) for r in number_rows(df, ["g"], order, "n", num_partitions=parts).collect()), key=repr)
    w = Window.partitionBy("g").orderBy(*order)
    want = sorted((tuple(r) for r in df.withColumn("n", F.row_number().over(w)).collect()), key=repr)
    assert got == want


def test_number_rows_start_and_empty(spark):
    df = spark.createDataFrame([], "g string, t int")
    assert number_rows(df, ["g"], [F.col("t")], "n", start=0).count() == 0
    one = spark.createDataFrame([("a", 1), ("a", 2)], "g string, t int")
    assert sorted(r["n"] for r in number_rows(one, ["g"], [F.col("t")], "n", start=0).collect()) == [0, 1]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_latest_per_group_equals_first_row(spark, rows):
    import datetime as dt

    data = [
        ("m", g, "student", f"f{i}", None if t is None else dt.datetime(2024, 1, 1 + t), f"k{i % 7}", s if i % 4 else None)
        for i, (g, t, s) in enumerate(rows)
        if g is not None
    ]
    schema = (
        "mode string, district string, file_type string, file_name string, "
        "last_modified timestamp_ntz, key string, size bigint"
    )
    df = spark.createDataFrame(data, schema)
    group = ["mode", "district", "file_type"]
    got = sorted((tuple(r) for r in latest_per_group(df, group).collect()), key=repr)
    w = Window.partitionBy(*group).orderBy(
        F.col("last_modified").desc_nulls_first(),
        F.col("size").desc_nulls_first(),
        F.col("key").asc_nulls_last(),
        F.col("file_name").asc_nulls_last(),
    )
    want = sorted(
        (tuple(r) for r in df.withColumn("_p", F.row_number().over(w)).where("_p = 1").drop("_p").collect()),
        key=repr,
    )
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_running_max_equals_window(spark, rows):
    import datetime as dt

    from tidemark.operators.topn import running_max_newest_first

    data = [(g, None if t is None else dt.datetime(2024, 1, 1 + t), s) for g, t, s in rows]
    df = spark.createDataFrame(data, "g string, last_modified timestamp_ntz, size bigint")
    w = Window.partitionBy("g").orderBy(F.col("last_modified").desc_nulls_first(), F.col("size").desc_nulls_first())
    want = sorted((tuple(r) for r in df.withColumn("final_max", F.max("last_modified").over(w)).collect()), key=repr)
    got = sorted((tuple(r) for r in running_max_newest_first(df, ["g"]).collect()), key=repr)
    assert got == want


def test_hot_group_spans_several_tasks(spark):
    # Made-up skew: one group holds 90% of the rows.
    rows = [("hot" if i % 10 else f"g{i}", i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, t int")
    numbered = number_rows(df, ["g"], [F.col("t")], "n", num_partitions=8)
    per_task = numbered.where("g = 'hot'").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) >= 4
    assert max(r["count"] for r in per_task) < 0.5 * 3600
    hot = sorted(r["n"] for r in numbered.where("g = 'hot'").collect())
    assert hot == list(range(1, 3601))


def test_no_row_is_lost_when_columns_lie_outside_the_order(spark):
    # Large enough that a key range is cut from a sample and not from all rows.
    df = spark.range(40_000).select(
        (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("o"), F.concat(F.lit("row "), F.col("id")).alias("note")
    )
    rows = number_rows(df, ["g"], [F.col("o")], "n", start=0, num_partitions=8).toPandas()
    assert len(rows) == 40_000 and rows["note"].nunique() == 40_000
    for _, part in rows.groupby("g"):
        assert sorted(part["n"]) == list(range(len(part)))
        assert part.sort_values("o")["n"].is_monotonic_increasing
