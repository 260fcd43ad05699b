"""Put documents into shards of even row counts that keep linked documents together.

Balanced label propagation: every document starts in a random shard.  In each
round the documents of a linked group look at where the group's members are
and ask for the shard that most of them share.  Every shard has a quota of
rows; requests are served group by group, unlinked documents last, and whoever
finds a shard full takes the next free place elsewhere.  A group that is larger
than a shard asks for as few shards as can hold it.

Column expressions and joins only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import row_key, unused
from tidemark.operators.ranking import running_total
from tidemark.sources.stages import write_once

LAW = "rows"
_ROWS_PER_BUCKET = 50_000


def _settle(wishes: DataFrame, shards: int, total: int, buckets: int) -> DataFrame:
    """``key, link, shard, slot``: every row in its wished shard while there is room, else in a free slot."""
    # Linked rows have the lower buckets, so unlinked ones make room first.
    bucket = F.pmod(F.xxhash64("link"), F.lit(buckets)) + F.when(F.col("linked"), 0).otherwise(buckets)
    placed = running_total(wishes.withColumn("_bucket", bucket), ["wish"], "_bucket", [F.col("link"), F.col("key")], F.lit(1), "at")
    counts = {r.wish: r.n for r in wishes.groupBy("wish").agg(F.count("*").alias("n")).collect()}
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    wished = [counts.get(s, 0) for s in range(shards)]
    over, free, before_over, before_free = 0, 0, [], []
    for q, n in zip(quota, wished):
        before_over.append(over)
        before_free.append(free)
        over, free = over + max(n - q, 0), free + max(q - n, 0)
    listed = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    mine = lambda values, shard: F.get(listed(values), shard)
    spare = mine(before_over, F.col("wish")) + F.col("at") - mine(quota, F.col("wish"))
    # The last shard whose free slots begin at or before this place among the spare rows.
    starts = [(b, s) for s, b in enumerate(before_free) if quota[s] > wished[s]]
    other = F.lit(0)
    if starts:
        begins = listed([b for b, _ in starts])
        other = F.get(listed([s for _, s in starts]), F.size(F.filter(begins, lambda b: b <= F.col("_spare"))) - 1).cast("int")
    fits = F.col("at") < mine(quota, F.col("wish"))
    return (
        placed.withColumn("_spare", spare)
        .withColumn("_other", other)
        .select(
            "key",
            "link",
            "linked",
            F.when(fits, F.col("wish")).otherwise(F.col("_other")).cast("int").alias("shard"),
            F.when(fits, F.col("at"))
            .otherwise(mine(wished, F.col("_other")) + F.col("_spare") - mine(before_free, F.col("_other")))
            .alias("slot"),
        )
    )


def place_in_shards(rows: DataFrame, shards: int = 40, rounds: int = 2) -> DataFrame:
    """``key, shard, slot`` for each row of ``rows`` (``key, link``).

    Rows with the same ``link`` are linked; NULL links with nothing.  Row
    counts of shards differ by one at most, and ``slot`` runs from 0 without
    gaps in each shard.
    """
    sizes = rows.where("link IS NOT NULL").groupBy("link").agg((F.count("*") > 1).alias("linked"))
    start = F.pmod(F.xxhash64("key", F.lit("shard")), F.lit(shards)).cast("int")
    placed = rows.join(sizes, "link", "left").select("key", F.coalesce("link", F.xxhash64("key")).alias("link"), F.coalesce("linked", F.lit(False)).alias("linked"), start.alias("shard"))
    placed = write_once(placed, "shards")
    total = placed.count()
    buckets = total // (_ROWS_PER_BUCKET * shards) + 8
    for _ in range(rounds):
        votes = placed.where("linked").groupBy("link", "shard").agg(F.count("*").alias("n"))
        favourite = votes.groupBy("link").agg(
            F.max_by("shard", F.struct("n", -F.col("shard"))).alias("favourite"), F.ceil(F.sum("n") * shards / total).alias("parts")
        )
        # A group that no shard can hold asks for as many neighbouring shards as it needs.
        part = F.pmod(F.xxhash64("key", F.lit("part")), F.col("parts"))
        wish = F.coalesce((F.col("favourite") + part) % shards, F.col("shard")).cast("int")
        wishes = placed.join(favourite, "link", "left").select("key", "link", "linked", wish.alias("wish"))
        placed = write_once(_settle(write_once(wishes, "wishes"), shards, total, buckets), "shards")
    return placed.select("key", "shard", "slot")


def _text(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``docs`` plus ``shard`` and ``slot``; documents of equal text are linked.

    Input columns of those names are replaced, all others pass through.  A
    NULL text counts as an empty one.
    """
    docs = docs.drop("shard", "slot")
    key, columns = unused(docs, "_key"), [f"`{c}`" for c in docs.columns]
    keyed = docs.withColumn(key, row_key(docs))
    placed = place_in_shards(keyed.select(F.col(key).alias("key"), F.xxhash64(_text(F.col("text"))).alias("link")), shards)
    # Rows equal in every column share a key; one of them is written to each of their places.
    places = placed.groupBy(F.col("key").alias(key)).agg(F.collect_list(F.struct("shard", "slot")).alias("places"))
    once = keyed.dropDuplicates([key]).join(places.withColumnRenamed("places", unused(keyed, "_places")), key)
    return once.select(*columns, F.inline(unused(keyed, "_places")))


def shard_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and the checksum of its text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = _text(F.col("text"))
    key = F.struct("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = place_in_shards(docs.select(key.alias("key"), F.xxhash64(text).alias("link")))
    return placed.select("key.*", F.lit(LAW).alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
