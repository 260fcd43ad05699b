"""Intermediate tables written to the shared work area and read back.

Writing a stage cuts its lineage with data that every executor can read, so a
lost executor costs the tasks it ran and nothing before them.  It also gives
the planner the stage's true size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_area

# Size of the bitmap that stands for the keys of a join; the most is 64 MB.
_BITS_PER_KEY = 32
_MOST_BITS = 2**29


def write_once(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` as a parquet table in a new folder of the work area, read back with the same schema."""
    spark = df.sparkSession
    path = work_area(spark, "stages", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def mark_matching(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """``df`` plus the boolean ``name``, which is false only where no row of ``keys`` has the same values.

    ``keys`` is a written table with some columns of ``df``.  Every task gets a
    bitmap of their hashes, so ``df`` stays where it is however many keys there
    are.  A few rows without a match are marked too, since hashes can meet in a
    bit: about one in ``_BITS_PER_KEY``, and more only once the bitmap has
    reached ``_MOST_BITS``.
    """
    bits = max(1, min(keys.count() * _BITS_PER_KEY, _MOST_BITS))
    spot = F.pmod(F.xxhash64(*[F.col(c).cast(keys.schema[c].dataType) for c in keys.columns]), F.lit(bits)) + 1
    bitmap = (
        keys.select(spot.alias("_spot"))
        .groupBy(F.bitmap_bucket_number("_spot").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_spot")).alias("_bits"))
    )
    at = F.bitmap_bit_position("_spot")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    return (
        df.select("*", spot.alias("_spot"))
        .withColumn("_bucket", F.bitmap_bucket_number("_spot"))
        .join(F.broadcast(bitmap), "_bucket", "left")
        .select(*[F.col(c) for c in df.columns], F.coalesce(is_set, F.lit(False)).alias(name))
    )


def keep_matching(df: DataFrame, keys: DataFrame) -> DataFrame:
    """``df`` without most of the rows that a later join with ``keys`` would drop, which spares them a shuffle.

    See ``mark_matching``; no row with a match is lost.
    """
    return mark_matching(df, keys, "_matches").where("_matches").drop("_matches")
