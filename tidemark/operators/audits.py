"""Data-quality reports on the inventory and the ledgers.

They explain why a manifest looks the way it does: repeated listings, keys
loaded but no longer listed, files loaded twice, objects copied between
modes, file types that only miss by case or spaces, rows a manifest must
ignore, and how large the per-district pairing of the inventory would be.
All are grouped aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.rows import distinct_rows
from tidemark.schemas import INVENTORY_SCHEMA, KNOWN_FILE_TYPES, MODES
from tidemark.sources.tables import GRADE_LEDGER, STUDENT_LEDGER

INVENTORY_COLUMNS = [f.name for f in INVENTORY_SCHEMA.fields]


def duplicate_listings(inventory: DataFrame) -> DataFrame:
    """Rows listed at least twice, identical in all columns (NULL equals NULL), with ``n_copies``."""
    row = F.struct(*[F.col(c) for c in INVENTORY_COLUMNS]).alias("_row")
    return (
        inventory.groupBy(row)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select(*[F.col("_row")[c].alias(c) for c in INVENTORY_COLUMNS], "n_copies")
    )


def _labelled(students: DataFrame, grades: DataFrame, *cols: str) -> DataFrame:
    return students.select(F.lit(STUDENT_LEDGER).alias("ledger"), *cols).unionByName(
        grades.select(F.lit(GRADE_LEDGER).alias("ledger"), *cols)
    )


def ledger_orphans(inventory: DataFrame, students: DataFrame, grades: DataFrame) -> DataFrame:
    """Ledger keys with no inventory row of the same mode and exactly that key."""
    records = (
        _labelled(students, grades, "mode", "key")
        .where(F.col("key").isNotNull())
        .groupBy("ledger", "mode", "key")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    listed = inventory.where(F.col("key").isNotNull()).select("mode", "key").distinct()
    return records.join(listed, on=["mode", "key"], how="left_anti").select("ledger", "mode", "key", "n_records")


def ledger_reloads(students: DataFrame, grades: DataFrame) -> DataFrame:
    """Keys loaded in two or more load runs, with the first and last load time."""
    return (
        _labelled(students, grades, "mode", "key", "load_id", "loaded_at")
        .where(F.col("key").isNotNull())
        .groupBy("ledger", "mode", "key")
        .agg(
            F.countDistinct("load_id").alias("n_loads"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("n_loads") >= 2)
        .select("ledger", "mode", "key", F.col("n_loads").cast("bigint"), "first_loaded", "last_loaded")
    )


def cross_mode_copies(inventory: DataFrame) -> DataFrame:
    """Keys listed under two or more modes, with the sorted distinct ``modes``."""
    return (
        inventory.where(F.col("key").isNotNull())
        .select("key", "mode")
        .distinct()
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_modes"), F.array_sort(F.collect_list("mode")).alias("modes"))
        .where(F.col("n_modes") >= 2)
        .select("key", F.col("n_modes").cast("bigint"), "modes")
    )


def normalized_type(file_type: F.Column) -> F.Column:
    """A file type with edge white space removed and lower-cased."""
    return F.lower(F.regexp_replace(file_type, r"^\s+|\s+$", ""))


def case_variant_types(inventory: DataFrame) -> DataFrame:
    """Stored file types that are a known type only after trimming and lower-casing."""
    known = list(KNOWN_FILE_TYPES)
    return (
        inventory.where(F.col("file_type").isNotNull() & ~F.col("file_type").isin(known))
        .groupBy("file_type")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("normalized", normalized_type(F.col("file_type")))
        .where(F.col("normalized").isin(known))
        .select("file_type", "normalized", F.col("n_rows").cast("bigint"))
    )


def rejection_reason() -> F.Column:
    """Why a manifest ignores a row, or NULL when it can use it (first reason that applies)."""
    return (
        F.when(~F.coalesce(F.col("file_type").isin(list(KNOWN_FILE_TYPES)), F.lit(False)), F.lit("unknown_type"))
        .when(F.col("district").isNull(), F.lit("null_district"))
        .when(F.col("last_modified").isNull(), F.lit("null_time"))
    )


def with_rejection_reason(inventory: DataFrame) -> DataFrame:
    """Every inventory row with ``reason`` (NULL for usable rows)."""
    return inventory.select("mode", "district", "file_type", "key", "last_modified", rejection_reason().alias("reason"))


def district_pair_counts(inventory: DataFrame) -> DataFrame:
    """Per mode and district: rows, and rows in the district's full outer self-join.

    Computed from counts alone; the pairs are never formed.  A non-NULL
    district pairs every row with every row (``n * n``); NULL districts match
    nothing and appear once unmatched on each side (``2 * n``).
    """
    n = F.col("n_rows")
    return (
        inventory.groupBy("mode", "district")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "mode",
            "district",
            n.cast("bigint").alias("n_rows"),
            F.when(F.col("district").isNull(), n * 2).otherwise(n * n).cast("bigint").alias("n_pairs"),
        )
    )


def latest_modified_per_group(data_rows: DataFrame) -> DataFrame:
    """Per (mode, district, file_type): rows and the latest non-NULL time."""
    return data_rows.groupBy("mode", "district", "file_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.max("last_modified").alias("latest_modified")
    )


def tied_newest(candidates: DataFrame) -> DataFrame:
    """Groups where two or more distinct candidate rows share the newest time."""
    per_time = (
        distinct_rows(candidates)
        .groupBy("mode", "district", "file_type", "last_modified")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    newest = per_time.groupBy("mode", "district", "file_type").agg(
        F.max(F.struct("last_modified", "n")).alias("_newest")
    )
    return newest.select(
        "mode",
        "district",
        "file_type",
        F.col("_newest.last_modified").alias("latest_modified"),
        F.col("_newest.n").cast("bigint").alias("n_candidates"),
    ).where(F.col("n_candidates") >= 2)


def modes_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(m,) for m in MODES], "mode string")


def approx_distinct_files(inventory: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per mode: an estimate of distinct non-NULL keys (HyperLogLog++, ``rsd`` relative error)."""
    est = inventory.groupBy("mode").agg(F.approx_count_distinct("key", rsd=rsd).alias("_n"))
    return modes_frame(inventory.sparkSession).join(est, on="mode", how="left").select(
        "mode", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("approx_files")
    )


def approx_size_quantiles(inventory: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per mode and known type: approximate median and 90th percentile of non-NULL sizes.

    The answers are sizes that occur in the group, with rank error at most
    ``1 / accuracy`` of the group's row count.
    """
    q = F.percentile_approx("size", [0.5, 0.9], accuracy)
    return (
        inventory.where(F.col("size").isNotNull() & F.col("file_type").isin(list(KNOWN_FILE_TYPES)))
        .groupBy("mode", "file_type")
        .agg(q.alias("_q"))
        .select(
            "mode",
            "file_type",
            F.col("_q")[0].cast("bigint").alias("p50_size"),
            F.col("_q")[1].cast("bigint").alias("p90_size"),
        )
    )
