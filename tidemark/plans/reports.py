"""Jobs that read a folder of input tables and return one report each.

Each ``*_job(spark, tables_dir)`` reads the parquet tables in ``tables_dir``
and returns a lazy DataFrame; nothing is collected.  The building blocks live
in ``tidemark.operators``; this module only composes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.flags import increment
from tidemark.operators import audits, batching, changes, filters, ledger, markers, ordering, ranking, topn, uploads
from tidemark.operators.rows import distinct_rows
from tidemark.plans import full_manifest as fm
from tidemark.plans import incremental as inc
from tidemark.schemas import (
    DATA_FILE_TYPES,
    END_PROCESS_MESSAGE,
    FILE_COLUMNS,
    INVENTORY_SCHEMA,
    MODES,
)
from tidemark.sources.tables import Tables, loaded_keys, scan_by_mode, scan_ledger_keys, union_ledgers

GROUP = ["mode", "district", "file_type"]
INVENTORY_COLUMNS = [f.name for f in INVENTORY_SCHEMA.fields]
MODE_FILE_COLUMNS = ["mode", *FILE_COLUMNS]


def _data_rows(inventory: DataFrame) -> DataFrame:
    """Distinct student and course-grade rows with a district and a time."""
    return distinct_rows(_all_data_rows(inventory))


def _all_data_rows(inventory: DataFrame) -> DataFrame:
    """Student and course-grade rows with a district and a time, repeats kept."""
    return filters.data_files(inventory).select(*MODE_FILE_COLUMNS)


# Scans and simple row operators ---------------------------------------------


def scan_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inventory row under the declared (checked) schema."""
    return Tables(spark, tables_dir).inventory()


def scan_by_mode_job(spark: SparkSession, tables_dir: str, mode: str = "import") -> DataFrame:
    """Inventory rows of one mode; its ledgers are resolved alongside."""
    return scan_by_mode(spark, tables_dir, mode).inventory


def scan_ledger_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``mode`` and ``key`` of every student-ledger row."""
    return scan_ledger_keys(Tables(spark, tables_dir).students())


def union_ledgers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of both ledgers with ledger and mode, duplicates kept."""
    t = Tables(spark, tables_dir)
    return union_ledgers(t.students(), t.grades())


def filter_file_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory rows of the three known file types, compared exactly."""
    return filters.filter_file_types(Tables(spark, tables_dir).inventory())


def exclude_districts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory rows outside the administrative districts and with a district."""
    return filters.exclude_districts(Tables(spark, tables_dir).inventory())


def increment_column_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's size plus one, NULL staying NULL and overflow failing."""
    inv = Tables(spark, tables_dir).inventory()
    return inv.select("mode", "key", "size", increment(F.col("size")).alias("size_plus_one"))


def ledger_anti_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-file rows whose key neither ledger of their mode holds (repeated rows kept)."""
    t = Tables(spark, tables_dir)
    rows = filters.filter_file_types(t.inventory(), DATA_FILE_TYPES)
    return ledger.ledger_anti_join(rows, loaded_keys(t.students(), t.grades())).select(*INVENTORY_COLUMNS)


# Marker pairing ---------------------------------------------------------------


def marker_interval_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data file with every distinct backing marker time."""
    inv = Tables(spark, tables_dir).inventory()
    pairs = markers.marker_interval_join(filters.data_files(inv).select(*MODE_FILE_COLUMNS), inv)
    return pairs.select(
        "mode", "district", "file_type", "file_name", "last_modified", "key", "size", "legacy_date"
    )


def eligible_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct data files with at least one backing marker, before choosing the newest."""
    inv = Tables(spark, tables_dir).inventory()
    return markers.backed_files(_data_rows(inv), inv).select(
        "mode", "district", "file_type", "file_name", "last_modified", "key", "size"
    )


def months_to_next_marker_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct data files with their next later marker and the month boundaries to it."""
    inv = Tables(spark, tables_dir).inventory()
    return markers.months_to_next_marker(_all_data_rows(inv), inv).select(
        "mode", "district", "file_type", "file_name", "last_modified", "key", "size", "next_marker", "months"
    )


def unbacked_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct data files no marker backs, with the reason."""
    inv = Tables(spark, tables_dir).inventory()
    return markers.unbacked_files(_all_data_rows(inv), inv).select(
        "mode", "district", "file_type", "file_name", "last_modified", "key", "size", "reason"
    )


def premature_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads made before a completion marker for the file was listed, with when one was, if ever."""
    t = Tables(spark, tables_dir)
    return uploads.premature_loads(t.inventory(), t.students(), t.grades())


def upload_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's uploads, closed by a marker or still open, with what they hold."""
    return uploads.upload_completeness(Tables(spark, tables_dir).inventory())


# Ranking and choosing ---------------------------------------------------------


def latest_per_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest data file per (mode, district, type), ignoring markers and ledgers."""
    inv = Tables(spark, tables_dir).inventory()
    winners = topn.latest_per_group(filters.data_files(inv).select(*MODE_FILE_COLUMNS), GROUP)
    return winners.select("mode", "district", "file_type", "file_name", "key", "last_modified", "size")


def latest_modified_per_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and latest time per (mode, district, data file type)."""
    inv = Tables(spark, tables_dir).inventory()
    rows = filters.filter_file_types(inv, DATA_FILE_TYPES).where(F.col("district").isNotNull())
    return audits.latest_modified_per_group(rows)


def recency_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct data-file rows numbered newest first within (mode, district, type)."""
    inv = Tables(spark, tables_dir).inventory()
    rows = distinct_rows(
        filters.filter_file_types(inv, DATA_FILE_TYPES).where(F.col("district").isNotNull()).select(*MODE_FILE_COLUMNS)
    )
    ranked = ranking.number_rows(rows, GROUP, ordering.newest_first(exclude=GROUP), "pos")
    return ranked.select(
        "mode", "district", "file_type", "file_name", "last_modified", "key", "size", F.col("pos").cast("int")
    )


def arrival_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed archive rows numbered oldest first within each district."""
    changed = inc.archive_changes(spark, tables_dir)
    ranked = ranking.number_rows(changed, ["district"], ordering.oldest_first(exclude=["district"]), "rank_row")
    return ranked.select(*FILE_COLUMNS, F.col("rank_row").cast("int"))


def partner_validity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the incremental manifest may choose a changed data file, or may not."""
    return changes.partner_validity(arrival_rank_job(spark, tables_dir))


def superseded_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files that a newer file of their mode, district and type has replaced, and by how many days."""
    rows = _data_rows(Tables(spark, tables_dir).inventory())
    newest = topn.running_max_newest_first(rows, GROUP, "newest")
    days = F.datediff("newest", "last_modified").alias("days_behind")
    return newest.where(F.col("last_modified") < F.col("newest")).select(*MODE_FILE_COLUMNS, "newest", days)


def wip_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups whose newest backed time is shared by several distinct files."""
    inv = Tables(spark, tables_dir).inventory()
    return audits.tied_newest(markers.backed_files(_all_data_rows(inv), inv))


# Manifest reports -------------------------------------------------------------


def manifest_counts_by_mode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows per mode and data file type, all six combinations present."""
    manifest = fm.full_manifest_job(spark, tables_dir)
    grid = spark.createDataFrame([(m, t) for m in MODES for t in DATA_FILE_TYPES], "bucket_type string, file_type string")
    counts = manifest.groupBy("bucket_type", "file_type").agg(F.count(F.lit(1)).alias("_n"))
    return grid.join(counts, on=["bucket_type", "file_type"], how="left").select(
        "bucket_type", "file_type", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_files")
    )


def run_status(manifest: DataFrame) -> DataFrame:
    """Per mode (all three present): manifest rows, and the end-of-process message when there are none."""
    spark = manifest.sparkSession
    modes = spark.createDataFrame([(m,) for m in MODES], "bucket_type string")
    counts = manifest.groupBy("bucket_type").agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return modes.join(counts, on="bucket_type", how="left").select(
        "bucket_type",
        n.alias("n_files"),
        F.when(n == 0, F.lit(END_PROCESS_MESSAGE)).alias("message"),
    )


def run_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_status(fm.full_manifest_job(spark, tables_dir))


def pending_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every backed, not yet loaded data file, summarised per (mode, district, type)."""
    t = Tables(spark, tables_dir)
    inv = t.inventory()
    rows = filters.exclude_districts(_data_rows(inv))
    pending = ledger.ledger_anti_join(markers.backed_files(rows, inv), loaded_keys(t.students(), t.grades()))
    return pending.groupBy(*GROUP).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.min("last_modified").alias("oldest_modified"),
        F.max("last_modified").alias("newest_modified"),
    )


def suppressed_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups whose winner is already loaded, so the manifest yields nothing for them."""
    t = Tables(spark, tables_dir)
    winners = fm.group_winners(t.inventory())
    loaded = ledger.keep_loaded(winners, t.students(), t.grades())
    return loaded.select("mode", "district", "file_type", "file_name", "key", "last_modified")


# Snapshot comparison ----------------------------------------------------------


def snapshot_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows new or altered since the earlier snapshot."""
    return inc.archive_changes(spark, tables_dir)


def removed_since_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the earlier snapshot the current archive listing no longer has."""
    t = Tables(spark, tables_dir)
    return changes.removed_rows(inc.archive_listing(t.inventory()), t.prior())


def changed_districts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed rows per district and type."""
    return changes.changed_districts(inc.archive_changes(spark, tables_dir))


def change_marker_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed data files paired with changed markers under the incremental rules."""
    return changes.change_marker_join(inc.archive_changes(spark, tables_dir))


# Audits -----------------------------------------------------------------------


def district_pair_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.district_pair_counts(Tables(spark, tables_dir).inventory())


def duplicate_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_listings(Tables(spark, tables_dir).inventory())


def ledger_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audits.ledger_orphans(t.inventory(), t.students(), t.grades())


def ledger_reloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audits.ledger_reloads(t.students(), t.grades())


def cross_mode_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.cross_mode_copies(Tables(spark, tables_dir).inventory())


def case_variant_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.case_variant_types(Tables(spark, tables_dir).inventory())


def approx_distinct_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.approx_distinct_files(Tables(spark, tables_dir).inventory())


def approx_size_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.approx_size_quantiles(Tables(spark, tables_dir).inventory())


# Work units -------------------------------------------------------------------

MESSAGE_COLUMNS = ["district", "file_name", "file_type", "last_modified", "key"]


def batch_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work units each dataset of the import manifest needs."""
    return batching.batch_count(fm.import_manifest_job(spark, tables_dir))


def assign_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch numbers for every manifest row, ordered by mode then district within a dataset."""
    manifest = batching.with_dataset(fm.full_manifest_job(spark, tables_dir))
    order = [F.col("bucket_type").asc_nulls_last(), F.col("district").asc_nulls_last()]
    return batching.assign_batches(manifest, order).select("dataset", "bucket_type", "district", "key", "batch_no")


def batch_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text tables of the batches of ``assign_batches_job``."""
    manifest = batching.with_dataset(fm.full_manifest_job(spark, tables_dir))
    order = [F.col("bucket_type").asc_nulls_last(), F.col("district").asc_nulls_last()]
    batched = batching.assign_batches(manifest, order)
    return batching.render_batches(batched, ["bucket_type", "district", "key"])


def batch_messages_job(spark: SparkSession, tables_dir: str, selector: str = "all") -> DataFrame:
    """Work units of the import manifest: student batches, then course-grade batches."""
    manifest = fm.import_manifest_job(spark, tables_dir)
    return batching.batch_messages(manifest, [F.col("district").asc_nulls_last()], MESSAGE_COLUMNS, selector)


def incremental_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work units of the incremental manifest, NULL district last within a dataset."""
    manifest = inc.incremental_manifest_job(spark, tables_dir)
    return batching.batch_messages(manifest, [F.col("district").asc_nulls_last()], MESSAGE_COLUMNS, "all")


# Operational reports ----------------------------------------------------------


def awaiting_marker_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups whose newest data file has no backing marker yet while an older one has.

    The manifest then hands out the older file; this report names both, so an
    operator can see which districts are waiting on a completion marker.
    """
    inv = Tables(spark, tables_dir).inventory()
    rows = filters.exclude_districts(filters.data_files(inv)).select(*MODE_FILE_COLUMNS)
    newest = topn.latest_per_group(rows, GROUP).select(
        *GROUP,
        F.col("key").alias("newest_key"),
        F.col("last_modified").alias("newest_modified"),
        F.col("file_name").alias("newest_file_name"),
        F.col("size").alias("newest_size"),
    )
    chosen = fm.group_winners(inv).select(
        *GROUP, F.col("key").alias("chosen_key"), F.col("last_modified").alias("chosen_modified"),
        F.col("file_name").alias("chosen_file_name"), F.col("size").alias("chosen_size"),
    )
    differs = ~(
        F.col("newest_key").eqNullSafe(F.col("chosen_key"))
        & F.col("newest_modified").eqNullSafe(F.col("chosen_modified"))
        & F.col("newest_file_name").eqNullSafe(F.col("chosen_file_name"))
        & F.col("newest_size").eqNullSafe(F.col("chosen_size"))
    )
    return newest.join(chosen, on=GROUP, how="inner").where(differs).select(
        *GROUP, "newest_key", "newest_modified", "chosen_key", "chosen_modified"
    )


def late_listings(inventory: DataFrame, min_days: int = 1) -> DataFrame:
    """Rows first listed more than ``min_days`` times 24 hours after their modification time.

    ``lag_days`` counts the whole days that passed.
    """
    lag = F.timestamp_diff("DAY", F.col("last_modified"), F.col("listed_at"))
    late = F.col("listed_at") > F.timestamp_add("DAY", F.lit(min_days), F.col("last_modified"))
    return inventory.where(late).select(
        "mode", "district", "file_type", "key", "last_modified", "listed_at", lag.cast("int").alias("lag_days")
    )


def late_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows listed more than a day after modification: how late a streaming run must accept rows."""
    return late_listings(Tables(spark, tables_dir).inventory())


def marker_lag_by_district(files_with_next: DataFrame, max_months: int = 6) -> DataFrame:
    """Per mode and district: how far data files are from their next marker.

    ``files_with_next`` is the output of ``markers.months_to_next_marker``.
    Counts files whose next marker is within ``max_months`` month
    boundaries, beyond it, or missing, and the largest lag seen.
    """
    months = F.col("months")
    return files_with_next.groupBy("mode", "district").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.count_if(months <= max_months).cast("bigint").alias("n_within_limit"),
        F.count_if(months > max_months).cast("bigint").alias("n_beyond_limit"),
        F.count_if(months.isNull()).cast("bigint").alias("n_no_marker"),
        F.max(months).alias("max_months"),
    )


def marker_lag_by_district_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which districts drift past the six-month marker limit, and by how much."""
    inv = Tables(spark, tables_dir).inventory()
    return marker_lag_by_district(markers.months_to_next_marker(_all_data_rows(inv), inv))
