"""Jobs around the manifests: repair, catalog tables, comparisons, and what became of single files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import batching, histories, repair
from tidemark.plans import full_manifest as fm
from tidemark.plans import incremental as inc
from tidemark.plans.reports import batch_messages_job
from tidemark.schemas import INCREMENTAL_SCHEMA, MANIFEST_COLUMNS, MODES
from tidemark.session import work_area
from tidemark.sources import catalog, versions
from tidemark.sources.tables import INVENTORY_TABLE, Tables, table_path


def write_repaired(inventory: DataFrame, folder: str) -> DataFrame:
    """Write the repaired inventory as the inventory table of the new ``folder`` and read it back.

    ``full_manifest_job(spark, tables_dir, inventory_dir=folder)`` then runs on it.
    """
    repaired = repair.repair_inventory(inventory)
    path = table_path(folder, INVENTORY_TABLE)
    repaired.write.parquet(path)
    return inventory.sparkSession.read.schema(repaired.schema).parquet(path)


def repair_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inventory row with its district and file type repaired, where manifests can read it."""
    folder = work_area(spark, "repaired_inventory", versions.new_version_id())
    return write_repaired(Tables(spark, tables_dir).inventory(), folder)


def read_batch_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files to load, read back from the label and text of the import manifest's batch messages."""
    sent = batch_messages_job(spark, tables_dir).select("label", "payload")
    return batching.read_messages(sent, INCREMENTAL_SCHEMA)


def archive_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of the archive's objects, over the earlier snapshot and the current listing."""
    t = Tables(spark, tables_dir)
    return histories.version_history(inc.archive_listing(t.inventory()), t.prior())


def reload_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded files to load again."""
    t = Tables(spark, tables_dir)
    return histories.files_to_reload(t.inventory(), t.students(), t.grades())


def file_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every uploaded data file stands."""
    t = Tables(spark, tables_dir)
    winners = fm.group_winners(t.inventory())
    return histories.file_status(t.inventory(), winners, t.students(), t.grades())


def compare_manifests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive's full manifest beside its incremental one."""
    t = Tables(spark, tables_dir)
    full = fm.mode_manifest(t.inventory(), t.students(), t.grades(), inc.ARCHIVE)
    return histories.compare_manifests(full, inc.incremental_manifest(inc.frozen_archive(spark, t.inventory()), t.prior()))


def manifests_from_catalog(spark: SparkSession, database: str = "default") -> DataFrame:
    """Both manifests from the catalog tables of all modes, in order of manifest, mode and district."""
    modes = [catalog.read_mode_tables(spark, mode, database) for mode in MODES]
    every = lambda table: reduce(DataFrame.unionByName, [getattr(m, table) for m in modes])
    full = fm.full_manifest(every("inventory"), every("students"), every("grades"))
    archive = inc.archive_listing(modes[MODES.index(inc.ARCHIVE)].inventory)
    incremental = inc.incremental_manifest(archive, catalog.read_prior_table(spark, database))
    both = full.select(F.lit("full").alias("manifest"), *MANIFEST_COLUMNS).unionByName(
        incremental.select(F.lit("incremental").alias("manifest"), F.lit(inc.ARCHIVE).alias("bucket_type"), *incremental.columns)
    )
    return both.orderBy("manifest", "bucket_type", F.col("district").asc_nulls_last(), "file_type")


def catalog_manifests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the inputs as catalog tables, one set per mode, and run both manifests from their names."""
    catalog.save_mode_tables(Tables(spark, tables_dir), work_area(spark, "catalog"))
    return manifests_from_catalog(spark)
