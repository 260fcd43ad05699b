"""The full manifest: which uploaded files to load next.

For each mode, district and data file type, the manifest names the newest
data file that a completion marker backs, unless that file has already been
loaded.  Steps:

1. Keep student and course-grade rows with a district and a time, outside
   the administrative districts.
2. Keep files some marker backs (``markers.backed_files``: a month-keyed
   equi-join against per-month marker maxima, no pairing).
3. Take the newest file per (mode, district, type): latest time, then
   largest size with NULL largest (``topn.latest_per_group``: a partial
   aggregate, no window).
4. Drop winners whose key either ledger of that mode already holds.  This
   happens after step 3 on purpose: a loaded winner leaves its group empty and
   no older file takes its place.  The ledgers are first filtered to the
   winners' keys (``ledger.drop_loaded``), so they are read but not shuffled
   when the winners are few enough to broadcast.

The plan has no self-join and no window.  Its shuffles are a small aggregate
over markers and the grouping of step 3, both pre-aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import filters, ledger, markers, topn
from tidemark.schemas import EXCLUDED_DISTRICTS, FILE_COLUMNS, MANIFEST_COLUMNS, MAX_MARKER_MONTHS, check_mode
from tidemark.sources.tables import Tables, scan_inventory

GROUP = ("mode", "district", "file_type")


def manifest_candidates(
    inventory: DataFrame,
    excluded: Sequence[str] = EXCLUDED_DISTRICTS,
    max_months: int = MAX_MARKER_MONTHS,
) -> DataFrame:
    """Marker-backed data files outside ``excluded`` districts (steps 1-2)."""
    files = filters.exclude_districts(filters.data_files(inventory), excluded).select("mode", *FILE_COLUMNS)
    return markers.backed_files(files, inventory, scope=("mode",), max_months=max_months)


def group_winners(
    inventory: DataFrame,
    excluded: Sequence[str] = EXCLUDED_DISTRICTS,
    max_months: int = MAX_MARKER_MONTHS,
) -> DataFrame:
    """The newest backed file per (mode, district, file_type), before any ledger (steps 1-3)."""
    return topn.latest_per_group(manifest_candidates(inventory, excluded, max_months), GROUP)


def full_manifest(
    inventory: DataFrame,
    students: DataFrame,
    grades: DataFrame,
    excluded: Sequence[str] = EXCLUDED_DISTRICTS,
    max_months: int = MAX_MARKER_MONTHS,
) -> DataFrame:
    """The manifest of every mode present in ``inventory``.

    ``students`` and ``grades`` are the two ledgers (at least ``mode`` and
    ``key``).  Returns ``bucket_type, district, file_name, file_type,
    last_modified, key``, one row per (mode, district, type) to load.
    """
    winners = group_winners(inventory, excluded, max_months)
    unloaded = ledger.drop_loaded(winners, students, grades)
    return filters.project_manifest(unloaded).select(*MANIFEST_COLUMNS)


def mode_manifest(
    inventory: DataFrame,
    students: DataFrame,
    grades: DataFrame,
    mode: str,
    excluded: Sequence[str] = EXCLUDED_DISTRICTS,
    max_months: int = MAX_MARKER_MONTHS,
) -> DataFrame:
    """The manifest of one mode, from that mode's inventory and ledger rows only."""
    check_mode(mode)

    def only(df: DataFrame) -> DataFrame:
        return df.where(F.col("mode") == mode)

    return full_manifest(only(inventory), only(students), only(grades), excluded, max_months)


def full_manifest_job(spark: SparkSession, tables_dir: str, inventory_dir: str | None = None) -> DataFrame:
    """Full manifest of all three modes from the tables in ``tables_dir``.

    ``inventory_dir`` names another folder to take the inventory from, such as a repaired one.
    """
    t = Tables(spark, tables_dir)
    return full_manifest(scan_inventory(spark, inventory_dir or tables_dir), t.students(), t.grades())


def import_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipped entry point: the manifest of mode ``import`` alone."""
    t = Tables(spark, tables_dir)
    return mode_manifest(t.inventory(), t.students(), t.grades(), "import")
