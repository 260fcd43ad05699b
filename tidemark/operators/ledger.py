"""Matching rows against the load ledgers.

Ledger keys are matched exactly and NULL-safely (a NULL key matches a NULL
key), per mode.  A plain ``NOT IN`` would return nothing as soon as the ledger
held one NULL.  No broadcast is forced: the ledgers grow without bound, and
adaptive execution broadcasts a side only once it has measured it small.

When the rows to check are few (a manifest has at most one row per group),
``loaded_among`` first keeps only the ledger rows whose key is among them.
That semi join can broadcast the few keys and filter the ledger where it is
read, so the ledger itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.stages import write_once


def _key(mode_col: str) -> F.Column:
    """The ledger match key: struct equality treats a NULL key as equal to a NULL key."""
    return F.struct(F.col(mode_col).alias("mode"), F.col("key").alias("key"))


def _distinct_keys(loaded: DataFrame) -> DataFrame:
    # De-duplicating on the struct itself leaves the keys partitioned the way
    # the join needs them, so they are shuffled once.
    return loaded.select(_key("mode").alias("_lk")).distinct()


def ledger_anti_join(df: DataFrame, loaded: DataFrame, mode_col: str = "mode") -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among ``loaded`` keys of the same mode.

    ``loaded`` has columns ``mode`` and ``key`` (for example
    ``sources.loaded_keys``); repeated keys are fine.
    """
    return df.withColumn("_lk", _key(mode_col)).join(_distinct_keys(loaded), on="_lk", how="left_anti").drop("_lk")


def ledger_semi_join(df: DataFrame, loaded: DataFrame, mode_col: str = "mode") -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``loaded`` keys of the same mode."""
    return df.withColumn("_lk", _key(mode_col)).join(_distinct_keys(loaded), on="_lk", how="left_semi").drop("_lk")


def loaded_among(rows: DataFrame, students: DataFrame, grades: DataFrame, mode_col: str = "mode") -> DataFrame:
    """Distinct ``(mode, key)`` of either ledger that match a key of ``rows`` in the same mode."""
    wanted = rows.select(F.col(mode_col).alias("mode"), "key")
    ledger_rows = students.select("mode", "key").unionByName(grades.select("mode", "key"))
    return ledger_semi_join(ledger_rows, wanted).distinct()


def drop_loaded(rows: DataFrame, students: DataFrame, grades: DataFrame, mode_col: str = "mode") -> DataFrame:
    """Rows of a small result (such as manifest winners) whose key neither ledger of their mode holds.

    The rows are written first: with their size known, the planner can send
    them to the ledgers instead of shuffling the ledgers.
    """
    rows = write_once(rows, "winners")
    return ledger_anti_join(rows, loaded_among(rows, students, grades, mode_col), mode_col)


def keep_loaded(rows: DataFrame, students: DataFrame, grades: DataFrame, mode_col: str = "mode") -> DataFrame:
    """Rows of a small result whose key a ledger of their mode already holds; see ``drop_loaded``."""
    rows = write_once(rows, "winners")
    return ledger_semi_join(rows, loaded_among(rows, students, grades, mode_col), mode_col)
