"""Scans of the inventory, the earlier snapshot and the two load ledgers.

Every scan declares its schema and checks the stored one first (a parquet
footer read, no rows), so a renamed or retyped column fails fast with its
name instead of surfacing as NULLs deep inside a plan.  Only the columns a
caller selects are read: parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import (
    FILE_COLUMNS,
    INVENTORY_SCHEMA,
    LEDGER_SCHEMA,
    SNAPSHOT_SCHEMA,
    check_mode,
)

INVENTORY_TABLE = "file_inventory"
PRIOR_TABLE = "file_inventory_prior"
STUDENT_LEDGER_TABLE = "loaded_students"
GRADE_LEDGER_TABLE = "loaded_grades"

# Ledger labels used where rows of both ledgers are combined.
STUDENT_LEDGER = "students"
GRADE_LEDGER = "grades"


class SchemaMismatch(ValueError):
    """A stored table lacks a required column or holds it with another type."""


def check_schema(actual: T.StructType, required: T.StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` naming each required column that is missing or mistyped."""
    present = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in required.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name!r}")
        elif present[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {present[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_checked(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Read parquet at ``path`` under ``schema`` after checking the schema that is stored there now."""
    check_schema(spark.read.parquet(path).schema, schema, table)
    return spark.read.schema(schema).parquet(path)


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def scan_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inventory row, unchanged, under the declared schema."""
    return read_checked(spark, table_path(tables_dir, INVENTORY_TABLE), INVENTORY_SCHEMA, INVENTORY_TABLE)


def scan_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier snapshot of the archive listing (six columns)."""
    return read_checked(spark, table_path(tables_dir, PRIOR_TABLE), SNAPSHOT_SCHEMA, PRIOR_TABLE)


def scan_ledger(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """All rows of one load ledger under the declared schema."""
    return read_checked(spark, table_path(tables_dir, table), LEDGER_SCHEMA, table)


def scan_ledger_keys(ledger: DataFrame) -> DataFrame:
    """Only ``mode`` and ``key`` of a ledger, repeated and NULL keys kept."""
    return ledger.select("mode", "key")


def union_ledgers(students: DataFrame, grades: DataFrame) -> DataFrame:
    """Both ledgers' keys, labelled by ledger, duplicates kept."""
    return scan_ledger_keys(students).select(F.lit(STUDENT_LEDGER).alias("ledger"), "mode", "key").unionByName(
        scan_ledger_keys(grades).select(F.lit(GRADE_LEDGER).alias("ledger"), "mode", "key")
    )


def loaded_keys(students: DataFrame, grades: DataFrame) -> DataFrame:
    """``(mode, key)`` already loaded, from either ledger, repeats kept.

    A file's key repeats once per loaded record; the ledger joins
    de-duplicate these map-side before they shuffle.
    """
    return scan_ledger_keys(students).unionByName(scan_ledger_keys(grades))


@dataclass(frozen=True)
class ModeTables:
    """The inventory rows and both ledgers that belong to one mode."""

    mode: str
    inventory: DataFrame
    students: DataFrame
    grades: DataFrame


def scan_by_mode(spark: SparkSession, tables_dir: str, mode: str = "import") -> ModeTables:
    """Inventory rows (six file columns) and ledgers of ``mode``.

    An unknown mode raises ``ValueError`` before anything is read.
    """
    check_mode(mode)
    inv = scan_inventory(spark, tables_dir).where(F.col("mode") == mode)
    return ModeTables(
        mode=mode,
        inventory=inv.select(*FILE_COLUMNS),
        students=scan_ledger(spark, tables_dir, STUDENT_LEDGER_TABLE).where(F.col("mode") == mode),
        grades=scan_ledger(spark, tables_dir, GRADE_LEDGER_TABLE).where(F.col("mode") == mode),
    )


@dataclass(frozen=True)
class Tables:
    """Lazily scanned input tables of one folder."""

    spark: SparkSession
    tables_dir: str

    def inventory(self) -> DataFrame:
        return scan_inventory(self.spark, self.tables_dir)

    def prior(self) -> DataFrame:
        return scan_prior(self.spark, self.tables_dir)

    def students(self) -> DataFrame:
        return scan_ledger(self.spark, self.tables_dir, STUDENT_LEDGER_TABLE)

    def grades(self) -> DataFrame:
        return scan_ledger(self.spark, self.tables_dir, GRADE_LEDGER_TABLE)
