"""The input tables as lasting catalog tables, one set per mode.

A table's contents are written to a new folder, and the table is then pointed
at it.  So readers find the old contents or the new ones, and nothing is
added to or deleted from what was there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.schemas import FILE_COLUMNS, INVENTORY_SCHEMA, LEDGER_SCHEMA, MODES, SNAPSHOT_SCHEMA, check_mode
from tidemark.sources import versions
from tidemark.sources.tables import GRADE_LEDGER_TABLE, INVENTORY_TABLE, PRIOR_TABLE, STUDENT_LEDGER_TABLE, ModeTables, Tables, check_schema


def table_name(mode: str, table: str, database: str = "default") -> str:
    """The catalog name of one of a mode's tables; an unknown mode raises ``ValueError``."""
    return f"{database}.{check_mode(mode)}_{table}"


def save_table(df: DataFrame, name: str, location: str) -> None:
    """Make ``df`` the contents of table ``name``, in a new folder under ``location``."""
    spark = df.sparkSession
    path = versions.attempt_path(location, versions.new_version_id())
    df.write.parquet(path)
    if spark.catalog.tableExists(name):
        check_schema(spark.table(name).schema, df.schema, name)
        quoted = path.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)


def save_mode_tables(tables: Tables, location: str, database: str = "default") -> None:
    """Save the listing and both ledgers of every mode, and the earlier snapshot of the archive."""
    sources = {INVENTORY_TABLE: tables.inventory(), STUDENT_LEDGER_TABLE: tables.students(), GRADE_LEDGER_TABLE: tables.grades()}
    for mode in MODES:
        for table, df in sources.items():
            save_table(df.where(df["mode"] == mode), table_name(mode, table, database), f"{location}/{mode}_{table}")
    save_table(tables.prior(), table_name("archive", PRIOR_TABLE, database), f"{location}/archive_{PRIOR_TABLE}")


def _read(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    table = spark.table(name)
    check_schema(table.schema, schema, name)
    return table.select(*schema.fieldNames())


def read_mode_tables(spark: SparkSession, mode: str, database: str = "default") -> ModeTables:
    """The listing (all columns) and both ledgers of ``mode``, found by name.

    An unknown mode raises ``ValueError`` before anything is read.
    """
    return ModeTables(
        mode=check_mode(mode),
        inventory=_read(spark, table_name(mode, INVENTORY_TABLE, database), INVENTORY_SCHEMA),
        students=_read(spark, table_name(mode, STUDENT_LEDGER_TABLE, database), LEDGER_SCHEMA),
        grades=_read(spark, table_name(mode, GRADE_LEDGER_TABLE, database), LEDGER_SCHEMA),
    )


def read_prior_table(spark: SparkSession, database: str = "default") -> DataFrame:
    """The earlier snapshot of the archive listing."""
    return _read(spark, table_name("archive", PRIOR_TABLE, database), SNAPSHOT_SCHEMA).select(*FILE_COLUMNS)
