"""Row filters and projections of the inventory.

Text compares exactly everywhere: ``'Student'``, ``'student '`` and
``'course_grades'`` are not data files, and ``'OPSADMIN'`` is not an excluded
district.  Each filter is a plain predicate, so Spark pushes it into the
parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import DATA_FILE_TYPES, EXCLUDED_DISTRICTS, KNOWN_FILE_TYPES


def filter_file_types(df: DataFrame, types: Sequence[str] = KNOWN_FILE_TYPES) -> DataFrame:
    """Rows whose ``file_type`` is exactly one of ``types``; NULL is dropped."""
    return df.where(F.col("file_type").isin(list(types)))


def exclude_districts(df: DataFrame, excluded: Sequence[str] = EXCLUDED_DISTRICTS) -> DataFrame:
    """Rows with a district that is not NULL and not exactly one of ``excluded``."""
    return df.where(F.col("district").isNotNull() & ~F.col("district").isin(list(excluded)))


def data_files(df: DataFrame) -> DataFrame:
    """Student and course-grade rows with a district and a modification time.

    These are the rows a manifest can choose from.
    """
    return filter_file_types(df, DATA_FILE_TYPES).where(
        F.col("district").isNotNull() & F.col("last_modified").isNotNull()
    )


def project_manifest(df: DataFrame, mode_col: str = "mode") -> DataFrame:
    """The six manifest columns, with the mode renamed ``bucket_type``."""
    return df.select(
        F.col(mode_col).alias("bucket_type"),
        "district",
        "file_name",
        "file_type",
        "last_modified",
        "key",
    )
