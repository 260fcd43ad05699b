"""Write-once versions under a fixed location, made current by a commit record.

Replacing the contents of a folder in place is not atomic: an overwrite first
deletes the old files, so a job stopped part-way leaves readers with nothing
or with half a result, and object stores have no atomic rename.  Instead each
write goes to a new folder ``<root>/data/<version>-<attempt>`` and, only once
the write has succeeded, a one-row commit record is added under
``<root>/_commits``.  Readers take the newest committed version.  A stopped
attempt leaves an uncommitted folder that no reader ever sees, and nothing is
ever deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class Version:
    version: str
    path: str
    n_rows: int | None = None


def new_version_id() -> str:
    """A version id that sorts by creation time and is unique per call."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def batch_version_id(batch_id: int) -> str:
    """Version id of a streaming micro-batch: zero-padded so text order is numeric order."""
    return f"{batch_id:012d}"


def _commits_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def attempt_path(root: str, version: str) -> str:
    """A fresh data folder for one write attempt of ``version``."""
    return f"{root.rstrip('/')}/data/{version}-{uuid.uuid4().hex[:8]}"


def every_attempt(root: str, table: str) -> str:
    """A pattern for ``table`` in the folders of all write attempts, uncommitted ones included."""
    return f"{root.rstrip('/')}/data/*/{table}"


def commit(spark: SparkSession, root: str, version: Version) -> None:
    """Make ``version`` visible to readers by adding its commit record."""
    record = spark.range(0, 1, 1, 1).select(
        F.lit(version.version).alias("version"),
        F.lit(version.path).alias("path"),
        F.lit(version.n_rows).cast("bigint").alias("n_rows"),
        F.localtimestamp().alias("committed_at"),
    )
    record.write.mode("errorifexists").json(f"{_commits_path(root)}/{version.version}-{uuid.uuid4().hex[:8]}")


def _read_commits(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def committed_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """All commit records under ``root``, or None when nothing was committed yet."""
    return _read_commits(spark, _commits_path(root))


def latest(spark: SparkSession, root: str, before: str | None = None) -> Version | None:
    """The newest committed version, optionally only those older than ``before``."""
    commits = committed_versions(spark, root)
    if commits is None:
        return None
    if before is not None:
        commits = commits.where(F.col("version") < F.lit(before))
    row = commits.agg(
        F.max("version").alias("version"),
        F.max_by("path", "version").alias("path"),
        F.max_by("n_rows", "version").alias("n_rows"),
    ).first()
    if row is None or row["version"] is None:
        return None
    return Version(row["version"], row["path"], row["n_rows"])


def write_version(
    spark: SparkSession,
    root: str,
    write: Callable[[str], int | None],
    version: str | None = None,
) -> Version:
    """Run ``write(path)`` into a fresh folder, then commit it as ``version``.

    ``write`` performs the Spark write and may return the number of rows it
    wrote, which is kept in the commit record.
    """
    version = version or new_version_id()
    path = attempt_path(root, version)
    n_rows = write(path)
    result = Version(version, path, n_rows)
    commit(spark, root, result)
    return result
