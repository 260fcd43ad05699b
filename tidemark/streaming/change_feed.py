"""Archive rows that are new or altered since an earlier snapshot, reported as they stream in.

Each arriving archive row (three known types, six file columns) is checked
against the earlier snapshot, a static table, with a NULL-safe stream-static
anti join; rows with an equal snapshot row are not changes.  A row listed
again later, in the same or another micro-batch, is reported once: the
de-duplication keeps every reported row in the streaming state store, which
Spark partitions by row hash across the cluster and checkpoints with the
stream's progress.  Output goes to a file sink whose commit log makes each
batch visible exactly once.

Use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) for large change sets so
that state lives on local disk rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.changes import comparable
from tidemark.schemas import FILE_COLUMNS, SNAPSHOT_SCHEMA

ARCHIVE = "archive"


def change_feed(rows: DataFrame, previous: DataFrame) -> DataFrame:
    """Streaming change set of archive ``rows`` against the static ``previous`` snapshot.

    Rows are compared as one struct column, whose equality treats NULL fields
    as equal, both in the anti join and in the cross-batch de-duplication.
    """
    row = F.struct(*[F.col(c) for c in FILE_COLUMNS]).alias("_row")
    current = comparable(rows.where(F.col("mode") == ARCHIVE)).select(row)
    known = comparable(previous).select(row).distinct()
    changed = current.join(known, on="_row", how="left_anti").dropDuplicates(["_row"])
    return changed.select("_row.*")


def start_change_feed(
    rows: DataFrame,
    previous: DataFrame,
    output_path: str,
    checkpoint_location: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Write the change feed to parquet at ``output_path``, checkpointed at ``checkpoint_location``."""
    writer = (
        change_feed(rows, previous)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_location)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_change_feed(spark: SparkSession, output_path: str) -> DataFrame:
    """The changes reported so far (only batches the sink has committed)."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(output_path)
