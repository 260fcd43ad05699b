"""Cutting a manifest into labelled work units of at most ``size`` rows.

Downstream loaders take one work unit each.  A batch is a column value, not
a Spark partition: rows are numbered within their dataset in a fixed order
(``ranking.number_rows``, which splits a large dataset across tasks), and row
``i`` goes to batch ``i div size``.  Rendering a batch only ever groups the at
most ``size`` rows of that batch.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.ranking import number_rows
from tidemark.schemas import (
    BATCH_SIZE,
    COURSE_GRADE,
    COURSE_GRADES_DATASET,
    DATASET_OF_TYPE,
    STUDENT,
    STUDENTS_DATASET,
)
from tidemark.sources.stages import write_once

NULL_TEXT = "None"

# Message order of the datasets.
DATASET_ORDER = (STUDENTS_DATASET, COURSE_GRADES_DATASET)


def with_dataset(df: DataFrame) -> DataFrame:
    """Label student rows ``students`` and course-grade rows ``course_grades``."""
    return df.withColumn(
        "dataset",
        F.when(F.col("file_type") == STUDENT, F.lit(DATASET_OF_TYPE[STUDENT])).when(
            F.col("file_type") == COURSE_GRADE, F.lit(DATASET_OF_TYPE[COURSE_GRADE])
        ),
    ).where(F.col("dataset").isNotNull())


def assign_batches(
    df: DataFrame, order_by: Sequence[Column], size: int = BATCH_SIZE, dataset_col: str = "dataset"
) -> DataFrame:
    """``df`` plus ``batch_no`` and ``batch_row`` (position within the batch, from 0).

    Rows are numbered from 0 within each dataset in ``order_by`` order, which
    should be total; row ``i`` is row ``i mod size`` of batch ``i div size``.
    ``df`` is written first, because finding key ranges reads it once more.
    """
    numbered = number_rows(write_once(df, "to_batch"), [dataset_col], order_by, "_position", start=0)
    position = F.col("_position").cast("bigint")
    return (
        numbered.withColumn("batch_no", F.floor(position / F.lit(size)).cast("bigint"))
        .withColumn("batch_row", (position % F.lit(size)).cast("bigint"))
        .drop("_position")
    )


def batch_label(dataset: Column, batch_no: Column) -> Column:
    return F.concat_ws("_", dataset, batch_no.cast("string"))


def render_batches(batched: DataFrame, columns: Sequence[str], dataset_col: str = "dataset") -> DataFrame:
    """One row per batch: ``dataset, batch_no, label, n_rows, payload``.

    ``payload`` is a text table: a header line of the column names, then one
    line per row in ``batch_row`` order, lines joined by a newline.  Each cell
    is left-padded with spaces to the widest cell of its column in the batch,
    header included, and cells are joined by one space.  NULL shows as
    ``None``; other values as Spark casts them to text.
    """
    in_batch = Window.partitionBy(dataset_col, "batch_no")
    cells = {c: F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in columns}
    widths = {c: F.greatest(F.lit(len(c)), F.max(F.char_length(cells[c])).over(in_batch)) for c in columns}
    lines = batched.select(
        dataset_col,
        "batch_no",
        "batch_row",
        F.concat_ws(" ", *[F.lpad(cells[c], widths[c], " ") for c in columns]).alias("_line"),
        F.concat_ws(" ", *[F.lpad(F.lit(c), widths[c], " ") for c in columns]).alias("_header"),
    )
    grouped = lines.groupBy(dataset_col, "batch_no").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first("_header").alias("_header"),
        F.array_sort(F.collect_list(F.struct("batch_row", "_line"))).alias("_lines"),
    )
    payload = F.concat_ws(
        "\n", F.col("_header"), F.array_join(F.transform("_lines", lambda x: x["_line"]), "\n")
    )
    return grouped.select(
        F.col(dataset_col).alias("dataset"),
        F.col("batch_no").cast("bigint").alias("batch_no"),
        batch_label(F.col(dataset_col), F.col("batch_no")).alias("label"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        payload.alias("payload"),
    )


def selected_datasets(selector: str) -> list[str]:
    """Datasets a selector asks for: a case-sensitive substring test.

    ``all`` selects both, ``students`` and ``course_grades`` one each;
    ``ALL``, ``student`` or a mode name select nothing.
    """
    chosen = []
    if "all" in selector or STUDENTS_DATASET in selector:
        chosen.append(STUDENTS_DATASET)
    if "all" in selector or COURSE_GRADES_DATASET in selector:
        chosen.append(COURSE_GRADES_DATASET)
    return chosen


def message_order(batches: DataFrame) -> DataFrame:
    """Sort batches into message order: student batches, then course-grade ones."""
    rank = F.when(F.col("dataset") == DATASET_ORDER[0], F.lit(0)).otherwise(F.lit(1))
    return batches.orderBy(rank, F.col("batch_no"))


def batch_messages(
    manifest: DataFrame,
    order_by: Sequence[Column],
    columns: Sequence[str],
    selector: str = "all",
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Work units of a manifest for the datasets ``selector`` asks for, in message order."""
    chosen = selected_datasets(selector)
    rows = with_dataset(manifest).where(F.col("dataset").isin(chosen) if chosen else F.lit(False))
    rendered = render_batches(assign_batches(rows, order_by, size), columns)
    return message_order(rendered)


def batch_count(manifest: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Per dataset (both always present): ``n_rows`` and ``n_batches = ceil(n_rows / size)``."""
    spark: SparkSession = manifest.sparkSession
    names = spark.createDataFrame([(d,) for d in DATASET_ORDER], "dataset string")
    counts = with_dataset(manifest).groupBy("dataset").agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return names.join(counts, on="dataset", how="left").select(
        "dataset",
        n.alias("n_rows"),
        ((n + F.lit(size - 1)) / F.lit(size)).cast("bigint").alias("n_batches"),
    )


def read_messages(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows inside batch messages: ``label, row_no`` (from 0) and the columns of ``schema``.

    Only ``label`` and ``payload`` of ``messages`` are used.  All lines of a
    payload have the header's length and all cells of a column end at the same
    place, so cells are cut by position: spaces and line breaks inside them do
    no harm.  Leading spaces cannot be told from padding and are lost, and the
    text ``None`` comes back as NULL.  A payload that ``render_batches`` did not
    write with these columns fails.
    """
    names = schema.fieldNames()
    header = F.substring_index("payload", "\n", 1)
    # Each group is one header cell with its padding and the space before it.
    layout = "^" + "".join(f"( *{re.escape(name)})" if i == 0 else f"( +{re.escape(name)})" for i, name in enumerate(names)) + "$"
    ends = F.array(*[F.char_length(F.regexp_extract("_header", layout, i + 1)) for i in range(len(names))])
    width = F.char_length("_header")
    n_rows = (F.char_length("payload") - width) / (width + 1)
    wrong = ~F.col("_header").rlike(layout) | (n_rows != F.floor(n_rows)) | (n_rows < 1)
    checked = F.when(wrong, F.raise_error(F.concat(F.lit("not a batch message: "), F.coalesce("label", F.lit("no label"))))).otherwise(n_rows.cast("int"))
    lines = (
        messages.select("label", "payload", header.alias("_header"))
        .select("label", "payload", width.alias("_width"), ends.alias("_widths"), checked.alias("_n"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("row_no"))
        .withColumn("_line", F.substring("payload", (F.col("row_no") + 1) * (F.col("_width") + 1) + 1, F.col("_width")))
    )
    cells, start = [], F.lit(1)
    for i, field in enumerate(schema):
        cell = F.ltrim(F.substring("_line", start, F.col("_widths")[i]))
        cells.append(F.when(cell != NULL_TEXT, cell).cast(field.dataType).alias(field.name))
        start = start + F.col("_widths")[i]
    return lines.select("label", "row_no", *cells)
