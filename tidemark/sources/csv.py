"""CSV manifests that read back unchanged, and publishing them as one file at a fixed place.

Lines are built with column expressions, because Spark's CSV writer does not
quote fields with edge spaces.  A field is quoted if it holds a comma, a double
quote, a line break or edge spaces, or is an empty string; NULL is an empty
field.  Times keep their microseconds.  There is always a header, also for an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources import versions

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
PUBLISHED_FILE = "manifest.csv"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def _cell(field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    timed = isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType))
    text = F.date_format(value, TIMESTAMP_FORMAT) if timed else value.cast("string")
    needs_quotes = text.rlike(r'(?s)[",\r\n]|\A\s|\s\z') | (text == "")
    return F.when(text.isNull(), "").when(needs_quotes, _quoted(text)).otherwise(text)


def write_csv(df: DataFrame, path: str, order_by: Sequence[Column] = ()) -> int:
    """Write ``df`` as one CSV file with a header into the new folder ``path``.

    Rows are sorted by ``order_by``.  The single output file is made by a
    one-partition shuffle, so the stages before it keep their parallelism;
    use it for bounded results such as a manifest.  Returns the row count,
    read back from the written file, which also proves that it parses.
    """
    spark = df.sparkSession
    order = F.struct(*[F.struct(c.isNull(), c) for c in order_by]) if order_by else F.lit(0)
    lines = df.select(F.lit(1).alias("_part"), order.alias("_order"), F.concat_ws(",", *map(_cell, df.schema.fields)).alias("value"))
    header = spark.range(1).select(
        F.lit(0).alias("_part"), F.lit(None).cast(lines.schema["_order"].dataType).alias("_order"), F.lit(",".join(df.columns)).alias("value")
    )
    whole = header.union(lines).repartition(1).sortWithinPartitions("_part", "_order").select("value")
    whole.write.mode("errorifexists").text(path)
    return read_csv(spark, path, df.schema).count()


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv``, from one folder or several, with the declared ``schema``."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def publish_csv(
    df: DataFrame,
    location: str,
    order_by: Sequence[Column] = (),
    on_written: Callable[[str], None] | None = None,
) -> versions.Version:
    """Publish ``df`` as the file ``manifest.csv`` in ``location``, replacing the previous one.

    The file is written to a hidden folder first and then renamed over the
    published one, so a reader sees the old file or the new one and nothing
    else.  ``on_written`` gets the hidden folder just before the rename.
    """
    spark = df.sparkSession
    version = versions.new_version_id()
    staged = f"{location.rstrip('/')}/_staged/{version}"
    n_rows = write_csv(df, staged, order_by)
    if on_written is not None:
        on_written(staged)
    target = f"{location.rstrip('/')}/{PUBLISHED_FILE}"
    _replace_with(spark, staged, target)
    return versions.Version(version, target, n_rows)


def _replace_with(spark: SparkSession, folder: str, target: str) -> None:
    """Rename the one data file in ``folder`` over ``target``."""
    jvm = spark._jvm
    fs = jvm.org.apache.hadoop.fs
    path = fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(fs.Path(path, "part-*"))
    (written,) = [f.getPath() for f in files]
    overwrite = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    overwrite[0] = fs.Options.Rename.OVERWRITE
    fs.FileContext.getFileContext(written.toUri(), spark._jsc.hadoopConfiguration()).rename(written, fs.Path(target), overwrite)


def read_published(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """What a reader of ``location`` sees."""
    return read_csv(spark, f"{location.rstrip('/')}/{PUBLISHED_FILE}", schema)
