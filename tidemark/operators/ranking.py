"""Row numbers and running totals that never put a whole group in one task.

A window over a group sorts that group in a single task; one district holding
a third of all rows would make that task hold a third of the data.  Here every
group is cut into buckets that follow its order.  A window runs inside each
(group, bucket) cell, and the totals of a group's earlier buckets, one small
row per cell, are added to it.

The bucket is a column of the data.  Nothing depends on partition numbers
staying the same between two reads of a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.stages import write_once


def running_total(
    df: DataFrame,
    partition_by: Sequence[str],
    bucket: str,
    order_by: Sequence[Column],
    amount: Column,
    name: str,
) -> DataFrame:
    """``df`` plus ``name``: the sum of ``amount`` over the earlier rows of the row's group.

    Rows are ordered by ``bucket`` and then ``order_by`` within each group;
    that order should be total.  NULL group values form one group.  Read
    ``df`` from a written table if it is costly or not deterministic: it is
    read twice.
    """
    cols = df.columns
    # Structs with NULL fields compare as equal, so one struct serves as join and window key.
    cells = df.withColumn("_cell", F.struct(*partition_by, bucket)).withColumn("_amount", amount.cast("bigint"))
    earlier = Window.partitionBy(*partition_by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        cells.groupBy("_cell")
        .agg(F.sum("_amount").alias("_sum"))
        .select("_cell", "_sum", *[F.col(f"_cell.{c}").alias(c) for c in (*partition_by, bucket)])
        .select("_cell", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy("_cell").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cells.join(before, "_cell")
        .withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
        .select(*cols, (F.col("_before") + F.col("_inside")).alias(name))
    )


def number_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    name: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``name``: ``row_number() - 1 + start`` over (partition_by, order_by).

    Equivalent to the window function; rows tied on ``order_by`` receive
    consecutive numbers in an unspecified order.  NULL group values form one
    group.  The rows are written once, with the number of the key range they
    fell into, and numbered from that table.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_spec = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    ranged = write_once(df.repartitionByRange(n, *sort_spec).withColumn("_range", F.spark_partition_id()), "ranged")
    numbered = running_total(ranged, partition_by, "_range", order_by, F.lit(1), name)
    return numbered.select(*df.columns, (F.col(name) + F.lit(start)).cast("bigint").alias(name))
