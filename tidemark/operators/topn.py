"""Top-1 per group as an aggregate instead of a window.

``row_number() = 1`` over a window sorts each whole group in one task, which
fails when one district holds a large share of all rows.  ``min`` of an
ordering struct gives the same row, and Spark computes it as a partial
aggregate on every map task before the shuffle, so each task sends at most
one row per group it has seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import newest_first_struct


def latest_per_group(df: DataFrame, group_cols: Sequence[str], drop_null_time: bool = False) -> DataFrame:
    """The newest row of each group: latest time, then largest size (NULL largest).

    Rows with a NULL time sort first, as the newest.  With
    ``drop_null_time=True`` a group whose first row has a NULL time yields
    nothing; otherwise that row is returned.  Ties between distinct rows are
    broken by the package tie-break (``ordering.TIE_BREAK``).
    """
    carry = [c for c in df.columns if c not in group_cols]
    best = df.groupBy(*group_cols).agg(
        F.min(newest_first_struct(exclude=group_cols, carry=carry)).alias("_best")
    )
    out = best.select(*group_cols, *[F.col("_best")[c].alias(c) for c in carry])
    if drop_null_time:
        out = out.where(F.col("last_modified").isNotNull())
    return out.select(*df.columns)


def running_max_newest_first(df: DataFrame, group_cols: Sequence[str], name: str = "final_max") -> DataFrame:
    """``df`` plus the running maximum of ``last_modified``, rows ordered newest first.

    With NULL times first (as the newest) the running maximum over the
    default frame is NULL on rows with a NULL time and the group's latest time
    on every dated row.  So it is a grouped ``max`` joined back by group,
    instead of a window that would sort each whole group in one task.  NULL
    group values form one group.
    """
    alias = [f"_g{i}" for i in range(len(group_cols))]
    latest = df.groupBy(*group_cols).agg(F.max("last_modified").alias("_group_max"))
    latest = latest.select(*[F.col(c).alias(a) for c, a in zip(group_cols, alias)], "_group_max")
    cond = [F.col(c).eqNullSafe(F.col(a)) for c, a in zip(group_cols, alias)]
    joined = df.join(latest, on=cond, how="left")
    value = F.when(F.col("last_modified").isNotNull(), F.col("_group_max"))
    return joined.select(*df.columns, value.alias(name))
