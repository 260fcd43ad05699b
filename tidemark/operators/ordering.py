"""The row orders the manifests use, in two equivalent spellings.

Each order exists as a sort specification (for numbering rows) and as a struct
whose ``min`` picks the same first row (for top-1 as an aggregate, which Spark
pre-aggregates map-side, so even a very large group never has to be sorted in
one task).  Spark compares structs field by field with NULL lowest, which the
field choices below rely on.

The business rules fix the leading keys; the trailing ones are this
package's tie-break so that every run, and every engine, picks the same row
among distinct rows that the rules leave tied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tie-break columns after the business keys: ascending by code point, NULL last.
TIE_BREAK = ("key", "file_name", "file_type", "district")


def _tie_break(exclude: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in TIE_BREAK if c not in exclude]


def newest_first(exclude: Sequence[str] = ()) -> list[Column]:
    """Newest time first (NULL time before all), then the larger size (NULL largest)."""
    return [F.col("last_modified").desc_nulls_first(), F.col("size").desc_nulls_first(), *_tie_break(exclude)]


def newest_first_struct(exclude: Sequence[str] = (), carry: Sequence[str] = ()) -> Column:
    """A struct whose minimum is the first row under ``newest_first``.

    ``carry`` names further columns to bring along with the winner.
    """
    fields = [
        # Both fall as the column grows and are NULL, the lowest value, where it is.
        (F.expr("TIMESTAMP_NTZ'9999-12-31 23:59:59'") - F.col("last_modified")).alias("_age"),
        F.bitwise_not(F.col("size")).alias("_smallness"),
    ]
    ties = [c for c in TIE_BREAK if c not in exclude]
    for c in ties:
        fields += [F.col(c).isNull().alias(f"_no_{c}"), F.col(c)]
    fields += [F.col(c) for c in carry if c not in ties and c not in exclude]
    return F.struct(*fields)


def oldest_first(exclude: Sequence[str] = ()) -> list[Column]:
    """Arrival order: oldest time first (NULL time last), then the larger size (NULL largest)."""
    return [F.col("last_modified").asc_nulls_last(), F.col("size").desc_nulls_first(), *_tie_break(exclude)]
