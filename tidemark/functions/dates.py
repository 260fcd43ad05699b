"""Calendar arithmetic on wall-clock (``timestamp_ntz``) times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(ts: Column) -> Column:
    """Months since year 0 of a wall-clock time: ``12 * year + month - 1``.

    Two times fall in the same calendar month exactly when their indexes are
    equal, which makes the index an equi-join key for month windows.
    """
    return F.year(ts) * 12 + F.month(ts) - 1


def month_boundary_diff(start: Column, end: Column) -> Column:
    """Number of calendar-month boundaries from ``start`` to ``end``.

    ``12 * (year(end) - year(start)) + month(end) - month(start)``: Jan 31 to
    Aug 1 is 7 and Jan 1 to Jul 31 is 6.  Unlike ``months_between`` it ignores
    the day of the month entirely.  NULL if either side is NULL.
    """
    return month_index(end) - month_index(start)
