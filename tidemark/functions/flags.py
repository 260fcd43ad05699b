"""Small scalar helpers: validity flags, truth values of numbers, increments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"
INVALID = "invalid"

_LONG_MAX = 9223372036854775807


def validity_flag(condition: Column, if_true: str = VALID, otherwise: str = INVALID) -> Column:
    """Two-way label; a NULL condition takes the ``otherwise`` branch."""
    return F.when(condition, F.lit(if_true)).otherwise(F.lit(otherwise))


def number_as_boolean(number: Column) -> Column:
    """Truth value of a number: non-zero is true, NULL stays NULL."""
    return number != 0


def increment(number: Column) -> Column:
    """``number + 1`` as a 64-bit integer; NULL stays NULL.

    Overflow raises an error whatever the session's ANSI setting, instead of
    wrapping around to a negative number.
    """
    n = number.cast("bigint")
    return F.when(n == F.lit(_LONG_MAX), F.raise_error(F.lit("increment overflows a 64-bit integer"))).otherwise(
        n + F.lit(1)
    )
