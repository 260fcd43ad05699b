"""Column expressions built only from Spark's built-in functions."""

from tidemark.functions.dates import month_boundary_diff, month_index
from tidemark.functions.flags import increment, number_as_boolean, validity_flag

__all__ = ["increment", "month_boundary_diff", "month_index", "number_as_boolean", "validity_flag"]
