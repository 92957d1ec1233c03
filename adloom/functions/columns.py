"""General column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer


def prevent_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression to block predicate pushdown without changing its value.

    Spark pushes a filter below a plain projection by inlining the expression at every
    reference. It does not push a filter below a generator whose output the filter uses.
    """
    return explode_outer(array(expr))


def list_length(array_col: str) -> Column:
    """Return the size of an array column, or zero if it is null."""
    return F.expr(f"coalesce(array_size({array_col}), 0)")
