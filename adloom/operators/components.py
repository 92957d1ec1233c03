"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). The number of edges
never grows, and the number of iterations is logarithmic in the length of the longest path.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from adloom.operators.keyed import null_safe_join, with_group_aggregates
from adloom.runtime import StagedDataFrame


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return one edge from each node (``high``) to its component's minimum node (``low``).

    ``edges`` has the ``scope`` columns, which namespace the node IDs, and the IDs ``high`` and
    ``low`` with ``high > low``. The minimum node of a component has no row of its own.
    """
    current = StagedDataFrame(edges.select(*scope, "high", "low").distinct(), "edges")
    while not _is_star_forest(current.rows, scope):
        previous = current
        current = StagedDataFrame(
            _small_star(_large_star(previous.rows, scope), scope), "edges"
        )
        previous.release()
    return current.rows


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(*scope, col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    joined = null_safe_join(
        edges, min_neighbours.withColumnRenamed("node", "low"), [*scope, "low"], "left"
    )
    return joined.selectExpr(*scope, "high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = with_group_aggregates(
        edges, [*scope, "high"], F.min("low").alias("lowest")
    )
    star_edges = joined.selectExpr(
        *scope, "if(low = lowest, high, low) AS high", "lowest AS low"
    )
    return star_edges.distinct()


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        *scope, "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy(*scope, "node").agg(
        expr("any(has_lower) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
