"""Cluster linked nodes using union-find within a task and connected components across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count

from adloom.operators.components import connected_components
from adloom.runtime import stage_join_side


class UnionFind:
    """Disjoint sets over the integers in ``range(size)``.

    Lets a task merge its edges locally and emit one edge per node, however many pairs it found.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``node`` in each node's connected component.

    ``edges`` has the columns ``node`` and ``root``.
    """
    canonical_edges = edges.filter("node != root").selectExpr(
        "greatest(node, root) AS high", "least(node, root) AS low"
    )
    components = connected_components(canonical_edges, scope=[]).selectExpr(
        "high AS node", "low AS component_id"
    )
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component_id", coalesce("component_id", "node"))


def keep_representatives(
    df: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Deduplicate ``df``, keeping rows whose ID equals their ``component_id`` in ``components``.

    All columns are preserved. If several rows share a representative ID, only one is kept. Rows
    with a null ID belong to no component and are all kept. The join covers only IDs with rows to
    drop, so no text is shuffled as long as there are few of them.
    """
    is_representative = bool_or(col(id_column) == col("component_id"))
    id_stats = components.groupBy(id_column).agg(
        is_representative.alias("stays"), count("*").alias("rows")
    )
    duplicate_ids = stage_join_side(
        id_stats.filter("NOT stays OR rows > 1").drop("rows"), "duplicates"
    )
    deduplicated = df.join(
        duplicate_ids.filter("stays"), id_column, "left_semi"
    ).dropDuplicates([id_column])
    result = df.join(duplicate_ids, id_column, "left_anti").unionByName(deduplicated)
    return result.to(df.schema.toNullable())
