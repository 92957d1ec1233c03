"""Near-duplicate embedding detection using a forest of random-projection spill trees.

See Liu et al., "An investigation of practical approximate nearest neighbor algorithms" (2004)
and Dasgupta and Sinha, "Randomized partition trees for exact nearest neighbor search" (2013).
Trees are derived from a seed, so nothing is fitted or broadcast and any task can recompute a path.

A dense cluster of near-duplicates shares a leaf in every tree. Its core is the set of vectors
within half the threshold angle of a chosen center, which are all linked by the triangle inequality.
These links are counted without pairwise comparison, so the cost is linear rather than quadratic.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, desc, expr, lit

from adloom.llm.batches import map_arrow_batches
from adloom.llm.unions import UnionFind, with_component_ids
from adloom.operators.keyed import null_safe_join, with_group_aggregates
from adloom.runtime import broadcast_if_small, stage_dataframe, staging

_PLANES_PER_LEVEL = 16
_MIN_DEPTH = 4
_MIN_TREES = 8
_MAX_CORES = 1024
_ROUTING_BATCH_BYTES = 1 << 20
_LEAF_KEY = ["length", "leaf"]
# Vectors and planes are quantized to multiples of 1 / _QUANTIZATION_SCALE for routing. This makes
# their dot products exact, so every task computes the same path regardless of summation order.
_QUANTIZATION_SCALE = 2.0**16

_IS_VALID_VECTOR = """id IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class Forest:
    """Spill trees that partition unit vectors by random hyperplanes through the origin.

    A vector whose projection is within ``spill`` standard deviations of a hyperplane is routed
    to both children.
    """

    trees: int
    depth: int
    spill: float = 0.1
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float,
        leaf_size: int,
        spill: float = 0.1,
    ) -> "Forest":
        """Create a forest with about ``leaf_size`` vectors per leaf and enough trees that a pair
        at the threshold shares a leaf with probability ``recall``. Closer pairs have higher recall.
        """
        child_fraction = (1 + math.erf(spill / math.sqrt(2))) / 2
        depth = max(
            _MIN_DEPTH,
            math.ceil(math.log(leaf_size / max(num_vectors, 1), child_fraction)),
        )
        miss_rate = max(
            1 - (1 - _separation_probability(threshold, spill)) ** depth, 1e-9
        )
        return cls(
            max(_MIN_TREES, math.ceil(math.log(1 - recall, miss_rate))), depth, spill
        )

    def route(
        self, unit_vectors: np.ndarray, tree: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route vectors through one tree and return row indices and leaf ids, sorted by both."""
        rng = np.random.default_rng([self.seed, tree])
        planes = rng.standard_normal(
            (self.depth, _PLANES_PER_LEVEL, unit_vectors.shape[1])
        )
        quantized = np.rint(unit_vectors * _QUANTIZATION_SCALE)
        rows = np.arange(len(unit_vectors))
        nodes = np.full(len(unit_vectors), tree)
        for level in np.rint(planes * _QUANTIZATION_SCALE):
            projection = (
                np.einsum("ij,ij->i", quantized[rows], level[nodes % len(level)])
                / _QUANTIZATION_SCALE**2
            )
            parents, branches = np.nonzero(
                np.stack([projection <= self.spill, projection > -self.spill], axis=1)
            )
            rows = rows[parents]
            nodes = 2 * nodes[parents] + branches
        return rows, nodes

    def leaves(self, vectors: pa.ListArray) -> pa.ListArray:
        """Return each vector's leaf ids across all trees. An id's high bits are its tree index."""
        lengths = pc.list_value_length(vectors).to_numpy()
        assignments = []
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            unit_vectors = _normalize_vectors(vectors.take(indices))
            for tree in range(self.trees):
                rows, leaves = self.route(unit_vectors, tree)
                assignments.append([indices[rows], leaves])
        rows, leaves = np.hstack(assignments)
        order = np.argsort(rows, kind="stable")
        offsets = rows[order].searchsorted(np.arange(len(vectors) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), leaves[order])

    def first_met_in(
        self, leaf: int, unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that share no leaf with an id lower than ``leaf``.

        This deduplicates pairs without a shuffle: each is counted in exactly one leaf.
        """
        for tree in range((leaf >> self.depth) + 1):
            if not len(left):
                break
            paired_rows = np.flatnonzero(np.bincount(np.concatenate([left, right])))
            rows, leaves = self.route(unit_vectors[paired_rows], tree)
            is_earlier = leaves < leaf
            is_new = ~_has_common_leaf(
                paired_rows[rows[is_earlier]], leaves[is_earlier], left, right
            )
            left, right = left[is_new], right[is_new]
        return left, right


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    leaf_size: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` and ``kept`` flag.

    Vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    There are no false positives, and each qualifying pair is found with probability at least
    ``recall``. ``n_links`` counts directly linked rows. ``component_id`` is the smallest id in the
    connected component, and that row is kept. Identical vectors are indexed once. A leaf with more
    than twice ``leaf_size`` vectors is split into tiles and still compared exhaustively.

    Null, empty and zero vectors, vectors with a null or non-finite element, and rows with a null
    id are kept and never linked. Vectors of different lengths are never linked. Duplicate rows
    are linked to each other and all appear in the output. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    input_df = vectors.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    by_vector = input_df.filter(_IS_VALID_VECTOR).groupBy("vector")
    nodes = stage_dataframe(
        by_vector.agg(F.min("id").alias("node"), count("*").alias("copies")), "vectors"
    )
    forest = Forest.sized_for(nodes.count(), threshold, recall, leaf_size)

    leaves = map_arrow_batches(
        col("vector"), "array<long>", forest.leaves, _ROUTING_BATCH_BYTES
    )
    with staging(nodes.withColumn("leaves", leaves), "forest") as routed:
        core_id = _assign_core_id(_explode_leaves(routed), threshold, 2 * leaf_size)
        with staging(routed.withColumn("core", core_id), "cores") as with_cores:
            leaf_links = _compare_in_leaves(
                _explode_leaves(with_cores), forest, threshold, 2 * leaf_size
            )
            links = stage_dataframe(
                leaf_links.unionByName(_links_in_cores(with_cores)), "links"
            )

    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_ids(nodes, links).join(link_counts, "node", "left")
    cleaned = input_df.selectExpr(
        "id", f"if({_IS_VALID_VECTOR}, vector, NULL) AS vector"
    )
    component_id = coalesce("component_id", "id")
    return null_safe_join(cleaned, components, ["vector"], "left").select(
        col("id").alias(id_column),
        expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _explode_leaves(routed: DataFrame) -> DataFrame:
    return routed.selectExpr("*", "size(vector) length", "explode(leaves) leaf").drop(
        "leaves"
    )


def _assign_core_id(members: DataFrame, threshold: float, max_leaf_size: int) -> Column:
    """Return each vector's core id, or -1. Cores are centered on members of the largest leaves.

    The choice of centers only affects performance: pairs without a common core are still compared.
    """
    leaf_stats = members.groupBy(*_LEAF_KEY).agg(
        expr("count(*) AS size"), expr("min_by(node, xxhash64(node)) AS node")
    )
    largest_leaves = (
        leaf_stats.filter(col("size") > max_leaf_size)
        .orderBy(desc("size"))
        .take(_MAX_CORES)
    )
    if not (center_ids := list(dict.fromkeys(leaf["node"] for leaf in largest_leaves))):
        return lit(-1)
    center_rows = (
        members.filter(col("node").isin(center_ids))
        .select("node", "vector")
        .distinct()
        .collect()
    )
    centers = [
        row["vector"]
        for row in sorted(center_rows, key=lambda row: center_ids.index(row["node"]))
    ]
    # The margin prevents rounding errors from linking a pair just below the threshold.
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def assign_cores(vectors: pa.ListArray) -> pa.Array:
        core_ids = np.full(len(vectors), -1)
        lengths = pc.list_value_length(vectors).to_numpy()
        for length in set(map(len, centers)).intersection(lengths.tolist()):
            rows = np.flatnonzero(lengths == length)
            candidate_ids = np.flatnonzero(
                [len(center) == length for center in centers]
            )
            unit_centers = _normalize_vectors(pa.array(centers).take(candidate_ids))
            in_core = (
                _normalize_vectors(vectors.take(rows)) @ unit_centers.T
                >= half_angle_cosine
            )
            core_ids[rows] = np.where(
                in_core.any(axis=1), candidate_ids[in_core.argmax(axis=1)], -1
            )
        return pa.array(core_ids, pa.int32())

    return map_arrow_batches(col("vector"), "int", assign_cores, _ROUTING_BATCH_BYTES)


def _links_in_cores(nodes: DataFrame) -> DataFrame:
    core_members = nodes.filter("core >= 0").select("node", "copies", "core")
    aggregates = F.sum("copies").alias("total"), F.min("node").alias("root")
    with_totals = with_group_aggregates(core_members, ["core"], *aggregates)
    return with_totals.selectExpr("node", "total - copies AS links", "root")


def _compare_in_leaves(
    members: DataFrame, forest: Forest, threshold: float, block_size: int
) -> DataFrame:
    """Return the count of new ``links`` and the union-find ``root`` per tile and linked node."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        leaf, low, high = (tile[name][0].as_py() for name in ("leaf", "low", "high"))
        ids, copies, blocks, cores = (
            tile[name].to_numpy() for name in ("node", "copies", "block", "core")
        )
        unit_vectors = _normalize_vectors(tile["vector"].combine_chunks())
        low_rows = np.flatnonzero(blocks == low)
        high_rows = np.flatnonzero(blocks == high)
        no_common_core = (cores[low_rows, None] != cores[high_rows]) | (
            cores[high_rows] < 0
        )
        is_match = (
            unit_vectors[low_rows] @ unit_vectors[high_rows].T >= threshold
        ) & no_common_core
        left, right = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
        left, right = forest.first_met_in(
            leaf, unit_vectors, low_rows[left], high_rows[right]
        )

        link_counts = np.zeros(len(ids), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find = UnionFind(len(ids))
        union_find.join(left, right)
        return pa.table(
            {"node": ids, "links": link_counts, "root": ids[union_find.roots]}
        ).filter(link_counts > 0)

    # Range partitioning avoids skew; hash partitioning could put several large tiles in one task.
    tile_key = [*_LEAF_KEY, "low", "high"]
    tiles = (
        _replicate_to_tiles(members, block_size)
        .repartitionByRange(*tile_key)
        .groupBy(*tile_key)
    )
    return tiles.applyInArrow(compare_tile, "node long, links long, root long")


def _replicate_to_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate each member to every tile (block pair ``low``, ``high``) it is compared in.

    An oversized leaf is split into blocks, separately for each core and for non-core vectors.
    All blocks are paired except those within the same core. Any other leaf is a single block.
    """
    leaf_window = Window.partitionBy(*_LEAF_KEY)
    core_stats = members.groupBy(*_LEAF_KEY, "core").count()
    core_stats = core_stats.withColumn(
        "blocks", ceil(col("count") / block_size)
    ).select(
        *_LEAF_KEY,
        "core",
        "blocks",
        F.sum("blocks").over(leaf_window.orderBy("core")).alias("end"),
        F.sum("blocks").over(leaf_window).alias("all_blocks"),
        expr("if(core < 0, 0, blocks) AS spared"),
        (F.sum("count").over(leaf_window) > block_size).alias("crowded"),
    )
    return (
        members.join(
            broadcast_if_small(core_stats.filter("crowded")),
            [*_LEAF_KEY, "core"],
            "left",
        )
        .fillna({"blocks": 1, "end": 1, "all_blocks": 1, "spared": 0})
        .filter("spared < all_blocks")
        .selectExpr(
            "*", "explode(sequence(end, end + all_blocks - spared - 1)) AS onwards"
        )
        .selectExpr("*", "end - 1 - pmod(xxhash64(node), blocks) AS block")
        .selectExpr(
            *members.columns,
            "block",
            "least(block, onwards % all_blocks) AS low",
            "greatest(block, onwards % all_blocks) AS high",
        )
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of the same dimension to a matrix of L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale by the largest magnitude first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _has_common_leaf(
    rows: np.ndarray, leaves: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether each pair shares a leaf, given sorted ``rows`` and their ``leaves``."""
    unique_leaves, leaves = np.unique(leaves, return_inverse=True)
    row_leaf_keys = rows * len(unique_leaves) + leaves
    offsets = rows.searchsorted(np.arange(left.max() + 2))
    shares_leaf = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    cursors = offsets[left]
    while (has_next := cursors < offsets[left[pending] + 1]).any():
        pending = pending[has_next]
        cursors = cursors[has_next]
        is_match = np.isin(
            right[pending] * len(unique_leaves) + leaves[cursors], row_leaf_keys
        )
        shares_leaf[pending[is_match]] = True
        pending = pending[~is_match]
        cursors = cursors[~is_match] + 1
    return shares_leaf


def _separation_probability(cosine: float, spill: float) -> float:
    """Return the probability that one split separates two unit vectors.

    Their projections are jointly normal.
    """
    scale = math.sqrt(2 * max(1 - cosine**2, 1e-12))
    step = 0.002
    projections = np.arange(spill + step / 2, 8, step)
    opposite_side_probs = [
        math.erfc((spill + cosine * x) / scale) / 2 for x in projections
    ]
    return float(
        2
        * step
        * np.exp(-(projections**2) / 2)
        @ opposite_side_probs
        / math.sqrt(2 * math.pi)
    )
