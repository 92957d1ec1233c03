"""SimHash near-duplicate detection using a self-join on a binary trie of fingerprints.

The fingerprint follows Charikar, "Similarity estimation techniques from rounding algorithms"
(2002). The join traverses pairs of trie nodes, tracks the Hamming distance between their
prefixes, and prunes a pair once it exceeds the maximum distance. Spark expands the top of the
trie until a node pair is small enough for a single task, which traverses the rest locally.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from xxhash import xxh64_intdigest

from adloom.llm.batches import map_arrow_batches, text_or_empty
from adloom.llm.unions import UnionFind, keep_representatives, with_component_ids
from adloom.operators.keyed import null_safe_join, union_all
from adloom.runtime import broadcast_if_small, stage_dataframe, staging

_HASH_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 15
_LEVELS_PER_STEP = 4
_NODE_PAIR_KEY = ["depth", "lower_path", "differing"]


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A bit is set if it is set
    in the XXH64 of more than half of the shingles, including duplicates. Text shorter than a
    shingle is treated as one shingle; null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text or b"", shingle_words)
            for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_arrow_batches(text.cast("binary"), "long", fingerprint_batch)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its cluster.

    Clusters are connected components of fingerprints within Hamming distance ``max_distance``.
    Null and empty texts have fingerprint 0 and are clustered normally. Rows sharing an id are one
    document. Rows with a null id match nothing and get a null component. Other columns are ignored.
    Fingerprints are deduplicated first, so exact duplicates add no cost to the trie join.
    """
    fingerprint = simhash(text_or_empty(text_column), shingle_words)
    fingerprints_df = stage_dataframe(
        docs.select(
            col(id_column).cast("long").alias("id"), fingerprint.alias("fingerprint")
        ),
        "simhashes",
    )
    distinct_df = (
        fingerprints_df.filter("id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("node"))
    )
    nodes_df = stage_dataframe(distinct_df, "simhash_nodes")
    with staging(hamming_edges(nodes_df, max_distance), "simhash_edges") as edges_df:
        components_df = with_component_ids(nodes_df, edges_df)
    return null_safe_join(
        fingerprints_df, components_df, ["fingerprint"], "left"
    ).select(
        col("id").alias(id_column),
        "fingerprint",
        when(col("id").isNotNull(), col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per cluster, choosing the smallest id and preserving all columns.

    See ``cluster_near_duplicates``. All rows with a null id are kept.
    """
    clusters_df = cluster_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return keep_representatives(docs, clusters_df, id_column)


def hamming_edges(
    nodes_df: DataFrame, max_distance: int, max_rows_per_task: int = 1_000_000
) -> DataFrame:
    """Return (``node``, ``root``) edges spanning the clusters at Hamming distance ``max_distance``.

    ``nodes_df`` has one ``node`` id per distinct ``fingerprint``. Spark keeps splitting trie node
    pairs with more than ``max_rows_per_task`` fingerprints, which spreads skewed prefixes across
    tasks. At depth d, a fingerprint is replicated to one pair for each way to choose up to
    ``max_distance`` of d bits: 11 at depth 4 and 137 at depth 16, for a distance of 2.
    """

    def find_local_edges(pair_table: pa.Table) -> pa.Table:
        fingerprints = pair_table["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(fingerprints)
        depth = pair_table["depth"][0].as_py()
        xor_mask = pair_table["differing"][0].as_py()
        union_find = UnionFind(len(fingerprints))
        for left, right in _find_trie_links(
            fingerprints[order], depth, xor_mask % 2**64, max_distance
        ):
            union_find.join(left, right)
        ids = pair_table["node"].to_numpy()[order]
        is_non_root = union_find.roots != np.arange(len(ids))
        return pa.table(
            {"node": ids[is_non_root], "root": ids[union_find.roots[is_non_root]]}
        )

    frontier_df = nodes_df.selectExpr("fingerprint", "node", "0L AS differing")
    ready_dfs = []
    for depth in range(_LEVELS_PER_STEP, 65, _LEVELS_PER_STEP):
        frontier_df = _expand_frontier(frontier_df, depth, max_distance)
        sizes_df = frontier_df.groupBy(*_NODE_PAIR_KEY).agg(
            expr("count(*) AS size"),
            expr("differing = 0 OR min(path) < max(path) AS paired"),
        )
        oversized_df = broadcast_if_small(
            sizes_df.filter(col("size") > max(max_rows_per_task, 2))
        )
        if oversized_df.isEmpty():
            break
        ready_dfs.append(frontier_df.join(oversized_df, _NODE_PAIR_KEY, "left_anti"))
        frontier_df = frontier_df.join(
            oversized_df.filter("paired"), _NODE_PAIR_KEY, "left_semi"
        )
    grouped_pairs = (
        union_all([*ready_dfs, frontier_df]).drop("path").groupBy(*_NODE_PAIR_KEY)
    )
    return grouped_pairs.applyInArrow(find_local_edges, "node long, root long")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    votes = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _VOTE_BATCH_SIZE):
        batch_words = words[start : start + _VOTE_BATCH_SIZE + width - 1]
        shingles = map(
            b" ".join, zip(*(batch_words[offset:] for offset in range(width)))
        )
        hashes = np.array(
            [xxh64_intdigest(shingle, _HASH_SEED) for shingle in shingles], "<u8"
        )
        votes += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * votes > num_shingles).tobytes()


def _expand_frontier(
    frontier_df: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Explode each fingerprint into the descendant node pairs that are within ``max_distance``.

    A pair is keyed by the smaller of its two paths and the XOR of the paths.
    """
    masks_expr = f"sequence(0L, {2**_LEVELS_PER_STEP - 1}L)"
    valid_masks_expr = f"filter({masks_expr}, turn -> bit_count(turn) + bit_count(differing) <= {max_distance})"
    expanded_df = frontier_df.selectExpr(
        "*", f"explode({valid_masks_expr}) AS turn"
    ).selectExpr(
        "fingerprint",
        "node",
        f"{depth} AS depth",
        f"shiftrightunsigned(fingerprint, {64 - depth}) AS path",
        f"shiftleft(differing, {_LEVELS_PER_STEP}) | turn AS differing",
    )
    return expanded_df.selectExpr("*", "least(path, path ^ differing) AS lower_path")


def _find_trie_links(
    fingerprints: np.ndarray, depth: int, xor_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of near-duplicate fingerprints under one node pair at ``depth``.

    The sorted, distinct ``fingerprints`` form an implicit trie whose nodes are index ranges. A node
    pair is an array column of five values: the two ranges and their prefix Hamming distance.
    """
    if xor_mask:
        split = np.count_nonzero(
            (fingerprints ^ fingerprints[0]) >> np.uint64(64 - depth) == 0
        )
        root_pair = [0, split, split, len(fingerprints), xor_mask.bit_count()]
    else:
        root_pair = [0, len(fingerprints), 0, len(fingerprints), 0]
    stack = (
        [(depth, np.array(root_pair, np.int32)[:, None])]
        if root_pair[2] < root_pair[3]
        else []
    )
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            children = _child_pairs(
                fingerprints, pairs.compress(~is_leaf_pair, axis=1), depth, max_distance
            )
            for start in range(0, children.shape[1], _PAIR_BATCH_SIZE):
                stack.append((depth + 1, children[:, start : start + _PAIR_BATCH_SIZE]))


def _child_pairs(
    fingerprints: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> np.ndarray:
    """Return the child node pairs, pruning any that have an empty side or exceed ``max_distance``."""
    a_start, a_stop, b_start, b_stop, distance = pairs
    shift = np.uint64(63 - depth)
    a_split, b_split = (
        fingerprints.searchsorted(
            (fingerprints[start] >> shift | np.uint64(1)) << shift
        ).astype(np.int32)
        for start in (a_start, b_start)
    )
    # When a node is paired with itself, prune the mirrored child pair to avoid visiting it twice.
    mirrored_distance = np.where(a_start == b_start, max_distance + 1, distance + 1)
    children = np.hstack(
        [
            [a_start, a_split, b_start, b_split, distance],
            [a_split, a_stop, b_split, b_stop, distance],
            [a_start, a_split, b_split, b_stop, distance + 1],
            [a_split, a_stop, b_start, b_split, mirrored_distance],
        ]
    )
    is_valid = (
        (children[0] < children[1])
        & (children[2] < children[3])
        & (children[4] <= max_distance)
    )
    return children.compress(is_valid, axis=1)
