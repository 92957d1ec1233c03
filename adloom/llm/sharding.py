"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child of the current node is scored with an exponential variate derived from
a hash of the row's key and the child's name, divided by the child's weight. The lowest score is
selected. This is the straw bucket from Weil et al., "CRUSH: controlled, scalable, decentralized
placement of replicated data" (2006), with weighted rendezvous scores. Selection probability is
proportional to weight, and rows never move between two siblings whose weights are unchanged.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from adloom.llm.positions import with_positions

_CHILDREN_SCHEMA = "array<array<struct<node int, name string, weight double>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Racks and regions sum their shards' weights; weight 0 drains a shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_shards(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    increases its weight, so rows also move to the region's other shards, but to no other region.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, shards: Sequence[Shard]) -> Column:
    """Return the shard number for each key. Keys are hashed as strings, and null is a valid key."""
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("shard numbers must differ")
    if (
        not any(shard.weight for shard in shards)
        or min(shard.weight for shard in shards) < 0
    ):
        raise ValueError("weights must not be negative, nor all 0")
    leaf_weights = {(s.region, s.rack, s.number): s.weight for s in shards if s.weight}

    current_node, parents = lit(0), [()]
    for depth in (1, 2, 3):
        weights = defaultdict(float)
        for path, weight in sorted(leaf_weights.items()):
            weights[path[:depth]] += weight
        children = {parent: [] for parent in parents}
        for node, (path, weight) in enumerate(weights.items()):
            children[path[:-1]].append(
                {"node": node, "name": json.dumps(path), "weight": weight}
            )
        children_by_parent = from_json(
            lit(json.dumps(list(children.values()))), _CHILDREN_SCHEMA
        )
        current_node, parents = _select_rendezvous_node(
            key.cast("string"), children_by_parent[current_node]
        ), list(weights)
    return from_json(lit(json.dumps([path[-1] for path in parents])), "array<int>")[
        current_node
    ]


def assign_shards(
    df: DataFrame,
    shards: Sequence[Shard],
    id_column: str = "doc_id",
    key: Column | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based position per shard ordered by id hash.

    ``key`` is the shard key. It defaults to the id; override it to co-locate rows. Slots are
    numbered in parallel even for skewed keys. Rows with null or duplicate ids are kept in adjacent
    slots. Existing ``shard`` and ``slot`` columns are overwritten; other columns pass through.
    """
    shard = shard_for_key(col(id_column) if key is None else key, shards)
    # The shard is never null. Marking it non-nullable avoids a null filter that would recompute it.
    sharded_df = df.drop("shard", "slot").withColumn("shard", coalesce(shard, lit(-1)))
    return with_positions(
        sharded_df, "slot", "shard", xxhash64(id_column), col(id_column)
    )


def write_shards(
    df: DataFrame,
    output_dir: str,
    shards: Sequence[Shard],
    id_column: str = "doc_id",
    key: Column | None = None,
) -> DataFrame:
    """Write the result of ``assign_shards`` to a new directory and read it back.

    Each shard is a ``shard=N`` partition of Parquet files, each holding a contiguous, sorted range
    of slots. Empty input creates no partition directories.
    """
    sharded_df = assign_shards(df, shards, id_column, key)
    sharded_df.write.partitionBy("shard").parquet(output_dir)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _select_rendezvous_node(key: Column, children: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, child["name"]), 12) + 0.5) / 2**52
        score = -log(uniform) / child["weight"]
        return struct(score.alias("draw"), child["node"].alias("node"))

    return array_min(transform(children, score_child))["node"]
