from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from adloom.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_shards,
    shard_for_key,
    write_shards,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose
from tests.support import values

NUM_KEYS = 48_000
SHARDS = build_uniform_shards(24)


def count_key_moves(spark, new_shards):
    """Count keys per (source, target) shard when resharding from ``SHARDS`` to ``new_shards``."""
    shard_cols = (
        shard_for_key(col("id"), topology).alias(name)
        for name, topology in (("a", SHARDS), ("b", new_shards))
    )
    return {
        (source, target): count
        for source, target, count in spark.range(NUM_KEYS)
        .groupBy(*shard_cols)
        .count()
        .collect()
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter()
    weighted_shards = [replace(shard, weight=shard.number % 3) for shard in SHARDS]
    for (_, shard), count in count_key_moves(spark, weighted_shards).items():
        sizes[shard] += count
    assert [sizes[n] for n in range(24)] == pytest.approx(
        [n % 3 * NUM_KEYS / 24 for n in range(24)], rel=0.1
    )


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    move_counts = {
        pair: count
        for pair, count in count_key_moves(spark, build_uniform_shards(25)).items()
        if pair[0] != pair[1]
    }
    assert {target for _, target in move_counts} == {24}
    assert sum(move_counts.values()) == pytest.approx(NUM_KEYS / 25, rel=0.1)


def test_rows_move_only_into_subtrees_with_increased_weight(spark):
    reweighted_shards = [
        replace(shard, weight=5) if shard.number == 9 else shard
        for shard in reversed(SHARDS)
    ]
    moves = [
        pair for pair in count_key_moves(spark, reweighted_shards) if pair[0] != pair[1]
    ]
    assert moves
    for source, target in moves:
        subtree_size = next(
            size for size in (8, 4, 1) if source // size != target // size
        )
        assert target // subtree_size == 9 // subtree_size


def test_writes_all_rows_with_contiguous_slots(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS * 30, prose(1, 50_000)]),
        (None, "a"),
        (None, "b"),
        (3, "one"),
    ]
    docs = documents(spark, rows)
    stored_df = write_shards(
        docs.selectExpr("*", "'old' AS SHARD"),
        f"{tmp_path}/out",
        build_uniform_shards(5),
    )
    assert values(stored_df.drop("shard", "slot")) == values(docs)
    slots_by_shard = defaultdict(list)
    for shard, slot in values(stored_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert slots_by_shard == {
        shard: list(range(len(slots_by_shard[shard]))) for shard in range(5)
    }
    reassigned_df = assign_shards(docs.repartition(7), build_uniform_shards(5))
    assert values(reassigned_df, "doc_id", "shard", "slot") == values(
        stored_df, "doc_id", "shard", "slot"
    )


def test_slot_assignment_for_skewed_key_uses_multiple_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sharded_df = assign_shards(spark.range(9000), SHARDS, "id", key=lit("one source"))
    num_shards, num_slots, max_slot, num_tasks = (
        sharded_df.withColumn("task", spark_partition_id())
        .selectExpr(
            "count(DISTINCT shard)",
            "count(DISTINCT slot)",
            "max(slot)",
            "count(DISTINCT task)",
        )
        .first()
    )
    assert (num_shards, num_slots, max_slot) == (1, 9000, 8999)
    assert num_tasks > 4


def test_empty_input_writes_empty_table(spark, tmp_path):
    assert write_shards(documents(spark, []), f"{tmp_path}/out", SHARDS).collect() == []


@pytest.mark.parametrize(
    "shards",
    [[], SHARDS * 2, [Shard(0, "r", "k", 0)], [*SHARDS, Shard(30, "r", "k", -1)]],
)
def test_rejects_invalid_shard_topologies(spark, shards):
    with pytest.raises(ValueError, match="must"):
        shard_for_key(col("id"), shards)
