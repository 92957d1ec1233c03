from functools import partial
from threading import Barrier
from types import SimpleNamespace

import pytest

from adloom.operators.components import connected_components
from adloom.runtime import (
    broadcast_if_small,
    listed,
    glob_paths,
    path_exists,
    materialize,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
    stage_dataframe,
    staging,
)
from tests.support import final_plan


def session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_cluster_checkpoint_dir():
    assert new_scratch_path(session("yarn", "hdfs:///shared/"), "x").startswith(
        "hdfs:///shared/adloom_x_"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session("yarn", None), "x")


def test_staging_removes_only_its_own_directory(spark):
    with staging(spark.range(3), "outer") as outer_df:
        with staging(outer_df, "inner") as inner_df:
            inner_file = inner_df.inputFiles()[0]
        assert not path_exists(spark, inner_file)
        assert outer_df.count() == 3


def test_materialize_keeps_only_small_tables_in_memory(spark):
    small_df = materialize(spark.range(5), max_rows=5)
    large_df = materialize(spark.range(6), max_rows=5)
    assert (small_df.count(), bool(small_df.inputFiles())) == (5, False)
    assert (large_df.count(), bool(large_df.inputFiles())) == (6, True)


@pytest.mark.parametrize(
    ("rows", "join"), [(5, "BroadcastHashJoin"), (6, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_limit(spark, settings, rows, join):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    right_df = broadcast_if_small(spark.range(rows), max_rows=5)
    assert join in final_plan(spark.range(100).join(right_df, "id"))


def test_collecting_over_row_limit_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 5"):
        listed(spark.range(6), max_rows=5)


def test_concurrent_actions_propagate_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def relabel(label):
        inherited = context.getLocalProperty("label")
        barrier.wait()
        context.setLocalProperty("label", label)
        barrier.wait()
        return inherited, context.getLocalProperty("label")

    context.setLocalProperty("label", "caller")
    try:
        results = run_concurrently(spark, partial(relabel, "a"), partial(relabel, "b"))
        assert results == [("caller", "a"), ("caller", "b")]
        assert context.getLocalProperty("label") == "caller"
    finally:
        context.setLocalProperty("label", None)


def test_scratch_scope_cleans_up_files_staged_by_its_threads(spark):
    with scratch_scope():
        (file,) = run_concurrently(
            spark, lambda: stage_dataframe(spark.range(1), "inner").inputFiles()[0]
        )
        assert path_exists(spark, file)
    assert not path_exists(spark, file)


@pytest.mark.parametrize("max_rows", [2, 9])
def test_materialize_evaluates_input_once_at_any_size(spark, max_rows):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(5).mapInArrow(count_rows, "id long")
    assert materialize(df, max_rows).count() == rows_read.value == 5


def test_connected_components_keeps_only_final_iteration_files(spark):
    edges_glob = new_scratch_path(spark, "edges").rpartition("_")[0] + "_*"
    paths_before = glob_paths(spark, edges_glob)
    connected_components(spark.range(20).selectExpr("id + 1 AS high", "id AS low"), [])
    assert len(glob_paths(spark, edges_glob)) == len(paths_before) + 1
