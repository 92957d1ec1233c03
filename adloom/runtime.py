"""Helpers for running jobs on a cluster: shared scratch space and bounded collects."""

import re
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, date_from_unix_date, unix_date

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_DRIVER_ROWS = 50_000
MAX_LISTED_ROWS = 1_000_000
MAX_BROADCAST_KEYS = 2_000_000

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

Item = TypeVar("Item")
Result = TypeVar("Result")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local or remote ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path inside the shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session in a single process may leave the setting out; it gets a temporary folder.
    """
    scratch_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        scratch_dir = _create_temp_dir()
    return f"{scratch_dir.rstrip('/')}/adloom_{label}_{uuid.uuid4().hex[:12]}"


class StagedDataFrame:
    """A Parquet copy of ``rows`` in a new directory in the shared scratch space.

    Staging truncates the lineage, survives executor loss and gives the planner accurate sizes.
    """

    def __init__(self, rows: DataFrame, label: str):
        self._folder = new_scratch_path(rows.sparkSession, label)
        # The write fails if the path exists, so once it succeeds this object owns the directory.
        rows.write.parquet(self._folder)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(self._folder)
        if scope := _scope.get():
            scope.callback(self.release)

    def release(self) -> None:
        """Delete the staged files."""
        fs, hadoop_path = resolve_hadoop_path(self.rows.sparkSession, self._folder)
        fs.delete(hadoop_path, True)


def stage_dataframe(rows: DataFrame, label: str) -> DataFrame:
    """Stage ``rows`` until the enclosing ``scratch_scope`` exits, or indefinitely without one."""
    return StagedDataFrame(rows, label).rows


@contextmanager
def staging(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Stage ``rows`` for the duration of the ``with`` block."""
    staged = StagedDataFrame(rows, label)
    try:
        yield staged.rows
    finally:
        staged.release()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all data staged inside the block or decorated function."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, max_rows: int = MAX_DRIVER_ROWS) -> DataFrame:
    """Materialize a control table, such as the client list, so that it is evaluated only once.

    Rows are counted on the executors. A table of up to ``max_rows`` is kept in the driver JVM,
    where reading it triggers no job; a larger one is staged. No data passes through Python.
    """
    return _materialize(rows, max_rows)[0]


def broadcast_if_small(rows: DataFrame, max_rows: int = MAX_DRIVER_ROWS) -> DataFrame:
    """Materialize the small side of a join and broadcast it to avoid shuffling the large side.

    If it exceeds ``max_rows``, it is returned without a broadcast hint.
    """
    materialized_df, is_small = _materialize(rows, max_rows)
    return broadcast(materialized_df) if is_small else materialized_df


def stage_join_side(
    rows: DataFrame, label: str, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Like ``broadcast_if_small``, for a narrow numeric table too large to keep on the driver."""
    staged_df = stage_dataframe(rows, label)
    return broadcast(staged_df) if staged_df.count() <= max_rows else staged_df


def listed(rows: DataFrame, max_rows: int = MAX_LISTED_ROWS) -> list[Row]:
    """Collect identifiers, such as clients or partitions; raise if there are over ``max_rows``."""
    collected_rows = rows.take(max_rows + 1)
    if len(collected_rows) > max_rows:
        raise ValueError(f"more than {max_rows} values of {', '.join(rows.columns)}")
    return collected_rows


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that stragglers overlap with other work."""
    with ThreadPoolExecutor() as pool:
        # Each decorator holds one copy of the local properties, where Spark stores the query
        # execution id. Actions that shared a copy would clear each other's id.
        wrapped_actions = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Run ``action`` on all items concurrently and return the results keyed by item."""
    results = run_concurrently(spark, *(partial(action, item) for item in items))
    return dict(zip(items, results, strict=True))


def _materialize(rows: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is small enough to keep on the driver."""
    # Java rows use the Julian calendar, which lacks some dates, so pass dates as epoch days.
    spark = rows.sparkSession
    date_columns = [name for name, dtype in rows.dtypes if dtype == "date"]
    jdf = rows.withColumns({name: unix_date(name) for name in date_columns})._jdf

    def to_dataframe(java_rows) -> DataFrame:
        df = DataFrame(
            spark._jsparkSession.createDataFrame(java_rows, jdf.schema()), spark
        )
        return df.withColumns(
            {name: date_from_unix_date(name) for name in date_columns}
        )

    plan = jdf.queryExecution().optimizedPlan()
    if plan.nodeName() == "LocalRelation" and plan.maxRows().get() <= max_rows:
        return to_dataframe(jdf.collectAsList()), True
    cached_rdd = jdf.javaRDD().cache()
    try:
        if cached_rdd.count() <= max_rows:
            return to_dataframe(cached_rdd.collect()), True
        return stage_dataframe(to_dataframe(cached_rdd), "control"), False
    finally:
        cached_rdd.unpersist(False)


@cache
def _create_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="adloom-")
