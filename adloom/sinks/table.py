"""Write operations for a partitioned Parquet table.

Every write is an append or a dynamic partition overwrite, so a load reads and rewrites only the
affected partitions. Spark commits a write's files once all its tasks have succeeded, so executor
loss is safe, and every operation except a plain append is idempotent. Parquet has no
transactions, so a table must have one writer at a time.

A set of partitions is a DataFrame of the partition columns, with one row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from adloom.functions.parsing import is_in_literals, quote
from adloom.operators.keyed import latest_per_key, filter_by_batch_keys, union_all
from adloom.runtime import broadcast_if_small, glob_paths, materialize
from adloom.schemas import STRING

# Maximum number of partitions listed in a predicate; larger sets use a range filter and a join.
MAX_NAMED_PARTITIONS = 2_000


class Table:
    """A warehouse table. Its partition columns must not be null.

    Writes resolve columns by name and fill missing columns with null.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str],
    ):
        self.spark = spark
        self.name = name
        self.path = path
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.schema: StructType = spark.table(name).schema

    def read(self, partitions: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self._within(self.spark.table(self.name), partitions)

    def read_for_rewrite(self, partitions: DataFrame) -> DataFrame:
        """Read ``partitions``, including rows recovered from an interrupted write's staging files.

        Recovered rows may be duplicated or stale, so keep the latest version of each key.
        """
        return union_all([self.read(partitions), *self._stranded(partitions)])

    def is_new(self) -> bool:
        """Return whether the table has never been written to, using only metadata."""
        if self.partition_by:
            return self.spark.sql(f"SHOW PARTITIONS {self.name}").isEmpty()
        return not self.read().inputFiles()

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Return the distinct table partitions in ``df``.

        For a sorted table, ``first`` and ``last`` hold the minimum and maximum of the leading
        sort column in ``df`` for each partition.
        """
        if not self.sort_by:
            return materialize(df.select(*self.partition_by).distinct())
        bounds = F.min(self.sort_by[0]).alias("first"), F.max(self.sort_by[0]).alias(
            "last"
        )
        return materialize(df.groupBy(*self.partition_by).agg(*bounds))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._insert(df, overwrite=False)

    def append_new(
        self, df: DataFrame, key: Sequence[str], version_columns: Sequence[str] = ()
    ) -> None:
        """Append rows that have a new key, or a newer version according to ``version_columns``.

        ``df`` must have unique keys and is read several times. Only the affected partitions are
        scanned, and existing data is not shuffled as long as there are few incoming keys.
        """
        if not self.is_new():
            existing_df = self.read(
                self.partitions_of(df) if self.partition_by else None
            )
            df = _drop_superseded(
                df,
                filter_by_batch_keys(existing_df, df, key),
                key,
                version_columns,
                ">=",
            )
        self.append(df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self._insert(df, overwrite=True)

    def replace(self, df: DataFrame, partitions: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, truncating those that receive no rows."""
        if self.is_new():
            self.overwrite(df)
            return
        existing_partitions = (
            self.read(partitions).select(*self.partition_by).distinct()
        )
        stale_partitions = materialize(
            existing_partitions.subtract(df.select(*self.partition_by).distinct())
        )
        self.overwrite(df)
        if stale_partitions.isEmpty():
            return
        spec = ", ".join(f"{name} = ?" for name in self.partition_by)
        nulls = ", ".join(
            "NULL" for name in self.schema.names if name not in self.partition_by
        )
        for partition in stale_partitions.selectExpr(
            *self._partition_texts()
        ).toLocalIterator():
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({spec}) SELECT {nulls} WHERE false",
                args=[value or None for value in partition],
            )

    def merge(
        self, df: DataFrame, key: Sequence[str], version_columns: Sequence[str]
    ) -> DataFrame:
        """Upsert ``df``, keeping the entire latest row per key according to ``version_columns``.

        The key must determine the partition and include the leading sort column, if any.
        Versions are stored in the rows, so merges are idempotent and order-independent.
        ``df`` is read several times. Returns the rewritten partitions, as computed by
        ``partitions_of``.

        Each side is joined to only the keys and versions of the other. Existing rows outside
        the incoming sort range skip the version joins and are written back unchanged.
        """
        affected_partitions = self.partitions_of(df)
        if affected_partitions.isEmpty():
            return affected_partitions
        recovered_dfs = self._stranded(affected_partitions)
        incoming_df = latest_per_key(
            union_all([self._aligned(df), *recovered_dfs]), key, version_columns
        )
        existing_df = self.read(affected_partitions)
        passthrough_dfs = []
        if self.sort_by and not recovered_dfs:
            with_bounds_df = existing_df.join(
                broadcast_if_small(affected_partitions), self.partition_by
            )
            in_range = col(self.sort_by[0]).between(col("first"), col("last"))
            existing_df = with_bounds_df.filter(in_range)
            passthrough_dfs = [with_bounds_df.filter(~in_range)]
        retained_df = _drop_superseded(
            existing_df, incoming_df, key, version_columns, ">="
        )
        upserts_df = _drop_superseded(
            incoming_df, existing_df, key, version_columns, ">"
        )
        self.overwrite(union_all([*passthrough_dfs, retained_df, upserts_df]))
        return affected_partitions

    def _stranded(self, partitions: DataFrame) -> list[DataFrame]:
        """Recover rows left in Spark's staging directories by writes interrupted during commit.

        Spark deletes a partition before moving its replacement in, so these files may be the only
        copy. Including them is safe because a merge keeps the latest version of each key.
        """
        partition_glob = "".join(f"/{name}=*" for name in self.partition_by)
        recovered_dfs = []
        for staging_dir in glob_paths(self.spark, f"{self.path}/.spark-staging-*"):
            if orphaned_paths := glob_paths(self.spark, staging_dir + partition_glob):
                reader = self.spark.read.schema(self.schema).option(
                    "basePath", staging_dir
                )
                recovered_dfs.append(
                    self._within(reader.parquet(*orphaned_paths), partitions)
                )
        return recovered_dfs

    def _within(self, df: DataFrame, partitions: DataFrame | None) -> DataFrame:
        # Spark stores an empty string partition value as null.
        string_columns = [
            name for name in self.partition_by if self.schema[name].dataType == STRING
        ]
        if partitions is None:
            return df.fillna("", string_columns) if string_columns else df
        partition_values = partitions.selectExpr(*self._partition_texts()).take(
            MAX_NAMED_PARTITIONS + 1
        )
        if len(partition_values) <= MAX_NAMED_PARTITIONS:
            return self._within(df.filter(self._naming(partition_values)), None)
        for name in set(self.partition_by) - set(string_columns):
            bounds = partitions.selectExpr(
                f"string(min({name}))", f"string(max({name}))"
            ).first()
            df = df.filter(col(name).between(*bounds))
        partition_keys = broadcast_if_small(partitions.select(*self.partition_by))
        return (
            self._within(df, None)
            .join(partition_keys, self.partition_by, "left_semi")
            .to(self.schema)
        )

    def _naming(self, partitions: Sequence[Sequence[str]]) -> str:
        """Build a predicate that matches exactly these partitions.

        The leading per-column conditions can be pushed down to the metastore.
        """
        conditions = []
        for name, values in zip(self.partition_by, map(set, zip(*partitions))):
            in_predicate = is_in_literals(name, values, self.schema[name].dataType)
            conditions.append(
                f"({in_predicate} OR {name} IS NULL)" if "" in values else in_predicate
            )
        if len(self.partition_by) > 1:
            composite_key = f"concat_ws('/', {', '.join(self._partition_texts())})"
            conditions.append(is_in_literals(composite_key, map("/".join, partitions)))
        return " AND ".join(conditions) or "false"

    def _partition_texts(self) -> list[str]:
        return [f"coalesce(string({name}), '')" for name in self.partition_by]

    def _aligned(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                quote(name) if name in input_columns else f"NULL AS {quote(name)}"
                for name in self.schema.names
            )
        )

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        df = self._aligned(df)
        if self.partition_by:
            # Rebalance to avoid small files and to split large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.insertInto(self.name, overwrite=overwrite)
        # A streaming query writes through its own session, leaving this one's file listing stale.
        self.spark.catalog.refreshTable(self.name)


def _drop_superseded(
    df: DataFrame,
    other_df: DataFrame,
    key: Sequence[str],
    version_columns: Sequence[str],
    operator: str,
) -> DataFrame:
    """Drop rows superseded by a row with the same key in ``other_df``.

    ``operator`` compares the versions: ``>`` keeps ties and ``>=`` drops them.
    """
    version = f"struct({', '.join(version_columns) or 0})"
    versions_df = other_df.selectExpr(
        *(f"{name} AS _rival_{name}" for name in key), f"{version} _rival"
    )
    keys_match = " AND ".join(f"{name} <=> _rival_{name}" for name in key)
    return df.join(
        versions_df, expr(f"{keys_match} AND _rival {operator} {version}"), "left_anti"
    )
