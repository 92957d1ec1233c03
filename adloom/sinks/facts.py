"""The fact table, its optional child tables and its quarantine tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from adloom.functions.dates import truncate_date
from adloom.operators.keyed import null_safe_join, latest_per_key
from adloom.operators.normalize import SEPARATOR, child_rows
from adloom.operators.validation import IS_REJECTED, parse_accepted_reports
from adloom.runtime import run_concurrently, map_concurrently, stage_dataframe
from adloom.schemas import (
    VARIANT,
    DATE,
    INPUT_SCHEMAS,
    INT,
    LONG,
    struct,
    string_struct,
)
from adloom.sinks.table import Table
from adloom.sinks.warehouse import Warehouse
from adloom.vocabulary import FACT_KEY

FACT_TABLE = "insights"

# Precedence: latest run, then latest landed row, then last record within a page. Rows imported
# by ``adopt`` have no record_id, so a landed row from the same run supersedes them.
FACT_VERSION_COLUMNS = ("load_seq", "record_id", "record_pos")

_RUNS_PER_PARTITION = 32


def quarantine(warehouse: Warehouse, name: str, rejected_df: DataFrame) -> None:
    """Append rejected rows to table ``name``, deduplicating across redeliveries and reloads.

    The table is partitioned by run group, so the duplicate check only scans nearby runs.
    """
    key_columns = [
        column
        for column in ("client_id", *FACT_VERSION_COLUMNS)
        if column in rejected_df.columns
    ]
    quarantine_df = rejected_df.withColumn(
        "run_group", expr(f"load_seq DIV {_RUNS_PER_PARTITION}")
    )
    table = warehouse.table(name, quarantine_df.schema, ["run_group"], widen=True)
    table.append_new(
        quarantine_df.dropDuplicates([*key_columns, "run_group"]), key_columns
    )


class FactTable:
    """Report rows, one per client, fact key and ``dimensions``, partitioned by client and period.

    Each array column in ``child_lists`` is exploded into a child table kept in sync with the facts.
    ``further_fields`` are report fields outside the declared schema. Each adds a variant column
    that stores strings, objects or arrays as received, and is retained if later loads omit it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = FACT_TABLE,
        dimensions: Sequence[str] = (),
        child_lists: Sequence[str] = (),
        further_fields: Sequence[str] = (),
    ):
        self.warehouse = warehouse
        self.name = name
        self.key = ["client_id", *FACT_KEY, *dimensions]
        self._period = f"report_{warehouse.grain}"
        self.partition_by = ["client_id", self._period]
        metadata_schema = struct(record_id=LONG, record_pos=INT, **{self._period: DATE})
        base_schema = struct(
            INPUT_SCHEMAS["insights"], string_struct(*dimensions), metadata_schema
        )
        self._table = self._open(name, base_schema)
        if further_fields:
            variant_fields = dict.fromkeys(further_fields, VARIANT)
            self._table = self._open(
                name, struct(base_schema, **variant_fields), widen=True
            )
        self._children = {
            column: self._open(name + SEPARATOR + column, self._entries(column).schema)
            for column in child_lists
        }

    def read(self, partitions: DataFrame | None = None) -> DataFrame:
        """Read the fact table, optionally limited to the given partitions."""
        return self._table.read(partitions)

    def read_children(self, column: str) -> DataFrame:
        """Read the child table for one of the ``child_lists`` columns."""
        return self._children[column].read()

    def adopt(self, source_df: DataFrame) -> "FactTable":
        """Initialize a new table with a copy of facts stored elsewhere."""
        if not self._table.is_new():
            raise ValueError(
                f"{self._table.name} already holds facts; merge into it instead"
            )
        self._table.overwrite(self._with_period(source_df))
        map_concurrently(
            self.warehouse.spark,
            lambda column: self._children[column].overwrite(self._entries(column)),
            self._children,
        )
        return self

    def winners(self, incoming_df: DataFrame) -> DataFrame:
        """Return the latest row per key in ``incoming_df``, with the same ordering as ``merge``."""
        return latest_per_key(
            incoming_df,
            self.key,
            [c for c in FACT_VERSION_COLUMNS if c in incoming_df.columns],
        )

    def merge(self, incoming_df: DataFrame) -> DataFrame:
        """Upsert typed report rows that include a ``client_id``. The input is read several times.

        Returns the rewritten partitions, each with its ``first`` and ``last`` incoming date.
        """
        affected_partitions = self._table.merge(
            self._with_period(incoming_df), self.key, FACT_VERSION_COLUMNS
        )
        map_concurrently(
            self.warehouse.spark,
            lambda column: self._children[column].replace(
                self._entries(column, affected_partitions), affected_partitions
            ),
            self._children,
        )
        return affected_partitions

    def load(self, validated_df: DataFrame) -> DataFrame:
        """Merge the accepted rows of staged ``validate_reports`` output and quarantine the rest."""
        affected_partitions, _ = run_concurrently(
            self.warehouse.spark,
            lambda: self.merge(parse_accepted_reports(validated_df)),
            lambda: self.quarantine(validated_df.filter(IS_REJECTED)),
        )
        return affected_partitions

    def merge_with_changes(
        self, incoming_df: DataFrame, measures: Sequence[str]
    ) -> DataFrame:
        """Merge and return each incoming key's outcome: ``inserted``, ``updated`` or ``stale``.

        ``load_seq`` and the ``measures`` are returned as ``old_`` and ``new_`` columns holding
        the stored values before and after the merge.
        """
        tracked_columns = ["load_seq", *measures]

        def select_with_prefix(prefix: str, df: DataFrame) -> DataFrame:
            return df.selectExpr(
                *self.key, *(f"{name} AS {prefix}_{name}" for name in tracked_columns)
            )

        incoming_versions = incoming_df.selectExpr(*self.key, "load_seq AS offered")
        existing_df = self.read(
            self._table.partitions_of(self._with_period(incoming_df))
        )
        before_df = null_safe_join(
            latest_per_key(incoming_versions, self.key, ["offered"]),
            select_with_prefix("old", existing_df),
            self.key,
            "left",
        ).selectExpr(
            *self.key,
            """CASE WHEN old_load_seq IS NULL THEN 'inserted'
                    WHEN old_load_seq > offered THEN 'stale'
                    ELSE 'updated' END AS outcome""",
            *(f"old_{name}" for name in tracked_columns),
        )
        # Stage the old values before the merge overwrites the underlying files.
        before_df = stage_dataframe(before_df, "before_merge")
        return null_safe_join(
            before_df,
            select_with_prefix("new", self.read(self.merge(incoming_df))),
            self.key,
        )

    def quarantine(self, rejected_df: DataFrame) -> None:
        """Write rejected rows, with their raw text and rejection reasons, to ``<name>_rejects``.

        Records from report pages have string ids, so they go to ``<name>_record_rejects``.
        """
        suffix = "record_rejects" if "record_pos" in rejected_df.columns else "rejects"
        quarantine(self.warehouse, f"{self.name}_{suffix}", rejected_df)

    def _open(self, name: str, schema: StructType, widen: bool = False) -> Table:
        return self.warehouse.table(
            name, schema, self.partition_by, ["date_start"], widen
        )

    def _with_period(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self._period, truncate_date("date_start", self.warehouse.grain)
        )

    def _entries(self, column: str, partitions: DataFrame | None = None) -> DataFrame:
        return child_rows(
            self.read(partitions), [*self.key, "load_seq", self._period], column
        )
