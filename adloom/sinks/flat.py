"""Flattened tables and child tables for objects with no declared schema.

Leaf values outside arrays become ``parent__child`` columns in the entity's table. Those inside an
array go to a child table named after the array's path, with one row per element. A field whose
structure varies between records gets a separate column for each structure.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from adloom.functions.parsing import sanitize_identifier, text_literal
from adloom.operators.keyed import union_all
from adloom.operators.normalize import SEPARATOR
from adloom.runtime import listed, materialize, map_concurrently, stage_dataframe
from adloom.schemas import BOOLEAN, struct, string_struct
from adloom.sinks.table import Table
from adloom.sinks.warehouse import Warehouse

_LEVELS_PER_PASS = 6
_ROW_SCHEMA = struct(string_struct("_id", "_positions"), _enriched=BOOLEAN)
_FIELD_SCHEMA = string_struct("entity", "list_path", "path")

# Explode a node into its children; leaves pass through. ``text`` is set once a leaf is identified.
_EXPLODE_CHILDREN_SQL = f"""inline(CASE
    WHEN text IS NOT NULL THEN array(struct(path, list_path, positions, node, text))
    ELSE coalesce(
        transform(map_entries(try_cast(node AS MAP<STRING, VARIANT>)), field -> struct(
            concat(path, '{SEPARATOR}', field.key) AS path, list_path, positions,
            field.value AS node, text)),
        transform(try_cast(node AS ARRAY<VARIANT>), (element, place) -> struct(
            path, path AS list_path,
            concat_ws(',', nullif(positions, ''), string(place)) AS positions,
            element AS node, text)),
        filter(array(struct(path, list_path, positions, node, string(node) AS text)),
               leaf -> leaf.text IS NOT NULL))
    END)"""


def leaves(fields_df: DataFrame) -> DataFrame:
    """Flatten top-level fields, each a ``path`` and a variant ``node``, into non-null leaf rows.

    Each leaf has its ``text`` value, its field ``path``, the ``list_path`` of the innermost
    enclosing array, if any, and ``positions`` in all enclosing arrays. Other columns pass through.
    """
    passthrough_columns = [
        name for name in fields_df.columns if name not in ("path", "node")
    ]
    nodes = fields_df.selectExpr(
        "*", "string(NULL) list_path", "'' positions", "string(NULL) text"
    )
    leaf_dfs = []
    while not leaf_dfs or not nodes.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            nodes = nodes.selectExpr(*passthrough_columns, _EXPLODE_CHILDREN_SQL)
        nodes = stage_dataframe(
            nodes.withColumn("node", expr("if(text IS NULL, node, NULL)")), "leaves"
        )
        leaf_dfs.append(nodes.filter("text IS NOT NULL").drop("node"))
        nodes = nodes.filter("text IS NULL")
    return union_all(leaf_dfs)


class FlatTables:
    """Warehouse tables named ``<prefix>_<entity>[__<array path>]``, partitioned by client.

    ``<prefix>_fields`` tracks every path seen so far, and thus which tables and columns exist.
    """

    def __init__(self, warehouse: Warehouse, prefix: str):
        self._warehouse, self._prefix = warehouse, prefix
        self._fields = warehouse.table(f"{prefix}_fields", _FIELD_SCHEMA)

    def replace(self, leaves_df: DataFrame, listings: DataFrame) -> None:
        """Overwrite parent and child rows for each ``client_id`` and ``entity`` in ``listings``.

        ``leaves_df`` is the output of ``leaves`` with ``account_id``, ``entity``, ``id`` and
        ``enriched`` columns. Rows map to clients by joining ``listings`` on ``account_id``.
        """
        self._fields.append_new(
            materialize(leaves_df.select(*_FIELD_SCHEMA.names).distinct()),
            _FIELD_SCHEMA.names,
        )
        row_key = ["entity", "list_path", "account_id", "id", "positions", "enriched"]
        cells_df = leaves_df.groupBy(*row_key, "path").agg(F.min("text").alias("text"))
        records_df = cells_df.groupBy(*row_key).agg(
            expr("map_from_entries(collect_list((path, text))) cells")
        )
        records_df, layout = (
            stage_dataframe(records_df.sortWithinPartitions(*row_key[:2]), "flat_rows"),
            self._layout(),
        )

        def replace_partitions(table_key: tuple[str, str | None]) -> None:
            entity, list_path = table_key
            client_accounts = listings.filter(col("entity") == entity).select(
                "client_id", "account_id"
            )
            table_df = records_df.filter(
                (col("entity") == entity) & col("list_path").eqNullSafe(list_path)
            )
            wide_df = table_df.join(client_accounts, "account_id").selectExpr(
                "client_id",
                *(f"{name[1:]} AS {name}" for name in _ROW_SCHEMA.names),
                *(
                    f"cells[{text_literal(path)}] AS `{name}`"
                    for path, name in layout[table_key].items()
                ),
            )
            self._open(table_key, layout[table_key]).replace(wide_df, client_accounts)

        map_concurrently(self._warehouse.spark, replace_partitions, layout)

    def read_leaves(self) -> DataFrame:
        """Read one value per object, ``path`` and ``positions``, taking the min of duplicates."""
        layout = self._layout()

        def unpivot_table(table_key: tuple[str, str | None]) -> DataFrame:
            map_args = ", ".join(
                f"{text_literal(path)}, `{name}`"
                for path, name in layout[table_key].items()
            )
            return (
                self._open(table_key, layout[table_key])
                .read()
                .selectExpr(
                    "client_id",
                    f"{text_literal(table_key[0])} AS entity",
                    *(f"{name} AS {name[1:]}" for name in _ROW_SCHEMA.names),
                    f"explode(map({map_args})) AS (path, value)",
                )
            )

        spark = self._warehouse.spark
        key_columns = ["client_id", "entity", "id", "path", "positions"]
        empty_df = spark.createDataFrame(
            [], struct(string_struct(*key_columns, "value"), enriched=BOOLEAN)
        ).limit(0)
        values_df = union_all(
            [empty_df, *map_concurrently(spark, unpivot_table, layout).values()]
        )
        return (
            values_df.filter("value IS NOT NULL")
            .groupBy(*key_columns)
            .agg(F.min("value").alias("value"), F.max("enriched").alias("enriched"))
        )

    def _layout(self) -> dict[tuple[str, str | None], dict[str, str]]:
        """Return the path-to-column mapping for each ``(entity, list_path)`` table."""
        layout = defaultdict(dict)
        for entity, list_path, path in listed(self._fields.read()):
            relative_path = (
                path if list_path is None else path.removeprefix(list_path + SEPARATOR)
            )
            column = (
                "_value"
                if path == list_path
                else sanitize_identifier(relative_path, ["client_id"])
            )
            layout[entity, list_path][path] = column
        return {
            table_key: dict(sorted(columns.items()))
            for table_key, columns in layout.items()
        }

    def _open(
        self, table_key: tuple[str, str | None], columns: Mapping[str, str]
    ) -> Table:
        path = SEPARATOR.join(name for name in table_key if name is not None)
        schema = struct(_ROW_SCHEMA, string_struct(*columns.values(), "client_id"))
        name = sanitize_identifier(f"{self._prefix}_{path}")
        return self._warehouse.table(name, schema, ["client_id"], widen=True)
