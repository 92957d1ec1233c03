"""A schema-on-read table that exposes every field of its appended records as a column."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import MapType, StructType

from adloom.functions.parsing import sanitize_identifier, text_literal
from adloom.schemas import STRING, struct
from adloom.sinks.warehouse import Warehouse


class EvolvingTable:
    """Schemaless records with fixed ``metadata_schema`` columns, which must include ``load_seq``.

    Each record is stored in the ``record`` map and expanded into columns on read. New fields
    therefore need no file rewrite or catalog change, and the number of fields is unlimited.
    """

    def __init__(self, warehouse: Warehouse, name: str, metadata_schema: StructType):
        self._stamp = metadata_schema.names
        self._table = warehouse.table(
            name, struct(metadata_schema, record=MapType(STRING, STRING))
        )

    def append(self, records: DataFrame) -> None:
        """Append rows containing the metadata columns and a ``record`` map of arbitrary fields."""
        self._table.append(records)

    def column_of(self, field: str) -> str:
        """Return a field's column name. Field names are case-sensitive and allow any character."""
        return sanitize_identifier(field, self._stamp)

    def read(self, fields: Iterable[str] | None = None) -> DataFrame:
        """Read all rows with a string column for each of ``fields`` (default: all populated ones).

        Rows written before a field appeared have null in its column.
        """
        if fields is None:
            fields = sorted(row.field_name for row in self.profile().toLocalIterator())
        field_exprs = (
            f"record[{text_literal(field)}] AS `{self.column_of(field)}`"
            for field in fields
        )
        return self._table.read().selectExpr(*self._stamp, *field_exprs)

    def profile(self) -> DataFrame:
        """Return each populated field's non-null and null counts, and first and last run seen."""
        df = self._table.read()
        non_null_keys_expr = "array_distinct(map_keys(map_filter(record, (name, text) -> text IS NOT NULL)))"
        return (
            df.selectExpr("load_seq", f"explode({non_null_keys_expr}) AS field_name")
            .groupBy("field_name")
            .agg(
                expr("count(*) AS filled_rows"),
                expr(f"{df.count()} - count(*) AS null_rows"),
                expr("min(load_seq) AS first_load_seq"),
                expr("max(load_seq) AS last_load_seq"),
            )
        )
