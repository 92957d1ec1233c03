"""Normalize nested records into flat tables for relational databases and BI tools."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from adloom.functions.parsing import quote

SEPARATOR = "__"


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into ``parent__child`` columns, leaving arrays unchanged."""
    return df.selectExpr(
        *(
            f"{'.'.join(map(quote, path))} AS {quote(SEPARATOR.join(path))}"
            for path in _iter_leaf_paths(df.schema)
        )
    )


def child_rows(
    df: DataFrame, key: Sequence[str], array_col: str, position_col: str = "pos"
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with the parent key and element position.

    Struct elements expand into their fields; other elements become a ``value`` column. A field
    that collides with a key or position column is prefixed with the array's name. Null and empty
    arrays produce no rows.
    """
    parent_cols = [quote(column) for column in key]
    exploded = df.selectExpr(
        *parent_cols, f"posexplode({quote(array_col)}) AS ({position_col}, _entry)"
    )
    element_type = df.schema[array_col].dataType.elementType
    if isinstance(element_type, StructType):
        field_exprs = {field: f"_entry.{quote(field)}" for field in element_type.names}
    else:
        field_exprs = {"value": "_entry"}
    reserved_names = {*key, position_col}
    return exploded.selectExpr(
        *parent_cols,
        position_col,
        *(
            f"{expr} AS {quote(array_col + SEPARATOR + field if field in reserved_names else field)}"
            for field, expr in field_exprs.items()
        ),
    )


def normalize(df: DataFrame, name: str, key: Sequence[str]) -> dict[str, DataFrame]:
    """Return the flat root table ``name`` and a child table per array at any depth, keyed by path.

    Child tables include ``key`` and the position ``pos``; grandchildren add ``pos_2``, and so on.
    """
    return dict(_iter_flat_tables(df, name, key, depth=1))


def _iter_flat_tables(
    df: DataFrame, name: str, key: Sequence[str], depth: int
) -> Iterator[tuple[str, DataFrame]]:
    flat_df = flatten_structs(df)
    array_cols = [
        field.name for field in flat_df.schema if isinstance(field.dataType, ArrayType)
    ]
    yield name, flat_df.drop(*array_cols)
    position_col = "pos" if depth == 1 else f"pos_{depth}"
    for column in array_cols:
        child_df = child_rows(flat_df, key, column, position_col)
        yield from _iter_flat_tables(
            child_df, name + SEPARATOR + column, [*key, position_col], depth + 1
        )


def _iter_leaf_paths(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_paths(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name)
