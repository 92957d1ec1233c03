"""Helpers for applying Python functions to a column in size-limited Arrow batches."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

# Tokenized or encoded text takes about ten times its original size in memory.
BATCH_BYTES = 4 << 20

BatchFunction = Callable[[pa.Array], pa.Array]
Built = TypeVar("Built")


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                end_offsets.searchsorted(
                    end_offsets[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string, binary value or numeric list, or 0 for null."""
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
        return lengths * values.type.value_type.byte_width
    return pc.binary_length(values).fill_null(0).to_numpy()


def apply_in_chunks(func: BatchFunction, values: pa.Array, max_bytes: int) -> pa.Array:
    """Apply ``func`` to byte-limited chunks from ``slice_by_size`` and concatenate the results."""
    slices = list(slice_by_size(byte_sizes(values), max_bytes)) or [slice(0)]
    return pa.concat_arrays([func(values[chunk_slice]) for chunk_slice in slices])


def cache_per_worker(factory: Callable[[], Built]) -> Callable[[], Built]:
    """Wrap ``factory`` so its result is cached across tasks on the same Python worker.

    A worker retains a broadcast variable while its tasks use it, so an initially empty broadcast
    list serves as the cache.
    """
    cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def map_arrow_batches(
    column: Column, result_type: str, func: BatchFunction, max_bytes: int = BATCH_BYTES
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF.

    Each call receives at most ``max_bytes`` of values, or a single oversized value, so worker
    memory usage does not depend on how many rows Spark puts into a batch.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in slice_by_size(byte_sizes(batch), max_bytes):
                yield func(batch[chunk_slice])
                pa.default_memory_pool().release_unused()

    return arrow_udf(apply, result_type)(column)
