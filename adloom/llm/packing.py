"""Length-bucketed sequence batching, with bucket boundaries that minimize padding."""

from collections import deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from adloom.llm.positions import with_positions
from adloom.llm.tokens import token_count, token_ids
from adloom.runtime import stage_dataframe

MAX_LENGTH = 4096
BUCKETS = 16
TOKEN_BUDGET = 65_536


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Run ``pack_sequences`` on each text's token count plus EOS. A null text is EOS only."""
    return pack_sequences(
        docs, token_count(col(text_column), tokenizer_path) + 1, id_column, **options
    )


def pack_and_pad_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    pad_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Tokenize, append ``eos_id`` and run ``build_padded_sequences``. A null text is EOS only."""
    ids = concat(token_ids(col(text_column), tokenizer_path), array(lit(eos_id)))
    return build_padded_sequences(docs, ids, pad_id, id_column, **options)


def pack_sequences(
    docs: DataFrame,
    length: Column,
    id_column: str = "doc_id",
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of every document to a batch, returning one row per sequence.

    A document longer than ``max_length`` tokens is split into several sequences, indexed from 0
    by ``piece``, each with ``n_tokens`` tokens starting at ``token_start``. A sequence is padded
    to the ``padded_length`` of its ``bucket``; these lengths minimize total padding for the given
    number of buckets. Each bucket's sequences are shuffled by ``seed`` and grouped into batches of
    at most ``token_budget`` padded tokens, of which only the last may be partial. ``batch_id`` and
    the ``slot`` within a batch are consecutive from 0.

    A null or negative length counts as 0, and such a document takes one all-padding slot. Rows
    with a null or duplicate id are assigned like any other. Other columns are ignored.
    """
    _validate_packing_options(max_length, buckets, token_budget)
    num_tokens = greatest(length.cast("long"), lit(0))
    lengths = stage_dataframe(
        docs.select(col(id_column).alias("id"), num_tokens.alias("tokens")), "lengths"
    )
    offsets_sql = f"sequence(0L, greatest(tokens - 1, 0), {max_length})"
    sequences = lengths.selectExpr(
        "*", f"posexplode({offsets_sql}) AS (piece, token_start)"
    ).selectExpr(
        "id",
        "piece",
        "token_start",
        f"int(least(tokens - token_start, {max_length})) AS n_tokens",
    )
    return _assign_batches(sequences, buckets, token_budget, seed).withColumnRenamed(
        "id", id_column
    )


def build_padded_sequences(
    docs: DataFrame,
    ids: Column,
    pad_id: int,
    id_column: str = "doc_id",
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``pack_sequences``, each with its slice of ``ids`` as ``input_ids``.

    ``input_ids`` holds ``n_tokens`` ids, right-padded with ``pad_id`` to ``padded_length``. A null
    id array is treated as empty. Rows with a null or duplicate document id keep their own tokens.
    """
    _validate_packing_options(max_length, buckets, token_budget)
    ids_or_empty = coalesce(ids.cast("array<int>"), array())
    encoded = docs.select(col(id_column).alias("id"), ids_or_empty.alias("ids"))
    offsets_sql = f"sequence(0L, greatest(size(ids) - 1, 0), {max_length})"
    chunks = encoded.selectExpr(
        "*", f"posexplode({offsets_sql}) AS (piece, token_start)"
    ).selectExpr(
        "id",
        "piece",
        "token_start",
        f"slice(ids, int(token_start) + 1, {max_length}) AS tokens",
    )
    sequences = stage_dataframe(
        chunks.withColumn("n_tokens", F.size("tokens")), "sequences"
    )

    batched = _assign_batches(
        sequences, buckets, token_budget, seed, xxhash64("tokens")
    )
    padding_sql = f"array_repeat({pad_id:d}, padded_length - n_tokens)"
    padded = batched.selectExpr(
        "* EXCEPT (tokens)", f"concat(tokens, {padding_sql}) AS input_ids"
    )
    return padded.withColumnRenamed("id", id_column)


def build_padded_batches(
    docs: DataFrame,
    ids: Column,
    pad_id: int,
    id_column: str = "doc_id",
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Return one row per batch planned by ``pack_sequences``, with the documents' token ``ids``.

    ``input_ids`` has one array per slot, padded with ``pad_id`` to ``padded_length``.
    ``sequences`` has each slot's document id, ``piece`` and ``n_tokens``, from which the attention
    mask can be derived. ``token_budget`` bounds the row size regardless of document length.

    A null id array is treated as empty. Rows with a null or duplicate document id keep their own
    tokens. Empty input produces no batches, and other columns are ignored.
    """
    encoded = docs.select(col(id_column).alias("id"), ids.alias("ids"))
    padded = build_padded_sequences(
        encoded, col("ids"), pad_id, "id", max_length, buckets, token_budget, seed
    )
    metadata = struct(col("id").alias(id_column), "piece", "n_tokens")
    slot = struct("slot", "input_ids", metadata.alias("origin"))
    batches = padded.groupBy("batch_id", "bucket", "padded_length").agg(
        sort_array(collect_list(slot)).alias("slots")
    )
    return batches.selectExpr(
        "batch_id",
        "bucket",
        "padded_length",
        "slots.origin AS sequences",
        "slots.input_ids",
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending bucket upper bounds that minimize total padding.

    ``histogram`` maps each length to its sequence count. Uses dynamic programming: if the i
    shortest lengths have ``cum_counts[i]`` sequences, their padded size with one more bucket is

        cost'[i] = min over j < i of cost[j] + lengths[i - 1] * (cum_counts[i] - cum_counts[j]).
    """
    lengths = sorted(histogram)
    cum_counts = list(accumulate((histogram[length] for length in lengths), initial=0))
    cost = [length * count for length, count in zip([0, *lengths], cum_counts)]
    backpointers = [[0] * len(cum_counts)]
    for _ in range(min(buckets, len(lengths)) - 1):
        cost, splits = _compute_next_cost_row(lengths, cum_counts, cost)
        backpointers.append(splits)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _validate_packing_options(max_length: int, buckets: int, token_budget: int) -> None:
    if not (1 <= max_length <= token_budget and buckets >= 1):
        raise ValueError(
            "need at least one bucket, and 1 <= max_length <= token_budget"
        )


def _assign_batches(
    sequences: DataFrame,
    buckets: int,
    token_budget: int,
    seed: int,
    *tiebreakers: Column,
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` columns to the sequences.

    ``tiebreakers`` order sequences with duplicate ids so that task retries are deterministic.
    """
    # Safe to collect: the histogram covers all sequences but has at most max_length rows.
    histogram = dict(sequences.groupBy(greatest("n_tokens", lit(1))).count().collect())
    boundaries = find_optimal_boundaries(histogram, buckets) or [token_budget]
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    bucket_sizes = [
        sum(count for length, count in histogram.items() if lower < length <= upper)
        for lower, upper in zip([0, *boundaries], boundaries)
    ]
    batch_counts = (
        -(-size // batch_size) for size, batch_size in zip(bucket_sizes, batch_sizes)
    )
    batch_offsets = list(accumulate(batch_counts, initial=0))

    bucket = F.size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    sort_key = xxhash64(lit(seed), "id", "piece", "n_tokens")
    bucketed = sequences.withColumn("bucket", bucket)
    numbered = with_positions(bucketed, "position", "bucket", sort_key, *tiebreakers)
    padded_length, batch_size, batch_offset = (
        lit(values)[col("bucket")]
        for values in (boundaries, batch_sizes, batch_offsets)
    )
    return numbered.select(
        *sequences.columns,
        "bucket",
        padded_length.alias("padded_length"),
        (batch_offset + call_function("div", col("position"), batch_size)).alias(
            "batch_id"
        ),
        (col("position") % batch_size).cast("int").alias("slot"),
    )


def _compute_next_cost_row(
    lengths: list[int], cum_counts: list[int], cost: list[int]
) -> tuple[list[int], list[int]]:
    """Compute the next row of costs and the optimal split point for each, in linear time.

    Uses the convex hull trick: each split point defines a linear function of the last bucket's
    length. Slopes and lengths are both monotonic, so the lower envelope is kept in a deque.
    """

    def evaluate_line(split: int, length: int) -> int:
        return cost[split] - length * cum_counts[split]

    def is_dominated(first: int, middle: int, last: int) -> bool:
        last_intersection = (cost[last] - cost[first]) * (
            cum_counts[middle] - cum_counts[first]
        )
        middle_intersection = (cost[middle] - cost[first]) * (
            cum_counts[last] - cum_counts[first]
        )
        return last_intersection <= middle_intersection

    envelope, next_cost, splits = deque(), [0], [0]
    for split, length in enumerate(lengths):
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], split):
            envelope.pop()
        envelope.append(split)
        while len(envelope) > 1 and evaluate_line(envelope[1], length) <= evaluate_line(
            envelope[0], length
        ):
            envelope.popleft()
        next_cost.append(
            evaluate_line(envelope[0], length) + length * cum_counts[split + 1]
        )
        splits.append(envelope[0])
    return next_cost, splits
