import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, size
from tokenizers import Tokenizer

from adloom.llm.packing import (
    find_optimal_boundaries,
    pack_sequences,
    pack_documents,
    build_padded_batches,
)
from adloom.llm.queries import WORD_TOKENIZER
from adloom.llm.tokens import token_ids, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import values


def padded_size(histogram, boundaries):
    return sum(
        count * min(n for n in boundaries if n >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    shorter_lengths = sorted(histogram)[:-1]
    max_length = max(histogram)
    candidates = (
        subset
        for n in range(num_buckets)
        for subset in combinations(shorter_lengths, n)
    )
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, (*c, max_length)) for c in candidates
    )


def test_assigns_each_token_once_and_fills_batches_within_budget(spark):
    rng = random.Random(1)
    lengths = [(n, 7 if n % 3 == 0 else rng.randrange(1, 250)) for n in range(900)]
    lengths += [(900, None), (901, 0), (902, -4), (903, 100), (903, 100), (None, 101)]
    docs = with_conflicting_columns(
        spark.createDataFrame(lengths, "doc_id long, n long")
    )
    options = {"max_length": 100, "buckets": 4, "token_budget": 1000}
    packed_rows = pack_sequences(docs, col("n"), **options).collect()

    assert Counter(row[:4] for row in packed_rows) == Counter(
        (doc_id, start // 100, start, min(100, length - start))
        for doc_id, length in ((doc_id, max(n or 0, 0)) for doc_id, n in lengths)
        for start in range(0, length or 1, 100)
    )
    boundaries = sorted({row.padded_length for row in packed_rows})
    batch_slots = defaultdict(list)
    for row in packed_rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(n for n in boundaries if n >= row.n_tokens)
        )
        batch_slots[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batch_slots) == list(
        range(len(batch_slots))
    )
    for (batch_id, padded_length), slots in batch_slots.items():
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) * padded_length <= 1000
        assert (
            len(slots) == 1000 // padded_length
            or (batch_id + 1, padded_length) not in batch_slots
        )
    assert Counter(
        pack_sequences(docs.repartition(5), col("n"), **options).collect()
    ) == Counter(packed_rows)


def test_document_length_is_token_count_plus_end_token(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 20_000)]
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    encodings = Tokenizer.from_file(path).encode_batch([text or "" for text in texts])
    packed_df = pack_documents(documents(spark, enumerate(texts)), path)
    totals_df = packed_df.groupBy("doc_id").sum("n_tokens")
    assert values(totals_df) == [
        (n, len(encoding) + 1) for n, encoding in enumerate(encodings)
    ]


def test_padded_batches_match_packing_plan_and_contain_each_token_once(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(prose(n, 8 * n) for n in range(30)), prose(1, 20_000)]
        )
    ]
    rows += [(None, "red"), (None, "blue"), (3, "two")]
    docs = documents(spark, rows)
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    ids_col = token_ids(col("text"), path)
    options = {"max_length": 64, "token_budget": 256}
    batches = build_padded_batches(docs, ids_col, pad_id=-1, **options).collect()

    assignments, contents = Counter(), Counter()
    for batch in batches:
        for slot, (sequence, padded_ids) in enumerate(
            zip(batch.sequences, batch.input_ids, strict=True)
        ):
            assert padded_ids[sequence.n_tokens :] == [-1] * (
                batch.padded_length - sequence.n_tokens
            )
            assignments[sequence.doc_id, sequence.piece, batch.batch_id, slot] += 1
            contents[
                sequence.doc_id, sequence.piece, tuple(padded_ids[: sequence.n_tokens])
            ] += 1
    plan_df = pack_sequences(docs, size(ids_col), **options)
    assert assignments == Counter(
        values(plan_df, "doc_id", "piece", "batch_id", "slot")
    )
    encodings = Tokenizer.from_file(path).encode_batch([text or "" for _, text in rows])
    assert contents == Counter(
        (doc_id, start // 64, tuple(doc_tokens[start : start + 64]))
        for (doc_id, _), doc_tokens in zip(
            rows, (encoding.ids for encoding in encodings)
        )
        for start in range(0, len(doc_tokens) or 1, 64)
    )


def test_null_token_array_produces_one_padding_slot(spark):
    batch = build_padded_batches(
        documents(spark, [(1, "x")]), lit(None), pad_id=0
    ).first()
    assert (batch.sequences, batch.input_ids) == ([(1, 0, 0)], [[0]])


def test_empty_input_returns_no_batches(spark):
    assert pack_sequences(documents(spark, []), F.length("text")).collect() == []
    assert (
        build_padded_batches(documents(spark, []), array(lit(5)), pad_id=0).collect()
        == []
    )


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="token_budget"):
        pack_sequences(
            documents(spark, []), F.length("text"), max_length=10, token_budget=9
        )
