from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from adloom.llm import token_shards
from adloom.llm.queries import WORD_TOKENIZER
from adloom.llm.token_shards import write_token_shards
from adloom.llm.tokens import TextEncoder, resolve_tokenizer_path
from adloom.llm.wavelet import BLOCK_BITS, WaveletMatrix, _HEADER_FORMAT
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose
from tests.support import values


def serialize_ids(ids):
    sink = pa.BufferOutputStream()
    _HEADER_FORMAT(sink, ids, b"note")
    return sink.getvalue()


@pytest.mark.parametrize(
    ("size", "alphabet"),
    [(1, 1), (9, 2), (BLOCK_BITS, 256), (2 * BLOCK_BITS + 5, 49_408), (700, 2**20)],
)
def test_wavelet_matrix_queries_match_plain_array(size, alphabet):
    rng = np.random.default_rng(size)
    ids = (alphabet - rng.zipf(1.3, size)) % alphabet
    matrix = WaveletMatrix(pa.BufferReader(serialize_ids(ids)))
    positions = np.append(rng.integers(size, size=50), [0, size - 1])
    assert matrix.attachment() == b"note"
    assert matrix.decode().tolist() == ids.tolist()
    assert matrix.access(positions).tolist() == ids[positions].tolist()
    for token in [*ids[positions[:3]].tolist(), 0, alphabet, -1, 2**40]:
        occurrences = np.flatnonzero(ids == token).tolist()
        assert (matrix.count(token), matrix.select(token).tolist()) == (
            len(occurrences),
            occurrences,
        )
        assert matrix.select(token, slice(1, 3)).tolist() == occurrences[1:3]
        assert matrix.count(token, size // 2) == sum(
            position < size // 2 for position in occurrences
        )


def test_compresses_skewed_ids_and_rejects_invalid_files():
    ids = np.random.default_rng(0).zipf(1.3, 200_000) % 50_000
    assert len(serialize_ids(ids)) < 0.6 * 2 * len(ids)
    with pytest.raises(ValueError, match="not a wavelet matrix"):
        WaveletMatrix(pa.BufferReader(bytes(100)))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_batch_encoding_matches_per_text_encoding(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = TextEncoder(tokenizer.to_str())
    fragments = st.sampled_from([*" \t\n\x1c\xa0 ~'sΣİ7́", "<|endoftext|>"]) | st.text(
        max_size=3
    )

    @settings(deadline=None)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["before", *texts])[1:]).to_pylist() == expected

    assert_encodings_match()


def test_shards_round_trip_and_search_token_stream_in_doc_id_order(spark, tmp_path):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, *map(prose, range(20)), prose(1, 60_000)], -2),
    ]
    rows += [(99, "twice"), (99, "twice")]
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for _, text in rows]
    )
    ids = [[*encoding.ids, 2] for encoding in encodings]
    start_offsets = list(accumulate(map(len, ids), initial=0))
    expected_stream = [
        (start + offset, token, doc_id, offset)
        for (doc_id, _), start, doc_tokens in zip(rows, start_offsets, ids)
        for offset, token in enumerate(doc_tokens)
    ]

    docs = documents(spark, reversed(rows))
    output_dir = str(tmp_path / "a földer")
    shards = write_token_shards(
        docs, output_dir, tokenizer_path, end_id=2, shard_bytes=4000
    )
    assert shards.manifest().count() > 3
    assert values(shards.documents()) == [
        (doc_id, start, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for (doc_id, _), start, doc_tokens in zip(rows, start_offsets, ids)
    ]
    frequent_token = ids[-3][5]
    assert values(shards.counts([2, 2, 49_000])) == [(2, len(rows)), (49_000, 0)]
    assert values(shards.occurrences([2, frequent_token])) == [
        e for e in expected_stream if e[1] in (2, frequent_token)
    ]
    assert values(shards.tokens_between(3, 9000)) == expected_stream[3:9000]
    with pytest.raises(FileExistsError):
        write_token_shards(docs, output_dir, tokenizer_path, end_id=2)


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    original_write_shard = token_shards._write_shard

    def fail_on_first_attempt(*args):
        tokens = original_write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return tokens

    monkeypatch.setattr(token_shards, "_write_shard", fail_on_first_attempt)
    docs = documents(spark, [(1, "a"), (2, "b")])
    shards = write_token_shards(
        docs, f"{tmp_path}/ids", resolve_tokenizer_path(WORD_TOKENIZER), 2
    )
    assert len(list(tmp_path.glob("ids/shards/*.wm"))) == 2 * shards.manifest().count()
    assert values(shards.documents(), "doc_id", "start") == [(1, 0), (2, 2)]


def test_empty_input_writes_no_documents(spark, tmp_path):
    shards = write_token_shards(
        documents(spark, []),
        f"{tmp_path}/ids",
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    assert shards.documents().collect() == []
