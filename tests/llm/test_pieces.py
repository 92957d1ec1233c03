import random
import struct

import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from adloom.llm import piece_model
from adloom.llm.piece_model import PieceModel
from adloom.llm.pieces import PieceCodec, encode_documents
from adloom.llm.queries import PIECE_MODEL
from adloom.llm.tokens import resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose
from tests.support import values

_rng = random.Random(1)
_PARTS = [
    *"aabbc  ",
    "  ",
    "\n",
    "▁",
    "é",
    "😀",
    "ﬁ",
    "<s>",
    "<0x41>",
    "<sep>",
    "~",
    "42",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(f"a{' ' * n}b{' ' * n}" for n in range(40)),
    *("".join(_rng.choices(_PARTS, k=_rng.randrange(25))) for _ in range(400)),
]


def field(field_number, value):
    """Serialize a single protobuf field."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def make_synthetic_model(
    algorithm, byte_fallback=1, dummy_prefix=1, squeeze=0, rule=None
):
    """Return a small serialized SentencePiece model with synthetic pieces and scores."""
    pieces = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    pieces += [("<sep>", 0.0, piece_model.USER_DEFINED)]
    pieces += [
        (f"<0x{n:02X}>", 0.0, piece_model.BYTE) for n in range(256 * byte_fallback)
    ]
    normal_pieces = ["ab", "▁a", "bc", "▁ab", "abc", "ca", "▁b", *"▁abc<>s0x41"]
    pieces += [
        (text, -3 - 1.1**n, piece_model.NORMAL) for n, text in enumerate(normal_pieces)
    ]
    normalizer_spec = (
        SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
        if rule
        else b""
    )
    return b"".join(
        [
            *(
                field(
                    1, field(1, text.encode()) + field(2, score) + field(3, piece_type)
                )
                for text, score, piece_type in pieces
            ),
            field(2, field(3, algorithm) + field(35, byte_fallback)),
            field(
                3,
                normalizer_spec
                + field(3, dummy_prefix)
                + field(4, squeeze)
                + field(5, 1),
            ),
        ]
    )


def assert_matches_native_library(spark, model_path, texts):
    native_processor = SentencePieceProcessor(model_file=model_path)
    codec = PieceCodec(model_path)
    encoded_df = encode_documents(
        documents(spark, enumerate(texts)).selectExpr("*", "0 AS ids"), codec
    )
    result_df = encoded_df.withColumns(
        {"plain": codec.encode(col("text")), "back": codec.decode(col("ids"))}
    )
    rows = values(result_df, "doc_id", "ids", "plain", "parity", "back", "round_trip")
    for (_, *actual), text in zip(rows, texts, strict=True):
        ids = native_processor.encode(text or "")
        decoded = native_processor.decode(ids)
        assert actual == [ids, ids, True, decoded, decoded == (text or "")], text


def test_real_model_encoding_and_decoding_match_native_library(spark):
    assert_matches_native_library(
        spark, resolve_tokenizer_path(PIECE_MODEL), [*TEXTS, prose(1, 60_000)]
    )


@pytest.mark.parametrize(
    "options",
    [
        {"algorithm": piece_model.UNIGRAM},
        {
            "algorithm": piece_model.UNIGRAM,
            "byte_fallback": 0,
            "squeeze": 1,
            "rule": "nmt_nfkc",
        },
        {"algorithm": piece_model.BPE, "byte_fallback": 0, "dummy_prefix": 0},
    ],
)
def test_rebuilt_model_variants_match_native_library(spark, tmp_path, options):
    (tmp_path / "model").write_bytes(make_synthetic_model(**options))
    assert_matches_native_library(spark, str(tmp_path / "model"), TEXTS)


def test_parity_check_flags_only_texts_affected_by_backend_mismatch(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "model").write_bytes(make_synthetic_model(piece_model.UNIGRAM))
    faulty_backend = PieceModel.parse(
        make_synthetic_model(piece_model.UNIGRAM).replace(b"abc", b"acc")
    ).rebuild()
    monkeypatch.setattr(PieceModel, "rebuild", lambda model: faulty_backend)
    docs = documents(spark, [(1, "ab b"), (2, "ab sabc"), (None, "ab b")])
    encoded_df = encode_documents(docs, PieceCodec(str(tmp_path / "model")))
    assert values(encoded_df, "doc_id", "parity") == [
        (None, True),
        (1, True),
        (2, False),
    ]


def test_parity_check_detects_mismatch_across_word_boundary(
    spark, tmp_path, monkeypatch
):
    # Inject a synthetic mismatch: only the model on disk has a piece that spans two words.
    serialised = make_synthetic_model(piece_model.UNIGRAM)
    (tmp_path / "model").write_bytes(serialised.replace("▁ab".encode(), "c▁c".encode()))
    faulty_model = PieceModel.parse(serialised)
    monkeypatch.setattr(PieceModel, "parse", lambda _: faulty_model)
    docs = documents(spark, [(1, "c"), (2, "c c"), (3, "c b")])
    encoded_df = encode_documents(docs, PieceCodec(str(tmp_path / "model")))
    assert values(encoded_df, "doc_id", "parity") == [(1, True), (2, False), (3, True)]


def test_decode_skips_null_and_control_ids_and_encode_handles_empty_input(spark):
    codec = PieceCodec(resolve_tokenizer_path(PIECE_MODEL))
    ids_df = spark.sql("SELECT explode(array(NULL, array(1, 264, NULL, 2))) AS ids")
    assert values(ids_df.select(codec.decode(col("ids")))) == [("",), ("a",)]
    malformed_ids = lit([264, 3 + 0xC3, -1, 99_999])
    assert values(spark.range(1).select(codec.decode(malformed_ids))) == [("a\ufffd",)]
    assert encode_documents(documents(spark, []), codec).collect() == []


@pytest.mark.parametrize(
    "serialised",
    [b"{}", make_synthetic_model(piece_model.BPE)[:-1], make_synthetic_model(3)],
)
def test_rejects_corrupt_and_unsupported_models(serialised):
    with pytest.raises(ValueError, match="model"):
        PieceModel.parse(serialised)
