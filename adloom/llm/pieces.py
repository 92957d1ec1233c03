"""SentencePiece encoding and decoding of Spark columns, backed by the ``tokenizers`` library."""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adloom.llm.batches import (
    BatchFunction,
    map_arrow_batches,
    cache_per_worker,
    text_or_empty,
)
from adloom.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from adloom.llm.tokens import (
    WordCache,
    WordBatch,
    encode_words,
    ids_to_arrow,
    apply_in_list_chunks,
    set_tokenizer_threads,
)

_VERIFIED_ENCODING_SCHEMA = "struct<ids array<int>, parity boolean, round_trip boolean>"


class PieceCodec:
    """Column functions for a SentencePiece model, which is read once and serialized with the tasks.

    Each task encodes and decodes its batches with ``num_threads`` threads; set ``spark.task.cpus``
    to match. Control pieces appearing in the input, such as ``<s>``, are treated as plain text.
    """

    def __init__(self, model_path: str, num_threads: int = 2):
        model_proto = Path(model_path).read_bytes()
        model = PieceModel.parse(model_proto)
        tokenizer_json = model.rebuild().to_str()
        self._backend = cache_per_worker(
            lambda: _CodecBackend(model, model_proto, tokenizer_json, num_threads)
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array."""
        return self._column(_CodecBackend.encode, text.cast("string"), "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode token ids, skipping null, invalid and control ids. A null array yields ``""``."""
        non_null_ids = coalesce(array_compact(ids.cast("array<int>")), array())
        return self._column(_CodecBackend.decode, non_null_ids, "string")

    def encode_verified(self, text: Column) -> Column:
        """Return a struct of the text's token ``ids`` and two validation flags.

        ``parity`` is true if the ``sentencepiece`` library produces the same ids for the full text.
        ``round_trip`` is true if the ids decode back to the text. It is false if normalization
        changes the text, or if the text contains unsupported characters or the boundary marker.
        """
        return self._column(
            _CodecBackend.verify, text.cast("string"), _VERIFIED_ENCODING_SCHEMA
        )

    def _column(self, method: Callable, values: Column, result_type: str) -> Column:
        get_backend = self._backend
        return map_arrow_batches(
            values, result_type, lambda batch: method(get_backend(), batch)
        )


def encode_documents(
    docs: DataFrame, codec: PieceCodec, text_column: str = "text"
) -> DataFrame:
    """Add ``ids``, ``parity`` and ``round_trip`` columns; see ``PieceCodec.encode_verified``.

    Null text is treated as empty. Existing columns with these names are overwritten; all rows and
    other columns are preserved.
    """
    encoded = codec.encode_verified(text_or_empty(text_column))
    return docs.withColumns(
        {name: encoded[name] for name in ("ids", "parity", "round_trip")}
    )


class _CodecBackend:
    """Per-worker instances of the model in both ``tokenizers`` and ``sentencepiece``.

    Single-spaced text is encoded word by word when the model guarantees identical output: no piece
    spans two words, and the dummy prefix supplies each word's leading space.
    """

    def __init__(
        self,
        model: PieceModel,
        model_proto: bytes,
        tokenizer_json: str,
        num_threads: int,
    ):
        set_tokenizer_threads(num_threads)
        is_lossless = model.byte_fallback and not model.character_map
        self._by_word = is_lossless and model.dummy_prefix and model.splits_at_words()
        self._prefix = " " if model.dummy_prefix else ""
        self._leading = model.leading_markers()
        self._surfaces = pa.array(model.surfaces(), pa.binary())
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._native = SentencePieceProcessor(
            model_proto=model_proto, num_threads=num_threads
        )
        self._ids = WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments = self._cut(texts.fill_null(""))
        encode_cached = partial(self._ids.apply, self._encode_words)
        return segments.assemble(
            self._of_parts(segments.distinct, self._encode_whole, encode_cached)
        )

    def verify(self, texts: pa.Array) -> pa.StructArray:
        texts = texts.fill_null("")
        ids = self.encode(texts)
        checks = [self._parity(texts, ids), pc.equal(self.decode(ids), texts)]
        return pa.StructArray.from_arrays(
            [ids, *checks], ["ids", "parity", "round_trip"]
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode by concatenating piece bytes, which is much faster than the library's decoder.

        Falls back to the library's decoder if ids are out of range or the bytes are invalid UTF-8.
        """
        offsets = pc.subtract(sequences.offsets, sequences.offsets[0])
        try:
            pieces = pa.ListArray.from_arrays(
                offsets, self._surfaces.take(sequences.flatten())
            )
            joined = pc.binary_join(pieces, pa.scalar(b"")).cast(pa.string())
        except (pa.ArrowIndexError, pa.ArrowInvalid):
            return apply_in_list_chunks(self._decode, sequences)
        trimmed = pc.replace_substring_regex(joined, self._leading, "")
        return pc.replace_substring(trimmed, WORD_BOUNDARY_MARKER, " ")

    def _decode(self, sequences: list[np.ndarray]) -> pa.Array:
        ids = [sequence[sequence >= 0].tolist() for sequence in sequences]
        return pa.array(
            self._tokenizer.decode_batch(ids, skip_special_tokens=False), pa.string()
        )

    def _cut(self, texts: pa.Array) -> WordBatch:
        unsplit = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32), texts
        )
        if not self._by_word:
            return WordBatch(unsplit)
        has_irregular_spacing = pc.match_substring_regex(
            texts, f"^ | $|  |{WORD_BOUNDARY_MARKER}"
        )
        return WordBatch(
            pc.if_else(has_irregular_spacing, unsplit, pc.split_pattern(texts, " "))
        )

    def _of_parts(
        self, segments: pa.Array, text_fn: BatchFunction, word_fn: BatchFunction
    ) -> pa.Array:
        is_word = (
            pc.match_substring_regex(
                segments, f"^[^ {WORD_BOUNDARY_MARKER}]+$"
            ).to_numpy(False)
            & self._by_word
        )
        text_results = text_fn(segments.filter(~is_word))
        indices = (
            np.where(
                is_word, len(text_results) + np.cumsum(is_word), np.cumsum(~is_word)
            )
            - 1
        )
        return pa.concat_arrays([text_results, word_fn(segments.filter(is_word))]).take(
            indices
        )

    def _parity(self, texts: pa.Array, ids: pa.ListArray) -> np.ndarray:
        """Compare ids with ``sentencepiece`` on unsplit texts, which also checks word splitting."""
        expected_ids = apply_in_list_chunks(
            lambda chunk: ids_to_arrow(self._native.encode(chunk)), texts
        )
        if ids.equals(expected_ids):
            return np.ones(len(texts), bool)
        return np.array([a.equals(b) for a, b in zip(ids, expected_ids, strict=True)])

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        return apply_in_list_chunks(self._encode, texts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return apply_in_list_chunks(partial(encode_words, self._encode), words)

    def _encode(self, texts: list[str]) -> pa.ListArray:
        prefixed = [text and self._prefix + text for text in texts]
        encodings = self._tokenizer.encode_batch_fast(
            prefixed, add_special_tokens=False
        )
        return ids_to_arrow([encoding.ids for encoding in encodings])
