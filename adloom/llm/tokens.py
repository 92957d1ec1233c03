"""Tokenize text using a Hugging Face ``tokenizers`` tokenizer file."""

import os
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from adloom.llm.batches import (
    BATCH_BYTES,
    BatchFunction,
    map_arrow_batches,
    apply_in_chunks,
    cache_per_worker,
)

_MAX_CACHE_BYTES = 48 << 20
# The tokenizers library uses about 100 bytes of memory per byte of input.
_MAX_BYTES_PER_CALL = 1 << 18
_WORDS_PER_LINE = 128
_WORD_SEPARATOR = "~"
_PROBE_TEXT = " Two  words,\tthen\n\nmore \x0b\x0c\r 4 2 "


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a file name relative to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def set_tokenizer_threads(num_threads: int) -> None:
    """Set the number of threads used for batch encoding in this worker.

    A worker's thread pool is fixed after its first multithreaded batch.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(num_threads)


def ids_to_arrow(id_lists: Sequence[Sequence[int]]) -> pa.ListArray:
    """Convert Python lists of token IDs to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, id_lists)], dtype=np.int32)
    ids = np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1])
    return pa.ListArray.from_arrays(offsets, ids)


def apply_in_list_chunks(
    func: Callable[[list], pa.Array], values: pa.Array
) -> pa.Array:
    """Apply ``func`` to ``values`` in small chunks, passing each chunk as a Python list."""
    return apply_in_chunks(
        lambda chunk: func(chunk.to_numpy(False).tolist()), values, _MAX_BYTES_PER_CALL
    )


class WordCache:
    """A size-limited cache of a single function's results for distinct words.

    Entries are never evicted, since the most frequent words tend to be seen first.
    """

    def __init__(self):
        self._words: list[pa.Array] = []
        self._results: list[pa.Array] = []

    def apply(self, func: BatchFunction, words: pa.Array) -> pa.Array:
        """Return ``func(words)``, computing results only for cache misses."""
        match_indices = pc.index_in(
            pa.chunked_array(self._words, words.type), value_set=words
        )
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        results = func(words.take(miss_indices))
        cached = pa.chunked_array(self._results, results.type).filter(
            match_indices.is_valid()
        )
        cache_bytes = sum(chunk.nbytes for chunk in self._words + self._results)
        if len(miss_indices) and cache_bytes < _MAX_CACHE_BYTES:
            self._words.append(words.take(miss_indices))
            self._results.append(results)
        return pa.concat_arrays([*cached.chunks, results]).take(
            np.append(hit_indices, miss_indices).argsort()
        )


class WordBatch:
    """Dictionary-encoded words of a batch of texts, so each distinct word is tokenized once."""

    def __init__(self, words: pa.ListArray):
        dict_array = words.flatten().dictionary_encode()
        self.distinct = dict_array.dictionary
        self._codes = dict_array.indices
        self._offsets = words.offsets

    def assemble(self, ids: pa.ListArray) -> pa.ListArray:
        """Assemble each text's token IDs from the token IDs of the distinct words."""
        ordered_ids = ids.take(self._codes)
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(self._offsets), ordered_ids.values
        )


def encode_words(
    encode: Callable[[list[str]], pa.ListArray], words: list[str]
) -> pa.ListArray:
    """Return each word's token IDs. ``encode`` must tokenize words independently of context.

    Encoding a word on its own costs twice as much as encoding it within a line. Words are
    therefore joined into lines, each followed by a single-token separator, and the output is split
    on that token. If a word contains the separator token, the separator count will not match and
    that line falls back to word-by-word encoding.
    """
    separator_ids = encode([_WORD_SEPARATOR])[0].as_py()
    if len(separator_ids) != 1 or not words:
        return encode(words)
    lines = [
        words[i : i + _WORDS_PER_LINE] for i in range(0, len(words), _WORDS_PER_LINE)
    ]
    encoded = encode(
        [f" {_WORD_SEPARATOR} ".join(line) + f" {_WORD_SEPARATOR}" for line in lines]
    )
    chunks = []
    for line, encoded_line in zip(lines, encoded):
        ids = encoded_line.values.to_numpy()
        word_ends = np.flatnonzero(ids == separator_ids[0])
        if len(word_ends) == len(line):
            offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(
                np.int32
            )
            chunks.append(pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends)))
        else:
            chunks.append(encode(line))
    return pa.concat_arrays(chunks)


class TextEncoder:
    """Encodes full texts without special tokens, truncation or padding.

    If the tokenizer splits on whitespace and discards it, only uncached words are encoded.
    """

    def __init__(self, tokenizer_json: str):
        set_tokenizer_threads(1)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._memory = WordCache()
        self._by_word = all(token.split() == [token] for token in added_tokens) and (
            self._encode([_PROBE_TEXT]).flatten()
            == self._encode(_PROBE_TEXT.split()).flatten()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, or an empty list for null."""
        texts = texts.fill_null("")
        if not self._by_word:
            return apply_in_list_chunks(self._encode, texts)
        return apply_in_chunks(self._encode_by_word, texts, BATCH_BYTES)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = WordBatch(pc.ascii_split_whitespace(texts))
        return words.assemble(self._memory.apply(self._encode_words, words.distinct))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return apply_in_list_chunks(partial(encode_words, self._encode), words)

    def _encode(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return ids_to_arrow([encoding.ids for encoding in encodings])


def make_encoder_factory(tokenizer_path: str) -> Callable[[], TextEncoder]:
    """Return a factory that creates and caches one encoder per worker.

    The tokenizer file is read on the driver and its contents are serialized with the tasks.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return cache_per_worker(lambda: TextEncoder(tokenizer_json))


def token_ids(text: Column, tokenizer_path: str) -> Column:
    """Return the token IDs of the full text, or an empty array for null."""
    get_encoder = make_encoder_factory(tokenizer_path)
    return map_arrow_batches(
        text.cast("string"), "array<int>", lambda texts: get_encoder().encode(texts)
    )


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Return the number of tokens in the full text, or 0 for null."""
    get_encoder = make_encoder_factory(tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pc.list_value_length(get_encoder().encode(texts)).cast(pa.int64())

    return map_arrow_batches(text.cast("string"), "long", count_tokens)
