"""Store a corpus as a single token ID stream in shards that can be queried without full decoding.

The output folder contains ``shards/*.wm`` and a Parquet table, ``manifest``. Each shard is a
wavelet matrix of complete documents, with an attached index of document IDs and lengths. The
manifest records each shard's offset in the stream. It is written last and lists only files from
successful tasks, so failed or retried tasks can only leave orphan files that are never read.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from adloom.llm.batches import slice_by_size, byte_sizes, text_or_empty
from adloom.llm.tokens import make_encoder_factory
from adloom.llm.wavelet import WaveletMatrix, _HEADER_FORMAT
from adloom.runtime import resolve_hadoop_path, path_exists, staging

_WRITE_RESULT_SCHEMA = "task int, offset long, file string, n_docs long, n_tokens long"


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 16 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> "TokenShards":
    """Tokenize each document, append ``end_id``, and write shards in document ID order.

    Each shard holds at most ``shard_bytes`` of text, or a single oversized document. Null and
    empty texts are stored as just ``end_id``. Null IDs sort first, and rows with duplicate IDs
    are all stored in a deterministic order. Empty input produces an empty manifest. Other columns
    are ignored. ``folder`` must not exist yet and must be accessible to both Spark and pyarrow.
    """
    spark = docs.sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    shards = TokenShards(spark, folder)
    shard_folder = shards.shard_folder
    get_encoder = make_encoder_factory(tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in batches:
            for chunk in slice_by_size(byte_sizes(batch["text"]), shard_bytes):
                filename = f"{partition_id:06d}-{offset:012d}-{uuid.uuid4().hex[:8]}.wm"
                doc_ids = batch["id"][chunk]
                encoded = get_encoder().encode(batch["text"][chunk])
                n_tokens = _write_shard(
                    f"{shard_folder}/{filename}", doc_ids, encoded, end_id
                )
                yield pa.record_batch(
                    [
                        pa.array([partition_id], pa.int32()),
                        [offset],
                        [filename],
                        [len(doc_ids)],
                        [n_tokens],
                    ],
                    names=["task", "offset", "file", "n_docs", "n_tokens"],
                )
                offset += n_tokens

    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    sort_keys = ["id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with staging(
        sorted_texts.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA), "shard_list"
    ) as shard_stats:
        task_tokens = F.sum("n_tokens")
        task_offset = (
            F.sum(task_tokens).over(Window.partitionBy(lit(0)).orderBy("task"))
            - task_tokens
        )
        with_offsets = shard_stats.join(
            shard_stats.groupBy("task").agg(task_offset.alias("before")), "task"
        )
        manifest = with_offsets.selectExpr(
            "file", "before + offset AS start", "n_docs", "n_tokens"
        )
        manifest.write.parquet(f"{folder}/manifest")
    return shards


class TokenShards:
    """Reads and queries a folder of token shards. Each shard is processed by a single task.

    Positions are zero-based token offsets into the full stream.
    """

    def __init__(self, spark: SparkSession, folder: str):
        fs, shards_path = resolve_hadoop_path(spark, f"{folder}/shards")
        self.spark, self.folder = spark, folder
        self.shard_folder = fs.makeQualified(shards_path).toUri().toASCIIString()

    def manifest(self) -> DataFrame:
        """Read the manifest: ``file``, ``start``, ``n_docs`` and ``n_tokens`` for each shard."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``ids`` holds the token IDs packed as little-endian uint32.
        """

        def read_documents(shard: _Shard) -> Iterator[dict]:
            byte_offsets = (4 * shard.offsets).astype(np.int32)
            ids = shard.matrix.decode().astype("<u4")
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": pa.Array.from_buffers(pa.binary(), len(shard.doc_ids), buffers),
            }

        return self._each(
            self.manifest(),
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each ``token``, using two rank queries per plane per shard."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            counts = [shard.matrix.count(token) for token in unique_tokens.tolist()]
            yield {"token": unique_tokens, "count": np.array(counts, np.int64)}

        shard_counts = self._each(
            self.manifest(), count_tokens, "token long, count long"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, tokens: Sequence[int]) -> DataFrame:
        """Find every ``position`` of each ``token``, with ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            for token in set(tokens):
                positions = shard.matrix.select(token)
                yield shard.located(positions, np.full(len(positions), token))

        return self._each(self.manifest(), find_occurrences, _Shard.LOCATED)

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at positions ``[start, stop)``, with the schema of ``occurrences``."""

        def read_range(shard: _Shard) -> Iterator[dict]:
            bounds = np.clip(
                [start - shard.start, stop - shard.start], 0, shard.matrix.size
            )
            positions = np.arange(*bounds)
            yield shard.located(positions, shard.matrix.access(positions))

        overlapping_shards = self.manifest().filter(
            f"start < {stop:d} AND start + n_tokens > {start:d}"
        )
        return self._each(overlapping_shards, read_range, _Shard.LOCATED)

    def _each(
        self,
        manifest: DataFrame,
        query: Callable[["_Shard"], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        shard_folder = self.shard_folder

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, path = FileSystem.from_uri(shard_folder)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_file(f"{path}/{entry['file']}") as file:
                    yield from map(pa.record_batch, query(_Shard(file, entry["start"])))

        # Repartition explicitly: Spark cannot tell that each small manifest row expands to
        # megabytes of shard data.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            manifest.select("file", "start")
            .repartition(num_partitions)
            .mapInArrow(query_partition, schema)
        )


class _Shard:
    """An open shard file whose first token is at stream position ``start``."""

    LOCATED = "position long, token long, doc_id long, offset long"

    def __init__(self, file: pa.NativeFile, start: int):
        self.matrix = WaveletMatrix(file)
        self.start = start
        doc_index = pa.ipc.open_stream(self.matrix.attachment()).read_next_batch()
        self.doc_ids = doc_index["doc_id"]
        self.offsets = np.append(
            0, np.cumsum(doc_index["n_tokens"].to_numpy(), dtype=np.int64)
        )

    def located(self, positions: np.ndarray, tokens: np.ndarray) -> dict:
        """Map shard-local positions to stream positions, document IDs and in-document offsets."""
        doc_indices = self.offsets.searchsorted(positions, "right") - 1
        return {
            "position": self.start + positions,
            "token": tokens,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.offsets[doc_indices],
        }


def _write_shard(
    uri: str, doc_ids: pa.Array, encoded: pa.ListArray, end_id: int
) -> int:
    """Write one shard and return its token count."""
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
    doc_index = pa.record_batch({"doc_id": doc_ids, "n_tokens": np.diff(offsets) + 1})
    attachment = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(attachment, doc_index.schema, options=options) as stream:
        stream.write(doc_index)
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(path) as file:
        _HEADER_FORMAT(file, ids, attachment.getvalue().to_pybytes())
    return len(ids)
