"""Document quality classifier based on averaged, hashed word and character n-gram embeddings.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2016), with
subword features from Bojanowski et al. (2017). It is trained on a bounded sample of labelled
documents and then scores any number of documents in one pass, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from io import BytesIO
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from adloom.llm.batches import map_arrow_batches, text_or_empty

_MAX_NGRAM_LENGTH = 4
_CHARS_PER_CHUNK = 1 << 20
# An odd multiplier with well-mixed bits: 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, training schedule and training sample limits.

    The sample contains at most ``max_documents`` untruncated texts and ``max_bytes`` in total.
    """

    hash_bits: int = 18
    dimensions: int = 8
    epochs: int = 3
    min_steps: int = 4000
    embedding_rate: float = 1.5
    output_rate: float = 0.01
    max_documents: int = 3000
    max_bytes: int = 16 << 20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier with one embedding per hash bucket and a softmax output layer."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[str], labels: Sequence[int], config: TrainingConfig
    ) -> "QualityModel":
        """Train with SGD on the log loss, decaying the learning rates linearly to 0."""
        rng = np.random.default_rng(config.seed)
        embeddings = np.zeros((1 << config.hash_bits, config.dimensions), np.float32)
        output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
        bias = np.zeros(2)
        examples = [_feature_frequencies(text, config.hash_bits) for text in texts]
        if not examples:
            return cls(embeddings, output, bias)

        # Averaging shrinks an embedding's gradient and its contribution; this corrects both for
        # the median document. Shorter documents do not get larger steps, to avoid overfitting them.
        median_sq_norm = np.median([freqs @ freqs for _, freqs in examples])
        num_epochs = max(config.epochs, -(-config.min_steps // len(examples)))
        order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(num_epochs)]
        )
        for lr_scale, example_index in zip(np.linspace(1, 0, len(order)), order):
            buckets, freqs = examples[example_index]
            active_embeddings = embeddings.take(buckets, axis=0)
            hidden = freqs @ active_embeddings
            error = _softmax(hidden @ output + bias)
            error[labels[example_index]] -= 1
            step = (
                lr_scale
                * config.embedding_rate
                / max(median_sq_norm, freqs @ freqs)
                * (output @ error)
            )
            embeddings[buckets] = active_embeddings - np.outer(
                freqs, step.astype(np.float32)
            )
            output -= lr_scale * config.output_rate * np.outer(hidden, error)
            bias -= lr_scale * config.output_rate * error
        return cls(embeddings, output, bias)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model that ``save`` wrote to ``path``."""
        row = spark.read.parquet(path).first()
        return cls(
            **{name: np.load(BytesIO(data)) for name, data in row.asDict().items()}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new directory so that later jobs can score without labels."""
        serialised = {
            name: [_serialise_weights(weights)] for name, weights in vars(self).items()
        }
        spark.createDataFrame(pa.table(serialised)).write.parquet(path)

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Null is scored as an empty string."""
        # The output layer is linear, so it can be applied before averaging instead of after.
        margins = (self.embeddings @ (self.output[:, 1] - self.output[:, 0])).astype(
            np.float32
        )
        intercept = self.bias[1] - self.bias[0]
        hash_bits = len(margins).bit_length() - 1

        def compute_margin(text: str) -> float:
            total = count = 0
            for buckets in _hash_features(text, hash_bits):
                total += margins.take(buckets).sum(dtype=np.float64)
                count += len(buckets)
            return total / count

        def score_batch(texts: pa.Array) -> pa.Array:
            logits = (
                np.array([compute_margin(text or "") for text in texts.to_pylist()])
                + intercept
            )
            return pa.array((1 + np.tanh(logits / 2)) / 2)

        return map_arrow_batches(text.cast("string"), "double", score_batch)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a model on a sample of the documents labelled 0 or 1.

    Sampling is deterministic by id hash, and only sampled texts are shuffled or collected. Null
    ids and other labels are ignored, conflicting labels resolve to 1, and ids are deduplicated.
    If no document is labelled, every score is 0.5.
    """
    texts_df = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    doc_labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    doc_labels_df = (
        doc_labels_df.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sizes_df = texts_df.groupBy("id").agg(F.max(octet_length("text")).alias("size"))
    eligible_df = sizes_df.filter(col("size") <= config.max_bytes).join(
        doc_labels_df, "id"
    )
    hash_ordered_df = eligible_df.orderBy(xxhash64("id", lit(config.seed)), "id")
    candidate_rows = hash_ordered_df.take(config.max_documents)
    cumulative_bytes = accumulate(row["size"] for row in candidate_rows)
    sampled_rows = [
        row
        for row, total in zip(candidate_rows, cumulative_bytes)
        if total <= config.max_bytes
    ]

    sampled_ids_df = docs.sparkSession.createDataFrame(
        pa.table({"id": [row["id"] for row in sampled_rows]}),
        texts_df.select("id").schema,
    )
    sample_df = (
        texts_df.join(broadcast(sampled_ids_df), "id", "left_semi")
        .groupBy("id")
        .agg(F.max("text"))
    )
    text_by_id = dict(sample_df.collect())
    return QualityModel.fit(
        [text_by_id[row["id"]] for row in sampled_rows],
        [row["label"] for row in sampled_rows],
        config,
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows scoring at least ``min_score``. Duplicates are all kept or all dropped."""
    return docs.filter(model.score(col(text_column)) >= min_score)


def _hash_features(text: str, hash_bits: int) -> Iterator[np.ndarray]:
    """Yield the hash buckets of words, word bigrams and character n-grams for each text chunk.

    Case and punctuation are preserved and n-grams span spaces, because these features signal low
    quality. A bigram is the difference of its word hashes, so all doubled words share a bucket.
    """
    for start in range(0, max(len(text), 1), _CHARS_PER_CHUNK):
        padded = f" {text[start : start + _CHARS_PER_CHUNK]} "
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        ngrams = [code_points]
        for length in range(2, _MAX_NGRAM_LENGTH + 1):
            ngrams.append(_mix_hashes(ngrams[-1][:-1]) + code_points[length - 1 :])
        # A word's hash is the sum of the trigram hashes centred on its characters.
        is_whitespace = code_points <= ord(" ")
        word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        prefix_sums = np.cumulative_sum(
            _mix_hashes(ngrams[2]), dtype=np.uint32, include_initial=True
        )
        word_hashes = (
            prefix_sums[word_boundaries[1::2]] - prefix_sums[word_boundaries[::2]]
        )
        hashes = np.concatenate([*ngrams[1:], word_hashes, np.diff(word_hashes)])
        yield (hashes * np.uint32(_HASH_MULTIPLIER)) >> np.uint32(32 - hash_bits)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * np.uint32(_HASH_MULTIPLIER)
    return mixed ^ (mixed >> np.uint32(15))


def _feature_frequencies(text: str, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hash buckets and their relative frequencies."""
    features = np.concatenate(list(_hash_features(text, hash_bits)))
    buckets, counts = np.unique(features, return_counts=True)
    return buckets, (counts / len(features)).astype(np.float32)


def _serialise_weights(weights: np.ndarray) -> bytes:
    np.save(buffer := BytesIO(), weights)
    return buffer.getvalue()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
