"""Queries that run each corpus operator on a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from adloom.llm.batches import text_or_empty
from adloom.llm.forest import find_near_duplicate_vectors
from adloom.llm.packing import pack_and_pad_documents
from adloom.llm.pieces import PieceCodec, encode_documents
from adloom.llm.pii import get_secret_key, pseudonymise
from adloom.llm.quality import QualityModel, train_classifier
from adloom.llm.sharding import build_uniform_shards, shard_for_key, write_shards
from adloom.llm.simhash import cluster_near_duplicates
from adloom.llm.token_shards import write_token_shards
from adloom.llm.tokens import resolve_tokenizer_path
from adloom.runtime import new_scratch_path
from adloom.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
PAD_ID = 0
SHARDS = 24


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table in full."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out() -> Column:
    """Return a predicate for the third of the documents held out as the classifier's test set."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def trained_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a classifier on the labelled documents in ``data_dir``, excluding the test set."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return train_classifier(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = trained_classifier(spark, data_dir).score(col("text"))
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.selectExpr("*", "int(score >= 0.5) AS predicted")


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and cluster (Hamming distance <= 2)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=3, max_distance=2).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the spans of the replaced PII."""
    pseudonymised_df = pseudonymise(
        read_corpus_table(spark, data_dir, "documents"), get_secret_key(spark)
    )
    return pseudonymised_df.selectExpr(
        "doc_id", "text", "size(pii_spans) AS n_replaced", "pii_spans"
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with parity and round-trip checks."""
    codec = PieceCodec(resolve_tokenizer_path(PIECE_MODEL))
    encoded_df = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), codec
    )
    return encoded_df.selectExpr(
        "doc_id", "ids", "size(ids) AS n_tokens", "parity", "round_trip"
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch, slot and padded token ids for every sequence of every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_and_pad_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_ID, PAD_ID
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token shards and read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    shards = write_token_shards(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), END_ID
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the documents across three full regions and read back their shard assignments.

    Assignment depends only on the id, as recorded in ``law``. ``grown_shard`` is the assignment
    after adding one shard. That shard starts a fourth region, so rows move only to the new shard.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded_df = write_shards(
        docs, new_scratch_path(spark, "shards"), build_uniform_shards(SHARDS)
    )
    text_bytes = text_or_empty("text").cast("binary")
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(col("doc_id"), build_uniform_shards(SHARDS + 1)).alias(
            "grown_shard"
        ),
    )
