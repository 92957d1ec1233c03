"""Turn raw documents into training batches: filter, deduplicate, pseudonymise and pack.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the data directory. All but
the last preserve the input columns, including any extra ones. Empty input produces an empty
result, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from adloom.llm.packing import pack_and_pad_documents
from adloom.llm.pii import get_secret_key, pseudonymise
from adloom.llm.quality import filter_by_quality
from adloom.llm.queries import (
    END_ID,
    PAD_ID,
    WORD_TOKENIZER,
    read_corpus_table,
    trained_classifier,
)
from adloom.llm.simhash import drop_near_duplicates
from adloom.llm.tokens import resolve_tokenizer_path
from adloom.runtime import stage_dataframe


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as empty, and duplicates score the same. Without labels, all rows are kept.
    """
    return filter_by_quality(docs, trained_classifier(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each connected component of SimHashes within Hamming distance 2.

    Null and empty texts form one group. Duplicate rows are kept once; all null-ID rows are kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows, nulls and text lengths."""
    return pseudonymise(docs, get_secret_key(spark), spans_column=None)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the batch, slot and padded token IDs for each sequence of every document.

    Null or empty text produces only the end token.
    """
    return pack_and_pad_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_ID, PAD_ID
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", replace_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_dataframe(stage(spark, docs, sf_dir), name)
    return docs
