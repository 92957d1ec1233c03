"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import final_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  WORDS",
    "ÉCOLE école İ ſ 😀 é \x00 a b\x0bc\x1cd",
    "a ~ b <|endoftext|> <s> it's 42",
    "same text twice over",
    "same text twice over",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *(
        "id",
        "node",
        "root",
        "fingerprint",
        "component_id",
        "stays",
        "rows",
        "term",
        "terms",
        "known",
    ),
    *(
        "vector",
        "copies",
        "leaves",
        "tokens",
        "piece",
        "bucket",
        "lane",
        "before",
        "position",
    ),
    *("score", "size", "start", "part", "rendered", "number", "a.b"),
]


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        octal_digits = f"{int(2 ** rng.uniform(0, 10)):o}"
        return "".join(
            ("ta", "re", "mi", "so", "lu", "ne", "ka", "vo")[int(digit)]
            for digit in octal_digits
        )

    sentences = (
        " ".join(generate_word() for _ in range(8)).capitalize()
        for _ in range(words // 8)
    )
    return ". ".join(sentences) + "."


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame of (ID, text) pairs in a few partitions, adding conflicting columns."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return with_conflicting_columns(docs_df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", final_plan(df))


def reference_connected_components(node_ids, edges) -> dict:
    """Map each node to its component by propagating the minimum ID until convergence."""
    labels, edges = {node_id: node_id for node_id in node_ids}, list(edges)
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
