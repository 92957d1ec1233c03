import random
import re
from itertools import combinations

import pytest
import xxhash

from adloom.llm.simhash import (
    drop_near_duplicates,
    hamming_edges,
    cluster_near_duplicates,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    reference_connected_components,
)
from tests.support import values


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_fingerprints_and_clusters_match_brute_force(spark):
    base_text = prose(1, 1600)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(2),
        prose(3, 40_000),
        *(base_text[: -9 * n] for n in range(1, 30)),
    ]
    fingerprints = dict(enumerate(map(plain_simhash, texts), start=-3))
    components = reference_connected_components(
        fingerprints, brute_force_pairs(fingerprints, 2)
    )
    assert len(set(components.values())) < len(set(fingerprints.values()))

    result_df = cluster_near_duplicates(documents(spark, enumerate(texts, start=-3)))
    assert [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in values(result_df)
    ] == [(doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in fingerprints]


@pytest.mark.parametrize(
    ("distance", "task_rows"), [(0, 1000), (2, 1000), (3, 1000), (2, 90)]
)
def test_trie_join_preserves_connectivity_at_any_task_size(spark, distance, task_rows):
    rng = random.Random(distance)
    unique_fingerprints = {0, 1, 2**63, 2**64 - 1, 2**64 - 4}
    for _ in range(12):
        fingerprint = rng.getrandbits(64)
        for _ in range(30):
            for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4])):
                fingerprint ^= 1 << bit
            unique_fingerprints.add(fingerprint)
    fingerprints = dict(enumerate(unique_fingerprints))
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    nodes_df = spark.createDataFrame(
        signed_rows, "node long, fingerprint long"
    ).coalesce(2)

    edges = values(hamming_edges(nodes_df, distance, task_rows))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_pairs(fingerprints, distance)
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    rows = [
        (5, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (None, "a b c"),
        (7, None),
        (8, ""),
        (9, "x"),
    ]
    docs = documents(spark, rows + [(n, "many copies") for n in range(100, 3000)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "stays") == [
        (n, "extra") for n in (None, 2, 7, 9, 100)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
