import math
from collections import Counter
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from adloom.llm import imatch
from adloom.llm.imatch import compute_fingerprints, fit_lexicon, fingerprint_similarity
from tests.llm.samples import EDGE_CASE_TEXTS, assert_native_plan, documents, prose
from tests.support import final_plan, values

BASE_TEXT = prose(0, 240)
VARIANTS = [
    BASE_TEXT,
    " ".join(reversed(BASE_TEXT.upper().split())) + " unheardof re",
    f"{BASE_TEXT} {prose(1, 8)}",
    prose(999, 240),
]
TEXTS = [
    *VARIANTS,
    *map(prose, range(1, 60)),
    *EDGE_CASE_TEXTS,
    "re " * 200_000 + BASE_TEXT,
]


@pytest.fixture(scope="module")
def prints(spark):
    docs = documents(spark, enumerate(TEXTS))
    fingerprints_df = compute_fingerprints(docs, fit_lexicon(docs))
    assert_native_plan(fingerprints_df)
    return dict(fingerprints_df.collect())


def test_first_signatures_match_iff_terms_in_idf_range_match(prints):
    doc_terms = [
        set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
        for text in TEXTS
    ]
    term_sets = set(map(frozenset, doc_terms))
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    lexicon = {
        t
        for t, n in doc_freqs.items()
        if n > 1 and 1.5 <= math.log(len(term_sets) / n) <= 7.5
    }
    signature_terms = [
        terms & lexicon if len(terms & lexicon) >= 3 else terms for terms in doc_terms
    ]
    for a, b in combinations(range(len(TEXTS)), 2):
        assert (prints[a][:16] == prints[b][:16]) == (
            signature_terms[a] == signature_terms[b]
        )


def test_fingerprint_ignores_order_case_and_terms_outside_idf_range(prints):
    assert prints[0] == prints[1] == prints[len(TEXTS) - 1]


def test_random_subset_signatures_tolerate_edit_that_changes_full_lexicon_signature(
    spark, prints
):
    same_score, edited_score, unrelated_score = (
        spark.range(1)
        .select(
            *(fingerprint_similarity(lit(prints[0]), lit(prints[n])) for n in (1, 2, 3))
        )
        .first()
    )
    assert prints[0][:16] != prints[2][:16]
    assert (same_score, unrelated_score) == (1, 0)
    assert 0.3 < edited_score < 1


def test_long_document_remains_similar_after_many_edits(spark):
    words = [f"w{n}" for n in range(3000)]
    rows = [(0, " ".join(words)), (1, " ".join(words)), (2, " ".join(words[60:]))]
    docs = documents(spark, [*rows, *((n, "other") for n in range(3, 30))])
    fingerprints = dict(compute_fingerprints(docs, fit_lexicon(docs)).collect())
    assert (
        spark.range(1)
        .select(fingerprint_similarity(lit(fingerprints[0]), lit(fingerprints[2])))
        .first()[0]
        > 0.1
    )


def similarity_to_first(df):
    reference = lit(df.filter("doc_id = 0").first().fingerprint)
    return dict(
        df.select(
            "doc_id", fingerprint_similarity(reference, col("fingerprint"))
        ).collect()
    )


def test_duplicates_do_not_change_lexicon(spark):
    texts = list(map(prose, range(60)))
    duplicates = [texts[0], texts[0].upper(), " ".join(reversed(texts[0].split()))] * 10
    expected = values(fit_lexicon(documents(spark, enumerate(texts))))
    assert expected
    assert (
        values(fit_lexicon(documents(spark, enumerate(texts + duplicates)))) == expected
    )


@pytest.mark.parametrize("exact", [5, 50])
def test_detects_near_duplicates_in_cluster_with_one_third_of_rows(spark, exact):
    near_duplicates = [f"{BASE_TEXT} extra{n}" for n in range(60 - exact)]
    unrelated_texts = [f"{prose(n + 1)} extra{n % 60}" for n in range(120)]
    docs = documents(
        spark, enumerate([BASE_TEXT] * exact + near_duplicates + unrelated_texts)
    )
    similarities = similarity_to_first(compute_fingerprints(docs, fit_lexicon(docs)))
    assert all(similarities[n] == 1 for n in range(exact))
    assert all(0.5 < similarities[n] < 1 for n in range(exact, 60))
    assert all(similarities[n] == 0 for n in range(60, 180))


def test_adding_one_word_keeps_texts_similar_at_any_lexicon_coverage(spark):
    words = [f"known{n}" for n in range(120)]
    lexicon = (
        spark.range(1).select(explode(lit(words))).selectExpr("xxhash64(col) AS term")
    )
    docs = documents(
        spark, ((n, " ".join([BASE_TEXT, *words[:n]])) for n in range(120))
    )
    fingerprints = dict(compute_fingerprints(docs, lexicon).collect())
    pairs_df = spark.createDataFrame(
        [(fingerprints[n], fingerprints[n + 1]) for n in range(119)], ["a", "b"]
    )
    assert (
        pairs_df.select(F.min(fingerprint_similarity(pairs_df.a, pairs_df.b))).first()[
            0
        ]
        > 0.3
    )


def test_deduplicates_rows_and_keeps_null_ids(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (1, "b"), (None, None), (None, "")])
    assert values(compute_fingerprints(docs, fit_lexicon(docs)), "doc_id") == [
        (None,),
        (1,),
        (1,),
    ]


def test_plan_does_not_explode_texts_into_terms(spark):
    docs = documents(spark, enumerate(map(prose, range(60))))
    assert "Generate" not in final_plan(compute_fingerprints(docs, fit_lexicon(docs)))


@pytest.mark.parametrize("terms", ["fitted", "odd", "none"])
def test_inlined_and_joined_lexicons_produce_same_fingerprints(
    spark, monkeypatch, terms
):
    rows = [
        *enumerate(TEXTS[:-1]),
        (0, BASE_TEXT),
        (0, prose(7)),
        (None, BASE_TEXT),
        (None, None),
    ]
    docs = documents(spark, rows)
    fitted_df = fit_lexicon(docs).select("term")
    edge_cases_df = spark.createDataFrame(
        [(None,), (-(2**63),), (2**63 - 1,)], "term long"
    )
    lexicon = {
        "fitted": fitted_df,
        "odd": fitted_df.union(fitted_df).union(edge_cases_df),
        "none": fitted_df.limit(0),
    }[terms]
    inlined_rows = values(compute_fingerprints(docs, lexicon))
    monkeypatch.setattr(imatch, "MAX_NAMED_TERMS", -1)
    assert inlined_rows == values(compute_fingerprints(docs, lexicon))
    assert len(inlined_rows) == len(rows) - 1


def test_empty_input_returns_no_fingerprints(spark):
    docs = documents(spark, [])
    assert compute_fingerprints(docs, fit_lexicon(docs)).collect() == []
