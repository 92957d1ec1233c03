"""I-Match fingerprinting using only built-in Spark functions.

A document is reduced to its distinct terms that are neither very common nor very rare, and the
sorted terms are hashed: Chowdhury et al., "Collection statistics for fast duplicate document
detection" (2002). One changed term changes that hash, so random subsets of the lexicon are hashed
too, some of which an edit will not affect: Kolcz et al., "Improved robustness of signature-based
near-replica detection via lexicon randomization" (2004).

A term is a lower-cased run of letters, marks and digits, represented by its 64-bit hash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode_outer,
    expr,
    flatten,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from adloom.llm.batches import text_or_empty
from adloom.runtime import stage_join_side, staging

NO_SIGNATURE = "-"

# Maximum lexicon size to inline in an IN list. Larger lexicons would bloat the plan and use a join.
MAX_NAMED_TERMS = 100_000


def fit_lexicon(
    docs: DataFrame,
    min_idf: float = 1.5,
    max_idf: float = 7.5,
    text_column: str = "text",
) -> DataFrame:
    """Return each ``term`` whose ``idf``, ln(document count / document frequency), is in range.

    Texts with the same term set count as one document, so duplicates do not inflate document
    frequencies. Terms that occur in only one document are excluded. Regardless of corpus size,
    the lexicon has at most e ** ``max_idf`` times as many terms as the average document.
    """
    tokenized = docs.select(sort_array(_hash_terms(text_column)).alias("terms"))
    hashed = tokenized.withColumn("all_terms", xxhash64("terms"))
    with staging(
        hashed.groupBy("all_terms").agg(count("*").alias("copies")), "sets"
    ) as term_sets:
        num_docs = term_sets.count()
        duplicate_sets = stage_join_side(
            term_sets.filter("copies > 1"), "repeated_sets"
        )
    # Weight duplicates by 1 / copies to avoid shuffling every term set for deduplication.
    # A plain explode would add a filter that tokenizes each text again.
    weighted_terms = hashed.join(duplicate_sets, "all_terms", "left").selectExpr(
        "explode_outer(terms) AS term", "1 / coalesce(copies, 1) AS vote"
    )
    doc_freqs = (
        weighted_terms.dropna()
        .groupBy("term")
        .agg(F.round(F.sum("vote")).alias("count"))
    )
    term_idfs = doc_freqs.filter("count > 1").select(
        "term", log(num_docs / col("count")).alias("idf")
    )
    return term_idfs.filter(col("idf").between(min_idf, max_idf))


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    num_seeds: int = 6,
    fractions: Sequence[float] = (1 / 4, 1 / 8, 1 / 16, 1 / 32, 1 / 64, 1 / 128),
    min_terms: int = 3,
    key: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    min_coverage: float = 0.4,
) -> DataFrame:
    """Return the ``key`` columns and a ``fingerprint`` of colon-separated 16-digit hex signatures.

    The first signature covers the full lexicon. The others cover ``num_seeds`` random subsets for
    each of the sampling ``fractions``: large subsets suit short documents, while small ones
    tolerate the many edits of a long document. A subset with fewer than ``min_terms`` of the
    document's terms would cause false matches and yields ``-``. If the full lexicon matches too
    few, as for null and empty texts, the first signature covers all the document's terms instead.

    A large cluster of near-duplicates makes its terms too frequent for the lexicon, so subsets are
    sampled from all of a text's terms when its lexicon coverage is too low. The required coverage
    increases with each seed, from over half of ``min_coverage`` to its full value, so two
    near-duplicates on opposite sides of one seed's cutoff can still match under the other seeds.

    Texts with the same term set have the same fingerprint and are deduplicated to one row if
    their keys also match (null-safe). Other columns are ignored.
    """
    key_aliases = [f"key_{position}" for position in range(len(key))]
    tokenized = docs.select(
        *(col(name).alias(alias) for name, alias in zip(key, key_aliases)),
        sort_array(_hash_terms(text_column)).alias("terms"),
    )
    dedup_key = [*key_aliases, "all_terms"]
    doc_terms = _with_lexicon_terms(
        tokenized.withColumn("all_terms", xxhash64("terms")), dedup_key, lexicon
    )

    def select_source_terms(seed: Column) -> Column:
        required_coverage = min_coverage * (num_seeds + seed + 1) / (2 * num_seeds)
        has_coverage = size("known") >= required_coverage * size("terms")
        return when(has_coverage, col("known")).otherwise(col("terms"))

    def compute_signature(terms: Column) -> Column:
        return when(size(terms) >= min_terms, _to_hex(xxhash64(terms)))

    def sample_terms(terms: Column, seed: Column, fraction: Column) -> Column:
        return F.filter(
            terms, lambda term: xxhash64(term, seed) < (fraction - 0.5) * 2.0**64
        )

    def compute_subset_signatures(largest_subset: Column, seed: Column) -> Column:
        subsets = transform(
            lit(list(fractions)),
            lambda fraction: sample_terms(largest_subset, seed, fraction),
        )
        return transform(
            subsets, lambda terms: coalesce(compute_signature(terms), lit(NO_SIGNATURE))
        )

    # Subsets with the same seed are nested, so only the largest needs to scan all terms.
    largest_subsets = transform(
        lit(list(range(num_seeds))).cast("array<int>"),
        lambda seed: sample_terms(select_source_terms(seed), seed, lit(max(fractions))),
    )
    subset_signatures = flatten(transform(largest_subsets, compute_subset_signatures))
    full_signature = coalesce(
        compute_signature(col("known")), _to_hex(col("all_terms"))
    )
    fingerprints = doc_terms.select(
        *dedup_key,
        concat_ws(":", full_signature, subset_signatures).alias("fingerprint"),
    )
    deduplicated = fingerprints.groupBy(*dedup_key).agg(
        collect_set("fingerprint")[0].alias("fingerprint")
    )
    return deduplicated.select(
        *(col(alias).alias(name) for name, alias in zip(key, key_aliases)),
        "fingerprint",
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring positions where both are missing."""
    matches = array_compact(
        zip_with(
            split(left, ":"),
            split(right, ":"),
            lambda a, b: when((a != NO_SIGNATURE) | (b != NO_SIGNATURE), a == b),
        )
    )
    return size(array_remove(matches, False)) / size(matches)


def _with_lexicon_terms(
    docs: DataFrame, key: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Return each document's ``key``, sorted ``terms``, and its lexicon terms as ``known``.

    A join needs one row per term, and Spark sorts all those rows to regroup them by document. An
    inline filter processes one document at a time, and its IN list does not grow with the corpus.
    """
    lexicon_terms = stage_join_side(lexicon.selectExpr("term AS known"), "lexicon")
    term_rows = lexicon_terms.dropna().take(MAX_NAMED_TERMS + 1)
    if len(term_rows) <= MAX_NAMED_TERMS:
        in_list = ", ".join(f"{row.known}L" for row in term_rows) or "NULL"
        return docs.withColumn(
            "known", expr(f"filter(terms, term -> term IN ({in_list}))")
        )
    exploded = docs.select(*key, explode_outer("terms").alias("term"))
    joined = exploded.join(lexicon_terms, expr("term = known"), "left")
    return joined.groupBy(*key).agg(
        sort_array(array_distinct(collect_list("term"))).alias("terms"),
        sort_array(array_distinct(collect_list("known"))).alias("known"),
    )


def _hash_terms(text_column: str) -> Column:
    lowercased = lower(text_or_empty(text_column))
    words = regexp_extract_all(lowercased, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _to_hex(number: Column) -> Column:
    return lower(lpad(F.hex(number), 16, "0"))
