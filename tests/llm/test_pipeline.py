import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from adloom.llm import queries
from adloom.llm.packing import pack_documents
from adloom.llm.tokens import resolve_tokenizer_path
from adloom.runtime import map_concurrently, stage_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_data_dir, values

# Synthetic PII for testing.
CONTACT = "ana.7@mail.example or 4111111111111111"


@pytest.fixture(scope="module")
def corpus():
    table = pq.read_table(f"{get_data_dir('sf0.01')}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def stage_outputs(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = stage_dataframe(
            stage(spark, docs, get_data_dir("sf0.01")), name
        )
    return results


def assert_packed_tokens_match(packed_df, docs):
    path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    plan_df = pack_documents(docs, path)
    assert packed_df.dtypes == [*plan_df.dtypes, ("input_ids", "array<int>")]
    assert values(packed_df, *plan_df.columns) == values(plan_df)
    texts = dict(values(docs, "doc_id", "text"))
    for row in packed_df.collect():
        ids = [*tokenizer.encode(texts[row.doc_id] or "").ids, queries.END_ID]
        expected_ids = ids[row.token_start : row.token_start + row.n_tokens]
        assert row.input_ids == expected_ids + [queries.PAD_ID] * (
            row.padded_length - row.n_tokens
        )


def test_packed_batches_contain_all_document_tokens(spark, tmp_path):
    docs = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, *(prose(n, 8 * n * n) for n in range(30))])
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_packed_tokens_match(queries.packed_batches(spark, str(tmp_path)), docs)


def test_each_stage_processes_previous_stage_output(spark, corpus):
    labels = pq.read_table(f"{get_data_dir('sf0.01')}/labels.parquet").to_pylist()
    high_quality_texts = [corpus[row["doc_id"]] for row in labels if row["quality"]]
    clean_text = "\n".join(high_quality_texts[:40])
    injected_texts = {
        -5: clean_text,
        -4: clean_text,
        -3: f"{clean_text} indeed",
        -2: clean_text.replace(" ", " | "),
        -1: f"{' '.join(high_quality_texts[40:44])} {CONTACT}",
    }
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 5000),
        (None, clean_text),
        (-5, clean_text),
    ]
    docs = documents(spark, [*corpus.items(), *injected_texts.items(), *edge_case_rows])
    results = stage_outputs(spark, docs)

    def get_injected_ids(stage_name):
        return [
            doc_id
            for (doc_id,) in values(results[stage_name].filter("doc_id < 0"), "doc_id")
        ]

    assert all(
        results[name].schema == docs.schema.toNullable() for name in list(results)[:-1]
    )
    assert get_injected_ids("quality") == [-5, -5, -4, -3, -1]
    assert get_injected_ids("near_dedup") == get_injected_ids("pii") == [-5, -1]
    masked_text = results["pii"].filter("doc_id = -1").first().text
    assert len(masked_text) == len(injected_texts[-1])
    assert not any(value in masked_text for value in CONTACT.split(" or "))
    first_pieces_df = results["packing"].filter("piece = 0")
    assert values(first_pieces_df, "doc_id") == values(results["pii"], "doc_id")
    assert_packed_tokens_match(results["packing"], results["pii"])


def test_all_stages_handle_empty_input(spark):
    assert all(
        df.isEmpty() for df in stage_outputs(spark, documents(spark, [])).values()
    )


def test_predefined_queries_cover_every_document(spark, corpus):
    query_fns = [queries.piece_ids, queries.sharded_documents, queries.stored_token_ids]
    query_fns += [
        queries.simhash_classes,
        queries.pseudonymised_documents,
        queries.packed_batches,
    ]
    results = map_concurrently(
        spark, lambda query: query(spark, get_data_dir("sf0.01")).collect(), query_fns
    )
    assert all({row.doc_id for row in rows} == set(corpus) for rows in results.values())
    assert all(row.parity and row.round_trip for row in results[queries.piece_ids])
    for row in results[queries.sharded_documents]:
        text_bytes = corpus[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        assert row.grown_shard in (row.shard, 24)
    stored_rows = results[queries.stored_token_ids]
    packed_rows = results[queries.packed_batches]
    assert max(row.start + row.n_tokens for row in stored_rows) == sum(
        row.n_tokens for row in packed_rows
    )
