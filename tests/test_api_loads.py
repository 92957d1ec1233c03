"""Tests for loading saved API responses. All responses, including malformed ones, are synthetic."""

from datetime import date, timedelta

import pytest
from adloom.operators.snapshots import IncompleteLookupsError
from adloom.plans.api_objects import REJECTS_TABLE, sync_open_objects
from adloom.plans.api_reports import QUARANTINE_TABLE, repair_gaps, sync_levels
from adloom.schemas import string_struct
from adloom.sinks.facts import FactTable
from adloom.sources.lookups import batch_ids, make_replay_lookup_fetcher
from adloom.sources.responses import replay
from adloom.sources.tables import read_tenants
from tests.builders import CLIENTS, TODAY, body, make_fact
from tests.support import (
    reopen_warehouse,
    read_stored_values,
    table,
    values,
    write_data_dir,
)

BUSY = '{"error":{"code":17}}'
REFUSED = '{"error":{"code":190}}'


@pytest.fixture(scope="module")
def tenants(spark, tmp_path_factory):
    return read_tenants(
        spark, write_data_dir(tmp_path_factory.mktemp("clients"), **CLIENTS)
    )


def answer(payload, day=30, days=1, **overrides):
    since = date(2024, 1, day)
    period = {"since_date": since, "until_date": since + timedelta(days - 1)}
    request = {
        "account_id": "1",
        "load_seq": 2,
        "edge": "insights",
        "report_level": "ad",
        **period,
    }
    return request | {"request_id": 1, "page_no": 1, "body": payload} | overrides


def responses(spark, *rows):
    return table(
        spark, "api_responses", [row | {"record_id": n} for n, row in enumerate(rows)]
    )


def record(day=30, spend="1", **overrides):
    return {
        "campaign_id": "1",
        "ad_id": "1",
        "date_start": f"2024-01-{day}",
        "spend": spend,
    } | overrides


def test_replay_follows_client_retry_and_pagination_rules(spark):
    last_page = body({"id": "a"})
    page_with_next = body({"id": "b"}, next="more")
    calls = {
        1: [(1, BUSY), (1, BUSY), (1, last_page)],
        2: [(1, BUSY), (1, BUSY), (1, BUSY), (1, last_page)],
        3: [(1, REFUSED), (1, last_page)],
        4: [
            (1, page_with_next),
            (2, last_page),
            (2, page_with_next),
            (3, page_with_next),
        ],
        5: [(1, page_with_next), (3, last_page)],
    }
    rows = [
        answer(payload, day, page_no=page)
        for day, pages in calls.items()
        for page, payload in pages
    ]
    replayed = replay(
        responses(spark, *rows, answer(last_page, 6), answer(None, 6, request_id=2)),
        string_struct("id"),
    )
    assert values(replayed.failed_calls(), "day(since_date)") == [
        (2,),
        (3,),
        (5,),
        (6,),
    ]
    assert values(replayed.records(), "day(since_date)", "id") == [
        (1, "a"),
        (4, "a"),
        (4, "b"),
    ]


def test_other_report_levels_and_periods_do_not_affect_daily_summary(
    spark, warehouse, tenants
):
    responses_df = responses(
        spark,
        answer(body(record(20, "1")), 20),
        answer(body(record(20, "7")), 20, days=7),
        answer(body(record(20, "3")), 20, report_level="campaign"),
        answer(body(record(20, "9")), 20, report_level="Ad"),
    )
    for _ in range(2):
        sync_levels(warehouse, tenants, responses_df)
    assert read_stored_values(warehouse, "v_resumen_diario", "spend") == [(1,)]
    assert read_stored_values(warehouse, "insights_ad_7d", "ad_id", "spend") == [(1, 7)]
    assert read_stored_values(warehouse, "insights_campaign_1d", "ad_id", "spend") == [
        (None, 3)
    ]
    cursors = read_stored_values(
        warehouse, "insights_ad_7d_journal", "client_id", "day(cursor_date)"
    )
    assert cursors == [("a", 20)]
    assert read_stored_values(warehouse, QUARANTINE_TABLE, "reason") == [
        ("no_such_level",)
    ]


def test_repairs_missing_days_independently_and_preserves_existing_days(
    spark, warehouse, tenants
):
    facts = FactTable(warehouse).adopt(
        table(spark, "insights", [make_fact("2024-01-10"), make_fact("2024-01-15")])
    )
    responses_df = responses(
        spark,
        answer(body(record(10, "99")), 10),
        answer(body(record(11)), 11, load_seq=1),
        answer(REFUSED, 11),
        answer(body(record(12, "5")), 12),
        answer(body(), 13),
    )
    assert values(
        repair_gaps(facts, tenants, responses_df, TODAY), "day(date_start)", "outcome"
    ) == list(enumerate(["failed", "filled", "empty", "unanswered"], start=11))
    assert values(facts.read(), "day(date_start)", "spend") == [
        (10, 1),
        (12, 5),
        (15, 1),
    ]


def test_lookups_are_batched_per_account_within_size_limit(spark):
    batches = batch_ids(
        spark.range(999).selectExpr("string(id % 2) AS account_id", "id DIV 3 AS id")
    )
    assert values(batches, "max(size(ids))", "sum(size(ids))") == [(50, 666)]


def test_schemaless_objects_are_flattened_and_replaced_only_by_complete_listings(
    spark, warehouse, tenants
):
    def load(target, *rows, strict=False):
        responses_df = responses(spark, *rows)
        return sync_open_objects(
            target,
            tenants,
            responses_df,
            make_replay_lookup_fetcher(responses_df),
            strict=strict,
        )

    nested = "leaf"
    for _ in range(8):
        nested = {"in": nested}
    ad = {
        "id": "1",
        "name": "old",
        "spec": {"tags": [None, {"k": "v"}]},
        "deep": nested,
    }
    initial_responses = [
        answer(body(ad, {"name": "nameless"}), edge="ads"),
        answer(body({"id": "2", "spec": "text"}), edge="ads", account_id="2"),
        answer(
            body({"id": "x", "name": "new", "spec": None}), edge="lookup", object_id="1"
        ),
    ]
    with pytest.raises(IncompleteLookupsError, match="object 2"):
        load(warehouse, *initial_responses, strict=True)
    load(warehouse, *initial_responses)
    assert read_stored_values(
        warehouse, "api_ads", "id", "name", "spec", "deep" + "__in" * 8
    ) == [
        ("1", "new", None, "leaf"),
        ("2", None, "text", None),
    ]
    assert read_stored_values(
        warehouse, "api_ads__spec__tags", "_id", "_positions", "k"
    ) == [("1", "1", "v")]
    assert read_stored_values(warehouse, REJECTS_TABLE, "record") == [
        ('{"name":"nameless"}',)
    ]

    later_responses = [
        answer(body({"id": "3", "Rare": "x"}), edge="ads"),
        answer(REFUSED, edge="ads", account_id="2"),
    ]
    assert values(
        load(reopen_warehouse(warehouse), *later_responses).read_leaves(),
        "client_id",
        "id",
        "path",
    ) == [
        ("a", "3", "Rare"),
        ("a", "3", "id"),
        ("b", "2", "id"),
        ("b", "2", "spec"),
    ]
