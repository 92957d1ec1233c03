"""Tests for data sources. URLs, tokens and responses are fake; no network access is used."""

import io
import json
from datetime import date, timedelta
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from adloom.schemas import string_struct
from adloom.sources.api import AdsApi, http_send
from adloom.sources.fetch import (
    fetch_pages,
    make_paginated_fetcher,
    get_saved_requests,
    make_replay_fetcher,
)
from adloom.sources.landing import land_reports, read_reports
from adloom.sources.lookups import fetch_accessible_accounts
from adloom.sources.pages import (
    UNTYPED_RECORD,
    decode_attempts,
    read_page_records,
    summarize_request_completeness,
)
from adloom.sources.tables import read_table
from tests.builders import CLIENTS, TODAY, make_attempt, body, report
from tests.support import table, values

BASE_URL = "https://api.example/v1"
LISTING_REQUEST = {
    "account_id": "1",
    "edge": "ads",
    "path": "act_1/ads",
    "params": '{"limit": 50}',
}
REPORT_REQUEST = LISTING_REQUEST | {"edge": "insights", "path": "act_1/insights"}


def error(code):
    return json.dumps({"error": {"code": code}})


def is_valid_body(text):
    try:
        data = json.loads(text)["data"]
    except (TypeError, ValueError, KeyError):
        return False
    return isinstance(data, list) and all(isinstance(record, dict) for record in data)


@pytest.mark.parametrize(
    "record", [string_struct("a"), UNTYPED_RECORD], ids=["declared", "open"]
)
def test_body_validation_matches_strict_json_parser(spark, record):
    payload = '{"data":[{"a":"1","b":[{"c":null}]},{}],"paging":{"next":"x"}}'
    offsets = range(len(payload) + 1)
    bodies = [
        None,
        "null",
        f"[{payload}]",
        payload * 2,
        payload.replace('"', "'"),
        '{"data":[null]}',
    ]
    bodies += [
        '{"data":[],"_end":"x"}',
        '{"data":[]},{"_end":true}',
        '{"data":[]},{"paging":"1"}',
    ]
    bodies += [payload[:i] for i in offsets] + [
        payload[:i] + payload[i + 1 :] for i in offsets
    ]
    bodies += [payload[:i] + char + payload[i:] for i in offsets for char in ' ,]}"1']
    attempts = table(
        spark, "report_pages", [make_attempt(n, text) for n, text in enumerate(bodies)]
    )
    results = decode_attempts(attempts, record).select("body", "good").collect()
    assert [text for text, is_valid in results if is_valid != is_valid_body(text)] == []


def test_reads_only_partitions_in_date_range(spark, tmp_path):
    days = ["2024-01-21", "2024-01-22", "2024-01-23", "2024-01-22x", None]
    land_reports(
        table(spark, "landed_insights", map(report, range(5), days)), str(tmp_path)
    )
    for partition_dir in ("day=2024-01-21", "day=undated"):
        (tmp_path / partition_dir / "damaged.json").write_text("{ not JSON")
    reports_df = read_reports(
        spark, str(tmp_path), date(2024, 1, 22), date(2024, 1, 23)
    )
    assert values(reports_df, "record_id") == [(1,), (2,)]


def test_fetches_all_pages_for_selected_requests_only(spark):
    def fetch_page(request, cursor):
        assert (request["account_id"], request["report_day"]) == ("1", TODAY)
        offset = int(cursor or 0)
        size = request["request_id"]
        if size == 7:
            return body(next="0")
        records = [{"id": str(n)} for n in range(offset, min(offset + 50, size))]
        return body(*records, next=str(offset + 50) if offset + 50 < size else None)

    saved_attempts = [
        make_attempt(size, None, request_id=size) for size in (0, 7, 50, 51, 120)
    ]
    saved_attempts += [
        make_attempt(1, None, 1, account_id="2"),
        make_attempt(2, None, 2, report_day=TODAY - timedelta(1)),
    ]
    requests = get_saved_requests(table(spark, "report_pages", saved_attempts))
    attempts = fetch_pages(
        requests, make_paginated_fetcher(fetch_page, 3), ["1"], TODAY, TODAY
    )
    assert values(
        summarize_request_completeness(attempts), "request_id", "kept_pages", "complete"
    ) == [
        (0, 1, True),
        (7, 2, False),
        (50, 1, True),
        (51, 2, True),
        (120, 3, True),
    ]
    assert read_page_records(attempts, string_struct("id")).count() == 221


def test_replay_returns_only_pages_for_given_request(spark):
    saved_attempts = table(
        spark,
        "report_pages",
        [make_attempt(n, body(), request_id=n // 2) for n in range(6)],
    )
    replayed_df = make_replay_fetcher(saved_attempts)(
        get_saved_requests(saved_attempts).filter("request_id = 1")
    )
    assert values(replayed_df, "record_id") == [(2,), (3,)]


def make_mock_api(*responses):
    """Return a mock API along with its recorded calls and sleep durations.

    The API returns the responses in order, then repeats the last one indefinitely.
    """
    calls, sleeps = [], []

    def send(method, url, token, timeout):
        calls.append((method, url))
        return responses[min(len(calls), len(responses)) - 1]

    return (
        AdsApi(BASE_URL, lambda account: "token", send=send, sleep=sleeps.append),
        calls,
        sleeps,
    )


@pytest.mark.parametrize(
    ("responses", "last", "pauses"),
    [
        ([error(17), error(80004), body()], body(), [2, 4]),
        ([error(613)], error(613), [2, 4]),
        ([error(190), body()], error(190), []),
    ],
)
def test_only_transient_errors_are_retried(responses, last, pauses):
    api, _, sleeps = make_mock_api(*responses)
    assert (api.fetch_page(LISTING_REQUEST, None), sleeps) == (last, pauses)


@pytest.mark.parametrize(
    ("status", "percent", "patience"),
    [("Job Not Started", 0, 300), ("Job Running", 40, 1800), ("Job Failed", 40, 0)],
)
def test_failed_or_timed_out_report_returns_error_body(status, percent, patience):
    progress = json.dumps({"async_status": status, "async_percent_completion": percent})
    api, _, sleeps = make_mock_api('{"report_run_id": "77"}', progress)
    assert (
        "report 77"
        in json.loads(api.fetch_page(REPORT_REQUEST, None))["error"]["message"]
    )
    assert patience <= sum(sleeps) <= patience * 1.3


@pytest.mark.parametrize(
    ("fault", "code"),
    [
        (
            HTTPError(
                BASE_URL, 400, "Bad Request", {}, io.BytesIO(error(190).encode())
            ),
            190,
        ),
        (HTTPError(BASE_URL, 502, "Bad Gateway", {}, io.BytesIO(b"<html>")), 2),
        (TimeoutError("timed out"), 2),
    ],
)
def test_http_failures_return_error_bodies(monkeypatch, fault, code):
    def failing_urlopen(request, timeout):
        assert request.get_header("Authorization") == "Bearer token"
        raise fault

    monkeypatch.setattr("adloom.sources.api.urlopen", failing_urlopen)
    assert json.loads(http_send("GET", BASE_URL, "token", 1))["error"]["code"] == code


def test_token_is_not_sent_to_another_host():
    api, calls, _ = make_mock_api(body())
    assert "error" in api.fetch_page(
        LISTING_REQUEST, "https://elsewhere.example/v1/next"
    )
    assert calls == []


def answer(method, url, token, timeout):
    """Return a canned API response for the request.

    Account 1 has two ads, one of them with a lead. Two of account 2's requests fail.
    """
    path = urlsplit(url).path.removeprefix("/v1/")
    query = dict(parse_qsl(urlsplit(url).query))
    if method == "POST":
        day = json.loads(query["time_ranges"])[0]["since"]
        if (path, day) == (
            "act_2/insights",
            "2024-01-29",
        ) and "breakdowns" not in query:
            return error(190)
        return json.dumps({"report_run_id": f"run/{day}/{'breakdowns' in query}"})
    if path.startswith("run/"):
        _, day, has_breakdowns, *subpath = path.split("/")
        row = {"ad_id": "10", "date_start": day, "spend": "2.5", "ad_name": "Ten"}
        base_rows = [row, row | {"ad_id": "12x"}]
        records = (
            [row | {"country": "US"}, row | {"country": "DE"}]
            if has_breakdowns == "True"
            else base_rows
        )
        return body(*records) if subpath else '{"async_status": "Job Completed"}'
    return {
        "act_1/ads": body(
            {"id": "10", "targeting": {"age_min": 18}}, next=f"{BASE_URL}/more"
        ),
        "more": body({"id": "11", "creative": "oops"}),
        "10/leads": body({"id": "100", "ad_id": "10"}),
        "act_2/ads": body({"id": "20"}, next=f"{BASE_URL}/broken"),
        "broken": error(190),
        "": '{"10": {"id": "10", "preview_link": "https://preview.example/10"}}',
        "act_1": '{"id": "act_1", "timezone_name": "Asia/Kolkata"}',
        "act_2": '{"id": "act_2"}',
        "act_9": error(200),
    }.get(path, body())


@pytest.fixture
def fetcher():
    return make_paginated_fetcher(
        AdsApi(BASE_URL, lambda account: "token", send=answer).fetch_page, 2
    )


def test_accessible_accounts_exclude_those_denied_by_api(spark, fetcher):
    accounts = fetch_accessible_accounts(
        table(spark, "tenants", CLIENTS["tenants"]), fetcher
    )
    assert values(accounts, "account_id", "time_zone") == [
        ("1", "Asia/Kolkata"),
        ("2", None),
    ]
