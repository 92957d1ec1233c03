"""Run paginated requests in parallel through a caller-supplied fetcher.

A fetcher maps a DataFrame of requests to a DataFrame of attempts (see ``adloom.sources.pages``).
``make_paginated_fetcher`` builds one from a function that fetches a single page, such as
``AdsApi.fetch_page``; ``make_replay_fetcher`` builds one that replays an earlier extraction.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping
from datetime import date
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from adloom.functions.parsing import is_in_literals
from adloom.operators.keyed import null_safe_join
from adloom.runtime import broadcast_if_small, stage_dataframe
from adloom.schemas import INT, LONG, STRING, struct

Fetcher = Callable[[DataFrame], DataFrame]

# Takes a request row and the previous page's ``paging.next`` (None for page 1); returns the body.
FetchPage = Callable[[Mapping, str | None], str | None]

_REQUEST_COLUMNS = ("request_id", "account_id", "preset", "report_day")


def filter_by_accounts_and_days(
    df: DataFrame,
    accounts: Collection[str] | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Filter requests or attempts by account and date range, allowing predicate pushdown."""
    if accounts is not None:
        df = df.filter(is_in_literals("account_id", accounts))
    if since is not None:
        df = df.filter(col("report_day") >= since)
    if until is not None:
        df = df.filter(col("report_day") <= until)
    return df


def fetch_pages(
    requests: DataFrame,
    fetcher: Fetcher,
    accounts: Collection[str] | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Run only the requests for the given accounts and date range, and return their attempts."""
    return fetcher(filter_by_accounts_and_days(requests, accounts, since, until))


def get_saved_requests(attempts: DataFrame) -> DataFrame:
    """Return the distinct report requests made by earlier extractions."""
    return attempts.select(*_REQUEST_COLUMNS).distinct()


def make_replay_fetcher(attempts: DataFrame) -> Fetcher:
    """Create a fetcher that replays the saved attempts for each report request."""

    def fetch(requests: DataFrame) -> DataFrame:
        request_keys = broadcast_if_small(requests.select(*_REQUEST_COLUMNS))
        return null_safe_join(attempts, request_keys, _REQUEST_COLUMNS, "left_semi")

    return fetch


def make_paginated_fetcher(fetch_page: FetchPage, concurrency: int) -> Fetcher:
    """Create a fetcher that paginates requests on the executors, ``concurrency`` at a time.

    Tasks yield one page at a time, so a large result is never held in memory. Responses are
    staged in shared storage before use, so downstream steps and their retries see the same
    data and never call the API again.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, request in enumerate(batch.to_pylist()):
                for page_no, body in _iter_pages(fetch_page, request):
                    yield (
                        batch.take([index])
                        .append_column("page_no", pa.array([page_no], pa.int32()))
                        .append_column("body", pa.array([body], pa.string()))
                    )

    def fetch(requests: DataFrame) -> DataFrame:
        schema = struct(requests.schema, page_no=INT, body=STRING)
        responses = requests.repartition(concurrency, "request_id").mapInArrow(
            fetch_partition, schema
        )
        return stage_dataframe(
            responses.withColumn("record_id", lit(1).cast(LONG)), "responses"
        )

    return fetch


def _iter_pages(
    fetch_page: FetchPage, request: Mapping
) -> Iterator[tuple[int, str | None]]:
    """Yield a request's pages until the last page, a malformed body or a repeated cursor."""
    cursor, visited = None, set()
    for page_no in count(1):
        visited.add(cursor)
        body = fetch_page(request, cursor)
        yield page_no, body
        try:
            cursor = json.loads(body)["paging"]["next"]
        except (TypeError, ValueError, KeyError):
            return
        if not isinstance(cursor, str) or cursor in visited:
            return
