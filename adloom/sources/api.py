"""HTTP client for the ads API, for use with ``adloom.sources.fetch.make_paginated_fetcher``."""

import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import Request, urlopen

from adloom.sources.requests import REPORT_EDGE

# API error codes for transient failures and rate limits.
TRANSIENT_CODES = {
    1,
    2,
    4,
    17,
    32,
    341,
    613,
    *range(80000, 80007),
    80014,
    800008,
    800009,
}
_SERVICE_UNAVAILABLE = 2


def _error_body(message: str, code: int | None = None) -> str:
    return json.dumps({"error": {"code": code, "message": message}})


def _get_nested_field(body: str, *path: str):
    try:
        value = json.loads(body)
        for name in path:
            value = value[name]
    except (TypeError, ValueError, KeyError):
        return None
    return value


def http_send(method: str, url: str, token: str, timeout: float) -> str:
    """Send a request and return the body. Network and 5xx errors become transient API errors."""
    request = Request(url, method=method)
    request.add_unredirected_header("Authorization", f"Bearer {token}")
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.read().decode(errors="replace")
    except HTTPError as error:
        if error.code < 500:
            return error.read().decode(errors="replace")
        return _error_body(f"HTTP {error.code}", _SERVICE_UNAVAILABLE)
    except (OSError, HTTPException) as error:
        return _error_body(str(error), _SERVICE_UNAVAILABLE)


@dataclass(frozen=True)
class AdsApi:
    """A client for the ads API.

    A permanently failed request returns an error body instead of raising, so one account's
    failure does not abort extraction for the others. ``token_for`` is called on the executors
    with an account ID; tokens are never stored in a DataFrame. Each task waits ``pause``
    seconds before a request to stay under the rate limits.
    """

    base_url: str
    token_for: Callable[[str], str]
    pause: float = 0
    attempts: int = 3
    request_timeout: float = 300
    report_start_timeout: float = 300
    report_timeout: float = 1800
    send: Callable[[str, str, str, float], str] = http_send
    sleep: Callable[[float], None] = time.sleep

    def fetch_page(self, request: Mapping, next_url: str | None) -> str:
        """Fetch the first page of ``request``, or the page at ``next_url`` if given."""
        token = self.token_for(request["account_id"])
        if next_url is not None:
            if urlsplit(next_url)[:2] != urlsplit(self.base_url)[:2]:
                return _error_body("the next page lies outside the API")
            return self._call("GET", next_url, token)
        if self.pause:
            self.sleep(self.pause)
        params = json.loads(request["params"])
        url = f"{self.base_url}/{request['path']}?{urlencode(params)}"
        if request["edge"] == REPORT_EDGE:
            return self._first_report_page(url, params["limit"], token)
        return self._call("GET", url, token)

    def _first_report_page(self, url: str, page_size: int, token: str) -> str:
        """Submit an async report job, poll it with backoff and return its first page."""
        submit_response = self._call("POST", url, token)
        if (run_id := _get_nested_field(submit_response, "report_run_id")) is None:
            return submit_response
        report_url = f"{self.base_url}/{run_id}"
        total_wait = 0.0
        while True:
            status_response = self._call("GET", report_url, token)
            status = _get_nested_field(status_response, "async_status")
            if status == "Job Completed":
                return self._call(
                    "GET", f"{report_url}/{REPORT_EDGE}?limit={page_size}", token
                )
            percent_complete = _get_nested_field(
                status_response, "async_percent_completion"
            )
            timeout = (
                self.report_timeout if percent_complete else self.report_start_timeout
            )
            if status in ("Job Failed", "Job Skipped") or total_wait >= timeout:
                return _error_body(
                    f"report {run_id} is {status!r} after {total_wait:.0f} seconds"
                )
            poll_interval = 2 + total_wait / 4
            self.sleep(poll_interval)
            total_wait += poll_interval

    def _call(self, method: str, url: str, token: str) -> str:
        body = self.send(method, url, token, self.request_timeout)
        for retry in range(1, self.attempts):
            if _get_nested_field(body, "error", "code") not in TRANSIENT_CODES:
                break
            self.sleep(2**retry)
            body = self.send(method, url, token, self.request_timeout)
        return body
