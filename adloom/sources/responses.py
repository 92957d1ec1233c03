"""Replay the saved API responses in ``api_responses`` as a client would have received them.

A call is one run's query to an account's edge with a given set of arguments. It consists of one or
more independently paginated requests. Each page gets up to three attempts and is retried only after
a transient error. A call succeeds if every request is complete from page 1 to its last page. Failed
calls yield no records, so a partial listing or report is never mistaken for a complete one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, every, expr, from_json, when
from pyspark.sql.types import DataType

from adloom.operators.keyed import null_safe_join
from adloom.operators.validation import validate_reports
from adloom.runtime import broadcast_if_small, stage_dataframe, stage_join_side
from adloom.schemas import VARIANT, REPORT_SCHEMA, to_string_type, struct, string_struct
from adloom.sources.api import TRANSIENT_CODES, AdsApi
from adloom.sources.pages import decode_attempts, explode_page_records
from adloom.sources.requests import LOOKUP_EDGE, REPORT_EDGE
from adloom.vocabulary import ACTION_LISTS

# Maps each argument to the edges it applies to.
_ARGUMENTS = {
    "object_id": ("leads", LOOKUP_EDGE),
    **dict.fromkeys(("report_level", "since_date", "until_date"), (REPORT_EDGE,)),
}
CALL_KEY = ("account_id", "edge", *_ARGUMENTS, "load_seq")


@dataclass(frozen=True)
class ReplayResult:
    """All ``calls`` with a ``succeeded`` flag, and the ``pages`` of the successful calls."""

    calls: DataFrame
    pages: DataFrame

    def records(self) -> DataFrame:
        """Return one row per record, with its call key, page ``record_id`` and ``record_pos``."""
        return explode_page_records(self.pages).withColumnRenamed("pos", "record_pos")

    def failed_calls(self) -> DataFrame:
        """Return the keys of the failed calls."""
        return self.calls.filter("NOT succeeded").select(*CALL_KEY)


def replay(responses_df: DataFrame, record_type: DataType) -> ReplayResult:
    """Replay every saved call. Bodies are parsed once, and their records are not shuffled."""
    applicable_args = {
        name: when(col("edge").isin(*edges), col(name))
        for name, edges in _ARGUMENTS.items()
    }
    decoded_df = decode_attempts(responses_df.withColumns(applicable_args), record_type)
    attempts_df = stage_dataframe(decoded_df.drop("body"), "attempts")
    pages_df = stage_dataframe(_resolve_final_attempts(attempts_df), "followed_pages")
    calls_df = stage_dataframe(
        pages_df.groupBy(*CALL_KEY).agg(every("finished").alias("succeeded")), "calls"
    )
    valid_pages_df = null_safe_join(
        pages_df.filter("read"), calls_df.filter("NOT succeeded"), CALL_KEY, "left_anti"
    )
    valid_ids_df = stage_join_side(valid_pages_df.select("record_id"), "counted_pages")
    valid_attempts_df = attempts_df.join(valid_ids_df, "record_id", "left_semi")
    return ReplayResult(
        calls_df, valid_attempts_df.select(*CALL_KEY, "record_id", "records")
    )


def get_latest_daily_reports(responses_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Return the latest daily ad-level report's responses per ``account_id`` and ``since_date``."""
    join_keys = ["account_id", "since_date"]
    daily_df = responses_df.filter(
        f"edge = '{REPORT_EDGE}' AND report_level = 'ad' AND since_date = until_date"
    )
    requested_df = daily_df.join(
        broadcast_if_small(days_df.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    latest_runs_df = broadcast_if_small(
        requested_df.groupBy(*join_keys).agg(F.max("load_seq").alias("load_seq"))
    )
    return daily_df.join(latest_runs_df, latest_runs_df.columns, "left_semi")


def replay_reports(
    responses_df: DataFrame, extra_fields: Sequence[str] = ()
) -> ReplayResult:
    """Replay the report calls, parsing the declared fields and ``extra_fields`` of any type."""
    record_type = struct(
        string_struct(*REPORT_SCHEMA.names), **dict.fromkeys(extra_fields, VARIANT)
    )
    return replay(responses_df.filter(col("edge") == REPORT_EDGE), record_type)


def validate_replay_records(replay_result: ReplayResult) -> DataFrame:
    """Run ``validate_reports`` on a replay, also flagging dates outside the call's date range."""
    # Parse action lists separately so that a malformed list does not affect other fields.
    list_columns = {
        name: from_json(name, to_string_type(REPORT_SCHEMA[name].dataType))
        for name in ACTION_LISTS
    }
    report_date = "try_cast(date_start AS DATE)"
    is_out_of_range = (
        f"bad_fields = '' AND {report_date} NOT BETWEEN since_date AND until_date"
    )
    validated_df = validate_reports(
        replay_result.records().withColumns(list_columns)
    ).drop("edge", "object_id")
    return validated_df.withColumn(
        "bad_fields", expr(f"if(({is_out_of_range}) IS FALSE, bad_fields, 'period')")
    )


def _resolve_final_attempts(attempts_df: DataFrame) -> DataFrame:
    """Return each page's final attempt, flagging if it is ``read`` and its request ``finished``."""
    request_key = [*CALL_KEY, "request_id"]
    attempt_number = dense_rank().over(
        Window.partitionBy(*request_key, "page_no").orderBy("record_id")
    )
    is_transient = f"error_code IN ({', '.join(map(str, sorted(TRANSIENT_CODES)))})"
    is_terminal = f"good OR ({is_transient}) IS NOT TRUE"
    pages_df = (
        attempts_df.withColumn("number", attempt_number)
        .filter(col("number") <= AdsApi.attempts)
        .groupBy(*request_key, "page_no")
        .agg(
            expr(
                f"min(struct(record_id, good, has_next)) FILTER (WHERE {is_terminal}) final"
            )
        )
    )
    is_valid_page = "final.good AND page_no >= 1"
    request_window = f"OVER (PARTITION BY {', '.join(request_key)})"
    last_page = f"min(if({is_valid_page} AND NOT final.has_next, page_no, NULL)) {request_window}"
    is_finished = f"count_if(read) {request_window} <=> last"
    return (
        pages_df.withColumn("last", expr(last_page))
        .withColumn("read", expr(f"{is_valid_page} AND page_no <= last"))
        .selectExpr(*CALL_KEY, "final.record_id", "read", f"{is_finished} AS finished")
    )
