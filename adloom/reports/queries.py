"""Predefined report queries over the event log in a data directory."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.numbers import cast_decimals_to_double
from adloom.reports.actions import build_action_report, flatten_action_report
from adloom.reports.attribution import (
    conversions_by_lag,
    conversions_by_window,
    linear_credits,
)
from adloom.reports.costs import cost_percentiles
from adloom.reports.delivery import (
    delivery_by_levels,
    delivery_by_presets,
    build_delivery_report,
)
from adloom.reports.markov import compute_removal_effects
from adloom.reports.refresh import StoredDailyReport
from adloom.runtime import new_scratch_path
from adloom.sinks.files import write_table
from adloom.sinks.warehouse import Warehouse
from adloom.sources.tables import read_table
from adloom.vocabulary import FACT_KEY, HOUR_DIMENSION, LEVELS

_DELIVERY_MEASURES = ("impressions", "clicks", "reach", "spend")


def report_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all eleven delivery and cost measures per ad and day."""
    return cast_decimals_to_double(
        build_delivery_report(_events(spark, data_dir)).drop("date_stop")
    )


def report_by_level(
    spark: SparkSession, data_dir: str, levels: Sequence[str] = tuple(LEVELS)
) -> DataFrame:
    """Return daily delivery at each of ``levels``, with exact distinct reach per level."""
    return cast_decimals_to_double(delivery_by_levels(_events(spark, data_dir), levels))


def report_by_period(
    spark: SparkSession,
    data_dir: str,
    period_days: int = 7,
    anchor: date = date(2023, 12, 24),
) -> DataFrame:
    """Return delivery per ad in periods of ``period_days`` days, aligned to start on ``anchor``."""
    report = build_delivery_report(
        _events(spark, data_dir), period_days=period_days, anchor=anchor
    )
    return cast_decimals_to_double(
        report.select("account_id", *FACT_KEY, "date_stop", *_DELIVERY_MEASURES)
    )


def report_by_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily delivery per campaign, in total and by audience, geography and placement."""
    return cast_decimals_to_double(
        delivery_by_presets(_events(spark, data_dir)).drop("unique_clicks")
    )


def report_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery per campaign, day and hour in the advertiser's time zone."""
    report = build_delivery_report(
        _events(spark, data_dir),
        level="campaign",
        preset="ads_insights_hourly_advertiser",
        ad_accounts=read_table(spark, data_dir, "ad_accounts"),
    )
    return cast_decimals_to_double(report).selectExpr(
        "account_id",
        "campaign_id",
        "date_start",
        f"{HOUR_DIMENSION} AS hour_label",
        *_DELIVERY_MEASURES,
    )


def report_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four action arrays per ad and day, and return the flattened report."""
    report = write_table(
        build_action_report(_events(spark, data_dir)),
        new_scratch_path(spark, "actions"),
    )
    return cast_decimals_to_double(flatten_action_report(report))


def report_incremental(
    spark: SparkSession, data_dir: str, cursor: date = date(2024, 1, 19)
) -> DataFrame:
    """Store the report as of the end of ``cursor``, refresh it, and count missed late events."""
    events = _events(spark, data_dir)
    report = StoredDailyReport(Warehouse.scratch(spark, "daily_report"))
    report.load(
        events.filter(f"received_at < TIMESTAMP_NTZ '{cursor + timedelta(days=1)}'")
    )
    report.refresh(events, load_no=2, cursor=cursor)
    return cast_decimals_to_double(report.with_missed_events(events))


def attribute_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute signups and purchases to the last click or view in the six attribution windows."""
    return conversions_by_window(_events(spark, data_dir))


def conversion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's conversions by days since the attributed click or view."""
    return conversions_by_lag(_events(spark, data_dir))


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases and their value to ads, splitting credit evenly across impressions."""
    return cast_decimals_to_double(linear_credits(_events(spark, data_dir)))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's conversion probability with and without each placement."""
    return compute_removal_effects(_events(spark, data_dir))


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of view or click cost per account and platform."""
    return cost_percentiles(_events(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_events")
