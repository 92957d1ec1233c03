"""Predefined model queries over a data directory. Predictions cover days held out from training."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.numbers import cast_decimals_to_double
from adloom.models.forecast import backtest_forecast
from adloom.models.outcomes import (
    CONVERSION_WINDOW_DAYS,
    predict_click_probabilities,
    predict_conversion_probabilities,
)
from adloom.models.response import reallocate_budgets, fit_response_curves
from adloom.models.segments import segment_ads
from adloom.sources.tables import DEFAULT_AS_OF, read_table, read_tables


def click_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 1, 16)
) -> DataFrame:
    """Return the click label and probability for each impression on or after ``train_before``."""
    return predict_click_probabilities(
        read_table(spark, data_dir, "ad_events"), train_before
    )


def conversion_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2024, 1, 2),
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict seven-day conversion probability for clicks made after the training labels mature."""
    return predict_conversion_probabilities(
        read_table(spark, data_dir, "ad_events"),
        train_before,
        score_from=train_before + timedelta(days=CONVERSION_WINDOW_DAYS),
        open_from=as_of - timedelta(days=CONVERSION_WINDOW_DAYS - 1),
    )


def spend_forecast(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 1, 13)
) -> DataFrame:
    """Return forecast and actual spend per active campaign for the week after ``cutoff_date``."""
    return backtest_forecast(read_table(spark, data_dir, "insights"), cutoff_date)


def spend_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each campaign's response curve of daily clicks against daily spend."""
    return fit_response_curves(read_table(spark, data_dir, "insights")).drop(
        "elasticity"
    )


def ad_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ads across all clients into five segments by spend, CTR and CPM."""
    return cast_decimals_to_double(segment_ads(read_table(spark, data_dir, "insights")))


def budget_reallocation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reallocate each client's daily spend across its active campaigns to maximize conversions."""
    facts, campaigns = read_tables(spark, data_dir, "insights", "campaigns").values()
    return reallocate_budgets(facts, campaigns, as_of)
