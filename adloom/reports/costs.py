"""Per-impression cost statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from adloom.functions.events import IS_IMPRESSION, deduplicate_events


def cost_percentiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the count, range and approximate percentiles of impression ``amount``.

    Results are grouped by account, platform and event type. Each task reduces its events to
    quantile summaries, which avoids sorting entire groups. Each estimate is an observed amount
    within ``rank_error`` of the target rank.
    """
    key = ["account_id", "publisher_platform", "event_type"]
    priced_impressions = events.filter(f"{IS_IMPRESSION} AND amount IS NOT NULL")
    costs = deduplicate_events(priced_impressions, *key, "amount").withColumn(
        "amount", expr("double(amount)")
    )
    return (
        costs.groupBy(*key)
        .agg(
            expr("count(*) AS event_count"),
            expr("min(amount) AS min_amount"),
            expr("max(amount) AS max_amount"),
            percentile_approx("amount", [0.5, 0.9, 0.99], int(1 / rank_error)).alias(
                "at"
            ),
        )
        .selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )
