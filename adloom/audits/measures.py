"""Checks on reported measures: internal consistency, breakdown reconciliation and restatements."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag

from adloom.functions.numbers import DERIVED_MEASURES
from adloom.functions.parsing import parse
from adloom.operators.keyed import null_safe_join, latest_per_key
from adloom.runtime import broadcast_if_small
from adloom.schemas import DATE
from adloom.vocabulary import FACT_KEY, HIERARCHY_IDS

_CLIENT_FACT_KEY = ("client_id", *FACT_KEY)


def find_inconsistent_measures(
    facts: DataFrame, tolerance: Decimal = Decimal("0.0001")
) -> DataFrame:
    """Return a row per fact and ratio that differs from its recomputed value by over ``tolerance``.

    Both sides of the comparison are multiplied by the divisor to avoid rounding errors.
    """
    stack_args = ", ".join(
        f"'{name}', {name}, CAST({numerator} AS DECIMAL(25, 6)), {divisor}, {factor}"
        for name, (numerator, divisor, factor) in DERIVED_MEASURES.items()
    )
    return (
        facts.selectExpr(
            *_CLIENT_FACT_KEY,
            f"stack({len(DERIVED_MEASURES)}, {stack_args})"
            " AS (measure, stated, numerator, divisor, factor)",
        )
        .filter("divisor > 0")
        .filter(
            f"abs(stated * divisor - numerator * factor) > {tolerance:f}BD * divisor"
        )
        .selectExpr(
            *_CLIENT_FACT_KEY,
            "measure",
            "stated",
            "double(numerator * factor) / divisor AS recomputed",
        )
    )


def reconcile_breakdowns(breakdown_rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile breakdown totals against stored facts, per preset and fact key.

    ``state`` is ``equal``, ``different``, or ``missing`` if there is no matching fact.
    """
    breakdown_totals = breakdown_rows.groupBy("client_id", "preset", *FACT_KEY).agg(
        expr("count(*) AS slices"),
        expr("sum(impressions) AS split_impressions"),
        expr("sum(spend) AS split_spend"),
    )
    stored_facts = facts.selectExpr(
        *_CLIENT_FACT_KEY,
        "impressions AS stored_impressions",
        "spend AS stored_spend",
        "true AS found",
    )
    return null_safe_join(
        breakdown_totals, stored_facts, _CLIENT_FACT_KEY, "left"
    ).selectExpr(
        "* EXCEPT (found)",
        """CASE WHEN found IS NULL THEN 'missing'
                WHEN split_impressions <=> stored_impressions AND split_spend <=> stored_spend
                THEN 'equal' ELSE 'different' END AS state""",
    )


def restatement_by_age(reports: DataFrame) -> DataFrame:
    """Measure how often and by how much typed report rows are restated, by report date age.

    The age at which values stabilise is the lookback an account needs. Rows are deduplicated to
    one per key and run before the window function is applied.
    """
    key = ["account_id", *FACT_KEY]
    projected = reports.selectExpr(
        *key,
        "load_seq",
        "record_id",
        "datediff(to_date(loaded_at), date_start) AS age_days",
        "struct(impressions, clicks, spend) AS new",
    )
    versions = latest_per_key(projected, [*key, "load_seq"], ["record_id"])
    previous_measures = lag("new").over(Window.partitionBy(*key).orderBy("load_seq"))
    spend_delta = "coalesce(new.spend, 0) - coalesce(old.spend, 0)"
    return (
        versions.withColumn("old", previous_measures)
        .filter("old IS NOT NULL")
        .groupBy("account_id", "age_days")
        .agg(
            expr("count(*) AS reloads"),
            expr("count_if(new != old) AS changed"),
            expr(f"sum({spend_delta}) AS spend_change"),
            expr(f"sum(abs({spend_delta})) AS abs_spend_change"),
        )
    )


def find_withdrawn_facts(
    facts: DataFrame, landed: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Return tenant facts missing from the latest run for their date, with its load sequence.

    Merges never delete, so these facts still count towards totals. An invalid landed row still
    marks its fact as present if its date parses. Dates with no landed rows are ignored.
    """
    account_date_key = ["account_id", "date_start"]
    landed_keys = landed.selectExpr(
        "account_id",
        *HIERARCHY_IDS,
        "load_seq",
        f"{parse('date_start', DATE)} AS date_start",
    )
    latest_runs = broadcast_if_small(
        landed_keys.groupBy(*account_date_key).agg(
            F.max("load_seq").alias("newest_load_seq")
        )
    )
    latest_keys = landed_keys.join(latest_runs, account_date_key).filter(
        "load_seq = newest_load_seq"
    )
    client_accounts = broadcast_if_small(tenants.select("client_id", "account_id"))
    facts_with_run = (
        facts.drop("account_id")
        .join(client_accounts, "client_id")
        .join(latest_runs, account_date_key)
    )
    join_key = ["account_id", *FACT_KEY]
    withdrawn = null_safe_join(
        facts_with_run.filter("newest_load_seq > load_seq"),
        latest_keys,
        join_key,
        "left_anti",
    )
    return withdrawn.select(
        *_CLIENT_FACT_KEY,
        "load_seq",
        "newest_load_seq",
        "impressions",
        "clicks",
        "spend",
    )
