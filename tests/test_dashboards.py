from datetime import date, timedelta

import pytest

from adloom.dashboards.budgets import lifetime_budget_burn
from adloom.dashboards.trends import spend_anomalies, week_over_week
from tests.builders import make_fact, make_listed_object
from tests.support import table, values


@pytest.fixture
def facts(spark):
    rows = [
        make_fact(
            "2024-01-01", "12.50", ad_id=1, reach=800, impressions=1000, clicks=25
        ),
        make_fact("2024-01-01", "1.00", ad_id=2, reach=2, impressions=3, clicks=0),
        make_fact(
            "2024-01-01", "0", campaign_id=2, ad_id=3, reach=0, impressions=0, clicks=0
        ),
        make_fact(
            "2024-01-02",
            "0.01",
            campaign_id=2,
            ad_id=4,
            reach=1,
            impressions=200001,
            clicks=8,
        ),
        make_fact(
            "2024-01-02", "5.00", campaign_id=None, ad_id=5, reach=50, impressions=100
        ),
        make_fact(
            "2024-01-03",
            "4.00",
            campaign_id=3,
            ad_id=6,
            reach=10,
            impressions=-10,
            clicks=-2,
        ),
    ]
    return table(spark, "insights", rows)


def test_refund_does_not_reset_budget_exhaustion_date(spark):
    rows = [
        make_fact("2024-01-01", "6"),
        make_fact("2024-01-02", "4"),
        make_fact("2024-01-03", "-3"),
    ]
    campaigns = table(
        spark, "campaigns", [make_listed_object(1, 1, lifetime_budget="1000")]
    )
    budget_burn = lifetime_budget_burn(table(spark, "insights", rows), campaigns)
    assert values(budget_burn, "remaining", "exhausted_on") == [(3, date(2024, 1, 2))]


def test_week_over_week_compares_only_consecutive_weeks(spark):
    rows = [
        make_fact("2020-12-31"),
        make_fact("2021-01-03"),
        make_fact("2021-01-04", "6"),
        make_fact("2021-01-18"),
    ]
    weekly_df = week_over_week(table(spark, "insights", rows))
    assert values(weekly_df, "string(week_start)", "days", "spend_ratio") == [
        ("2020-12-28", 2, None),
        ("2021-01-04", 1, 3.0),
        ("2021-01-18", 1, None),
    ]


def test_earlier_spike_does_not_mask_spend_drop(spark):
    spends = ["10", "11", "9", "10", "12", "8", "10", "500", "0"]
    rows = [
        make_fact(date(2024, 1, 1) + timedelta(n), spend)
        for n, spend in enumerate(spends)
    ]
    anomalies = spend_anomalies(table(spark, "insights", rows))
    assert values(anomalies, "direction", "usual_spend", "spread") == [
        ("high", 10, 1),
        ("low", 10, 1),
    ]
