from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import pairwise, takewhile

import numpy as np
import pytest

from adloom.reports import queries
from adloom.reports.actions import build_action_report
from adloom.reports.attribution import last_touches, linear_credits
from adloom.reports.delivery import delivery_by_levels, build_delivery_report
from adloom.vocabulary import HOUR_DIMENSION
from adloom.reports.markov import compute_removal_effects
from tests.builders import event
from tests.support import assert_same_rows, connect_duckdb, table, values

START = object()
CONVERTED = object()
LOST = object()


def test_repeated_dst_hour_is_aggregated_into_one_row(spark):
    accounts = [{"list_pos": 1, "id": "act_1", "time_zone": "America/New_York"}]
    rows = [
        event(hour, "view", ts=datetime(2023, 11, 5, hour, 30)) for hour in (3, 5, 6)
    ]
    report = build_delivery_report(
        table(spark, "ad_events", rows),
        preset="ads_insights_hourly_advertiser",
        ad_accounts=table(spark, "ad_accounts", accounts),
    )
    assert values(
        report, "day(date_start)", HOUR_DIMENSION, "impressions", "reach"
    ) == [
        (4, "23:00:00 - 23:59:59", 1, 1),
        (5, "01:00:00 - 01:59:59", 2, 1),
    ]


def test_invalid_report_options_are_rejected(spark):
    events = table(spark, "ad_events", [])
    with pytest.raises(ValueError, match="unknown level"):
        delivery_by_levels(events, ["ad", "creative"])
    with pytest.raises(ValueError, match="anchor"):
        build_delivery_report(events, period_days=7)
    with pytest.raises(ValueError, match="unknown action breakdown"):
        build_action_report(events, split_by=["country"])


def test_action_lists_use_selected_breakdown(spark):
    rows = [
        event(1, "view", amount=Decimal(1)),
        event(2, "click", action_destination="shop"),
        event(3, "click", action_destination="chat"),
        event(4, "purchase", purchase_value=Decimal(20)),
    ]
    report = build_action_report(
        table(spark, "ad_events", rows), "account", ["action_type"]
    ).first()
    assert dict(report.actions) == {"click": 2, "purchase": 1}
    assert dict(report.action_values) == {"purchase": 20}
    assert dict(report.cost_per_action_type) == {"click": Decimal("0.5"), "purchase": 1}
    assert dict(report.website_ctr) == {"click": Decimal("66.666667")}


def test_last_touch_prefers_click_over_later_view_within_window(spark):
    rows = [event(1, "signup"), event(2, "click"), event(3, "view", 27)]
    rows += [event(4, "purchase", 28), event(5, "purchase", 28.001)]
    attributed_df = last_touches(table(spark, "ad_events", rows))
    assert values(attributed_df, "event_id", "touch.event_id", "window_days") == [
        (1, None, None),
        (4, 2, 28),
        (5, 3, 7),
    ]


def test_linear_attribution_splits_credit_across_impressions_in_window(spark):
    rows = [event(n, "view", day, ad_id=n) for n, day in enumerate([0, 1, 28, 40])]
    rows += [
        event(8, "purchase", 1, purchase_value=Decimal(10)),
        event(9, "purchase", 29),
    ]
    credits = linear_credits(table(spark, "ad_events", rows))
    assert values(credits, "ad_id", "credited_purchases", "credited_value") == [
        (0, 0.5, 5),
        (1, 1, 5),
        (2, 0.5, 0),
    ]


def reference_conversion_probability(paths, removed_channel=None):
    transition_counts = Counter(
        transition for path in paths for transition in pairwise(path)
    )
    outgoing_counts = Counter(state for path in paths for state in path[:-1])
    states = [state for state in outgoing_counts if state != removed_channel]
    transition_matrix = np.array(
        [
            [transition_counts[a, b] / outgoing_counts[a] for b in [*states, CONVERTED]]
            for a in states
        ]
    )
    probabilities = np.linalg.solve(
        np.eye(len(states)) - transition_matrix[:, :-1], transition_matrix[:, -1]
    )
    return float(probabilities[states.index(START)])


@pytest.mark.parametrize("tables", ["ordinary", "odd"])
def test_removal_effects_match_reference_markov_solution(spark, folders, tables):
    histories = connect_duckdb(folders[tables]).execute(
        """SELECT account_id, list(if(event_type IN ('view', 'click'),
                      coalesce(platform_position, 'unknown'), NULL) ORDER BY ts, event_id)
           FROM (SELECT DISTINCT * FROM ad_events)
           WHERE person_id IS NOT NULL AND event_type IN ('view', 'click', 'signup', 'purchase')
           GROUP BY account_id, person_id"""
    )
    paths_by_account = defaultdict(list)
    for account, history in histories.fetchall():
        if touchpoints := list(takewhile(lambda channel: channel is not None, history)):
            paths_by_account[account].append(
                [START, *touchpoints, CONVERTED if None in history else LOST]
            )
    expected = [
        (
            account,
            channel,
            count,
            reference_conversion_probability(paths),
            reference_conversion_probability(paths, channel),
        )
        for account, paths in paths_by_account.items()
        for channel, count in Counter(
            c for path in paths for c in set(path[1:-1])
        ).items()
    ]
    assert_same_rows(
        queries.markov_attribution(spark, folders[tables]).collect(), expected
    )


def test_removal_effects_scale_to_thousands_of_channels(spark):
    # Each of 3,000 people sees a unique channel and then a shared one; one in three converts.
    rows = [
        event(3 * n, "view", person_id=n, platform_position=f"own {n}")
        for n in range(3000)
    ]
    rows += [
        event(3 * n + 1, "view", person_id=n, platform_position="shared")
        for n in range(3000)
    ]
    rows += [event(3 * n + 2, "signup", person_id=n) for n in range(0, 3000, 3)]
    effects = compute_removal_effects(table(spark, "ad_events", rows)).select(
        "paths", "p_convert", "p_without"
    )
    assert_same_rows(
        effects.collect(), [(3000, 1 / 3, 0.0), *[(1, 1 / 3, 2999 / 9000)] * 3000]
    )


@pytest.mark.parametrize("tables", ["ordinary", "odd"])
def test_cost_percentiles_are_observed_values_within_rank_tolerance(
    spark, folders, tables
):
    groups = connect_duckdb(folders[tables]).execute(
        """SELECT account_id, publisher_platform, event_type, list(amount)
           FROM (SELECT DISTINCT * FROM ad_events)
           WHERE event_type IN ('view', 'click') AND amount IS NOT NULL GROUP BY ALL"""
    )
    expected = {row[:3]: np.array(row[3], float) for row in groups.fetchall()}
    for row in queries.approx_cost_percentiles(spark, folders[tables]).collect():
        amounts = expected.pop(row[:3])
        assert row[3:6] == (len(amounts), amounts.min(), amounts.max())
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[6:], strict=True):
            assert estimate in amounts
            assert (amounts < estimate).mean() <= quantile + 0.005
            assert (amounts <= estimate).mean() >= quantile - 0.005
    assert not expected
