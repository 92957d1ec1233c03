from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from adloom.models import queries
from adloom.models.forecast import forecast_spend
from adloom.models.outcomes import (
    predict_click_probabilities,
    predict_conversion_probabilities,
    labelled_clicks,
)
from adloom.models.response import equalize_marginal_returns, fit_response_curves
from adloom.models.segments import segment_ads
from adloom.sources.tables import read_table
from tests.builders import event, make_fact
from tests.support import assert_same_rows, get_data_dir, connect_duckdb, table, values


def roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def log_loss(labels, scores):
    return -np.log(np.where(labels, scores, 1 - scores)).mean()


def test_click_model_beats_baseline_on_holdout_period(spark):
    scored = queries.click_model(spark, get_data_dir("sf0.1")).toPandas()
    assert roc_auc(scored.clicked, scored.p_click) >= 0.70
    assert log_loss(scored.clicked, scored.p_click) <= 0.93 * log_loss(
        scored.clicked, scored.clicked.mean()
    )


def test_conversion_model_beats_baseline_on_holdout_period(spark):
    scored = queries.conversion_model(spark, get_data_dir("sf0.1")).dropna().toPandas()
    labels = scored.converted
    assert roc_auc(labels, scored.p_convert) >= 0.64
    assert log_loss(labels, scored.p_convert) <= 0.97 * log_loss(labels, labels.mean())


@pytest.mark.parametrize(
    "trained_on", [[], ["view"] * 3, ["click"] * 3, ["view", "click"]]
)
def test_every_impression_gets_valid_probability_with_degenerate_training_data(
    spark, trained_on
):
    rows = [
        event(n, event_type, age="18-24") for n, event_type in enumerate(trained_on)
    ]
    rows += [
        event(8, "view", 9, None, None),
        event(9, "click", 9, age="unseen", ad_id=7),
    ] * 2
    probabilities = values(
        predict_click_probabilities(table(spark, "ad_events", rows), date(2024, 1, 5)),
        "p_click",
    )
    assert len(probabilities) == 2
    assert all(0 < probability < 1 for (probability,) in probabilities)


def test_click_scores_have_no_label_leakage(spark, folders):
    events = read_table(spark, folders["odd"], "ad_events")
    split_date = date(2024, 1, 16)
    flipped_type = expr(
        f"if(to_date(ts) >= '{split_date}' AND event_type = 'view', 'click', event_type)"
    )
    altered_events = events.withColumns({"event_type": flipped_type, "amount": lit(1)})
    assert_same_rows(
        *(
            values(predict_click_probabilities(df, split_date), "event_id", "p_click")
            for df in (events, altered_events)
        )
    )


def test_conversion_scores_ignore_post_click_events(spark, folders):
    events = read_table(spark, folders["odd"], "ad_events")
    split_dates = date(2024, 1, 2), date(2024, 1, 9), date(2024, 1, 24)
    partial_scores, full_scores = (
        dict(
            values(
                predict_conversion_probabilities(df, *split_dates),
                "event_id",
                "p_convert",
            )
        )
        for df in (events.where("ts <= TIMESTAMP_NTZ '2024-01-12 05:00:00'"), events)
    )
    assert partial_scores
    assert partial_scores == pytest.approx(
        {click_id: full_scores[click_id] for click_id in partial_scores}
    )


@pytest.mark.parametrize("tables", ["ordinary", "odd"])
def test_click_labels_match_reference_sql(spark, folders, tables):
    expected = connect_duckdb(folders[tables]).execute(
        """SELECT DISTINCT event_id, EXISTS (
               FROM ad_events v
               WHERE v.event_type IN ('signup', 'purchase') AND v.account_id = c.account_id
                 AND v.campaign_id = c.campaign_id AND v.person_id = c.person_id
                 AND v.ts > c.ts AND v.ts <= c.ts + INTERVAL 7 DAY)
           FROM ad_events c
           WHERE event_type = 'click' AND campaign_id IS NOT NULL AND person_id IS NOT NULL"""
    )
    clicks = labelled_clicks(read_table(spark, folders[tables], "ad_events"))
    assert_same_rows(values(clicks, "event_id", "converted"), expected.fetchall())


def test_forecast_beats_last_value_baseline(spark):
    data_dir = get_data_dir("sf0.1")
    baseline = connect_duckdb(data_dir).execute(
        """SELECT client_id, campaign_id, arg_max(spend, date_start)::DOUBLE AS last_spend
           FROM (SELECT client_id, campaign_id, date_start, sum(spend) AS spend FROM insights
                 WHERE date_start <= '2024-01-13' AND spend IS NOT NULL GROUP BY ALL)
           GROUP BY ALL"""
    )
    forecasts = (
        queries.spend_forecast(spark, data_dir).dropna().toPandas().merge(baseline.df())
    )

    def smape(predicted):
        actual = forecasts.actual_spend
        return (
            ((predicted - actual).abs() / (predicted.abs() + actual.abs()))
            .fillna(0)
            .mean()
        )

    assert smape(forecasts.forecast_spend) <= 0.8 * smape(forecasts.last_spend)


def test_forecast_covers_active_campaigns_using_only_historical_data(spark):
    rows = [
        make_fact("2024-01-07", "8", campaign_id=1),
        make_fact("2024-01-14", "1000", campaign_id=1),
        make_fact("2024-01-13", "-5", campaign_id=2),
        make_fact("2024-01-06", "3", campaign_id=3),
        make_fact("2024-01-13", None, campaign_id=3),
        make_fact("2024-01-13", "3", campaign_id=None),
    ]
    forecast = forecast_spend(table(spark, "insights", rows), date(2024, 1, 13))
    assert_same_rows(
        values(forecast, "campaign_id", "day(date_start)", "forecast_spend"),
        [
            (campaign, day, spend)
            for campaign, spend in ((1, 8.0), (2, 0.0))
            for day in range(14, 21)
        ],
    )


def test_curve_fit_recovers_square_root_response(spark):
    rows = [
        make_fact(date(2024, 1, 1) + timedelta(n), str(n * n), clicks=3 * n)
        for n in range(9)
    ]
    curve = fit_response_curves(table(spark, "insights", rows)).first()
    assert (curve.days, curve.doubling_gain) == (8, pytest.approx(2**0.5))


def test_segments_are_compact_and_stable(spark):
    ads = queries.ad_segments(spark, get_data_dir("sf0.1")).toPandas()
    features = np.log(ads[["spend", "ctr", "cpm"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(ads.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == ads.segment).mean() >= 0.95
    assert (
        distances[ads.index, ads.segment].sum() <= 0.55 * (features**2).to_numpy().sum()
    )


def test_identical_ads_share_one_segment(spark):
    rows = [
        make_fact("2024-01-01", ad_id=n, impressions=10, clicks=n % 2) for n in range(6)
    ]
    assert values(segment_ads(table(spark, "insights", rows)), "ad_id", "segment") == [
        (1, 0),
        (3, 0),
        (5, 0),
    ]


def test_reallocation_matches_grid_search_optimum(spark):
    spend, conversions, elasticity = np.array(
        [[10.0, 30, 20], [4, 3, 5], [0.5, 0.8, 0.3]]
    )
    curves = pd.DataFrame(
        {
            "current_spend": spend,
            "current_conversions": conversions,
            "elasticity": elasticity,
        }
    )
    plan = equalize_marginal_returns(
        spark.createDataFrame(curves.assign(client_id="a")), 2.0
    ).toPandas()
    growth = (plan.proposed_spend / plan.current_spend) ** plan.elasticity
    projected_conversions = plan.current_conversions * growth

    spend_1, spend_2 = np.meshgrid(np.linspace(5, 20, 301), np.linspace(15, 60, 901))
    allocations = np.stack([spend_1, spend_2, 60 - spend_1 - spend_2], axis=-1).reshape(
        -1, 3
    )
    allocations = allocations[(allocations[:, 2] >= 10) & (allocations[:, 2] <= 40)]
    max_conversions = (
        (conversions * (allocations / spend) ** elasticity).sum(axis=1).max()
    )
    assert plan.proposed_spend.sum() == pytest.approx(60)
    assert projected_conversions.sum() == pytest.approx(max_conversions, rel=1e-4)


@pytest.mark.parametrize("tables", ["ordinary", "odd"])
def test_reallocation_preserves_client_spend_without_reducing_conversions(
    spark, folders, tables
):
    plan = queries.budget_reallocation(spark, folders[tables]).toPandas()
    client_totals = plan.groupby("client_id").sum(numeric_only=True)
    assert len(client_totals) > 0
    assert np.allclose(client_totals.proposed_spend, client_totals.current_spend)
    assert (
        client_totals.expected_conversions
        >= client_totals.current_conversions * (1 - 1e-6)
    ).all()
    assert (
        (plan.proposed_spend / plan.current_spend).between(0.5 - 1e-9, 2 + 1e-9).all()
    )
