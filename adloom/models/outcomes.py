"""Predict click probability for impressions and conversion probability for clicks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from adloom.functions.events import (
    CAMPAIGN_KEY,
    HAS_JOURNEY_KEY,
    IS_ACTION,
    IS_CLICK,
    IS_CONVERSION,
    IS_IMPRESSION,
    JOURNEY_KEY,
    deduplicate_events,
)
from adloom.models.propensity import Priors, fit_propensity
from adloom.operators.timelines import Timelines
from adloom.runtime import stage_dataframe
from adloom.vocabulary import PRESETS

# Audience and placement features available at impression time.
CONTEXT_FEATURES = (
    "age",
    "gender",
    "country",
    *PRESETS["ads_insights_platform_and_device"],
)

_JOURNEY_HISTORY_FEATURES = ("earlier_clicks", "earlier_conversions")

CONVERSION_WINDOW_DAYS = 7

# Conversion depends more on the campaign's offer than on which ad was clicked.
_CONVERSION_PRIORS = Priors(campaign=4.0, ad=40.0)


def _is_before(cutoff_date: date) -> str:
    return f"ts < TIMESTAMP_NTZ '{cutoff_date}'"


def predict_click_probabilities(events: DataFrame, train_before: date) -> DataFrame:
    """Train on impressions before ``train_before`` and predict ``p_click`` for the rest."""
    impressions = events.filter(IS_IMPRESSION).withColumn("clicked", expr(IS_CLICK))
    model = fit_propensity(
        impressions.filter(_is_before(train_before)),
        "clicked",
        CONTEXT_FEATURES,
        Priors(),
    )
    holdout = impressions.filter(f"NOT {_is_before(train_before)}")
    scored = model.score(
        deduplicate_events(
            holdout, *CAMPAIGN_KEY, "ad_id", *CONTEXT_FEATURES, "clicked"
        ),
        "p_click",
    )
    return scored.select("event_id", "clicked", "p_click")


def labelled_clicks(events: DataFrame) -> DataFrame:
    """Return each journey's clicks with history features and a seven-day ``converted`` label.

    A forward pass over the journey counts prior clicks and conversions, which are bucketed on a
    log scale. A backward pass finds the next conversion.
    """
    actions = events.filter(f"{IS_ACTION} AND {HAS_JOURNEY_KEY}")
    timelines = Timelines(actions, JOURNEY_KEY)
    with_history = timelines.with_preceding(
        deduplicate_events(
            actions,
            *JOURNEY_KEY,
            "ad_id",
            *CONTEXT_FEATURES,
            "ts",
            f"{IS_CONVERSION} AS converts",
        ),
        order=["ts", "event_id"],
        total={
            "earlier_clicks": "int(NOT converts)",
            "earlier_conversions": "int(converts)",
        },
    )
    with_next_conversion = timelines.with_preceding(
        with_history.withColumn("countdown", expr("TIMESTAMP_NTZ '1970-01-01' - ts")),
        order=["countdown", "converts", "event_id"],
        highest={"next_conversion": "if(converts, countdown, NULL)"},
    )
    return with_next_conversion.filter("NOT converts").selectExpr(
        *("event_id", "ts", *JOURNEY_KEY, "ad_id", *CONTEXT_FEATURES),
        *(
            f"string(least(floor(log2({name} + 1)), 3)) AS {name}"
            for name in _JOURNEY_HISTORY_FEATURES
        ),
        f"(countdown - next_conversion <= INTERVAL {CONVERSION_WINDOW_DAYS} DAYS) IS TRUE AS converted",
    )


def predict_conversion_probabilities(
    events: DataFrame, train_before: date, score_from: date, open_from: date
) -> DataFrame:
    """Train on clicks before ``train_before`` and predict ``p_convert`` from ``score_from`` onward.

    The two dates must be at least seven days apart to prevent leakage: no training label may
    depend on an event after a scored click. Clicks on or after ``open_from`` still have an open
    conversion window, so their ``converted`` label is null.
    """
    if (score_from - train_before).days < CONVERSION_WINDOW_DAYS:
        raise ValueError(
            f"scoring must start {CONVERSION_WINDOW_DAYS} days or more after training ends"
        )
    clicks = stage_dataframe(labelled_clicks(events), "labelled_clicks")
    training_clicks = clicks.filter(_is_before(train_before))
    model = fit_propensity(
        training_clicks,
        "converted",
        CONTEXT_FEATURES + _JOURNEY_HISTORY_FEATURES,
        _CONVERSION_PRIORS,
    )
    return model.score(
        clicks.filter(f"NOT {_is_before(score_from)}"), "p_convert"
    ).selectExpr(
        "event_id",
        f"if({_is_before(open_from)}, converted, NULL) AS converted",
        "p_convert",
    )
