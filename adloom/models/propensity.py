"""Predict an event's outcome probability from its context features and the ad hierarchy.

Training events are aggregated by ad and context. A logistic regression on the context features
alone, which have limited cardinality, gives a baseline rate. Each campaign and ad then gets an
offset for its deviation from its parent's prediction, with that deviation shrunk towards zero when
data is sparse. Offsets are stored in DataFrames, so the model scales to any number of ads.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from adloom.functions.events import CAMPAIGN_KEY, deduplicate_events
from adloom.functions.numbers import sum_columns
from adloom.operators.keyed import null_safe_join
from adloom.runtime import broadcast_if_small, stage_dataframe

_AD_KEY = (*CAMPAIGN_KEY, "ad_id")
_NUM_HASHED_FEATURES = 1 << 15
_MAX_LOG_ODDS = 12


@dataclass(frozen=True)
class Priors:
    """Regularization strength for each effect, as a prior precision (1 / variance) in log-odds.

    ``person_weight`` caps each person's total sample weight so that bots don't dominate the rates.
    """

    context: float = 4.0
    campaign: float = 12.0
    ad: float = 12.0
    person_weight: int = 50


@dataclass(frozen=True)
class PropensityModel:
    """A fitted propensity model. ``context_model`` is ``None`` if there was no training data."""

    context_model: PipelineModel | None
    campaign_offsets: DataFrame
    ad_offsets: DataFrame

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the predicted probability as ``output_column``.

        The probability is strictly between 0 and 1, even for unseen or null feature values.
        """
        scored = _with_context_log_odds(df, self.context_model)
        scored = null_safe_join(scored, self.campaign_offsets, CAMPAIGN_KEY, "left")
        scored = null_safe_join(scored, self.ad_offsets, _AD_KEY, "left")
        log_odds = "log_odds + coalesce(ad_offset, campaign_offset, 0)"
        return scored.selectExpr(
            *df.columns, f"{_sigmoid(log_odds)} AS {output_column}"
        )


def fit_propensity(
    events: DataFrame, label_column: str, context_columns: Sequence[str], priors: Priors
) -> PropensityModel:
    """Fit a model of the boolean ``label_column`` on string ``context_columns`` and ID columns."""
    person_counts = (
        deduplicate_events(events, "person_id").dropna().groupBy("person_id").count()
    )
    heavy_users = broadcast_if_small(
        person_counts.filter(col("count") > priors.person_weight)
    )
    deduplicated = deduplicate_events(
        events, *_AD_KEY, "person_id", *context_columns, label_column
    )
    weight = f"coalesce({priors.person_weight} / count, 1)"
    ad_context_counts = stage_dataframe(
        null_safe_join(deduplicated, heavy_users, ["person_id"], "left")
        .groupBy(*_AD_KEY, *context_columns)
        .agg(
            expr(f"sum({weight}) AS trials"),
            expr(f"sum({weight} * int({label_column})) AS hits"),
        ),
        "training_cells",
    )
    context_model = _fit_context_model(
        ad_context_counts, context_columns, priors.context
    )
    ad_totals = stage_dataframe(
        _with_context_log_odds(ad_context_counts, context_model)
        .groupBy(*_AD_KEY)
        .agg(
            *sum_columns("trials", "hits"),
            expr(f"sum(trials * {_sigmoid('log_odds')}) AS expected"),
        ),
        "training_ads",
    )
    campaign_offsets = (
        ad_totals.groupBy(*CAMPAIGN_KEY)
        .agg(*sum_columns("trials", "hits", "expected"))
        .selectExpr(
            *CAMPAIGN_KEY,
            f"{_smoothed_offset('0', priors.campaign)} AS campaign_offset",
        )
    )
    ad_offsets = null_safe_join(ad_totals, campaign_offsets, CAMPAIGN_KEY).selectExpr(
        *_AD_KEY, f"{_smoothed_offset('campaign_offset', priors.ad)} AS ad_offset"
    )
    return PropensityModel(context_model, campaign_offsets, ad_offsets)


def _fit_context_model(
    counts: DataFrame, context_columns: Sequence[str], prior: float
) -> PipelineModel | None:
    outcomes = (
        counts.groupBy(*context_columns)
        .agg(*sum_columns("trials", "hits"))
        .selectExpr(
            *context_columns,
            "stack(2, 1D, hits, 0D, greatest(trials - hits, 0)) (label, weight)",
        )
    )
    outcomes = stage_dataframe(outcomes, "training_contexts")
    total_weight = outcomes.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return None
    hasher = FeatureHasher(
        inputCols=list(context_columns),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=prior / total_weight,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(outcomes)


def _with_context_log_odds(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    if model is None:
        return df.withColumn("log_odds", lit(0.0))
    log_odds = vector_to_array(col("rawPrediction"))[1]
    return model.transform(df).select(*df.columns, log_odds.alias("log_odds"))


def _sigmoid(log_odds: str) -> str:
    return f"(1 / (1 + exp(-greatest(least({log_odds}, {_MAX_LOG_ODDS}), -{_MAX_LOG_ODDS}))))"


def _logit(probability: str) -> str:
    return f"ln({probability} / (1 - {probability}))"


def _smoothed_offset(parent_offset: str, prior: float) -> str:
    """Build SQL for a group's log-odds offset from its context baseline.

    The offset is shrunk towards ``parent_offset``.
    """
    baseline_log_odds = _logit("(expected / trials)")
    prior_rate = _sigmoid(f"{baseline_log_odds} + {parent_offset}")
    smoothed_hits = f"(hits + {prior} / (1 - {prior_rate}))"
    smoothed_misses = f"(trials - hits + {prior} / {prior_rate})"
    return f"ln({smoothed_hits} / {smoothed_misses}) - {baseline_log_odds}"
