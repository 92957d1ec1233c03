"""Markov chain attribution: score placements by their removal effect on user paths.

Implements the first-order model from Anderl et al., "Mapping the customer journey" (2016).
"""

import sys
from collections.abc import Callable
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from adloom.functions.events import (
    IS_CONVERSION,
    IS_IMPRESSION,
    PERSON_KEY,
    deduplicate_events,
)
from adloom.operators.keyed import with_group_aggregates
from adloom.operators.timelines import Timelines
from adloom.runtime import stage_dataframe

# Serialize the solver with its tasks so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHANNELS_PER_TASK = 500
_MAX_SEARCH_DIRECTIONS = 30
_EFFECT_SCHEMA = "account_id STRING, channel STRING, paths BIGINT, p_convert DOUBLE, p_without DOUBLE"


def path_steps(events: DataFrame) -> DataFrame:
    """Return each person's transitions per account, up to and including the first conversion.

    A transition goes from ``source`` to ``channel``. A null source is the start state and a
    null channel is the conversion state; a path that ends without converting is a drop-off.
    """
    path_events = events.where(
        f"({IS_IMPRESSION} OR {IS_CONVERSION}) AND person_id IS NOT NULL"
    )
    channel_expr = (
        f"if({IS_IMPRESSION}, coalesce(platform_position, 'unknown'), NULL) AS channel"
    )
    with_previous_df = Timelines(path_events, PERSON_KEY).with_preceding(
        deduplicate_events(path_events, *PERSON_KEY, "ts", channel_expr),
        order=["ts", "event_id"],
        highest={"previous": "struct(ts, event_id, channel)"},
        total={"conversions": "int(channel IS NULL)"},
    )
    transitions = with_previous_df.where(
        "conversions = 0 AND (channel IS NOT NULL OR previous IS NOT NULL)"
    )
    return transitions.selectExpr(*PERSON_KEY, "previous.channel AS source", "channel")


def compute_removal_effects(events: DataFrame) -> DataFrame:
    """Return path counts and conversion probability with and without each channel, per account.

    Spark aggregates the events into one transition count per account and channel pair. Each
    task solves one block of channels from those counts alone, so its memory scales with the
    number of observed pairs rather than quadratically with the number of channels.
    """
    # Emit each transition twice to count by source and by person in a single pass.
    stack_expr = "stack(2, source, NULL, NULL, person_id) AS (source, person)"
    transition_counts = stage_dataframe(
        path_steps(events)
        .selectExpr("account_id", "channel", stack_expr)
        .groupBy("account_id", "channel", "source", "person")
        .count()
        .groupBy("account_id", "channel", "source")
        .agg(
            expr("sum(if(person IS NULL, count, 0)) AS steps"),
            expr("count(person) AS paths"),
        ),
        "transitions",
    )
    num_blocks = expr(f"ceil(count(DISTINCT channel) / {_CHANNELS_PER_TASK}) AS blocks")
    replicated_df = with_group_aggregates(
        transition_counts, ["account_id"], num_blocks
    ).selectExpr("*", "explode(sequence(0, blocks - 1)) AS block")
    return replicated_df.groupBy("account_id", "block").applyInPandas(
        _solve_block, _EFFECT_SCHEMA
    )


def _solve_block(counts: pd.DataFrame) -> pd.DataFrame:
    """Compute removal effects for every ``blocks``-th channel, starting at index ``block``.

    Let A be the diagonal matrix of outgoing transition counts minus the channel-to-channel
    counts, and let y be row c of its inverse. The expected number of paths reaching channel c is
    1 / y[c], and the conversion probability from c is y dotted with the per-channel conversions.
    """
    channels = pd.Index(counts["channel"].dropna().unique()).sort_values()
    # Null maps to index -1: the start state as a source, the conversion state as a target.
    sources, targets = (
        channels.get_indexer(counts[column]) for column in ("source", "channel")
    )
    transition_counts = counts["steps"].to_numpy(float)
    num_channels = len(channels)
    total_paths = transition_counts[sources < 0].sum()
    conversions = np.bincount(
        sources[targets < 0] + 1, transition_counts[targets < 0], num_channels + 1
    )[1:]
    # A channel's incoming count equals its outgoing count once drop-offs are included.
    # Self-loops don't affect the outcome and cancel out of A.
    is_incoming = (targets >= 0) & (sources != targets)
    scale = (
        np.bincount(targets[is_incoming], transition_counts[is_incoming], num_channels)
        ** -0.5
    )
    is_cross_channel = is_incoming & (sources >= 0)
    sources, targets = sources[is_cross_channel], targets[is_cross_channel]
    weights = transition_counts[is_cross_channel] * scale[sources] * scale[targets]

    def apply_scaled_transpose(vector: np.ndarray) -> np.ndarray:
        return vector - np.bincount(targets, weights * vector[sources], num_channels)

    def compute_lost_conversions(channel: int) -> float:
        inverse_row = (
            scale
            * _solve_gcr(apply_scaled_transpose, np.eye(1, num_channels, channel)[0])
            * scale[channel]
        )
        return inverse_row @ conversions / inverse_row[channel]

    channel_indices = np.arange(
        counts["block"].iloc[0], num_channels, counts["blocks"].iloc[0]
    )
    remaining_conversions = conversions.sum() - np.array(
        [compute_lost_conversions(channel) for channel in channel_indices]
    )
    return pd.DataFrame(
        {
            "account_id": counts["account_id"].iloc[0],
            "channel": channels[channel_indices],
            "paths": counts.groupby("channel")["paths"]
            .sum()[channels[channel_indices]]
            .to_numpy(),
            "p_convert": conversions.sum() / total_paths,
            "p_without": np.where(
                remaining_conversions > 1e-11 * conversions.sum(),
                remaining_conversions,
                0,
            )
            / total_paths,
        }
    )


def _solve_gcr(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system with unit-norm ``rhs`` by the generalised conjugate residual method.

    See Eisenstat, Elman and Schultz (1983). It converges however few search directions are kept,
    because each channel's incoming and outgoing counts match, making the matrix positive definite.
    """
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    directions, basis = np.zeros((2, min(len(rhs), _MAX_SEARCH_DIRECTIONS), len(rhs)))
    for slot in cycle(range(len(directions))):
        if np.linalg.norm(residual) < 1e-14:
            return solution
        directions[slot] = basis[slot] = 0
        basis_vector = matvec(residual)
        coeffs = basis @ basis_vector
        basis_vector -= coeffs @ basis
        norm = np.linalg.norm(basis_vector)
        directions[slot], basis[slot] = (
            residual - coeffs @ directions
        ) / norm, basis_vector / norm
        step_size = residual @ basis[slot]
        solution += step_size * directions[slot]
        residual -= step_size * basis[slot]
