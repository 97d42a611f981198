"""Deployment history, with model quality and request traffic for each rollout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.operators.answers import UNAVAILABLE, route_by_rollout
from coppice.operators.evaluation import compute_model_metrics, passes_quality_gate
from coppice.operators.forest import Forest
from coppice.operators.joins import null_safe_join
from coppice.operators.ordering import Next, Previous, scan_in_order
from coppice.operators.requests import OUTCOMES, has_outcome
from coppice.spec import Gate, TableSpec

_ORDER = ("started_at", "rollout_id")


def rollout_periods(rollouts_df: DataFrame) -> DataFrame:
    """Add ``ended_at`` (null for the latest rollout) and ``is_rollback`` (true when a replaced model is redeployed)."""
    lead_lag_cols = {
        "ended_at": Next(F.col("started_at")),
        "_replaced": Previous(F.col("model_id")),
    }
    first_rollout_df = rollouts_df.groupBy("model_id").agg(
        F.min(F.struct(*_ORDER)).alias("_debut")
    )
    periods_df = null_safe_join(
        scan_in_order(rollouts_df, [], _ORDER, **lead_lag_cols),
        first_rollout_df,
        ["model_id"],
    )
    is_rollback = (F.col("_debut") < F.struct(*_ORDER)) & (
        F.col("_replaced") != F.col("model_id")
    )
    return periods_df.select(
        *rollouts_df.columns, "ended_at", is_rollback.alias("is_rollback")
    )


def report_rollouts(
    rollouts_df: DataFrame,
    models: Sequence[Forest],
    labelled_df: DataFrame,
    parsed_requests_df: DataFrame,
    spec: TableSpec,
    gate: Gate = Gate(),
) -> DataFrame:
    """Return each rollout's active period, model accuracy on ``labelled_df`` and request counts by outcome.

    ``models`` holds only the complete models. Requests received before the first rollout are not counted.
    """
    loaded_model_ids = [model.model_id for model in models]
    outcomes = [*OUTCOMES, UNAVAILABLE]
    traffic_df = route_by_rollout(
        parsed_requests_df, rollouts_df, loaded_model_ids
    ).groupBy("rollout_id")
    traffic_df = traffic_df.agg(
        *[F.count_if(has_outcome(outcome)).alias(outcome) for outcome in outcomes]
    )
    accuracy_df = compute_model_metrics(labelled_df, spec, models).select(
        "model_id", "accuracy"
    )
    periods_df = rollout_periods(rollouts_df)
    return null_safe_join(
        null_safe_join(periods_df, accuracy_df, ["model_id"], "left"),
        traffic_df,
        ["rollout_id"],
        "left",
    ).select(
        *periods_df.columns,
        F.col("model_id").isin(loaded_model_ids).alias("model_loaded"),
        "accuracy",
        passes_quality_gate(gate).alias("passed"),
        *[F.zeroifnull(outcome).alias(f"{outcome}_requests") for outcome in outcomes],
    )
