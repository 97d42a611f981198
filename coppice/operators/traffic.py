"""Traffic analysis: request outcomes, distinct inputs and callers, and model predictions on requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.functions.times import hour_start
from coppice.operators.forest import Forest
from coppice.operators.inference import predict_records
from coppice.operators.requests import OK, OUTCOMES, has_outcome, ok_records
from coppice.runtime import checkpoint

# 2**14 HyperLogLog registers give distinct counts with a standard error below 1%.
_SKETCH_BITS = 14


def _outcome_counts() -> list[Column]:
    """Build aggregate expressions that count parsed requests by outcome, and the records in successful requests."""
    return [
        *[
            F.count_if(has_outcome(outcome)).alias(f"{outcome}_requests")
            for outcome in OUTCOMES
        ],
        F.sum(F.when(has_outcome(OK), F.col("num_records")).otherwise(0)).alias(
            "ok_records"
        ),
    ]


def caller_outcomes(requests: DataFrame) -> DataFrame:
    """Count parsed requests by outcome for each caller and endpoint."""
    counts = requests.groupBy("caller_id", "endpoint").agg(
        F.count("*").alias("requests"), *_outcome_counts()
    )
    return counts.withColumn(
        "reject_share", F.col("rejected_requests") / F.col("requests")
    )


def hourly_outcomes(requests: DataFrame) -> DataFrame:
    """Count parsed requests by outcome for each hour and endpoint."""
    return requests.groupBy(
        hour_start(F.col("received_at")).alias("hour_start"), "endpoint"
    ).agg(*_outcome_counts())


def distinct_inputs(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate distinct records and callers per day, and merge the daily sketches into an overall ``all`` row."""
    daily = checkpoint(
        ok_records(requests, "caller_id", "received_at")
        .groupBy(F.col("received_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("num_records"),
            F.hll_sketch_agg(F.xxhash64(*features), _SKETCH_BITS).alias("inputs"),
            F.hll_sketch_agg("caller_id", _SKETCH_BITS).alias("callers"),
        )
        .withColumn("day", F.col("day").cast("string"))
    )
    overall = daily.agg(
        F.lit("all"),
        F.zeroifnull(F.sum("num_records")),
        *map(F.hll_union_agg, ["inputs", "callers"]),
    )
    return daily.union(overall).select(
        F.col("day").alias("period_name"),
        "num_records",
        F.hll_sketch_estimate("inputs").alias("distinct_inputs"),
        F.hll_sketch_estimate("callers").alias("distinct_callers"),
    )


def compare_models(
    requests: DataFrame, previous_model: Forest, current_model: Forest, label: str
) -> DataFrame:
    """Score successful requests with both models and count records and requests per pair of predicted classes."""
    previous_col = f"previous_{label}"
    current_col = f"current_{label}"
    scored = requests.where(has_outcome(OK)).select(
        predict_records(F.col("records"), [previous_model], previous_col).alias(
            "earlier"
        ),
        predict_records(F.col("records"), [current_model], current_col).alias("later"),
    )
    pairs = F.arrays_zip(
        F.col("earlier")[previous_col].alias(previous_col),
        F.col("later")[current_col].alias(current_col),
    )
    per_record = F.arrays_zip(
        pairs.alias("pair"),
        F.col("earlier.confidence").alias("earlier"),
        F.col("later.confidence").alias("later"),
    )
    # Each request adds one entry with null confidences per distinct pair, which avoids a distinct count.
    per_request = F.transform(
        F.array_distinct(pairs),
        lambda pair: F.struct(
            pair.alias("pair"), F.lit(None).alias("earlier"), F.lit(None).alias("later")
        ),
    )
    return (
        scored.select(F.inline(F.concat(per_record, per_request)))
        .groupBy(
            F.col("pair")[previous_col].alias(previous_col),
            F.col("pair")[current_col].alias(current_col),
        )
        .agg(
            F.count("later").alias("num_records"),
            F.count_if(F.col("later").isNull()).alias("num_requests"),
            F.avg("earlier").alias("previous_confidence"),
            F.avg("later").alias("current_confidence"),
        )
    )


def least_confident(
    scored: DataFrame, tiebreak_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return the ``limit`` lowest-confidence rows per predicted class, ranked in ``doubt_rank``.

    Spark pushes the rank filter down as a per-task limit, so only the candidate rows are shuffled.
    """
    rank = F.row_number().over(
        Window.partitionBy("prediction").orderBy("confidence", *tiebreak_cols)
    )
    return scored.withColumn("doubt_rank", rank).where(F.col("doubt_rank") <= limit)
