"""Service health metrics: throughput, latency, errors, traces, startups and outages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.times import hour_start, seconds_between
from coppice.functions.traces import normalize_trace_id, is_traced
from coppice.operators.events import (
    BATCH_PREDICTION,
    ERROR_EVENTS,
    PREDICTION,
    SCORING_EVENTS,
)
from coppice.operators.logs import (
    access_lines,
    classify_lines,
    span_duration_ms,
    with_event_fields,
)
from coppice.operators.ordering import Next, RunningSum, Total, scan_in_order
from coppice.operators.profile import QUANTILE_ACCURACY
from coppice.spec import TableSpec

LATENCY_PERCENTS = (50, 95, 99)

# HTTP status codes in the access log, the health check path, and the messages a replica logs on startup.
HEALTHY = 200
UNPROCESSABLE = 422
UNAVAILABLE = 503
HEALTH_PATH = "/health"
MODEL_LOADED = "startup: model loaded"
TRAINING = "startup: training"
MODEL_SAVED = "startup: model saved"

_POD_ORDER = ("logged_at", "line_id")


def hourly_report(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Aggregate raw log lines into hourly counts of predictions, errors, refused calls and active replicas."""
    # Only refused calls are counted. Other calls just mark a replica as active and are deduplicated before the shuffle.
    refusal_id = F.when(
        F.col("code").isin(UNPROCESSABLE, UNAVAILABLE), F.col("line_id")
    ).alias("refusal_id")
    call_hour = F.when(F.col("code").isNotNull(), hour_start(F.col("logged_at"))).alias(
        "call_hour"
    )
    deduplicated = (
        classify_lines(lines)
        .select("pod", "body", "code", call_hour, refusal_id)
        .distinct()
    )
    event_name = F.col("event_name")
    hour = F.coalesce(
        "call_hour", F.when(event_name.isNotNull(), hour_start(F.col("event_time")))
    )
    activity = (
        with_event_fields(deduplicated, spec)
        .withColumn("hour_start", hour)
        .dropna(subset="hour_start")
    )
    num_predictions = F.count_if(event_name == PREDICTION)
    num_batches = F.count_if(event_name == BATCH_PREDICTION)
    num_batch_records = F.zeroifnull(
        F.sum(F.when(event_name == BATCH_PREDICTION, F.col("batch_size")))
    )
    num_errors = F.count_if(event_name.isin(*ERROR_EVENTS))
    return activity.groupBy("hour_start").agg(
        num_predictions.alias("predictions"),
        num_batches.alias("batches"),
        (num_predictions + num_batch_records).alias("records_scored"),
        num_errors.alias("errors"),
        F.try_divide(num_errors, num_predictions + num_batches + num_errors).alias(
            "error_share"
        ),
        F.count_if(F.col("code") == UNPROCESSABLE).alias("rejected_calls"),
        F.count_if(F.col("code") == UNAVAILABLE).alias("unavailable_calls"),
        F.count_distinct("pod").alias("pods"),
    )


def _filter_timed_events(events: DataFrame) -> DataFrame:
    return events.where(
        F.col("event_name").isin(*SCORING_EVENTS) & F.col("latency_ms").isNotNull()
    )


def latency_by_size(
    events: DataFrame, percentiles: Sequence[int] = LATENCY_PERCENTS
) -> DataFrame:
    """Compute exact nearest-rank latency percentiles and per-record latency by power-of-two batch size bucket.

    Calls are first counted per distinct latency, then the percentiles are derived from the cumulative counts.
    """
    batch_size = F.when(F.col("event_name") == PREDICTION, 1).otherwise(
        F.col("batch_size")
    )
    size_bucket = F.pow(2, F.length(F.bin(batch_size)) - 1).cast("bigint")
    group_cols = ["event_name", "size_from"]
    histogram = (
        _filter_timed_events(events)
        .where(batch_size >= 1)
        .groupBy("event_name", size_bucket.alias("size_from"), "latency_ms")
        .agg(F.count("*").alias("calls"), F.sum(batch_size).alias("records"))
    )
    calls = F.col("calls")
    latency = F.col("latency_ms")
    cumulative = scan_in_order(
        histogram,
        group_cols,
        ["latency_ms"],
        so_far=RunningSum(calls),
        all_calls=Total(calls),
    )
    percentile_aggs = [
        F.min(
            F.when(F.col("so_far") * 100 >= F.col("all_calls") * percentile, latency)
        ).alias(f"p{percentile}_ms")
        for percentile in percentiles
    ]
    return cumulative.groupBy(*group_cols).agg(
        F.sum(calls).alias("calls"),
        F.sum("records").alias("num_records"),
        *percentile_aggs,
        (F.sum(latency * calls) / F.sum("records")).alias("ms_per_record"),
    )


def daily_latency(
    events: DataFrame, percentiles: Sequence[int] = LATENCY_PERCENTS
) -> DataFrame:
    """Compute approximate latency percentiles per day and event type, with the exact count and maximum."""
    estimates = F.percentile_approx(
        "latency_ms",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        _filter_timed_events(events)
        .groupBy(F.col("event_time").cast("date").alias("event_day"), "event_name")
        .agg(
            F.count("*").alias("calls"),
            F.max("latency_ms").alias("max_ms"),
            *[
                estimates[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def error_summary(events: DataFrame) -> DataFrame:
    """Summarize error events by type and message, with the number of replicas and the first and last occurrence."""
    return (
        events.where(F.col("event_name").isin(*ERROR_EVENTS))
        .groupBy("event_name", "error_text")
        .agg(
            F.count("*").alias("num_events"),
            F.count_distinct("pod").alias("pods"),
            F.count_if(~is_traced(F.col("trace_id"))).alias("untraced"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def reconcile_traces(events: DataFrame, spans: DataFrame) -> DataFrame:
    """Return one row per trace, indicating whether it appears in the events, the spans or both.

    Uses a union and aggregation instead of a join, so a trace ID shared by many rows causes no row explosion.
    """
    event_rows = events.select(
        "trace_id",
        F.lit(True).alias("is_event"),
        "latency_ms",
        F.col("event_name").isin(*ERROR_EVENTS).alias("failed"),
    )
    span_rows = spans.select(
        "span_id",
        "trace_id",
        F.lit(False).alias("is_event"),
        span_duration_ms(),
        (F.col("status_code") == "ERROR").alias("failed"),
    ).distinct()
    num_events = F.count_if("is_event")
    num_spans = F.count_if(~F.col("is_event"))
    match_state = (
        F.when(num_spans == 0, "event_only")
        .when(num_events == 0, "span_only")
        .otherwise("both")
    )
    return (
        event_rows.unionByName(span_rows, allowMissingColumns=True)
        .withColumn("trace_id", normalize_trace_id(F.col("trace_id")))
        .where(is_traced(F.col("trace_id")))
        .groupBy("trace_id")
        .agg(
            num_events.alias("num_events"),
            num_spans.alias("num_spans"),
            match_state.alias("match_state"),
            F.max("latency_ms").alias("latency_ms"),
            F.max("span_ms").alias("span_ms"),
            F.bool_or("failed").alias("has_error"),
        )
    )


def startups(lines: DataFrame) -> DataFrame:
    """Return one row per replica startup, with its outcome (loaded, trained or unfinished) and training duration."""
    line = F.col("log_line")
    steps = (
        lines.where(line.isin(MODEL_LOADED, TRAINING, MODEL_SAVED))
        .select("pod", *_POD_ORDER, line)
        .distinct()
    )
    steps_with_next = scan_in_order(
        steps,
        ["pod"],
        _POD_ORDER,
        start_no=RunningSum((line != MODEL_SAVED).cast("int")),
        following=Next(F.struct(line, "logged_at")),
    )
    is_trained = (line == TRAINING) & (F.col("following.log_line") == MODEL_SAVED)
    elapsed_seconds = seconds_between(
        F.col("logged_at"), F.col("following.logged_at")
    ).cast("double")
    return steps_with_next.where(line != MODEL_SAVED).select(
        "line_id",
        "pod",
        F.col("logged_at").alias("started_at"),
        F.col("start_no").cast("int"),
        F.when(line == MODEL_LOADED, "loaded")
        .when(is_trained, "trained")
        .otherwise("unfinished")
        .alias("start_action"),
        F.when(is_trained, elapsed_seconds).alias("training_seconds"),
    )


def unavailable_periods(lines: DataFrame) -> DataFrame:
    """Find each replica's runs of consecutive failed health probes by grouping them on the next healthy probe."""
    code = F.col("code")
    probes = (
        access_lines(lines.where(F.col("log_line").contains(f'"GET {HEALTH_PATH} ')))
        .where(
            (F.col("method") == "GET")
            & (F.col("path") == HEALTH_PATH)
            & code.isin(HEALTHY, UNAVAILABLE)
        )
        .select("pod", *_POD_ORDER, code)
        .distinct()
    )
    with_recovery = scan_in_order(
        probes,
        ["pod"],
        _POD_ORDER,
        recovery=Next(F.when(code == HEALTHY, F.struct(*_POD_ORDER))),
    )
    return (
        with_recovery.where(code == UNAVAILABLE)
        .groupBy("pod", "recovery")
        .agg(
            F.min_by("line_id", F.struct(*_POD_ORDER)).alias("first_line_id"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("last_failed_at"),
            F.count("*").alias("failed_probes"),
        )
        .withColumn("recovered_at", F.col("recovery.logged_at"))
        .drop("recovery")
    )
