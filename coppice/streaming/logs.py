"""Streaming jobs for service replica logs and trace spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coppice.functions.times import epoch_seconds, seconds_between
from coppice.functions.traces import UNKNOWN_TRACE_ID, is_traced
from coppice.operators.events import BATCH_PREDICTION, PREDICTION
from coppice.operators.logs import event_id, event_lines, parse_bodies, span_duration_ms
from coppice.operators.served_answers import daily_class_distribution
from coppice.sources.upserts import UpsertTable
from coppice.spec import TableSpec
from coppice.streaming.common import (
    WATERMARK_COLUMN,
    Schedule,
    deduplicate_stream,
    start_query,
    start_upserts,
    write_batch,
)

BATCH_SPAN = "model_prediction_batch"

# The maximum difference between a span's end time and the timestamp of its event.
MAX_TIME_DIFF_SECONDS = 60


def _parse_unique_events(
    lines: DataFrame, spec: TableSpec, event_name: str, schedule: Schedule
) -> DataFrame:
    raw_events_df = event_lines(lines, [event_name]).select(
        event_id().alias("event_id"), "logged_at", "body"
    )
    return parse_bodies(
        deduplicate_stream(raw_events_df, "event_id", "logged_at", schedule),
        spec,
        [event_name],
    )


def _prediction_mix_table(spec: TableSpec, output_dir: str) -> UpsertTable:
    return UpsertTable(
        f"{output_dir}/prediction_mix", key=["event_day", spec.label], partition="month"
    )


def start_prediction_mix(
    lines: DataFrame, spec: TableSpec, output_dir: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Upsert the daily class distribution into ``prediction_mix``. Late log lines update their event date."""
    distribution_df = daily_class_distribution(
        _parse_unique_events(lines, spec, PREDICTION, schedule), spec
    )
    with_month_df = distribution_df.withColumn("month", F.trunc("event_day", "month"))
    return start_upserts(
        with_month_df, _prediction_mix_table(spec, output_dir), output_dir, schedule
    )


def read_prediction_mix(
    spark: SparkSession, spec: TableSpec, output_dir: str
) -> DataFrame:
    """Read the current class distribution written by :func:`start_prediction_mix`."""
    schema = f"event_day date, `{spec.label}` string, predictions bigint, mean_confidence double, confident bigint"
    return _prediction_mix_table(spec, output_dir).read(spark, schema).drop("month")


def _time_bucket(time_col: str, offset_seconds: int = 0) -> Column:
    return F.floor(
        (epoch_seconds(F.col(time_col)) + offset_seconds) / (2 * MAX_TIME_DIFF_SECONDS)
    )


def _select_batch_spans(spans: DataFrame) -> DataFrame:
    has_trace_id = F.col("trace_id").startswith("0x") & (
        F.col("trace_id") != f"0x{UNKNOWN_TRACE_ID}"
    )
    return spans.where((F.col("span_name") == BATCH_SPAN) & has_trace_id).select(
        F.concat_ws(":", F.length("span_id"), "span_id", "trace_id").alias("span_key"),
        F.substr("trace_id", F.lit(3)).alias("span_trace_id"),
        _time_bucket("ended_at").alias("span_slot"),
        "span_id",
        "ended_at",
        "span_attributes.model_type",
        "span_attributes.feature_count",
        span_duration_ms(),
    )


def start_batch_traces(
    lines: DataFrame,
    spans: DataFrame,
    spec: TableSpec,
    output_dir: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Join batch prediction events to their spans, regardless of arrival order, and append to ``batch_traces``.

    The join key includes a time bucket, which avoids skew when a trace ID is reused all day and
    limits comparisons to rows that are close in time.
    """
    buckets = F.array(
        _time_bucket("event_time", -MAX_TIME_DIFF_SECONDS),
        _time_bucket("event_time", MAX_TIME_DIFF_SECONDS),
    )
    event_columns = [
        "trace_id",
        "event_time",
        "batch_size",
        "latency_ms",
        F.explode(buckets).alias("slot"),
    ]
    join_condition = (F.col("trace_id") == F.col("span_trace_id")) & (
        F.col("slot") == F.col("span_slot")
    )
    join_condition &= (
        F.abs(seconds_between(F.col("event_time"), F.col("ended_at")))
        <= MAX_TIME_DIFF_SECONDS
    )
    if schedule.max_lateness:
        # Spark only evicts join state if there is a time range condition between the two watermarked columns.
        event_columns.append(F.col(WATERMARK_COLUMN).alias("printed_at"))
        delay = F.expr(f"INTERVAL '{schedule.max_lateness}'")
        join_condition &= F.col(WATERMARK_COLUMN).between(
            F.col("printed_at") - delay, F.col("printed_at") + delay
        )
    joined_df = (
        _parse_unique_events(lines, spec, BATCH_PREDICTION, schedule)
        .where(is_traced(F.col("trace_id")))
        .select(*event_columns)
        .join(
            deduplicate_stream(
                _select_batch_spans(spans), "span_key", "ended_at", schedule
            ),
            join_condition,
        )
        .select(
            "trace_id",
            "span_id",
            "event_time",
            "batch_size",
            "latency_ms",
            "model_type",
            "feature_count",
            "span_ms",
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, f"{output_dir}/batch_traces", batch_id)

    return start_query(joined_df, process_batch, output_dir, schedule)


def read_batch_traces(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the joined events and spans written so far by :func:`start_batch_traces`."""
    return spark.read.parquet(f"{output_dir}/batch_traces").drop("batch_id")
