"""Service monitoring jobs based on replica logs and trace spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.operators import served_answers, service_health
from coppice.operators.events import ERROR_EVENTS, PREDICTION, SCORING_EVENTS
from coppice.operators.logs import log_events
from coppice.queries.inputs import clean_specimens, current_model
from coppice.runtime import run_folder
from coppice.sources.sinks import KeyedAppendTable
from coppice.sources.tables import read_table
from coppice.spec import FLOWER_SPEC


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_logs")


def _read_log_events(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return log_events(_read_log_lines(spark, data_dir), FLOWER_SPEC, names)


def parse_log_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse events from the raw logs and append them idempotently to a typed table."""
    table = KeyedAppendTable(
        f"{run_folder(spark, output_dir)}/logged_events",
        key=["event_id"],
        partition="event_day",
    )
    events = _read_log_events(spark, data_dir).withColumn(
        "event_day", F.col("event_time").cast("date")
    )
    table.append_new(events)
    return table.read(spark, events.schema).drop("event_id", "event_day")


def hourly_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored records, errors, rejected requests and active replicas per hour."""
    return service_health.hourly_report(_read_log_lines(spark, data_dir), FLOWER_SPEC)


def latency_by_batch_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles and per-record latency by batch size."""
    return service_health.latency_by_size(
        _read_log_events(spark, data_dir, *SCORING_EVENTS)
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles for single and batch requests."""
    return service_health.daily_latency(
        _read_log_events(spark, data_dir, *SCORING_EVENTS)
    )


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often, where and when each error message was logged."""
    return service_health.error_summary(
        _read_log_events(spark, data_dir, *ERROR_EVENTS)
    )


def match_events_to_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile log events and spans by trace ID to find records missing from either source."""
    return service_health.reconcile_traces(
        _read_log_events(spark, data_dir), read_table(spark, data_dir, "trace_spans")
    )


def pod_startups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each replica startup with its model source and training duration."""
    return service_health.startups(_read_log_lines(spark, data_dir))


def model_unavailable_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each replica's periods of failed health checks and when it recovered."""
    return service_health.unavailable_periods(_read_log_lines(spark, data_dir))


def check_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions with an unknown species or invalid confidence per replica."""
    return served_answers.validate_predictions(
        _read_log_events(spark, data_dir, PREDICTION), FLOWER_SPEC
    )


def replica_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inputs that received inconsistent species predictions."""
    return served_answers.find_inconsistent_predictions(
        _read_log_events(spark, data_dir, PREDICTION), FLOWER_SPEC
    )


def replay_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List logged predictions that change when rescored with the current model."""
    return served_answers.find_changed_predictions(
        _read_log_events(spark, data_dir, PREDICTION),
        FLOWER_SPEC,
        current_model(spark, data_dir),
    )


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift in served inputs, using the clean specimens as the baseline."""
    return served_answers.input_drift(
        _read_log_events(spark, data_dir, PREDICTION),
        clean_specimens(spark, data_dir),
        FLOWER_SPEC,
    )
