"""Audit log stored as JSON Lines, with one object per event, partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.times import SECONDS_TYPE, epoch_seconds, from_epoch_seconds
from coppice.sources.sinks import KeyedAppendTable, read_stored
from coppice.spec import TableSpec

# Maps event column names to log field names, where they differ.
_LOGGED_NAMES = {
    "event_name": "event",
    "event_time": "timestamp",
    "error_text": "error",
    "request_path": "path",
}


def _to_log_format(events_df: DataFrame) -> DataFrame:
    """Convert the event time to epoch seconds and rename columns to their log field names."""
    return events_df.withColumn(
        "event_time", epoch_seconds(F.col("event_time"))
    ).withColumnsRenamed(_LOGGED_NAMES)


def append_events(events_df: DataFrame, path: str, held: bool = False) -> None:
    """Append events that aren't already logged. See :meth:`KeyedAppendTable.append_new` for ``held``."""
    dated_df = events_df.withColumn("event_day", F.col("event_time").cast("date"))
    KeyedAppendTable(path, ["request_id", "event"], "event_day", "json").append_new(
        _to_log_format(dated_df), held
    )


def read_events(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read all logged events with a unified schema. Fields that don't apply to an event type are null."""
    features_ddl = ", ".join(f"`{name}`: double" for name in spec.features)
    schema = (
        f"request_id bigint, event string, trace_id string, timestamp {SECONDS_TYPE}, input struct<{features_ddl}>, "
        f"result struct<`{spec.label}`: string, confidence: double>, batch_size int, latency_ms double, "
        "status string, model_type string, feature_count int, record_no int, field_name string, "
        "error string, path string"
    )
    column_mapping = {log_field: column for column, log_field in _LOGGED_NAMES.items()}
    events_df = read_stored(spark, path, schema, "json").withColumnsRenamed(
        column_mapping
    )
    return events_df.withColumn("event_time", from_epoch_seconds(F.col("event_time")))
