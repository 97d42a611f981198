"""Parsing of raw replica logs: events, access log lines and trace spans.

Each event is logged twice, once unescaped inside a JSON-like wrapper and once after a plain log level
prefix, and any line may be redelivered. Events are deduplicated by pod and body.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions import json_text
from coppice.functions.arrays import let
from coppice.functions.json_text import as_number, as_string, as_long, field
from coppice.functions.numbers import any_of
from coppice.functions.times import from_epoch_seconds, millis_between
from coppice.runtime import with_fields
from coppice.spec import TableSpec

# Supported log line formats.
_WRAPPED_EVENT = (
    r'(?s)\A\{"severity": "(?:INFO|ERROR)", "message": "(.*)", "timestamp": "[^"]*"\}\z'
)
_PLAIN_EVENT = r"(?s)\A(?:INFO|ERROR): {5}(\s*+\{.*)\z"
_ACCESS_LINE = r'\AINFO: {5}\S+:[0-9]+ - "(\S+ \S+ HTTP/1\.1" [0-9]{3})'

_LATEST_EPOCH_SECOND = 10**10


def _extract_event_bodies(line: Column) -> Column:
    """Return an array containing the line's event body, or an empty array if there is none."""
    return F.when(
        line.startswith("{"), F.regexp_extract_all(line, F.lit(_WRAPPED_EVENT))
    ).otherwise(F.regexp_extract_all(line, F.lit(_PLAIN_EVENT)))


def event_lines(lines_df: DataFrame, event_names: Sequence[str] = ()) -> DataFrame:
    """Return ``(line_id, pod, logged_at, body)`` for candidate event lines, prefiltered by ``event_names`` if given."""
    line = F.col("log_line")
    if event_names:
        # Drop most other lines before the shuffle. Keep lines with Unicode escapes, which could encode a name.
        lines_df = lines_df.where(
            any_of(
                line.contains(text)
                for text in [*(f'"{name}"' for name in event_names), "\\u"]
            )
        )
    return lines_df.select(
        "line_id",
        "pod",
        "logged_at",
        F.explode(_extract_event_bodies(line)).alias("body"),
    )


def event_id() -> Column:
    """Return a 32-byte hash of ``pod`` and ``body`` that identifies an event."""
    return F.unhex(F.sha2(F.concat_ws(":", F.length("pod"), "pod", "body"), 256))


@cache
def _parsed_body(spec: TableSpec) -> Column:
    schema = (
        json_text.build_string_schema(
            [
                "event",
                "timestamp",
                "trace_id",
                "batch_size",
                "latency_ms",
                "status",
                "error",
                "path",
            ]
        )
        .add("input", json_text.build_string_schema(spec.features))
        .add("result", json_text.build_string_schema([spec.label, "confidence"]))
    )

    def to_typed_struct(body: Column) -> Column:
        seconds = as_number(field(body, "timestamp"))
        return F.struct(
            as_string(field(body, "event")).alias("event_name"),
            F.when(
                seconds.between(0, _LATEST_EPOCH_SECOND), from_epoch_seconds(seconds)
            ).alias("event_time"),
            as_string(field(body, "trace_id")).alias("trace_id"),
            *[
                as_number(field(body, "input", name)).alias(name)
                for name in spec.features
            ],
            as_string(field(body, "result", spec.label)).alias(spec.label),
            as_number(field(body, "result", "confidence")).alias("confidence"),
            as_long(field(body, "batch_size")).alias("batch_size"),
            as_number(field(body, "latency_ms")).alias("latency_ms"),
            as_string(field(body, "status")).alias("status"),
            as_string(field(body, "error")).alias("error_text"),
            as_string(field(body, "path")).alias("request_path"),
        )

    return let(json_text.parse_object(F.col("body"), schema), to_typed_struct)


def with_event_fields(bodies_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace ``body`` with its typed fields. All fields are null if ``body`` is null."""
    return with_fields(bodies_df, _parsed_body(spec)).drop("body")


def parse_bodies(
    bodies_df: DataFrame, spec: TableSpec, event_names: Sequence[str] = ()
) -> DataFrame:
    """Replace ``body`` with its typed fields, filtering by ``event_names`` if given.

    Rows without a string event name or a valid timestamp are dropped. Any other field is null if it is
    missing or has the wrong JSON type.
    """
    name_filter = (
        F.col("event_name").isin(*event_names)
        if event_names
        else F.col("event_name").isNotNull()
    )
    return with_event_fields(bodies_df, spec).where(
        name_filter & F.col("event_time").isNotNull()
    )


def log_events(
    lines_df: DataFrame, spec: TableSpec, event_names: Sequence[str] = ()
) -> DataFrame:
    """Return one typed row per event, with its ``first_line_id``, ``num_lines`` and ``event_id``.

    Duplicate lines are usually adjacent, so partial aggregation merges them before the shuffle.
    Each event is parsed once.
    """
    bodies_df = (
        event_lines(lines_df, event_names)
        .groupBy("pod", "body")
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.count_distinct("line_id").cast("int").alias("num_lines"),
        )
        .select(
            event_id().alias("event_id"), "first_line_id", "num_lines", "pod", "body"
        )
    )
    return parse_bodies(bodies_df, spec, event_names)


def access_lines(lines_df: DataFrame) -> DataFrame:
    """Extract ``method``, ``path`` and ``code`` from access log lines. Redelivered lines are not deduplicated."""
    matched_df = lines_df.select(
        "line_id",
        "pod",
        "logged_at",
        F.explode(F.regexp_extract_all("log_line", F.lit(_ACCESS_LINE))).alias("_call"),
    )
    tokens = F.split("_call", " ")
    request_fields = {
        "method": tokens[0],
        "path": tokens[1],
        "code": tokens[3].cast("int"),
    }
    return matched_df.withColumns(request_fields).drop("_call")


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Return event lines with ``body`` and access log lines with ``code`` in one pass. The other column is null."""
    line = F.col("log_line")
    access_match = F.when(
        line.contains(" HTTP/1.1"), F.regexp_extract(line, _ACCESS_LINE, 1)
    )
    status_code = F.nullif(F.substring(access_match, -3, 3), F.lit("")).cast("int")
    parsed_df = with_fields(
        lines_df,
        F.struct(
            F.get(_extract_event_bodies(line), 0).alias("body"),
            status_code.alias("code"),
        ),
    )
    return parsed_df.dropna(how="all", subset=["body", "code"]).select(
        "line_id", "pod", "logged_at", "body", "code"
    )


def span_duration_ms() -> Column:
    """Return a span's duration in milliseconds, without rounding."""
    return millis_between(F.col("started_at"), F.col("ended_at")).alias("span_ms")
