"""Build audit events for handled requests. Rejected requests and empty batches produce no events."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.times import latency_ms
from coppice.functions.traces import format_trace_id
from coppice.operators.answers import with_failure_details
from coppice.operators.requests import FAILED, OK, has_outcome, is_single

# Event names and constant field values.
PREDICTION = "prediction"
BATCH_PREDICTION = "batch_prediction"
PREDICTION_ERROR = "prediction_error"
BATCH_PREDICTION_ERROR = "batch_prediction_error"
UNHANDLED_EXCEPTION = "unhandled_exception"
SUCCESS = "success"
MODEL_TYPE = "RandomForestClassifier"

SCORING_EVENTS = (PREDICTION, BATCH_PREDICTION)
ERROR_EVENTS = (PREDICTION_ERROR, BATCH_PREDICTION_ERROR, UNHANDLED_EXCEPTION)


def _common_event_columns(event_name: Column) -> list[Column]:
    return [
        F.col("request_id"),
        event_name.alias("event_name"),
        format_trace_id(F.col("trace_id")).alias("trace_id"),
        F.coalesce("answered_at", "received_at").alias("event_time"),
    ]


class _EventSpec(NamedTuple):
    """An event type's request filter, name, and the fields that follow the common columns."""

    applies: Column
    name: Column
    fields: dict[str, Column]


def _success_fields() -> dict[str, Column]:
    return {
        "latency_ms": latency_ms(F.col("received_at"), F.col("answered_at")),
        "status": F.lit(SUCCESS),
    }


def _prediction_event_spec() -> _EventSpec:
    fields = {
        "input": F.get("records", 0),
        "result": F.get("answers", 0),
        **_success_fields(),
    }
    return _EventSpec(is_single() & has_outcome(OK), F.lit(PREDICTION), fields)


def _batch_event_spec(features: Sequence[str]) -> _EventSpec:
    model_fields = {
        "model_type": F.lit(MODEL_TYPE),
        "feature_count": F.lit(len(features)),
    }
    fields = {"batch_size": F.col("num_records"), **_success_fields(), **model_fields}
    return _EventSpec(
        ~is_single() & has_outcome(OK) & (F.col("num_records") > 0),
        F.lit(BATCH_PREDICTION),
        fields,
    )


def _error() -> _EventSpec:
    name = F.when(is_single(), PREDICTION_ERROR).otherwise(BATCH_PREDICTION_ERROR)
    fields = {
        field: F.col(field) for field in ("record_no", "field_name", "error_text")
    }
    return _EventSpec(has_outcome(FAILED), name, fields)


def _merge_event_specs(*specs: _EventSpec) -> _EventSpec:
    """Merge mutually exclusive event specs. Fields not defined for a request's event type are null."""
    field_names = dict.fromkeys(name for spec in specs for name in spec.fields)
    fields = {
        name: F.coalesce(
            *[
                F.when(spec.applies, spec.fields[name])
                for spec in specs
                if name in spec.fields
            ]
        )
        for name in field_names
    }
    event_name = F.coalesce(*[F.when(spec.applies, spec.name) for spec in specs])
    return _EventSpec(event_name.isNotNull(), event_name, fields)


def _build_events(requests: DataFrame, spec: _EventSpec) -> DataFrame:
    fields = [value.alias(name) for name, value in spec.fields.items()]
    return requests.where(spec.applies).select(
        *_common_event_columns(spec.name), *fields
    )


def prediction_events(scored: DataFrame) -> DataFrame:
    """Return one event per successful single-record request, with its ``input`` and ``result``."""
    return _build_events(scored, _prediction_event_spec())


def batch_events(parsed: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one event per successful non-empty batch, with the batch size and model metadata."""
    return _build_events(parsed, _batch_event_spec(features))


def error_events(parsed: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one event per failed request, identifying its first non-finite value."""
    return _build_events(with_failure_details(parsed, features), _error())


def exception_events(requests: DataFrame, error_text: Column) -> DataFrame:
    """Return one unhandled-exception event for each of the given requests."""
    return requests.select(
        *_common_event_columns(F.lit(UNHANDLED_EXCEPTION)),
        F.col("endpoint").alias("request_path"),
        error_text.alias("error_text"),
    )


def all_events(scored: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build events for successful and failed requests in a single pass. Fields that do not apply are null."""
    return _build_events(
        with_failure_details(scored, features),
        _merge_event_specs(
            _prediction_event_spec(), _batch_event_spec(features), _error()
        ),
    )
