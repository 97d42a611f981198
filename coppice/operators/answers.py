"""Score parsed requests and build their JSON success and error responses."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.numbers import is_finite
from coppice.functions.traces import format_trace_id
from coppice.operators.faults import with_faults
from coppice.operators.forest import Forest
from coppice.operators.inference import predict_records
from coppice.operators.requests import FAILED, OK, REJECTED, has_outcome, is_single
from coppice.operators.scoring import model_index, require_model, with_rollout
from coppice.runtime import with_fields

# Outcomes caused by a server-side error rather than by the request.
UNAVAILABLE, BROKEN = "unavailable", "broken"

# HTTP status codes by outcome, server error messages, and message prefixes for failed requests.
STATUS_CODES = {OK: 200, REJECTED: 422, FAILED: 500, BROKEN: 500, UNAVAILABLE: 503}
NO_MODEL = "Model not loaded"
INTERNAL_ERROR = "Internal Server Error"
SINGLE_FAILURE = "Prediction failed: "
BATCH_FAILURE = "Batch prediction failed: "


def score_requests(parsed: DataFrame, model: Forest | None, label: str) -> DataFrame:
    """Add ``answers``: one ``(label, confidence)`` per record in input order; null unless the outcome is ``OK``."""
    valid_records = F.when(has_outcome(OK), F.col("records"))
    predictions = predict_records(valid_records, [require_model(model)], label)
    return with_fields(parsed, F.struct(predictions.alias("answers")))


def route_by_rollout(
    parsed: DataFrame, rollouts: DataFrame, complete_ids: Sequence[int]
) -> DataFrame:
    """Add the :func:`with_rollout` columns and mark valid requests as ``unavailable`` if no model is loaded."""
    routed = with_rollout(parsed, rollouts, complete_ids)
    is_unavailable = has_outcome(OK, FAILED) & ~F.col("model_loaded")
    return routed.withColumn(
        "outcome", F.when(is_unavailable, UNAVAILABLE).otherwise(F.col("outcome"))
    )


def score_by_rollout(
    parsed: DataFrame, rollouts: DataFrame, models: Sequence[Forest], label: str
) -> DataFrame:
    """Like :func:`score_requests`, but use the model deployed when each request arrived and add its ``model_id``."""
    routed = route_by_rollout(parsed, rollouts, [model.model_id for model in models])
    predictions = predict_records(
        F.when(has_outcome(OK), F.col("records")), models, label, model_index(models)
    )
    loaded_model_id = F.when(F.col("model_loaded"), F.col("model_id"))
    return with_fields(routed, F.struct(predictions.alias("answers"))).withColumn(
        "model_id", loaded_model_id
    )


def run_step_with_error_capture(
    parsed: DataFrame, step: Callable[..., object], *columns: str
) -> DataFrame:
    """Call a deployment-specific ``step`` with the given columns of each request.

    If it raises, the request is marked ``broken`` and the error stored in ``breakdown``. Other requests are unaffected.
    """

    def try_step(*values: object) -> str | None:
        try:
            step(*values)
        except Exception as error:
            return f"{type(error).__name__}: {error}"
        return None

    @F.arrow_udf("string")
    def try_step_udf(*batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(try_step, *(values.to_pylist() for values in batch))), pa.string()
        )

    result = parsed.withColumn("breakdown", try_step_udf.asNondeterministic()(*columns))
    return result.withColumn(
        "outcome",
        F.when(F.col("breakdown").isNull(), F.col("outcome")).otherwise(BROKEN),
    )


def _predictions_to_json() -> Column:
    return F.when(is_single(), F.to_json(F.get("answers", 0))).otherwise(
        F.to_json("answers")
    )


def responses(scored: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``response_json`` for each successful request: an object for a single record, an array for a batch."""
    body = _predictions_to_json().alias("response_json")
    return scored.where(has_outcome(OK)).select(
        "request_id", "endpoint", *passthrough_cols, body
    )


def with_failure_details(parsed: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``record_no``, ``field_name`` and ``error_text`` for each request's first non-finite value, if any."""

    def find_non_finite_field(record: Column, record_no: Column) -> Column:
        field_name = F.coalesce(
            *[F.when(~is_finite(record[name]), name) for name in features]
        )
        message = F.format_string(
            "%s of record %d is not finite", field_name, record_no
        )
        details = F.struct(
            record_no.alias("record_no"),
            field_name.alias("field_name"),
            message.alias("error_text"),
        )
        return F.when(field_name.isNotNull(), details)

    first_failure = F.get(
        F.array_compact(F.transform("records", find_non_finite_field)), 0
    )
    return with_fields(parsed, F.when(~has_outcome(OK), first_failure))


def _with_response(
    parsed: DataFrame, features: Sequence[str], success_json: Column
) -> DataFrame:
    def error_json(detail: Column, *extra_fields: Column) -> Column:
        return F.to_json(F.struct(detail.alias("detail"), *extra_fields))

    message = F.concat(
        F.when(is_single(), SINGLE_FAILURE).otherwise(BATCH_FAILURE), "error_text"
    )
    body = F.when(has_outcome(REJECTED), error_json(F.col("faults"))).when(
        has_outcome(FAILED), error_json(message)
    )
    trace_id = format_trace_id(
        F.col("trace_id") if "trace_id" in parsed.columns else F.lit(None)
    ).alias("trace_id")
    body = body.when(has_outcome(UNAVAILABLE), error_json(F.lit(NO_MODEL)))
    body = body.when(has_outcome(BROKEN), error_json(F.lit(INTERNAL_ERROR), trace_id))
    status = F.coalesce(
        *[F.when(has_outcome(outcome), code) for outcome, code in STATUS_CODES.items()]
    )
    with_errors = with_failure_details(with_faults(parsed), features)
    return with_errors.select(
        *parsed.columns,
        status.alias("status_code"),
        body.otherwise(success_json).alias("response_json"),
    )


def with_response(scored: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``status_code`` and ``response_json`` to every request, regardless of outcome.

    Error responses have a ``detail`` field: a list of validation errors for rejected requests, otherwise a message.
    Unhandled exceptions get a generic message that leaks no internals, plus the ``trace_id`` of the logged cause.
    """
    return _with_response(scored, features, _predictions_to_json())


def build_error_responses(parsed: DataFrame, features: Sequence[str]) -> DataFrame:
    """Like :func:`with_response`, but only for rejected and failed requests, so no model is required."""
    error_responses = _with_response(
        parsed.where(has_outcome(REJECTED, FAILED)), features, F.lit(None)
    )
    return error_responses.select(
        "request_id", "endpoint", "status_code", "response_json"
    )


def get_quarantined_requests(parsed: DataFrame) -> DataFrame:
    """Return the rejected and failed requests to quarantine, with their payloads and validation errors."""
    return with_faults(parsed.where(has_outcome(REJECTED, FAILED))).select(
        "request_id", "endpoint", "received_at", "outcome", "faults", "payload"
    )
