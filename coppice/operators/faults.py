"""Report validation errors (faults) for rejected requests. Only rejected payloads are re-parsed to list every error.

A fault is ``(record_no, field_name, reason)``. The reasons are ``no_json`` and ``not_array`` for a whole
payload, ``not_object`` for a record, and ``missing``, ``null_value`` and ``not_number`` for a field.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions import json_text
from coppice.functions.arrays import let
from coppice.operators.requests import REJECTED, has_outcome, is_single
from coppice.runtime import with_fields

# Sentinel values: record_no for payload-level errors, and field_name for errors not tied to a field.
WHOLE_PAYLOAD, NO_FIELD = -1, ""


def _fault_struct(
    record_no: Column | int, field_name: Column | str, reason: Column | str
) -> Column:
    fields = {"record_no": record_no, "field_name": field_name, "reason": reason}
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def _record_faults(
    element: Column, record_no: Column, features: Sequence[str]
) -> Column:
    """Return one error entry per feature (null if valid), or a single error if the element is not a JSON object."""

    def validate_field(value: Column, name: Column) -> Column:
        is_present = json_text.has_field(element, name)
        reason = (
            F.when(value.isNotNull(), "not_number")
            .when(is_present, "null_value")
            .otherwise("missing")
        )
        return F.when(
            json_text.coerce_float(value).isNull(),
            _fault_struct(record_no, name, reason),
        )

    def validate_record(record: Column) -> Column:
        values = F.array(*[json_text.field(record, name) for name in features])
        type_error = F.array(_fault_struct(record_no, NO_FIELD, "not_object"))
        return F.when(record.isNull(), type_error).otherwise(
            F.zip_with(values, F.lit(list(features)), validate_field)
        )

    return let(json_text.fields(element, features), validate_record)


def _document_faults(document: Column, features: Sequence[str]) -> Column:
    payload_error = _fault_struct(
        WHOLE_PAYLOAD,
        NO_FIELD,
        F.when(document.isNull(), "no_json").otherwise("not_array"),
    )

    def validate_elements(elements: Column) -> Column:
        record_errors = F.transform(
            elements,
            lambda element, record_no: _record_faults(element, record_no, features),
        )
        errors = F.coalesce(
            F.array_compact(F.flatten(record_errors)), F.array(payload_error)
        )
        return F.struct(
            F.array_size(elements).alias("num_elements"), errors.alias("faults")
        )

    return let(
        F.when(is_single(), document).otherwise(json_text.as_array(document[0])),
        validate_elements,
    )


@cache
def _request_faults(features: tuple[str, ...]) -> Column:
    errors = let(
        json_text.parse_document(F.col("payload")),
        lambda document: _document_faults(document, features),
    )
    no_errors = F.struct(
        F.array_size("records").alias("num_elements"), F.array().alias("faults")
    )
    return F.when(has_outcome(REJECTED), errors).otherwise(no_errors)


def with_faults(parsed: DataFrame) -> DataFrame:
    """Add ``faults``, an array of validation errors that is empty unless the request is rejected.

    Also add ``num_elements``: the number of payload elements of any type, or null if the payload is malformed.
    """
    features = parsed.schema["records"].dataType.elementType.names
    return with_fields(parsed, _request_faults(tuple(features)))


def list_faults(parsed: DataFrame) -> DataFrame:
    """Return one row per validation error in each rejected request."""
    return with_faults(parsed.where(has_outcome(REJECTED))).select(
        "request_id", F.inline("faults")
    )


def summarize_batch_validation(parsed: DataFrame) -> DataFrame:
    """Return each batch's size, invalid record count, first invalid record index and outcome."""
    invalid_indices = F.when(
        F.col("num_elements").isNotNull(), F.array_distinct("faults.record_no")
    )
    return with_faults(parsed.where(~is_single())).select(
        "request_id",
        F.col("num_elements").alias("num_records"),
        F.array_size(invalid_indices).alias("invalid_records"),
        F.array_min(invalid_indices).alias("first_invalid"),
        "outcome",
    )
