"""Parsing and validation of captured API requests.

A request's ``outcome`` is ``rejected`` unless its payload is standard JSON with the expected structure
and every record has a float-coercible value for every feature. Otherwise it is ``failed`` if any value
is NaN or infinite, and ``ok`` if none is. One invalid record determines the outcome of its whole batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from coppice.functions import json_text
from coppice.functions.arrays import let
from coppice.functions.numbers import all_of, is_finite
from coppice.runtime import is_large, with_fields

SINGLE, BATCH = "/predict", "/predict_batch"
ENDPOINTS = (SINGLE, BATCH)
OK, REJECTED, FAILED = "ok", "rejected", "failed"
OUTCOMES = (OK, REJECTED, FAILED)

# Every field value must start like a number. The only closing bracket must be last, which rules out trailing content.
_ONLY_NUMBERS_PATTERN = r"\A\[(?:[^\]:]++|:\s*+[-0-9])*+\]\z"


def is_single() -> Column:
    """Return whether a request targets the single-record endpoint."""
    return F.col("endpoint") == SINGLE


def has_outcome(*outcomes: str) -> Column:
    """Return whether a parsed request has one of the given outcomes."""
    return F.col("outcome").isin(*outcomes)


def _payload_as_json_array() -> Column:
    """Normalize the payload to a JSON array of records, so both endpoints share the same parsing logic."""
    return F.when(is_single(), F.concat(F.lit("["), "payload", F.lit("]"))).otherwise(
        F.col("payload")
    )


def _all_values_satisfy(
    records: Column, features: Sequence[str], predicate: Callable[[Column], Column]
) -> Column:
    has_valid_length = ~is_single() | (F.size(records) == 1)
    return has_valid_length & F.forall(
        records, lambda record: all_of(predicate(record[name]) for name in features)
    )


def _parse_result(records: Column, outcome: str) -> Column:
    return F.struct(records.alias("records"), F.lit(outcome).alias("outcome"))


def _parse_numeric_payload(features: Sequence[str]) -> Column:
    """Parse the common case, a payload of only finite JSON numbers, without coercion. Return null otherwise."""
    record_schema = StructType([StructField(name, DoubleType()) for name in features])
    return F.when(
        _payload_as_json_array().rlike(_ONLY_NUMBERS_PATTERN),
        let(
            F.from_json(
                _payload_as_json_array(),
                ArrayType(record_schema),
                json_text.STRICT_JSON_OPTIONS,
            ),
            lambda records: F.when(
                _all_values_satisfy(records, features, is_finite),
                _parse_result(records, OK),
            ),
        ),
    )


def _parse_with_coercion(features: Sequence[str]) -> Column:
    """Parse any payload, coercing booleans and numeric strings to floats."""

    def coerce_record(record: Column) -> Column:
        return F.struct(
            *[
                json_text.coerce_float(json_text.field(record, name)).alias(name)
                for name in features
            ]
        )

    def validate_records(records: Column) -> Column:
        return (
            F.when(
                _all_values_satisfy(records, features, is_finite),
                _parse_result(records, OK),
            )
            .when(
                _all_values_satisfy(records, features, F.isnotnull),
                _parse_result(records, FAILED),
            )
            .otherwise(_parse_result(F.lit(None), REJECTED))
        )

    return let(
        F.transform(
            json_text.parse_object_array(
                _payload_as_json_array(), json_text.build_string_schema(features)
            ),
            coerce_record,
        ),
        validate_records,
    )


@cache
def _parse_payload(features: tuple[str, ...]) -> Column:
    return F.coalesce(_parse_numeric_payload(features), _parse_with_coercion(features))


def parse_payloads(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``outcome``, ``records`` (an array of feature structs) and ``num_records`` to a table or stream.

    The last two are null for rejected requests. ``payload`` is set to null for ``ok`` requests.
    """
    parsed_df = with_fields(requests_df, _parse_payload(tuple(features)))
    return parsed_df.withColumns(
        {
            "payload": F.when(~has_outcome(OK), F.col("payload")),
            "num_records": F.array_size("records"),
        }
    )


def parse_raw_payloads(payloads_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``endpoint``, ``outcome`` and ``records`` to rows with only a ``payload``, treating arrays as batches."""
    endpoint = F.when(F.col("payload").rlike(r"\A\s*+\["), BATCH).otherwise(SINGLE)
    return with_fields(
        payloads_df.withColumn("endpoint", endpoint), _parse_payload(tuple(features))
    )


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate prediction requests by ``request_id``. Partial aggregation drops duplicates before the shuffle."""
    return requests_df.where(F.col("endpoint").isin(*ENDPOINTS)).dropDuplicates(
        ["request_id"]
    )


def parse_requests(
    requests_df: DataFrame,
    features: Sequence[str],
    endpoints: Sequence[str] = ENDPOINTS,
    outcomes: Sequence[str] = OUTCOMES,
) -> DataFrame:
    """Parse and deduplicate a stored table of requests, filtering by ``endpoints`` and ``outcomes``.

    A large table is parsed first, so the single shuffle moves only the requested rows and columns, without
    the raw JSON. A smaller table is shuffled first, which spreads the parsing across all cores.
    """

    def parse(df: DataFrame) -> DataFrame:
        return parse_payloads(df, features).where(has_outcome(*outcomes))

    filtered_df = requests_df.where(F.col("endpoint").isin(*endpoints))
    return (
        deduplicate_requests(parse(filtered_df))
        if is_large(requests_df)
        else parse(deduplicate_requests(filtered_df))
    )


def explode_records(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per record with ``request_id``, a zero-based ``record_no``, ``extra_cols`` and the features."""
    records_df = parsed_df.select(
        "request_id", *extra_cols, F.posexplode("records").alias("record_no", "_record")
    )
    return records_df.select("request_id", "record_no", *extra_cols, "_record.*")


def ok_records(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the records of requests whose outcome is ``ok``."""
    return explode_records(parsed_df.where(has_outcome(OK)), *extra_cols)


def single_records(parsed_df: DataFrame) -> DataFrame:
    """Return ``is_valid`` and the features for each single-record request. Features are null if it was rejected."""
    is_valid = ~has_outcome(REJECTED)
    single_requests_df = parsed_df.where(is_single()).withColumn(
        "_record", F.when(is_valid, F.get("records", 0))
    )
    return single_requests_df.select(
        "request_id", is_valid.alias("is_valid"), "_record.*"
    )
