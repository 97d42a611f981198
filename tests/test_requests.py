"""Check payload validation against Python's JSON parser. The corrupted payloads are synthetic test data."""

import json
import math
import random
import re

import pytest

from coppice.operators import answers, requests
from coppice.operators.faults import summarize_batch_validation, with_faults
from coppice.operators.requests import BATCH, SINGLE
from coppice.runtime import small_table
from coppice.sources.registry import ModelRegistry
from coppice.spec import FEATURE_COLUMNS
from tests.odd_tables import BATCH_PAYLOADS, SINGLE_PAYLOADS, record
from tests.support import (
    assert_rows,
    get_final_plan,
    mutate_text,
    collect_sorted_tuples,
)

ERROR_FIELDS = ("record_no", "field_name", "reason")
FLOAT_PATTERN = re.compile(
    r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)? *|[+-]?(nan|inf|infinity)",
    re.IGNORECASE | re.ASCII,
)


def make_requests_table(spark, calls):
    rows = [(index, *call) for index, call in enumerate(calls)]
    return small_table(
        spark, rows, "request_id bigint, endpoint string, payload string"
    )


def parse(spark, *calls):
    return requests.parse_requests(make_requests_table(spark, calls), FEATURE_COLUMNS)


def refuse(constant):
    raise ValueError(constant)


def get_field_error(item, name):
    if name not in item:
        return "missing"
    if item[name] is None:
        return "null_value"
    is_numeric = (
        isinstance(item[name], bool | float)
        or isinstance(item[name], str)
        and FLOAT_PATTERN.fullmatch(item[name])
    )
    return None if is_numeric else "not_number"


def reference_validate_request(endpoint, payload):
    try:
        body = json.loads(payload, parse_constant=refuse, parse_int=float)
    except (TypeError, ValueError):
        return "rejected", None, [(-1, "", "no_json")]
    if endpoint == BATCH and not isinstance(body, list):
        return "rejected", None, [(-1, "", "not_array")]
    items = body if endpoint == BATCH else [body]
    errors = []
    for record_no, item in enumerate(items):
        if isinstance(item, dict):
            errors += [
                (record_no, name, reason)
                for name in FEATURE_COLUMNS
                if (reason := get_field_error(item, name))
            ]
        else:
            errors.append((record_no, "", "not_object"))
    if errors:
        return "rejected", None, errors
    records = [tuple(float(item[name]) for name in FEATURE_COLUMNS) for item in items]
    return (
        (
            "ok"
            if all(math.isfinite(value) for values in records for value in values)
            else "failed"
        ),
        records,
        [],
    )


def test_validation_matches_reference_on_edge_case_and_fuzzed_payloads(spark):
    calls = [(SINGLE, payload) for payload in SINGLE_PAYLOADS] + [
        (BATCH, payload) for payload in BATCH_PAYLOADS[:-1]
    ]
    rng = random.Random(3)
    seed_corpus = [call for call in calls if call[1]] + [
        (SINGLE, record()),
        (BATCH, f"[{record()},{record()}]"),
    ] * 60
    calls += [
        (endpoint, mutate_text(payload, '[]{}",:\\ \n\f0.e-~t', rng))
        for endpoint, payload in rng.choices(seed_corpus, k=20_000)
    ]
    validated_df = with_faults(parse(spark, *calls)).select(
        "request_id", "outcome", "records", "faults"
    )
    assert_rows(
        validated_df,
        [
            (index, *reference_validate_request(*call))
            for index, call in enumerate(calls)
        ],
    )


def reference_rejection(endpoint, payload):
    outcome, records, errors = reference_validate_request(endpoint, payload)
    if outcome == "rejected":
        return 422, {
            "detail": [dict(zip(ERROR_FIELDS, error, strict=True)) for error in errors]
        }
    prefix = "Prediction failed" if endpoint == SINGLE else "Batch prediction failed"
    for record_no, values in enumerate(records):
        for name, value in zip(FEATURE_COLUMNS, values, strict=True):
            if not math.isfinite(value):
                return 500, {
                    "detail": f"{prefix}: {name} of record {record_no} is not finite"
                }
    return None


def test_only_rejected_and_failed_requests_get_error_responses(spark):
    calls = [(SINGLE, payload) for payload in SINGLE_PAYLOADS] + [
        (BATCH, payload) for payload in BATCH_PAYLOADS
    ]
    errors = collect_sorted_tuples(
        answers.build_error_responses(parse(spark, *calls), FEATURE_COLUMNS)
    )
    assert [
        (index, (status, json.loads(body))) for index, _, status, body in errors
    ] == [
        (index, error)
        for index, call in enumerate(calls)
        if (error := reference_rejection(*call))
    ]


@pytest.mark.parametrize(
    ("value", "outcome"),
    [
        ("-3", "ok"),
        ('" 5.1 "', "ok"),
        ("true", "ok"),
        ('"nan"', "failed"),
        ('"-Infinity"', "failed"),
        ('" nan "', "rejected"),
        ('" inf"', "rejected"),
        ('"invalid"', "rejected"),
        ("null", "rejected"),
    ],
)
def test_single_record_determines_batch_outcome(spark, value, outcome):
    parsed_df = parse(
        spark, (SINGLE, record(value)), (BATCH, f"[{record()}, {record(value)}]")
    )
    assert collect_sorted_tuples(parsed_df, "outcome") == [(outcome,)] * 2


def test_parses_large_payloads_without_truncation(spark):
    note_field = ', "note": "' + '\\"]' * 200_000 + '"'
    batch_prefix = "[" + ",".join([record()] * 50_000)
    parsed_df = parse(
        spark,
        (SINGLE, record(extra=note_field)),
        (BATCH, batch_prefix + "]"),
        (BATCH, f"{batch_prefix},{record('null')}]"),
    )
    assert collect_sorted_tuples(summarize_batch_validation(parsed_df)) == [
        (1, 50_000, 0, None, "ok"),
        (2, 50_001, 1, 50_000, "rejected"),
    ]
    assert collect_sorted_tuples(requests.single_records(parsed_df)) == [
        (0, True, 1.0, 2.0, 3.0, 4.0)
    ]


def test_scoring_preserves_record_order_with_one_shuffle(spark, odd_data):
    mixed_batch = (
        "["
        + ",".join(record(third=length) for length in ["9", "1", "4", "9"] * 500)
        + "]"
    )
    parsed_df = parse(
        spark,
        (BATCH, mixed_batch),
        (BATCH, "[]"),
        (BATCH, "[1]"),
        (SINGLE, record('"inf"')),
        (SINGLE, record()),
    )
    scored_df = answers.score_requests(
        parsed_df, ModelRegistry.read(spark, odd_data).current(), "species"
    )
    assert collect_sorted_tuples(scored_df, "request_id", "answers.species") == [
        (0, ["tessarine", "corvella", "melandra", "tessarine"] * 500),
        (1, []),
        (2, None),
        (3, None),
        (4, ["melandra"]),
    ]
    assert get_final_plan(scored_df).count("Exchange hashpartitioning") == 1
    bodies = dict(
        collect_sorted_tuples(
            answers.responses(scored_df), "request_id", "response_json"
        )
    )
    assert bodies[1] == "[]"
    assert list(json.loads(bodies[4]).items()) == [
        ("species", "melandra"),
        ("confidence", 1.625 / 3),
    ]
