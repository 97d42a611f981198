"""Tests that approximate aggregations match the exact results within their error bounds."""

import math
from collections import defaultdict

import pytest

from coppice.operators.requests import ok_records
from coppice.queries import labelled, logs, requests
from coppice.queries.inputs import clean_specimens, parsed_requests
from coppice.spec import FEATURE_COLUMNS
from tests.support import collect_sorted_tuples


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def is_near_quantile(estimate, values, percent):
    min_rank = math.floor((percent / 100 - 0.002) * len(values))
    max_rank = math.ceil((percent / 100 + 0.002) * len(values))
    return estimate in sorted(values)[max(min_rank, 1) - 1 : max_rank]


def test_approx_feature_quantiles(spark, data):
    specimens = clean_specimens(spark, data).collect()
    estimates = labelled.approx_measure_quantiles(spark, data).collect()
    assert len(estimates) == 3 * 4 * 7
    for row in estimates:
        values = [
            specimen[row.measure_name]
            for specimen in specimens
            if specimen.species == row.species
        ]
        assert row.num_rows == len(values)
        assert is_near_quantile(row.quantile_value, values, row.pct)


def test_approx_latency_percentiles(spark, data):
    latencies = defaultdict(list)
    for event in (
        logs.parse_log_events(spark, data).dropna(subset="latency_ms").collect()
    ):
        latencies[event.event_time.date(), event.event_name].append(event.latency_ms)
    estimates = logs.approx_latency_percentiles(spark, data).collect()
    assert {row[:2]: row[2:4] for row in estimates} == {
        key: (len(values), max(values)) for key, values in latencies.items()
    }
    for row in estimates:
        assert all(
            is_near_quantile(row[f"p{percent}_ms"], latencies[row[:2]], percent)
            for percent in (50, 95, 99)
        )


def test_approx_distinct_inputs_and_callers(spark, data):
    rows_by_period = defaultdict(list)
    for row in ok_records(
        parsed_requests(spark, data), "caller_id", "received_at"
    ).collect():
        rows_by_period["all"].append(row)
        rows_by_period[row.received_at.date().isoformat()].append(row)
    estimates = requests.approx_distinct_inputs(spark, data).collect()
    assert {row.period_name: row.num_records for row in estimates} == {
        period: len(rows) for period, rows in rows_by_period.items()
    }
    for period, _, *approx_counts in estimates:
        inputs = {
            tuple(row[feature] for feature in FEATURE_COLUMNS)
            for row in rows_by_period[period]
        }
        callers = {row.caller_id for row in rows_by_period[period]} - {None}
        assert approx_counts == pytest.approx([len(inputs), len(callers)], rel=0.05)


def test_empty_input_returns_zero_counts(spark, empty_data):
    assert collect_sorted_tuples(
        requests.approx_distinct_inputs(spark, empty_data)
    ) == [("all", 0, 0, 0)]
