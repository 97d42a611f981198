"""Tests for the batch scoring service, its outputs and the stored predictions table."""

import json
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.errors import PythonException, StreamingQueryException
from pyspark.sql import functions as F

from coppice.operators.answers import score_requests, run_step_with_error_capture
from coppice.operators.requests import ok_records
from coppice.plans import serving
from coppice.plans.acceptance import check_scored_requests
from coppice.plans.rescoring import rescore
from coppice.queries import logs, requests, streams
from coppice.queries.inputs import clean_specimens, current_model, parsed_requests
from coppice.sources.tables import read_table
from coppice.spec import FLOWER_SPEC, FEATURE_COLUMNS
from coppice.streaming.feeding import replay
from coppice.streaming.requests import start_service
from tests.odd_tables import write_tables
from tests.support import read_json_lines, snapshot_file_mtimes, collect_sorted_tuples
from tests.worked_example import EXPECTED_RESULTS, TABLES


@pytest.fixture(scope="module")
def model(spark, odd_data):
    return current_model(spark, odd_data)


@pytest.fixture(scope="module")
def calls(spark, odd_data):
    return read_table(spark, odd_data, "score_requests")


def test_routes_each_request_to_correct_outputs_exactly_once(calls, model, tmp_path):
    serving.serve(calls, model, FLOWER_SPEC, str(tmp_path))
    scored_rows = serving.serve(calls, model, FLOWER_SPEC, str(tmp_path)).collect()
    ok, rejected, failed = (
        [row for row in scored_rows if row.outcome == outcome]
        for outcome in ("ok", "rejected", "failed")
    )
    assert ok and rejected and failed

    responses = read_json_lines(tmp_path / "responses")
    bodies = {line["request_id"]: line["response"] for line in responses}
    assert len(responses) == len(ok)
    for row in ok:
        predictions = [prediction.asDict() for prediction in row.answers]
        assert bodies[row.request_id] == (
            predictions[0] if row.endpoint == "/predict" else predictions
        )

    quarantine = calls.sparkSession.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted(row.request_id for row in quarantine if row.faults) == sorted(
        row.request_id for row in rejected
    )
    assert sorted(row.request_id for row in quarantine if not row.faults) == sorted(
        row.request_id for row in failed
    )

    def get_event_name(row):
        name = "prediction" if row.endpoint == "/predict" else "batch_prediction"
        return f"{name}_error" if row.outcome == "failed" else name

    events = read_json_lines(tmp_path / "audit")
    expected_events = [
        (row.request_id, get_event_name(row)) for row in ok + failed if row.records
    ]
    assert sorted((event["request_id"], event["event"]) for event in events) == sorted(
        expected_events
    )
    prediction_event = next(event for event in events if event["event"] == "prediction")
    assert (tuple(prediction_event["input"]), tuple(prediction_event["result"])) == (
        FEATURE_COLUMNS,
        ("species", "confidence"),
    )
    assert 1.7e9 < prediction_event["timestamp"] < 1.8e9


def test_runs_append_output_and_reconcile_detects_missing_and_duplicate_responses(
    spark, odd_data, calls, model, tmp_path
):
    def collect_counts():
        return serving.reconcile(calls, FLOWER_SPEC, str(tmp_path)).collect()

    serving.serve(calls, model, FLOWER_SPEC, str(tmp_path), ["/predict"])
    assert all(
        row.responses == (row.outcome == "ok" and row.endpoint == "/predict")
        for row in collect_counts()
    )
    before = snapshot_file_mtimes(tmp_path / "responses/received_day=2025-03-08")
    streams.backfill_and_reconcile(spark, odd_data, str(tmp_path))
    assert before.items() < snapshot_file_mtimes(tmp_path / "responses").items()
    for row in collect_counts():
        assert (row.responses, row.rejections) == (
            row.outcome == "ok",
            row.outcome == "rejected",
        )
        assert row.audit_events == (bool(row.answers) or row.outcome == "failed")

    part_file = next(path for path in before if path.name.startswith("part-"))
    part_file.with_name("part-again.txt").write_bytes(part_file.read_bytes())
    assert max(row.responses for row in collect_counts()) == 2


def test_failed_micro_batch_is_logged_once_and_reprocessed_after_restart(
    spark, odd_data, calls, model, tmp_path
):
    def run_stream(forest):
        job = partial(
            start_service, model=forest, spec=FLOWER_SPEC, output_dir=str(tmp_path)
        )
        replay(spark, odd_data, ["score_requests"], str(tmp_path), job, runs=1)

    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            run_stream(replace(model, classes=model.classes[:1]))
    logged_events = sorted(
        (event["request_id"], event["event"])
        for event in read_json_lines(tmp_path / "audit")
    )
    run_stream(model)
    served_ids = sorted(
        line["request_id"] for line in read_json_lines(tmp_path / "responses")
    )
    assert (
        logged_events
        == [(request_id, "unhandled_exception") for request_id in served_ids]
        != []
    )


def test_outages_and_exceptions_return_errors_without_affecting_other_requests(
    spark, worked_data, tmp_path
):
    def prepare(parsed_df):
        return run_step_with_error_capture(
            parsed_df, lambda request_id: 1 / (request_id - 1), "request_id"
        )

    ledger = collect_sorted_tuples(
        streams.serve_by_rollout(spark, worked_data, str(tmp_path), prepare=prepare)
    )
    trace_id = "0" * 30 + "ab"
    assert ledger == [
        (1, 1, 500, "unhandled_exception", None, "/predict", trace_id),
        *EXPECTED_RESULTS["serve_by_rollout"][1:],
    ]
    replies_df = spark.read.parquet(str(tmp_path / "replies"))
    bodies = {
        request_id: json.loads(body)
        for request_id, body in collect_sorted_tuples(
            replies_df, "request_id", "response_json"
        )
    }
    assert bodies[1] == {"detail": "Internal Server Error", "trace_id": trace_id}
    assert bodies[4] == bodies[5] == {"detail": "Model not loaded"}
    [error] = [
        event["error"]
        for event in read_json_lines(tmp_path / "audit")
        if "error" in event
    ]
    assert error == "ZeroDivisionError: division by zero"


def test_valid_requests_return_503_without_rollout(spark, tmp_path):
    ledger_df = streams.serve_by_rollout(
        spark, write_tables(tmp_path, TABLES | {"rollouts": []})
    )
    assert Counter(collect_sorted_tuples(ledger_df, "model_id", "status_code")) == {
        (None, 503): 5,
        (None, 422): 1,
    }


def test_scoring_failure_is_logged_for_pending_requests(calls, model, tmp_path):
    broken_model = replace(model, classes=model.classes[:1])
    with pytest.raises(PythonException):
        serving.serve(calls, broken_model, FLOWER_SPEC, str(tmp_path))
    events = read_json_lines(tmp_path / "audit")
    assert {(event["event"], event["path"]) for event in events} == {
        ("unhandled_exception", "/predict"),
        ("unhandled_exception", "/predict_batch"),
    }
    assert all(
        event["error"].startswith("PythonException: An exception") for event in events
    )


def test_batch_and_streaming_predictions_match_and_agree_with_baseline(
    spark, small_data, tmp_path
):
    single_rows = requests.serve_single_requests(
        spark, small_data, str(tmp_path)
    ).collect()
    batch_rows = requests.serve_batch_requests(
        spark, small_data, str(tmp_path)
    ).collect()
    assert [path.name for path in (tmp_path / "model").iterdir()] == ["v000001"]
    assert all(
        set(row[2:]) == {None}
        for row in single_rows + batch_rows
        if row.outcome != "ok"
    )
    predictions = {
        row.request_id: [(row.species, row.confidence)]
        for row in single_rows
        if row.outcome == "ok"
    }
    predictions |= {
        row.request_id: list(zip(row.species, row.confidences, strict=True))
        for row in batch_rows
        if row.outcome == "ok"
    }

    stream_rows = streams.serve_request_stream(spark, small_data).collect()
    assert sorted(
        streams.serve_request_stream(spark, small_data, str(tmp_path)).collect()
    ) == sorted(stream_rows)
    assert sorted((row.request_id, row.outcome) for row in stream_rows) == sorted(
        row[:2] for row in single_rows + batch_rows
    )
    for row in stream_rows:
        assert list(zip(row.species, row.confidences, strict=True)) == predictions.get(
            row.request_id, []
        )
        assert (row.event_name is not None) == (
            row.answers > 0 or row.outcome == "failed"
        )

    medians = (
        clean_specimens(spark, small_data)
        .groupBy("species")
        .agg(*map(F.median, FEATURE_COLUMNS))
        .collect()
    )
    predictions_by_input = defaultdict(set)
    baseline_matches = Counter()
    for request_id, record_no, *features in ok_records(
        parsed_requests(spark, small_data)
    ).collect():
        predictions_by_input[tuple(features)].add(predictions[request_id][record_no])
        nearest_median = min(
            medians,
            key=lambda median: np.linalg.norm(np.subtract(median[1:], features)),
        )
        baseline_matches[
            nearest_median.species == predictions[request_id][record_no][0]
        ] += 1
    assert all(
        len(distinct_predictions) == 1
        for distinct_predictions in predictions_by_input.values()
    )
    assert baseline_matches[True] >= 0.85 * baseline_matches.total()


def test_written_responses_match_batch_results(spark, odd_data):
    responses_by_id = {
        row.request_id: row
        for row in requests.write_response_json(spark, odd_data).collect()
    }
    for row in requests.collect_batch_results(spark, odd_data).collect():
        response = responses_by_id.pop(row.request_id)
        assert (response.is_array, response.answers) == (True, row.batch_size)
        predictions = [
            tuple(prediction.values())
            for prediction in json.loads(response.response_json)
        ]
        assert predictions == list(zip(*row[2:], strict=True))
    for row in requests.prediction_events(spark, odd_data).collect():
        response = responses_by_id.pop(row.request_id)
        assert (response.is_array, response.answers) == (False, 1)
        assert json.loads(response.response_json) == {
            "species": row.species,
            "confidence": row.confidence,
        }
    assert not responses_by_id


def test_newly_trained_model_passes_acceptance_checks(spark, small_data):
    report = {
        row.check_name: row
        for row in requests.scoring_acceptance(spark, small_data).collect()
    }
    golden = report.pop("golden")
    assert 3 * golden.failures <= golden.cases
    assert len(report) == 6
    assert all(row.passed and row.cases for row in report.values())


@pytest.mark.parametrize(
    ("answers", "failed"),
    [
        ("answers", set()),
        ("slice(answers, 1, 1)", {"batch", "answer_form"}),
        (
            "transform(answers, a -> struct(a.species, 1.5d AS confidence))",
            {"answer_form"},
        ),
        (
            "concat(coalesce(answers, array()), array(struct('melandra' AS species, 1d AS confidence)))",
            {"single", "batch", "empty_batch", "rejection"},
        ),
    ],
)
def test_acceptance_checks_detect_invalid_predictions(
    spark, odd_data, model, answers, failed
):
    scored_df = score_requests(parsed_requests(spark, odd_data), model, "species")
    scored_df = scored_df.withColumn("answers", F.expr(answers))
    assert {
        row.check_name
        for row in check_scored_requests(scored_df, FLOWER_SPEC).collect()
        if not row.passed
    } == failed


def test_rescore_rewrites_only_selected_partitions_and_is_idempotent(
    calls, model, tmp_path
):
    path = tmp_path / "answers"
    rescore(calls, replace(model, model_id=0), FLOWER_SPEC, str(path))
    partition_mtimes = snapshot_file_mtimes(
        path / "revision=000001/received_day=2025-03-08"
    )
    rescore(calls, model, FLOWER_SPEC, str(path), since=date(2025, 3, 9))
    assert (
        snapshot_file_mtimes(path / "revision=000001/received_day=2025-03-08")
        == partition_mtimes
        != {}
    )
    table_mtimes = snapshot_file_mtimes(path)
    rescore(calls, model, FLOWER_SPEC, str(path), since=date(2025, 3, 9))
    assert snapshot_file_mtimes(path) == table_mtimes


@pytest.mark.parametrize(
    "job",
    [
        logs.parse_log_events,
        requests.prediction_events,
        requests.batch_events,
        requests.error_events,
    ],
)
def test_rerun_does_not_duplicate_events(spark, odd_data, tmp_path, job):
    first_run = collect_sorted_tuples(job(spark, odd_data, str(tmp_path)))
    assert collect_sorted_tuples(job(spark, odd_data, str(tmp_path))) == first_run != []
