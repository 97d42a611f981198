"""Jobs that validate, score and audit captured requests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.operators import answers, events, faults, requests, traffic
from coppice.operators.requests import (
    BATCH,
    ENDPOINTS,
    FAILED,
    OK,
    REJECTED,
    SINGLE,
    ok_records,
)
from coppice.operators.scoring import score, score_by_model_id, with_rollout
from coppice.plans import serving
from coppice.plans.acceptance import check_scoring
from coppice.plans.deployments import report_rollouts
from coppice.plans.rescoring import read_predictions, rescore
from coppice.plans.training import train_and_save
from coppice.queries.inputs import (
    clean_specimens,
    current_model,
    parsed_requests,
    load_or_train_model,
)
from coppice.runtime import run_folder
from coppice.sources.audit_log import append_events, read_events
from coppice.sources.registry import ModelRegistry
from coppice.sources.responses import read_responses, write_responses
from coppice.sources.sinks import store
from coppice.sources.tables import read_table
from coppice.spec import FLOWER_SPEC, FEATURE_COLUMNS, SPECIMEN_SPEC


def _score_requests(
    spark: SparkSession, data_dir: str, endpoints: Sequence[str]
) -> DataFrame:
    ok_requests = parsed_requests(spark, data_dir, endpoints, [OK])
    return answers.score_requests(
        ok_requests, current_model(spark, data_dir), "species"
    )


def _batch_predictions(scored: DataFrame, *leading_cols: str) -> DataFrame:
    batch_size = F.array_size("answers").alias("batch_size")
    confidences = F.col("answers.confidence").alias("confidences")
    return scored.select(*leading_cols, batch_size, "answers.species", confidences)


def _append_and_read_events(
    new_events: DataFrame, names: Sequence[str], output_dir: str | None
) -> DataFrame:
    """Append events to the audit log and read back all events whose name is in ``names``."""
    spark = new_events.sparkSession
    path = f"{run_folder(spark, output_dir)}/audit"
    append_events(new_events, path)
    return (
        read_events(spark, path, FLOWER_SPEC)
        .where(F.col("event_name").isin(*names))
        .select(*new_events.columns)
    )


def _serve(
    spark: SparkSession, data_dir: str, endpoint: str, output_dir: str | None
) -> DataFrame:
    output_dir = run_folder(spark, output_dir)
    model = load_or_train_model(spark, data_dir, f"{output_dir}/model").model
    return serving.serve(
        read_table(spark, data_dir, "score_requests"),
        model,
        FLOWER_SPEC,
        output_dir,
        [endpoint],
    )


def parse_single_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four features from each single-record request, or mark it invalid."""
    return requests.single_records(parsed_requests(spark, data_dir, [SINGLE]))


def record_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors in rejected requests by record and field."""
    return faults.list_faults(parsed_requests(spark, data_dir, outcomes=[REJECTED]))


def error_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status code and JSON error body for each rejected or failed request."""
    return answers.build_error_responses(
        parsed_requests(spark, data_dir, outcomes=[REJECTED, FAILED]), FEATURE_COLUMNS
    )


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's validation outcome and invalid records."""
    return faults.summarize_batch_validation(parsed_requests(spark, data_dir, [BATCH]))


def explode_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode batches that pass validation into one row per record, with its position."""
    return requests.explode_records(
        parsed_requests(spark, data_dir, [BATCH], [OK, FAILED])
    )


def caller_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each caller's requests and records by endpoint and outcome."""
    return traffic.caller_outcomes(parsed_requests(spark, data_dir))


def approx_distinct_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of records and callers, per day and overall."""
    return traffic.distinct_inputs(parsed_requests(spark, data_dir), FEATURE_COLUMNS)


def collect_batch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's predictions for each ``OK`` batch as arrays in record order."""
    return _batch_predictions(_score_requests(spark, data_dir, [BATCH]), "request_id")


def write_response_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score ``OK`` requests with the current model, write the JSON responses and read them back."""
    path = f"{run_folder(spark, output_dir)}/response_export"
    write_responses(
        answers.responses(_score_requests(spark, data_dir, ENDPOINTS)), path
    )
    is_array = F.col("response_json").startswith("[").alias("is_array")
    return read_responses(spark, path, "species").select(
        "request_id", is_array, F.size("answers").alias("answers"), "response_json"
    )


def prediction_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each single-record request scored by the current model and return the stored events."""
    scored = _score_requests(spark, data_dir, [SINGLE])
    logged_events = _append_and_read_events(
        events.prediction_events(scored), [events.PREDICTION], output_dir
    )
    return logged_events.select(
        "request_id",
        "event_name",
        "trace_id",
        "event_time",
        "input.*",
        "result.*",
        "latency_ms",
        "status",
    )


def batch_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each non-empty ``OK`` batch and return the stored events."""
    new_events = events.batch_events(
        parsed_requests(spark, data_dir, [BATCH]), FEATURE_COLUMNS
    )
    return _append_and_read_events(new_events, [events.BATCH_PREDICTION], output_dir)


def error_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each request that passes validation but contains NaN or infinity, and return the stored events."""
    new_events = events.error_events(
        parsed_requests(spark, data_dir, outcomes=[FAILED]), FEATURE_COLUMNS
    )
    return _append_and_read_events(
        new_events, [events.PREDICTION_ERROR, events.BATCH_PREDICTION_ERROR], output_dir
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the previous and current models' predictions on captured requests."""
    current, previous = ModelRegistry.read(spark, data_dir).newest(2)
    return traffic.compare_models(
        parsed_requests(spark, data_dir), previous, current, "species"
    )


def least_confident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 100 lowest-confidence request records per predicted species for manual labelling."""
    scored = score(
        ok_records(parsed_requests(spark, data_dir)), current_model(spark, data_dir)
    )
    low_confidence_records = traffic.least_confident(
        scored, ["request_id", "record_no"], limit=100
    )
    return low_confidence_records.select(
        F.col("prediction").alias("species"),
        "doubt_rank",
        "request_id",
        "record_no",
        "confidence",
        *FEATURE_COLUMNS,
    )


def score_by_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each single-record request with the model deployed when it was received."""
    models = ModelRegistry.read(spark, data_dir).complete()
    records = ok_records(parsed_requests(spark, data_dir, [SINGLE]), "received_at")
    routed = with_rollout(
        records,
        read_table(spark, data_dir, "rollouts"),
        [model.model_id for model in models],
    )
    return score_by_model_id(routed, models, FEATURE_COLUMNS).select(
        "request_id",
        "rollout_id",
        "model_id",
        "model_loaded",
        F.col("prediction").alias("species"),
        "confidence",
    )


def rollout_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of each deployment's active period, model quality and request outcomes."""
    rollouts = read_table(spark, data_dir, "rollouts")
    models = ModelRegistry.read(spark, data_dir).among(rollouts).complete()
    labelled = clean_specimens(spark, data_dir)
    parsed = parsed_requests(spark, data_dir)
    report = report_rollouts(rollouts, models, labelled, parsed, SPECIMEN_SPEC)
    return store(report, f"{run_folder(spark, output_dir)}/rollout_report")


def rescore_and_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    changed_on: date = date(2025, 3, 12),
    redo_since: date = date(2025, 3, 9),
) -> DataFrame:
    """Write the previous model's predictions, then upsert the current model's predictions for recent days.

    The previous model scores requests before ``changed_on``; the current one scores those from ``redo_since`` on.
    The upsert is idempotent and runs twice to simulate a retry after an interruption.
    """
    path = f"{run_folder(spark, output_dir)}/answers"
    raw_requests = read_table(spark, data_dir, "score_requests")
    current, previous = ModelRegistry.read(spark, data_dir).newest(2)
    rescore(raw_requests, previous, FLOWER_SPEC, path, before=changed_on)
    rescore(raw_requests, current, FLOWER_SPEC, path, since=redo_since)
    rescore(raw_requests, current, FLOWER_SPEC, path, since=redo_since)
    return read_predictions(spark, path, FLOWER_SPEC).drop("received_day")


def serve_single_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve all single-record requests: load or train the model, then validate, score, quarantine and log."""
    scored = _serve(spark, data_dir, SINGLE, output_dir).withColumn(
        "answer", F.get("answers", 0)
    )
    return scored.select("request_id", "outcome", "answer.*")


def serve_batch_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve all batch requests, scoring either all or none of each batch's records."""
    return _batch_predictions(
        _serve(spark, data_dir, BATCH, output_dir), "request_id", "outcome"
    )


def scoring_acceptance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a new model, then run acceptance checks on the captured requests and golden specimens."""
    df = clean_specimens(spark, data_dir)
    model = train_and_save(df, SPECIMEN_SPEC, f"{run_folder(spark, output_dir)}/model")
    return check_scoring(
        model,
        read_table(spark, data_dir, "score_requests"),
        df.where("golden"),
        FLOWER_SPEC,
    )
