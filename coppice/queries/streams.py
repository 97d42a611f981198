"""Streaming jobs. Each returns the contents of its sinks after the query stops.

By default, a job replays the stored tables as streams, with a restart midway. If ``schedule`` is given, it
instead ingests new files from the table directories, resuming from the checkpoint in ``output_dir``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coppice.operators.requests import ENDPOINTS
from coppice.plans import serving
from coppice.queries.inputs import current_model, load_or_train_model
from coppice.runtime import run_folder
from coppice.sources.tables import read_table
from coppice.spec import FLOWER_SPEC
from coppice.streaming import labelled, logs, requests
from coppice.streaming.common import Schedule
from coppice.streaming.feeding import run_streaming_job, replay


def serve_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Serve a request stream, training the model on first startup and reloading it on restart."""
    output_dir = run_folder(spark, output_dir)

    def start_query(request_stream: DataFrame, schedule: Schedule) -> StreamingQuery:
        model = load_or_train_model(spark, data_dir, f"{output_dir}/model").model
        return requests.start_service(
            request_stream, model, FLOWER_SPEC, output_dir, schedule
        )

    run_streaming_job(
        spark, data_dir, ["score_requests"], output_dir, start_query, schedule
    )
    return requests.read_service_ledger(spark, FLOWER_SPEC, output_dir).select(
        "request_id",
        "endpoint",
        "outcome",
        F.size("answers").alias("answers"),
        "answers.species",
        F.col("answers.confidence").alias("confidences"),
        "event_name",
    )


def serve_by_rollout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Respond to every incoming request, even during rollouts, model unavailability and ``prepare`` failures."""
    output_dir = run_folder(spark, output_dir)
    service_kwargs = {
        "registry_dir": data_dir,
        "spec": FLOWER_SPEC,
        "output_dir": output_dir,
        "prepare": prepare,
    }
    run_streaming_job(
        spark,
        data_dir,
        ["score_requests"],
        output_dir,
        partial(requests.start_rollout_service, **service_kwargs),
        schedule,
    )
    return requests.read_reply_ledger(spark, FLOWER_SPEC, output_dir)


def backfill_and_reconcile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backfill_before: date = date(2025, 3, 12),
    stream_since: date = date(2025, 3, 9),
) -> DataFrame:
    """Backfill historical requests, cut over to an overlapping stream and reconcile output counts per request."""
    output_dir, model = run_folder(spark, output_dir), current_model(spark, data_dir)
    raw_requests = read_table(spark, data_dir, "score_requests")
    received_at = F.col("received_at")
    for endpoint in ENDPOINTS:
        serving.serve(
            raw_requests.where(received_at < F.lit(backfill_before)),
            model,
            FLOWER_SPEC,
            output_dir,
            [endpoint],
        )

    def start_query(request_stream: DataFrame, schedule: Schedule) -> StreamingQuery:
        recent_requests = request_stream.where(received_at >= F.lit(stream_since))
        return requests.start_service(
            recent_requests, model, FLOWER_SPEC, output_dir, schedule
        )

    replay(spark, data_dir, ["score_requests"], output_dir, start_query, runs=1)
    return (
        serving.reconcile(raw_requests, FLOWER_SPEC, output_dir)
        .select("*", "answers.species")
        .drop("answers")
    )


def stream_score_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Score the records of incoming requests with the current model and append the predictions."""
    output_dir = run_folder(spark, output_dir)
    model = current_model(spark, data_dir)
    start_query = partial(
        requests.start_record_scoring,
        model=model,
        spec=FLOWER_SPEC,
        output_dir=output_dir,
    )
    run_streaming_job(
        spark, data_dir, ["score_requests"], output_dir, start_query, schedule
    )
    return requests.read_scored_records(spark, output_dir)


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Count incoming requests by hour, endpoint and outcome, updating the counts for late-arriving data."""
    output_dir = run_folder(spark, output_dir)
    start_query = partial(
        requests.start_outcome_counts, spec=FLOWER_SPEC, output_dir=output_dir
    )
    run_streaming_job(
        spark, data_dir, ["score_requests"], output_dir, start_query, schedule
    )
    return requests.read_outcome_counts(spark, output_dir)


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Ingest incoming files that pass all checks into the training table; report rejection reasons for the rest."""
    output_dir = run_folder(spark, output_dir)
    start_query = partial(
        labelled.start_file_intake, spec=FLOWER_SPEC, output_dir=output_dir
    )
    run_streaming_job(spark, data_dir, ["csv_files"], output_dir, start_query, schedule)
    return labelled.read_intake_ledger(spark, output_dir)


def stream_running_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Track the current model's running accuracy per site over the specimen stream."""
    output_dir = run_folder(spark, output_dir)
    model = current_model(spark, data_dir)
    start_query = partial(
        labelled.start_running_accuracy,
        model=model,
        spec=FLOWER_SPEC,
        group="site",
        output_dir=output_dir,
    )
    run_streaming_job(spark, data_dir, ["specimens"], output_dir, start_query, schedule)
    return labelled.read_running_accuracy(spark, "site", output_dir)


def stream_prediction_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Aggregate daily prediction counts and confidence per species from the log stream."""
    output_dir = run_folder(spark, output_dir)
    start_query = partial(
        logs.start_prediction_mix, spec=FLOWER_SPEC, output_dir=output_dir
    )
    run_streaming_job(
        spark, data_dir, ["service_logs"], output_dir, start_query, schedule
    )
    return logs.read_prediction_mix(spark, FLOWER_SPEC, output_dir)


def stream_batch_traces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Join incoming batch events to their trace spans, the only source of the model attributes."""
    output_dir = run_folder(spark, output_dir)
    start_query = partial(
        logs.start_batch_traces, spec=FLOWER_SPEC, output_dir=output_dir
    )
    run_streaming_job(
        spark,
        data_dir,
        ["service_logs", "trace_spans"],
        output_dir,
        start_query,
        schedule,
    )
    return logs.read_batch_traces(spark, output_dir)
