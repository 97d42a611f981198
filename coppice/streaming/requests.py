"""Streaming jobs that run the scoring service on captured API requests."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coppice.operators.answers import (
    BROKEN,
    STATUS_CODES,
    score_by_rollout,
    score_requests,
    get_quarantined_requests,
    with_response,
)
from coppice.operators.events import UNHANDLED_EXCEPTION, all_events, exception_events
from coppice.operators.forest import Forest
from coppice.operators.requests import (
    BATCH,
    ENDPOINTS,
    OK,
    SINGLE,
    has_outcome,
    ok_records,
    parse_payloads,
)
from coppice.operators.scoring import score
from coppice.operators.traffic import hourly_outcomes
from coppice.plans.serving import logging_breakdown
from coppice.runtime import cached
from coppice.sources.registry import ModelRegistry
from coppice.sources.responses import parse_answers
from coppice.sources.service_outputs import ServiceOutputs
from coppice.sources.upserts import UpsertTable
from coppice.sources.tables import read_table
from coppice.spec import TableSpec
from coppice.streaming.common import (
    Schedule,
    deduplicate_stream,
    start_query,
    start_upserts,
    write_batch,
)


def _parse_unique_requests(
    calls: DataFrame, spec: TableSpec, schedule: Schedule, *extra_cols: str
) -> DataFrame:
    """Deduplicate and parse requests. The deduplication shuffle also parallelizes micro-batches with few files."""
    requests_df = calls.select(
        "request_id", "endpoint", "received_at", "payload", *extra_cols
    )
    requests_df = requests_df.where(F.col("endpoint").isin(*ENDPOINTS))
    return parse_payloads(
        deduplicate_stream(requests_df, "request_id", "received_at", schedule),
        spec.features,
    )


def start_service(
    calls: DataFrame,
    model: Forest,
    spec: TableSpec,
    output_dir: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Score requests and write them to :class:`ServiceOutputs`, skipping any already written by a batch run.

    A bad request never stops the job. If scoring fails for a whole micro-batch, the error is logged and the query
    fails; a restart retries that micro-batch.
    """
    outputs = ServiceOutputs(output_dir, spec)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(score_requests(batch_df, model, spec.label)) as scored_df:
            with logging_breakdown(batch_df, outputs):
                scored_df.count()
            outputs.record(scored_df)

    return start_query(
        _parse_unique_requests(calls, spec, schedule, "trace_id", "answered_at"),
        process_batch,
        output_dir,
        schedule,
    )


def read_service_ledger(
    spark: SparkSession, spec: TableSpec, output_dir: str
) -> DataFrame:
    """Return the outcome, predictions and event for each request processed by :func:`start_service`."""
    outputs = ServiceOutputs(output_dir, spec)
    responses_df = outputs.responses(spark).select(
        "request_id",
        F.when(F.col("response_json").startswith("["), BATCH)
        .otherwise(SINGLE)
        .alias("endpoint"),
        F.lit(OK).alias("outcome"),
        "answers",
    )
    quarantined_df = outputs.quarantine(spark).withColumn("answers", F.array())
    events_df = (
        outputs.events(spark)
        .where(F.col("event_name") != UNHANDLED_EXCEPTION)
        .select("request_id", "event_name")
    )
    return responses_df.unionByName(quarantined_df).join(
        events_df, "request_id", "left"
    )


def start_rollout_service(
    calls: DataFrame,
    registry_dir: str,
    spec: TableSpec,
    output_dir: str,
    schedule: Schedule = Schedule(),
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Write one response per request, using the model deployed when it arrived, or a 503 if there was none.

    Rollouts and models are reloaded for every micro-batch, so a rollout needs no restart. ``prepare`` can apply
    custom steps to the parsed requests with :func:`~coppice.operators.answers.run_step_with_error_capture`; a
    request that fails such a step gets a 500 and an ``unhandled_exception`` event.
    """
    outputs = ServiceOutputs(output_dir, spec)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        rollouts_df = read_table(batch_df.sparkSession, registry_dir, "rollouts")
        models = (
            ModelRegistry.read(batch_df.sparkSession, registry_dir)
            .among(rollouts_df)
            .complete()
        )
        batch_df = batch_df.withColumn("breakdown", F.lit(None).cast("string"))
        prepared_df = prepare(batch_df)
        # Cache a second copy of the micro-batch only if there are custom steps, since they may have side effects.
        with (
            nullcontext(batch_df) if prepared_df is batch_df else cached(prepared_df)
        ) as requests_df:
            with cached(
                score_by_rollout(requests_df, rollouts_df, models, spec.label)
            ) as scored_df:
                with logging_breakdown(requests_df, outputs):
                    scored_df.count()
                outputs.record_replies(with_response(scored_df, spec.features))
                errors_df = exception_events(
                    scored_df.where(has_outcome(BROKEN)), F.col("breakdown")
                )
                outputs.log(
                    all_events(scored_df, spec.features).unionByName(
                        errors_df, allowMissingColumns=True
                    )
                )

    return start_query(
        _parse_unique_requests(calls, spec, schedule, "trace_id", "answered_at"),
        process_batch,
        output_dir,
        schedule,
    )


def read_reply_ledger(
    spark: SparkSession, spec: TableSpec, output_dir: str
) -> DataFrame:
    """Return each response written by :func:`start_rollout_service` with its predictions, event and error context."""
    outputs = ServiceOutputs(output_dir, spec)
    parsed_response = F.when(
        F.col("status_code") == STATUS_CODES[OK],
        parse_answers("response_json", spec.label),
    )
    predictions = parsed_response[spec.label].alias(spec.label)
    trace_id = F.when(
        F.col("event_name") == UNHANDLED_EXCEPTION, F.col("trace_id")
    ).alias("trace_id")
    responses_df = outputs.replies(spark).select(
        "request_id", "model_id", "status_code", predictions
    )
    return responses_df.join(outputs.events(spark), "request_id", "left").select(
        "request_id",
        "model_id",
        "status_code",
        "event_name",
        spec.label,
        "request_path",
        trace_id,
    )


def start_record_scoring(
    calls: DataFrame,
    model: Forest,
    spec: TableSpec,
    output_dir: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Append scored records from valid requests to ``scored_records``, and other requests to ``record_quarantine``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as requests_df:
            scored_df = score(
                ok_records(requests_df, "received_at"), model, spec.features
            ).select(
                "request_id",
                "record_no",
                "received_at",
                F.col("prediction").alias(spec.label),
                "confidence",
            )
            write_batch(scored_df, f"{output_dir}/scored_records", batch_id)
            write_batch(
                get_quarantined_requests(requests_df),
                f"{output_dir}/record_quarantine",
                batch_id,
            )

    return start_query(
        _parse_unique_requests(calls, spec, schedule),
        process_batch,
        output_dir,
        schedule,
    )


def read_scored_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records scored so far by :func:`start_record_scoring`."""
    return spark.read.parquet(f"{output_dir}/scored_records").drop("batch_id")


def _outcome_table(output_dir: str) -> UpsertTable:
    return UpsertTable(
        f"{output_dir}/hourly_outcomes",
        key=["hour_start", "endpoint"],
        partition="month",
    )


def start_outcome_counts(
    calls: DataFrame, spec: TableSpec, output_dir: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Upsert outcome counts into ``hourly_outcomes``. A late request updates the hour in which it was received."""
    counts_df = hourly_outcomes(_parse_unique_requests(calls, spec, schedule))
    with_month_df = counts_df.withColumn(
        "month", F.trunc(F.col("hour_start").cast("date"), "month")
    )
    return start_upserts(
        with_month_df, _outcome_table(output_dir), output_dir, schedule
    )


def read_outcome_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current counts written by :func:`start_outcome_counts`."""
    schema = (
        "hour_start timestamp_ntz, endpoint string, "
        "ok_requests bigint, rejected_requests bigint, failed_requests bigint, ok_records bigint"
    )
    return _outcome_table(output_dir).read(spark, schema).drop("month")
