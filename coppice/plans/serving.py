"""Batch request scoring and output reconciliation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.operators.answers import score_requests, with_response
from coppice.operators.events import exception_events
from coppice.operators.forest import Forest
from coppice.operators.requests import (
    ENDPOINTS,
    OK,
    REJECTED,
    has_outcome,
    parse_raw_payloads,
    parse_requests,
)
from coppice.runtime import checkpoint
from coppice.sources.service_outputs import ServiceOutputs
from coppice.spec import TableSpec


@contextmanager
def logging_breakdown(parsed: DataFrame, outputs: ServiceOutputs) -> Iterator[None]:
    """On failure, log an exception event for each pending request and re-raise. Retries do not duplicate events."""
    try:
        yield
    except Exception as error:
        error_message = f"{type(error).__name__}: {str(error).strip()}".splitlines()[0]
        outputs.log(
            exception_events(parsed.where(has_outcome(OK)), F.lit(error_message))
        )
        raise


def serve(
    raw_requests: DataFrame,
    model: Forest | None,
    spec: TableSpec,
    output_dir: str,
    endpoints: Sequence[str] = ENDPOINTS,
) -> DataFrame:
    """Deduplicate and score requests, returning them with ``outcome`` and ``answers`` columns.

    Only new requests are appended to the :class:`ServiceOutputs` in ``output_dir``; existing rows are preserved.
    """
    parsed = parse_requests(raw_requests, spec.features, endpoints)
    outputs = ServiceOutputs(output_dir, spec)
    scored = score_requests(parsed, model, spec.label)
    with logging_breakdown(parsed, outputs):
        checkpointed = checkpoint(scored)
    outputs.record(checkpointed)
    return checkpointed


def reconcile(raw_requests: DataFrame, spec: TableSpec, output_dir: str) -> DataFrame:
    """Return each request's ``answers`` and its counts of stored ``responses``, ``rejections`` and ``audit_events``.

    Rows are counted rather than joined, so a missing row shows as 0 and a duplicate as 2. Stored rows with no
    matching captured request have a null ``endpoint``.
    """
    spark = raw_requests.sparkSession
    outputs = ServiceOutputs(output_dir, spec)
    combined = parse_requests(raw_requests, spec.features).select(
        "request_id", "endpoint", "outcome"
    )
    output_tables = {
        "responses": outputs.responses(spark).select("request_id", "answers"),
        "rejections": outputs.quarantine(spark)
        .where(has_outcome(REJECTED))
        .select("request_id"),
        "audit_events": outputs.events(spark).select("request_id"),
    }
    for name, df in output_tables.items():
        combined = combined.unionByName(
            df.withColumn(name, F.lit(1)), allowMissingColumns=True
        )
    return combined.groupBy("request_id").agg(
        *[F.max(name).alias(name) for name in ("endpoint", "outcome")],
        *[F.count(name).cast("int").alias(name) for name in output_tables],
        F.max("answers").alias("answers"),
    )


def score_payloads(payloads: DataFrame, model: Forest, label_col: str) -> DataFrame:
    """Add ``status_code`` and ``response_json`` to raw request payloads, with no shuffle or audit logging."""
    scored = score_requests(
        parse_raw_payloads(payloads, model.features), model, label_col
    )
    return with_response(scored, model.features).select(
        *payloads.columns, "status_code", "response_json"
    )
