"""Incremental rescoring of a predictions table, partitioned by day, after a model change."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.operators.forest import Forest
from coppice.operators.requests import deduplicate_requests, ok_records, parse_payloads
from coppice.operators.scoring import score
from coppice.sources.upserts import UpsertTable
from coppice.spec import TableSpec


def _prediction_table(path: str) -> UpsertTable:
    return UpsertTable(path, key=["request_id", "record_no"], partition="received_day")


def read_predictions(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read each record's stored prediction, the ID of the model that produced it and the prediction it replaced."""
    schema = (
        f"request_id bigint, record_no int, model_id bigint, `{spec.label}` string, confidence double, "
        f"`replaced_{spec.label}` string, received_day date"
    )
    return _prediction_table(path).read(spark, schema)


def rescore(
    requests_df: DataFrame,
    model: Forest,
    spec: TableSpec,
    path: str,
    since: date | None = None,
    before: date | None = None,
) -> None:
    """Score requests received in ``[since, before)`` that ``model`` hasn't scored yet, and upsert the predictions.

    Already scored requests are filtered out before parsing, so a rerun is cheap and writes nothing.
    """

    def filter_date_range(df: DataFrame, date_col: str) -> DataFrame:
        df = df if since is None else df.where(F.col(date_col) >= F.lit(since))
        return df if before is None else df.where(F.col(date_col) < F.lit(before))

    stored_df = filter_date_range(
        read_predictions(requests_df.sparkSession, path, spec), "received_day"
    )
    # A request's records share a partition and are written together, so checking the first record is enough.
    scored_df = stored_df.where(
        (F.col("model_id") == model.model_id) & (F.col("record_no") == 0)
    )
    pending_df = deduplicate_requests(
        filter_date_range(requests_df, "received_at")
    ).join(scored_df, "request_id", "left_anti")
    replaced_col = f"replaced_{spec.label}"
    predictions_df = score(
        ok_records(parse_payloads(pending_df, spec.features), "received_at"),
        model,
        spec.features,
    ).select(
        "request_id",
        "record_no",
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        F.col("prediction").cast("string").alias(spec.label),
        "confidence",
        F.lit(None).cast("string").alias(replaced_col),
        F.col("received_at").cast("date").alias("received_day"),
    )
    _prediction_table(path).upsert(predictions_df, remember={replaced_col: spec.label})
