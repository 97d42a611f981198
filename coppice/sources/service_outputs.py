"""Output tables of the scoring service, shared by batch and streaming jobs. Each request is written at most once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.operators.answers import responses, get_quarantined_requests
from coppice.operators.events import all_events
from coppice.runtime import concurrently
from coppice.sources.audit_log import append_events, read_events
from coppice.sources.responses import ResponseTable, read_responses
from coppice.sources.sinks import KeyedAppendTable, read_stored
from coppice.spec import TableSpec

_REPLY_SCHEMA = (
    "request_id bigint, model_id bigint, status_code int, response_json string"
)


@dataclass(frozen=True)
class ServiceOutputs:
    """The ``responses``, ``quarantine``, ``replies`` and ``audit`` tables in one directory, all partitioned by day."""

    folder: str
    spec: TableSpec

    def _append(
        self,
        df: DataFrame,
        name: str,
        sink_cls: type[KeyedAppendTable] = KeyedAppendTable,
        file_format: str = "parquet",
    ) -> None:
        dated_df = df.withColumn("received_day", F.col("received_at").cast("date"))
        sink_cls(
            f"{self.folder}/{name}", ["request_id"], "received_day", file_format
        ).append_new(dated_df, held=True)

    def record(self, processed_df: DataFrame) -> None:
        """Append the audit events, responses and quarantined requests that aren't already stored.

        ``processed_df`` is read several times, so cache or checkpoint it first.
        """
        write_fns = [
            lambda: self.log(all_events(processed_df, self.spec.features), held=True),
            lambda: self._append(
                responses(processed_df, "received_at"),
                "responses",
                ResponseTable,
                "json",
            ),
            lambda: self._append(get_quarantined_requests(processed_df), "quarantine"),
        ]
        concurrently(processed_df.sparkSession, lambda write_fn: write_fn(), write_fns)

    def record_replies(self, df: DataFrame) -> None:
        """Append the status code and body of each request with no stored reply, regardless of outcome.

        Cache or checkpoint ``df`` first.
        """
        self._append(
            df.select(
                "request_id", "received_at", "model_id", "status_code", "response_json"
            ),
            "replies",
        )

    def log(self, events_df: DataFrame, held: bool = False) -> None:
        """Append events that aren't already in the audit log. See :meth:`KeyedAppendTable.append_new` for ``held``."""
        append_events(events_df, f"{self.folder}/audit", held)

    def responses(self, spark: SparkSession) -> DataFrame:
        """Read the stored ``response_json`` and ``answers`` of successful requests."""
        return read_responses(spark, f"{self.folder}/responses", self.spec.label)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Read the ``endpoint`` and ``outcome`` of quarantined requests."""
        schema = "request_id bigint, endpoint string, outcome string"
        return read_stored(spark, f"{self.folder}/quarantine", schema).drop(
            "received_day"
        )

    def replies(self, spark: SparkSession) -> DataFrame:
        """Read the stored replies."""
        return read_stored(spark, f"{self.folder}/replies", _REPLY_SCHEMA).drop(
            "received_day"
        )

    def events(self, spark: SparkSession) -> DataFrame:
        """Read the audit log events from all runs."""
        return read_events(spark, f"{self.folder}/audit", self.spec)
