"""Responses stored as JSON Lines: ``{"request_id": 7, "response": <object or array>}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from coppice.sources.publishing import publish
from coppice.sources.sinks import KeyedAppendTable, read_stored

_OPENING = '{"request_id":'
_SEPARATOR = ',"response":'
_CLOSING = "}"


def _to_json_lines(responses_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    line = F.concat(
        F.lit(_OPENING),
        "request_id",
        F.lit(_SEPARATOR),
        "response_json",
        F.lit(_CLOSING),
    )
    return responses_df.select(line.alias("line"), *passthrough_cols)


class ResponseTable(KeyedAppendTable):
    """Append-only response table shared across runs, in the same line format as :func:`write_responses`."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(_to_json_lines(df, self.partition)).format("text")


def write_responses(responses_df: DataFrame, path: str) -> None:
    """Publish a directory with one line per ``(request_id, response_json)``, replacing any previous output."""
    publish(responses_df.sparkSession, path, _to_json_lines(responses_df).write.text)


def parse_answers(response_col: str, label: str) -> Column:
    """Parse a JSON response column into an array of predictions. A single object becomes a one-element array."""
    return F.from_json(
        response_col, f"array<struct<`{label}`: string, confidence: double>>"
    )


def read_responses(spark: SparkSession, path: str, label: str) -> DataFrame:
    """Read responses as ``request_id``, ``response_json`` and the parsed ``answers``.

    Each response body is extracted as a substring so that it is parsed only once.
    """
    lines_df = read_stored(spark, path, "value string", "text").where(
        F.col("value") != ""
    )
    prefix = F.substring_index("value", _SEPARATOR, 1)
    body_offset = F.length(prefix) + len(_SEPARATOR)
    responses_df = lines_df.select(
        F.substr(prefix, F.lit(len(_OPENING) + 1))
        .try_cast("bigint")
        .alias("request_id"),
        F.substr(
            "value", body_offset + 1, F.length("value") - body_offset - len(_CLOSING)
        ).alias("response_json"),
    )
    return responses_df.withColumn("answers", parse_answers("response_json", label))
