"""Tests for appending and reading service outputs without redundant processing of response bodies."""

import pytest
from pyspark.sql import functions as F

from coppice.runtime import cached, checkpoint
from coppice.sources import sinks
from coppice.sources.responses import read_responses, write_responses
from coppice.sources.service_outputs import ServiceOutputs
from coppice.spec import FLOWER_SPEC
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("repeats", [0, 2, 4])
def test_appends_only_new_responses_without_caching_bodies(
    spark, tmp_path, monkeypatch, repeats
):
    def make_responses(start, end, body):
        columns = {
            "received_at": F.lit("2025-03-03"),
            "model_id": F.col("id"),
            "status_code": F.lit(200),
        }
        return checkpoint(
            spark.range(start, end).withColumns(
                columns | {"request_id": F.col("id"), "response_json": body}
            )
        )

    outputs = ServiceOutputs(str(tmp_path), FLOWER_SPEC)
    cached_columns = []
    monkeypatch.setattr(
        sinks, "cached", lambda df: cached_columns.extend(df.columns) or cached(df)
    )
    monkeypatch.setattr(sinks, "_MAX_BROADCAST_KEYS", 3)
    outputs.record_replies(make_responses(0, 5, F.lit("old")))
    outputs.record_replies(make_responses(5 - repeats, 9, F.lit("new")))
    stored = collect_sorted_tuples(
        outputs.replies(spark), "request_id", "response_json"
    )
    assert stored == [
        (request_id, "old" if request_id < 5 else "new") for request_id in range(9)
    ]
    assert cached_columns == ["request_id"]


def test_response_bodies_round_trip_unchanged(spark, tmp_path):
    prediction_json = '{"species":"é🌸,\\"response\\":}","confidence":0.50}'
    rows = [
        (-1, prediction_json),
        (2, f"[{prediction_json},{prediction_json}]"),
        (3, "[]"),
    ]
    path = str(tmp_path / "responses")
    write_responses(
        spark.createDataFrame(rows, "request_id bigint, response_json string"), path
    )
    stored = sorted(read_responses(spark, path, "species").collect())
    assert [row[:2] for row in stored] == rows
    assert [row.answers for row in stored] == [
        [('é🌸,"response":}', 0.5)] * count for count in (1, 2, 0)
    ]
