"""Tests that streaming jobs recover from crashes, upsert stored rows and are independent of arrival order."""

import os
from dataclasses import replace
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from coppice.queries import streams
from coppice.queries.expected import expected_sql
from coppice.queries.inputs import current_model
from coppice.runtime import cached, shared_folder, small_table
from coppice.sources import files
from coppice.sources.tables import STREAM_SCHEMAS, read_table, stream_table
from coppice.spec import FLOWER_SPEC
from coppice.streaming import common, logs, requests
from coppice.streaming.common import Schedule
from coppice.streaming.feeding import replay
from tests.odd_tables import timestamp_at, record
from tests.support import (
    assert_matches_sql,
    lose_the_disk,
    snapshot_file_mtimes,
    collect_sorted_tuples,
)

EARLY = datetime(2025, 3, 3, 10)
LATE = datetime(2026, 3, 3, 10)


def write_and_stream_requests(spark, input_dir, *arrivals):
    rows = [
        (request_id, None, "/predict", None, received_at, None, record())
        for request_id, received_at in arrivals
    ]
    small_table(spark, rows, STREAM_SCHEMAS["score_requests"]).coalesce(
        1
    ).write.parquet(str(input_dir), mode="append")
    return stream_table(spark, str(input_dir), "score_requests")


def run_outcome_counts(spark, data_dir):
    """Process all available requests in `data_dir` and return the hourly counts of successful requests."""
    counts_df = streams.stream_request_outcomes(
        spark, str(data_dir), str(data_dir / "out"), Schedule()
    )
    return collect_sorted_tuples(counts_df, "hour_start", "ok_requests")


def test_crash_between_sink_writes_preserves_exactly_once_output(
    spark, odd_data, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    job = partial(
        requests.start_record_scoring,
        model=current_model(spark, odd_data),
        spec=FLOWER_SPEC,
        output_dir=output_dir,
    )

    def fail_on_quarantine_write(batch_df, table, batch_id):
        if batch_id == 1 and table.endswith("quarantine"):
            raise OSError("the disk is gone")
        common.write_batch(batch_df, table, batch_id)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="the disk is gone"
    ):
        patched.setattr(requests, "write_batch", fail_on_quarantine_write)
        replay(spark, odd_data, ["score_requests"], output_dir, job, runs=3)
    assert (tmp_path / "scored_records/batch_id=1").exists()
    replay(spark, odd_data, ["score_requests"], output_dir, job, runs=3)
    assert_matches_sql(
        requests.read_scored_records(spark, output_dir),
        odd_data,
        expected_sql("stream_score_records"),
    )


def test_crash_during_partition_swap_preserves_stored_rows(
    spark, tmp_path, monkeypatch
):
    next_hour = EARLY.replace(hour=11)
    write_and_stream_requests(spark, tmp_path / "score_requests.parquet", (1, EARLY))
    run_outcome_counts(spark, tmp_path)
    write_and_stream_requests(
        spark, tmp_path / "score_requests.parquet", (2, next_hour)
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="the disk is gone"
    ):
        patched.setattr(files, "move", lose_the_disk)
        run_outcome_counts(spark, tmp_path)
    assert run_outcome_counts(spark, tmp_path) == [(EARLY, 1), (next_hour, 1)]


def test_late_request_updates_hourly_count_and_late_duplicate_is_ignored(
    spark, tmp_path
):
    counts = []
    for arrivals in [
        [(1, EARLY), (2, LATE)],
        [(3, EARLY.replace(minute=59))],
        [(1, EARLY)],
    ]:
        write_and_stream_requests(spark, tmp_path / "score_requests.parquet", *arrivals)
        counts.append(run_outcome_counts(spark, tmp_path))
    assert counts == [
        [(EARLY, 1), (LATE, 1)],
        [(EARLY, 2), (LATE, 1)],
        [(EARLY, 2), (LATE, 1)],
    ]
    written_rows = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out/hourly_outcomes")),
        "revision",
        "hour_start",
        "ok_requests",
    )
    assert written_rows == [(1, EARLY, 1), (1, LATE, 1), (2, EARLY, 2)]


def test_micro_batches_do_not_leak_files_in_shared_folder(spark, odd_data, tmp_path):
    shared_dir = shared_folder(spark)
    model = current_model(spark, odd_data)
    before = snapshot_file_mtimes(shared_dir)
    for request_id in range(3):
        requests_df = write_and_stream_requests(
            spark, tmp_path / "score_requests.parquet", (request_id, EARLY)
        )
        run_outcome_counts(spark, tmp_path)
        requests.start_service(
            requests_df, model, FLOWER_SPEC, str(tmp_path / "service")
        ).awaitTermination()
    assert snapshot_file_mtimes(shared_dir).keys() <= before.keys()


def test_reads_new_file_with_old_modification_time(spark, tmp_path):
    requests_dir = tmp_path / "score_requests.parquet"
    write_and_stream_requests(spark, requests_dir, (1, EARLY))
    run_outcome_counts(spark, tmp_path)
    processed_files = set(requests_dir.glob("part-*"))
    write_and_stream_requests(spark, requests_dir, (2, EARLY))
    [old_file] = set(requests_dir.glob("part-*")) - processed_files
    os.utime(old_file, (1e9, 1e9))
    assert run_outcome_counts(spark, tmp_path) == [(EARLY, 2)]


def test_multi_file_table_is_streamed_in_place_exactly_once(spark, odd_data, tmp_path):
    read_table(spark, odd_data, "csv_files").repartition(4).write.parquet(
        str(tmp_path / "csv_files.parquet")
    )
    for _ in range(2):
        ledger_df = streams.stream_file_intake(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert_matches_sql(ledger_df, odd_data, expected_sql("stream_file_intake"))
    assert sorted(path.name for path in (tmp_path / "out/quarantine").iterdir()) == [
        "batch_id=0",
        "batch_id=1",
    ]
    assert not (tmp_path / "out/landing").exists()


def test_hot_key_requests_are_deduplicated_before_shuffle(spark, tmp_path):
    requests_df = write_and_stream_requests(
        spark, tmp_path / "in", *[(1, EARLY)] * 30_000
    )
    query = requests.start_outcome_counts(
        requests_df, FLOWER_SPEC, str(tmp_path / "out")
    )
    query.awaitTermination()
    assert collect_sorted_tuples(
        requests.read_outcome_counts(spark, str(tmp_path / "out")), "ok_requests"
    ) == [(1,)]
    dropped_counts = [
        state.customMetrics.get("numDroppedDuplicateRows", 0)
        for state in query.lastProgress.stateOperators
    ]
    assert sum(dropped_counts) < 10


@pytest.mark.parametrize("runs", [1, 4])
def test_events_join_to_spans_regardless_of_arrival_order(
    spark, odd_data, tmp_path, runs
):
    output_dir = str(tmp_path)
    job = partial(logs.start_batch_traces, spec=FLOWER_SPEC, output_dir=output_dir)
    replay(spark, odd_data, ["service_logs", "trace_spans"], output_dir, job, runs)
    joined_df = logs.read_batch_traces(spark, output_dir)
    event_times = set(
        collect_sorted_tuples(joined_df.where(f"trace_id = '{'c' * 32}'"), "event_time")
    )
    assert event_times == {(timestamp_at(seconds=offset),) for offset in (-60, 0, 60)}
    assert_matches_sql(joined_df, odd_data, expected_sql("stream_batch_traces"))


def test_starting_query_preserves_session_config(spark, tmp_path):
    before = spark.conf.getAll
    requests.start_outcome_counts(
        write_and_stream_requests(spark, tmp_path / "in"),
        FLOWER_SPEC,
        str(tmp_path / "out"),
    ).awaitTermination()
    assert spark.conf.getAll == before


def test_watermark_evicts_old_request_state(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    schedule = Schedule(max_lateness="30 days")
    num_evicted = 0
    for arrivals in [[(1, EARLY), (1, EARLY), (2, LATE)], [(2, LATE)], [(3, EARLY)]]:
        query = requests.start_outcome_counts(
            write_and_stream_requests(spark, tmp_path / "in", *arrivals),
            FLOWER_SPEC,
            output_dir,
            schedule,
        )
        query.awaitTermination()
        num_evicted += sum(
            state.numRowsRemoved
            for progress in query.recentProgress
            for state in progress.stateOperators
        )
    assert collect_sorted_tuples(
        requests.read_outcome_counts(spark, output_dir), "hour_start", "ok_requests"
    ) == [(EARLY, 1), (LATE, 1)]
    assert num_evicted == 1


def test_watermark_evicts_join_state(spark, small_data, tmp_path):
    output_dir, queries = str(tmp_path), []

    def start_query(logs_df, spans_df, schedule):
        queries.append(
            logs.start_batch_traces(
                logs_df,
                spans_df,
                FLOWER_SPEC,
                output_dir,
                replace(schedule, max_lateness="1 day"),
            )
        )
        return queries[0]

    replay(
        spark,
        small_data,
        ["service_logs", "trace_spans"],
        output_dir,
        start_query,
        runs=1,
    )
    assert_matches_sql(
        logs.read_batch_traces(spark, output_dir),
        small_data,
        expected_sql("stream_batch_traces"),
    )
    assert all(state.numRowsRemoved for state in queries[0].lastProgress.stateOperators)


def test_rollout_service_caches_micro_batch_once_without_compression(
    spark, odd_data, tmp_path, monkeypatch
):
    compression_settings = []

    def spy_on_cached(df):
        compression_settings.append(
            df.sparkSession.conf.get("spark.sql.inMemoryColumnarStorage.compressed")
        )
        return cached(df)

    monkeypatch.setattr(requests, "cached", spy_on_cached)
    requests_df = write_and_stream_requests(
        spark, tmp_path / "calls", (1, EARLY), (2, LATE)
    )
    output_dir = str(tmp_path / "out")
    requests.start_rollout_service(
        requests_df, odd_data, FLOWER_SPEC, output_dir
    ).awaitTermination()
    assert compression_settings == ["false"]
    assert collect_sorted_tuples(
        requests.read_reply_ledger(spark, FLOWER_SPEC, output_dir), "request_id"
    ) == [(1,), (2,)]
