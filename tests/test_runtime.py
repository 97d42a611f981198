"""Tests for scratch directories, size limits and the query plan properties that jobs rely on at scale."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from coppice.operators.deliveries import resolve_sources
from coppice.operators.labels import decode_labels, encode_labels
from coppice.plans.change_report import build_change_report_data
from coppice.queries.catalog import jobs
from coppice.runtime import (
    TooLargeError,
    collect_bounded,
    checkpoint,
    run_folder,
    session_settings,
    shared_folder,
)
from coppice.sources.tables import read_repartitioned, read_table
from coppice.spec import FLOWER_SPEC, SplitSettings, TableSpec
from tests.support import get_final_plan, force_many_splits

SKEW_JOIN_TEST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert checkpoint(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert run_folder(spark).startswith(checkpoint_dir)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooLargeError):
        collect_bounded(spark.range(6), 5, "rows")


@pytest.mark.parametrize("features", [(), ("x", "x"), ("label",), ("a.b",)])
def test_table_spec_rejects_invalid_features(features):
    with pytest.raises(ValueError):
        TableSpec(features, "label")


def test_holdout_size_has_no_rounding_error():
    assert SplitSettings(0.07).test_rows(100) == 7


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("infer_csv_types", 0),
        ("profile_csv_files", 0),
        ("class_probabilities", 0),
        ("check_golden_specimens", 0),
        ("stratified_split", 0),
        ("check_lot_values", 1),
        ("record_errors", 1),
        ("collect_batch_results", 1),
        ("replay_logged_predictions", 1),
        ("compare_models", 2),
        ("caller_outcomes", 2),
        ("check_logged_predictions", 2),
        ("hourly_service_report", 3),
    ],
)
def test_job_plan_has_single_scan_and_expected_shuffle_count(
    spark, small_data, name, shuffles
):
    plan = get_final_plan(jobs()[name](spark, small_data))
    assert plan.count("FileScan") == 1
    assert plan.count("ShuffleQueryStage") == shuffles
    assert plan.count("ArrowEvalPython") <= 1


def test_large_requests_table_drops_payloads_before_shuffle(spark, small_data):
    with force_many_splits(spark):
        plan = get_final_plan(jobs()["caller_outcomes"](spark, small_data))
    post_shuffle_plan, _ = plan.rsplit("Exchange", 1)
    assert "payload" not in post_shuffle_plan
    assert "(records#" not in post_shuffle_plan


def test_repartitions_only_when_scan_underutilizes_cores(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    has_multiple_cores = spark.sparkContext.defaultParallelism > 1
    assert (
        "Exchange" in get_final_plan(read_repartitioned(spark, data_dir, "csv_files"))
    ) == has_multiple_cores
    with force_many_splits(spark):
        assert "Exchange" not in get_final_plan(
            read_repartitioned(spark, data_dir, "csv_files")
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(jobs()["explode_batches"](spark, small_data))
    assert "EqualTo(endpoint,/predict_batch)" in plan
    assert (
        "ReadSchema: struct<request_id:bigint,endpoint:string,payload:string>" in plan
    )


def test_least_confident_records_applies_partial_limit_before_shuffle(
    spark, small_data
):
    assert "100, Partial" in get_final_plan(
        jobs()["least_confident_records"](spark, small_data)
    )


def test_skewed_join_partitions_are_split_when_broadcast_is_disabled(spark):
    skewed_key = F.when(F.rand(1) < 0.4, "0").otherwise(F.col("id").cast("string"))
    skewed_df = spark.range(100_000, numPartitions=8).select(
        F.md5(F.col("id").cast("string")).alias("dataset_id"), skewed_key.alias("name")
    )
    dictionary_df = spark.range(100_000).select(
        F.col("id").cast("int").alias("class_code"),
        F.col("id").cast("string").alias("label"),
    )
    with session_settings(spark, SKEW_JOIN_TEST_CONF):
        decoded_df = decode_labels(
            encode_labels(skewed_df, "name", dictionary_df), dictionary_df, "again"
        )
        assert get_final_plan(decoded_df).count("skew=true") == 2
        datasets_df = skewed_df.select(
            "dataset_id", F.array("name").alias("search_paths")
        )
        assert "skew=true" in get_final_plan(
            resolve_sources(
                datasets_df, dictionary_df.select(F.col("label").alias("file_path"))
            )
        )


def test_change_report_handles_skew_in_both_dataset_joins(spark, worked_data):
    runs_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS run_id",
        "if(id % 3 = 0, 1, id) AS dataset_id",
        "md5(string(id)) AS branch_name",
        "TIMESTAMP_NTZ '2025-03-09' AS finished_at",
        "'' AS file_text",
    )
    columns = (
        "id AS dataset_id",
        "array('good') AS search_paths",
        "3L AS expected_rows",
    )
    datasets_df = spark.range(60_000).selectExpr(*columns)
    with session_settings(spark, SKEW_JOIN_TEST_CONF):
        report_df = build_change_report_data(
            runs_df,
            checkpoint(datasets_df),
            read_table(spark, worked_data, "csv_files"),
            FLOWER_SPEC,
        )
        joins = [
            line
            for line in get_final_plan(report_df).splitlines()
            if "SortMergeJoin" in line and "dataset_id" in line
        ]
    assert len(joins) == 2 and all("skew=true" in join for join in joins)


@pytest.mark.parametrize(
    "name", ["scan_first_existing", "validate_datasets", "change_reports"]
)
def test_parses_only_resolved_source_files(spark, small_data, name):
    if name == "change_reports":
        tables = [
            read_table(spark, small_data, table)
            for table in ("metric_files", "datasets", "csv_files")
        ]
        result_df = build_change_report_data(*tables, FLOWER_SPEC)
    else:
        result_df = jobs()[name](spark, small_data)
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("split(regexp_replace(file_text") < plan.rindex(
        "Join LeftSemi, (file_path"
    )
