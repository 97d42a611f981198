"""Tests that CLI commands work on a user-supplied table and return the correct exit codes."""

import json
import re
from datetime import datetime
from pathlib import Path

import pytest

from coppice.cli import main
from coppice.queries.catalog import jobs
from coppice.runtime import small_table
from coppice.sources.tables import STREAM_SCHEMAS
from tests.support import read_json_lines

COLUMN_ARGS = "--features width height --label kind"
SMALL_FOREST_ARGS = "--trees 5 --depth 3"


@pytest.fixture
def run(spark, tmp_path):
    rows = [
        f"{width + index % 3},{index % 7},{kind}"
        for width, kind in [(1, "narrow"), (9, "wide")]
        for index in range(30)
    ]
    (tmp_path / "boxes.csv").write_text("\n".join(["width,height,kind", *rows]))
    return lambda command: main(command.replace("@", f"{tmp_path}/").split(), spark)


def test_validate_and_profile(run, capsys):
    assert (
        run(
            f"validate @absent.csv @boxes.csv {COLUMN_ARGS} --classes narrow wide --minimum 0 --rows 60"
        )
        == 0
    )
    assert run(f"validate @boxes.csv {COLUMN_ARGS} --classes narrow wide tall") == 1
    assert run("profile @boxes.csv --label kind") == 0
    assert "[width, height, kind]" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("profile @absent.csv", "none of these paths exists"),
        ("score @boxes.csv --model @model --output @out", "holds no whole model"),
        ("serve @calls --model @model --output @out", "no --table"),
        ("train @box*.csv --model @model", "lacks the columns"),
    ],
)
def test_invalid_input_exits_with_error_message(run, capsys, command, complaint):
    assert run(command) == 2
    assert complaint in capsys.readouterr().err


def test_intake_and_train(run):
    assert run(f"intake @ {COLUMN_ARGS} --output @out") == 0
    assert (
        run(
            f"train @out/training.parquet {COLUMN_ARGS} {SMALL_FOREST_ARGS} --model @model"
        )
        == 0
    )
    assert run("health --model @model") == 0


def test_evaluate(run, tmp_path):
    assert (
        run(f"evaluate @boxes.csv {COLUMN_ARGS} {SMALL_FOREST_ARGS} --output @out") == 0
    )
    metrics_csv = (tmp_path / "out/metrics.csv").read_text()
    assert (
        metrics_csv
        == "metric,value\naccuracy,1.0\nnum_samples,60\nnum_features,2\nnum_classes,2\n"
    )
    assert (
        run(
            f"evaluate @boxes.csv --features height --label kind {SMALL_FOREST_ARGS} --output @out"
        )
        == 1
    )


def test_release_health_and_score(spark, run, tmp_path):
    assert (
        run(
            f"release @boxes.csv {COLUMN_ARGS} {SMALL_FOREST_ARGS} --minimum 2 --model @model --output @out"
        )
        == 1
    )
    assert run("health --model @model") == 1
    assert (
        run(
            f"release @boxes.csv {COLUMN_ARGS} {SMALL_FOREST_ARGS} --model @model --output @out"
        )
        == 0
    )
    assert run("health --model @model") == 0
    assert run("score @boxes.csv --model @model --output @out") == 0
    assert (
        spark.read.parquet(str(tmp_path / "out/scored"))
        .where("prediction = kind")
        .count()
        == 60
    )


def test_predict_returns_response_for_each_payload(spark, run, tmp_path):
    wide = {"kind": "wide", "confidence": 1.0}
    narrow = {"kind": "narrow", "confidence": 1.0}
    expected = {
        '{"height": 2, "width": 10}': (200, wide),
        ' [{"width": 1, "height": 2}, {"width": "9", "height": 0}]': (
            200,
            [narrow, wide],
        ),
        "[]": (200, []),
        '{"width": 1}': (
            422,
            {"detail": [{"record_no": 0, "field_name": "height", "reason": "missing"}]},
        ),
        '{"width": "nan", "height": 2}': (
            500,
            {"detail": "Prediction failed: width of record 0 is not finite"},
        ),
    }
    (tmp_path / "bodies.jsonl").write_text("\n\n".join(expected))
    assert (
        run(f"train @boxes.csv {COLUMN_ARGS} {SMALL_FOREST_ARGS} --model @model") == 0
    )
    assert run("predict @bodies.jsonl --label kind --model @model --output @out") == 0
    predictions = spark.read.parquet(str(tmp_path / "out/predictions")).collect()
    assert {
        row.payload: (row.status_code, json.loads(row.response_json))
        for row in predictions
    } == expected


@pytest.mark.parametrize("mode", ["", "--stream"])
def test_serve_trains_when_model_is_missing(spark, run, tmp_path, mode):
    request_row = (
        7,
        None,
        "/predict",
        None,
        datetime(2025, 3, 3),
        None,
        json.dumps({"height": 2, "width": "10"}),
    )
    small_table(spark, [request_row], STREAM_SCHEMAS["score_requests"]).write.parquet(
        str(tmp_path / "calls")
    )
    assert (
        run(
            f"serve @calls --table @boxes.csv {COLUMN_ARGS} {SMALL_FOREST_ARGS} --model @model --output @out {mode}"
        )
        == 0
    )
    assert read_json_lines(tmp_path / "out/responses") == [
        {"request_id": 7, "response": {"kind": "wide", "confidence": 1.0}}
    ]


def test_release_supports_integer_labels(run, tmp_path):
    boxes_csv = (tmp_path / "boxes.csv").read_text()
    (tmp_path / "coded.csv").write_text(
        boxes_csv.replace("narrow", "2").replace("wide", "10")
    )
    assert (
        run(
            f"release @coded.csv {COLUMN_ARGS} {SMALL_FOREST_ARGS} --classes 2 10 --model @model --output @out"
        )
        == 0
    )


def test_report_prints_change_report(spark, run, odd_data, tmp_path, capsys):
    assert run(f"run change_reports --data {odd_data} --output @out") == 0
    reports_df = spark.read.parquet(str(tmp_path / "out/reports"))
    for condition, exit_code in [
        ("data_passed AND gate_passed", 0),
        ("NOT gate_passed", 1),
    ]:
        report_row = reports_df.where(condition).first()
        assert run(f"report {report_row.run_id} --output @out") == exit_code
        assert report_row.report in capsys.readouterr().out
    assert run("report 99999 --output @out") == 1


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE) == list(jobs())


def test_lists_and_runs_builtin_jobs(spark, run, small_data, tmp_path, capsys):
    assert run("jobs") == 0
    assert "validate_datasets" in capsys.readouterr().out
    assert run(f"run validate_datasets --data {small_data} --output @out") == 1
    assert run(f"run scan_csv_files --data {small_data} --output @out") == 0
    assert not spark.read.parquet(str(tmp_path / "out/unreadable_files")).isEmpty()


def test_rows_with_invalid_feature_values_are_quarantined(run, spark, tmp_path):
    (tmp_path / "worded.csv").write_text(
        (tmp_path / "boxes.csv").read_text() + "\nbroad,1,wide\ninf,1,wide"
    )
    assert (
        run(f"evaluate @worded.csv {COLUMN_ARGS} {SMALL_FOREST_ARGS} --output @out")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 2
    assert (
        run(
            f"train @worded.csv {COLUMN_ARGS} {SMALL_FOREST_ARGS} --max-training-rows 40 --model @model"
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "model/v000001/dictionary"))
        .first()
        .sampled_rows
        == 40
    )
    assert run("score @worded.csv --model @model --output @out") == 0
