"""Tests for data quality checks (each with a failing input), profiling and label encoding."""

import math

import pytest

from coppice.operators import labels, profile, quality
from coppice.operators.deliveries import DATASET_CHECKS
from coppice.plans import intake
from coppice.queries import labelled
from coppice.queries.inputs import clean_specimens
from coppice.runtime import small_table
from coppice.sources.tables import read_table
from coppice.spec import TableSpec
from tests.odd_tables import write_tables
from tests.support import assert_rows, get_final_plan, collect_sorted_tuples

SPEC = TableSpec(("x",), "label", classes=("a", "b"), minimum=0.0)
VALID_ROWS = [(0.0, "a"), (2.0, "b")]


def make_table(spark, rows):
    return small_table(spark, rows, "x double, label string")


def failures(report_df):
    return {
        (row.check_name, row.column_name): row.violations
        for row in report_df.collect()
        if not row.passed
    }


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (VALID_ROWS + [(math.inf, "a")], {}),
        (
            VALID_ROWS + [(None, "a"), (math.nan, "a")],
            {("no_missing", "x"): 2, ("non_negative", "x"): 2},
        ),
        (VALID_ROWS + [(-0.1, "a")], {("non_negative", "x"): 1}),
        (
            VALID_ROWS + [(1.0, None)] * 2,
            {("no_missing", "label"): 2, ("classes", "label"): 1},
        ),
        ([(1.0, "a"), (1.0, "B"), (1.0, "")], {("classes", "label"): 3}),
        ([], {("classes", "label"): 2}),
    ],
)
def test_counts_violations(spark, rows, expected):
    report_df = quality.validate(make_table(spark, rows), quality.standard_checks(SPEC))
    assert failures(report_df) == expected
    assert quality.all_passed(report_df) == (not expected)


def test_validates_types_shape_and_column_order(spark):
    df = small_table(spark, [(1, "wide", True)], "label int, x string, flag boolean")
    checks = [
        quality.expect_shape(2, 3),
        quality.expect_columns(["x", "label", "flag"]),
        *map(quality.expect_numeric, ["x", "flag", "absent"]),
        *map(quality.expect_min, ["x", "flag"]),
        quality.expect_string("label"),
    ]
    assert failures(quality.validate(df, checks)) == {
        ("shape", "*"): 1,
        ("columns", "*"): 2,
        ("numeric", "x"): 1,
        ("numeric", "absent"): 1,
        ("non_negative", "x"): 1,
        ("label_text", "label"): 1,
    }


def test_all_checks_share_one_scan(spark, small_data):
    assert (
        get_final_plan(labelled.validate_specimens(spark, small_data)).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    ("text", "failed"),
    [
        ("x,label\n1,a\n2,b\n", set()),
        ("label,x\na,1\nb,2\n", {"columns"}),
        ("x,label\n1,a\n2\n3,b\n", {"shape", "no_missing", "classes"}),
        ("x,label\n1,a\n2,b,extra\n", {"loads"}),
        ("", {"loads"}),
        (None, {"exists", "loads"}),
    ],
)
def test_validate_source_reports_malformed_or_missing_files(
    spark, tmp_path, text, failed
):
    if text is not None:
        (tmp_path / "t.csv").write_text(text)
    report_df = intake.validate_source(
        spark, [str(tmp_path / "t.csv")], SPEC, num_rows=2
    )
    assert {name for name, _ in failures(report_df)} == failed


def test_exported_training_files_pass_every_check(spark, odd_data):
    report = labelled.validate_exported_csv(spark, odd_data).collect()
    assert {row.check_name for row in report} == {"loads", *DATASET_CHECKS}
    assert all(row.passed for row in report)
    assert (
        max(row.rows_checked for row in report)
        == clean_specimens(spark, odd_data).count()
        > 0
    )


def test_training_and_quarantine_tables_preserve_all_rows(spark, odd_data, tmp_path):
    labelled.quarantine_specimens(spark, odd_data, str(tmp_path))
    training_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("training.parquet", "quarantine")
    )
    assert_rows(
        training_df.union(quarantine_df.drop(*quality.FAULT_FLAGS)),
        read_table(spark, odd_data, "specimens").collect(),
    )
    assert all(
        any(flags)
        for flags in collect_sorted_tuples(quarantine_df, *quality.FAULT_FLAGS)
    )


def test_null_label_counts_as_class_but_is_excluded_from_distribution(spark):
    df = make_table(
        spark, [(1.0, "b"), (2.0, None), (3.0, "b"), (4.0, "a"), (5.0, "c")]
    )
    assert collect_sorted_tuples(profile.count_classes(df, "label")) == [(4,)]
    assert collect_sorted_tuples(profile.class_distribution(df, "label")) == [
        ("a", 1, 0.25, 2),
        ("b", 2, 0.5, 1),
        ("c", 1, 0.25, 3),
    ]
    first_seen_df = profile.classes_first_seen(df, "label", "x")
    assert collect_sorted_tuples(first_seen_df, "seen_no", "label") == [
        (1, "b"),
        (2, None),
        (3, "a"),
        (4, "c"),
    ]


@pytest.mark.parametrize(
    ("kind", "values", "first"),
    [("string", ["2", "2", "10"], "10"), ("int", [10, 10, 2], 2)],
)
def test_label_encoding_follows_sort_order_and_round_trips(spark, kind, values, first):
    df = small_table(spark, [(value,) for value in values], f"y {kind}")
    dictionary_df = labels.label_dictionary(df, "y")
    assert collect_sorted_tuples(dictionary_df)[0] == (0, first)
    decoded_df = labels.decode_labels(
        labels.encode_labels(df, "y", dictionary_df), dictionary_df, "again"
    )
    assert collect_sorted_tuples(decoded_df, "y", "again") == sorted(
        zip(values, values, strict=True)
    )


def test_missing_feature_column_raises(spark, tmp_path):
    with pytest.raises(ValueError, match=r"lacks the columns \['x'\]"):
        intake.encode_table(
            make_table(spark, VALID_ROWS).drop("x"), SPEC, str(tmp_path)
        )


def test_detects_single_nan_omitted_from_parquet_statistics(spark, tmp_path):
    rows = [
        (index, 1, None, value, 1.0, 1.0, 1.0, "corvella", None)
        for index, value in enumerate([1.0, math.nan])
    ]
    data_dir = write_tables(tmp_path, {"specimens": rows})
    assert collect_sorted_tuples(
        labelled.quarantine_specimens(spark, data_dir), "specimen_id", "missing_measure"
    ) == [(1, True)]
