"""Tests for reading and writing CSV. All corrupted files are synthetic."""

import math
import random

import pytest
from pyspark.sql.types import StructType

from coppice.operators import deliveries
from coppice.plans.intake import load_deliveries
from coppice.runtime import small_table
from coppice.sources.csv_files import (
    read_deliveries,
    read_written_csv,
    scan_csv,
    write_csv,
)
from coppice.sources.metrics_file import Metrics, read_metrics, write_metrics
from coppice.sources.tables import read_first_existing
from coppice.spec import FLOWER_SPEC
from tests.odd_tables import FILE_TEXTS, HEADER, VALID_CSV_ROWS
from tests.support import (
    assert_rows,
    get_final_plan,
    mutate_text,
    collect_sorted_tuples,
)


def reference_split_csv_line(line):
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "bare"
    return None if state == "quoted" else fields


def reference_parse_csv(text):
    lines = [
        reference_split_csv_line(line)
        for line in text.removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
        if line
    ]
    if not lines or None in lines or len(set(lines[0])) < max(map(len, lines)):
        return None, None
    return lines[0], lines[1:]


def test_fuzzed_files_match_reference_parser(spark):
    rng = random.Random(4)
    texts = [
        mutate_text(text, '",\r\n \ufeffa', rng)
        for text in rng.choices([text for text in FILE_TEXTS if text], k=5_000)
    ]
    parsed_df = deliveries.parse_files(
        small_table(spark, enumerate(texts), "id int, file_text string")
    )
    assert_rows(
        parsed_df.select("id", "header", "rows"),
        [(index, *reference_parse_csv(text)) for index, text in enumerate(texts)],
    )


def test_assigns_first_matching_file_verdict_without_shuffle(spark):
    valid_csv = f"{HEADER}\n{VALID_CSV_ROWS}"
    cases = [
        ("accepted", valid_csv),
        ("unreadable", valid_csv + '"'),
        ("columns", valid_csv.replace("species", "kind")),
        ("missing", valid_csv + "-1,wide,3,4"),
        ("numeric", valid_csv + "-1,wide,3,4,other"),
        ("negative", valid_csv + "-1,2,3,4,other"),
        ("classes", valid_csv + "1,2,3,4,other"),
        ("classes", HEADER),
    ]
    validated_df = deliveries.with_file_verdict(
        deliveries.parse_files(
            small_table(spark, cases, "wanted string, file_text string")
        ),
        FLOWER_SPEC,
    )
    assert all(
        expected == actual
        for expected, actual in collect_sorted_tuples(validated_df, "wanted", "verdict")
    )
    assert "Exchange" not in get_final_plan(validated_df)


def test_loads_delivery_directory_and_reports_unreadable_files(spark, tmp_path):
    (tmp_path / "in/deep").mkdir(parents=True)
    (tmp_path / "in/deep/turned.csv").write_text(
        "\ufeffspecies,petal_width\r\n melandra,2\r\n", newline=""
    )
    (tmp_path / "in/broken.csv").write_text("a,a\n1,2\n")
    (tmp_path / "in/empty.csv").write_text("")
    (tmp_path / "in/_hidden.csv").write_text("sepal_length\n7\n")
    (tmp_path / "in/notes.txt").write_text("not a delivery")
    loaded_df = load_deliveries(
        read_deliveries(spark, str(tmp_path / "in")), FLOWER_SPEC, str(tmp_path / "out")
    )
    assert collect_sorted_tuples(loaded_df.drop("file_path")) == [
        (1, None, None, None, 2.0, " melandra"),
        (1, 7.0, None, None, None, None),
    ]
    unreadable_files = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out/unreadable_files"))
    )
    assert unreadable_files == [
        (str(tmp_path / "in" / name),) for name in ("broken.csv", "empty.csv")
    ]


def test_schema_inference_handles_bom_and_missing_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "\ufeffwhole,gap,flag,dotted.name\n1,NA,TRUE,a\n2,3,false,None\n"
    )
    df = scan_csv(spark, str(tmp_path / "t.csv"))
    assert df.dtypes == [
        ("whole", "bigint"),
        ("gap", "double"),
        ("flag", "boolean"),
        ("dotted.name", "string"),
    ]
    assert collect_sorted_tuples(df) == [(1, None, True, "a"), (2, 3.0, False, None)]


def test_line_breaks_and_infinities_round_trip_with_inferred_schema(spark, tmp_path):
    texts = ["a\nb", "\n\n", 'say "hi",\r\nbye\r', "#" + "long\n" * 50_000, " plain "]
    rows = list(
        zip(range(5), texts, [math.inf, -math.inf, None, 0.1, 2.0], strict=True)
    )
    df = small_table(spark, rows, "n bigint, text string, x double")
    write_csv(df, str(tmp_path / "out"))
    scanned_df = scan_csv(spark, str(tmp_path / "out"))
    assert (scanned_df.dtypes, collect_sorted_tuples(scanned_df)) == (df.dtypes, rows)


def test_reads_multiline_field_in_spreadsheet_export(spark, tmp_path):
    (tmp_path / "t.csv").write_text('\ufeffnote,n\r\n"a\nb",1\r\nc,2\r\n', newline="")
    df = scan_csv(spark, str(tmp_path / "t.csv"))
    assert (df.columns, collect_sorted_tuples(df)) == (
        ["note", "n"],
        [("a\nb", 1), ("c", 2)],
    )


@pytest.mark.parametrize(
    ("body", "complaint"),
    [
        ('1,"open\n2,b\n', "never closed"),
        ('1,"open\n2,"again\n', "Unescaped quote"),
        ('1,"a\nb",3\n', "more cells"),
    ],
)
def test_malformed_quoting_raises(spark, tmp_path, body, complaint):
    (tmp_path / "t.csv").write_text(f"n,text\n{body}")
    with pytest.raises(Exception, match=complaint):
        scan_csv(spark, str(tmp_path / "t.csv")).collect()


def test_header_order_must_match_declared_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_text("b,a\n1,2\n")
    assert collect_sorted_tuples(
        scan_csv(spark, str(tmp_path), StructType.fromDDL("b double, a int"))
    ) == [(1.0, 2)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).collect()


def test_reads_only_first_existing_path(spark, tmp_path):
    (tmp_path / "second.csv").write_text("x\n2\n")
    (tmp_path / "third.csv").write_text("x\n3\n")
    paths = [
        str(tmp_path / name)
        for name in ("first.parquet", "first.csv", "second.csv", "third.csv")
    ]
    assert collect_sorted_tuples(read_first_existing(spark, paths)) == [(2,)]
    with pytest.raises(FileNotFoundError):
        read_first_existing(spark, paths[:2])


def test_write_csv_round_trips_and_overwrites_existing_files(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("\",\\\r\n\t #é\ufeff'a", k=rng.randint(1, 6)))
        for _ in range(2_000)
    ]
    texts += ["NA", "null", "label"]
    rows = [
        (rng.choice([None, -math.inf, math.inf, 5e-324, rng.random() * 1e300]), text)
        for text in texts
    ] + [(None, None)] * 2
    df = small_table(spark, rows, "x double, label string")
    path = str(tmp_path / "out")
    write_csv(df, path)
    write_csv(df, path)
    assert collect_sorted_tuples(
        read_written_csv(spark, path, df.schema)
    ) == collect_sorted_tuples(df)


def test_metrics_are_written_to_single_file_in_fixed_order(spark, tmp_path):
    path = tmp_path / "metrics.csv"
    write_metrics(spark, Metrics(0.123456789, 9_999, 9, 9), str(path))
    write_metrics(spark, Metrics(0.9, 150, 4, 3), str(path))
    assert (
        path.read_text()
        == "metric,value\naccuracy,0.9\nnum_samples,150\nnum_features,4\nnum_classes,3\n"
    )
    assert read_metrics(spark, str(path))["num_samples"] == 150.0
