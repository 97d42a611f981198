"""A small dataset of edge-case rows. All payloads, files and log lines are synthetic test data."""

import json
import math
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.sources.tables import STREAM_SCHEMAS
from coppice.spec import FEATURE_COLUMNS, SPECIES

SCHEMAS = STREAM_SCHEMAS | {
    "datasets": "dataset_id bigint, search_paths array<string>, expected_rows bigint",
    "metric_files": "run_id bigint, dataset_id bigint, branch_name string, finished_at timestamp_ntz, file_text string",
    "saved_models": "model_id bigint, saved_at timestamp_ntz, feature_names array<string>, classes array<string>",
    "saved_trees": (
        "tree_id bigint, model_id bigint, "
        "nodes array<struct<measure: string, threshold: double, low_node: int, high_node: int, shares: array<double>>>"
    ),
    "rollouts": "rollout_id bigint, model_id bigint, started_at timestamp_ntz",
}

# Falls in the daylight saving time gap of the test session's time zone.
NOW = datetime(2025, 3, 9, 2, 30)
NOW_SECONDS = int((NOW - datetime(1970, 1, 1)).total_seconds())
HEADER = ",".join([*FEATURE_COLUMNS, "species"])
VALID_CSV_ROWS = "1,2,1,0.5,corvella\n2,2,4,1.5,melandra\n3,2,7,2.5,tessarine\n"


def timestamp_at(**offset):
    return NOW + timedelta(**offset)


def record(first="1", third="3", extra=""):
    return f'{{"sepal_length": {first}, "sepal_width": 2, "petal_length": {third}, "petal_width": 4{extra}}}'


JSON_VALUES = [
    *[
        "0",
        "-1.5",
        "1E2",
        "1e999",
        "-1e999",
        "12345678901234567890123",
        "true",
        "false",
        "null",
        "[1]",
        '{"a": 1, "a": 2}',
    ],
    *[
        '" 5. "',
        '"+.5e1"',
        '"\\u0035"',
        '"-NaN"',
        '"+inf"',
        '"INFINITY"',
        '"true"',
        '"\\u0074rue"',
        '"5d"',
        '"0x10"',
    ],
    *[
        '""',
        '"\\t5"',
        '"5\\n"',
        '"~5"',
        '"５"',
        "NaN",
        "Infinity",
        "01",
        "1.",
        "+1",
        "'1'",
    ],
]
SINGLE_PAYLOADS = [
    *[record(value) for value in JSON_VALUES],
    *[record(third=value) for value in ("2", "2.5", "5", "5.000001", "9")],
    *[
        record(extra=extra)
        for extra in (
            ",",
            ', "sepal_length": 9',
            ', "sepal_length": "x"',
            ', "sepal_length": null',
        )
    ],
    *[
        record('"x"', extra=', "sepal_length": 7'),
        record(extra=', "end": "end", "note": "a\\"], [b:"'),
    ],
    *[
        record() + suffix
        for suffix in (
            " \n",
            "x",
            "]",
            f", {record()}",
            ', "end"]',
            '], [{"end": "end"}]]',
            "\x00",
        )
    ],
    *[
        record().replace("sepal_length", name)
        for name in ("Sepal_Length", "sepal\\u005flength", "~sepal_length")
    ],
    *[
        None,
        "",
        " ",
        "null",
        "7",
        "{}",
        "[]",
        f"[{record()}]",
        json.dumps(record()),
        f'{{"inner": {record()}}}',
        record()[:-1],
    ],
]
BATCH_PAYLOADS = [
    *[
        f"[{record()}, {payload}, {record(third='9')}]"
        for payload in SINGLE_PAYLOADS
        if payload
    ],
    *[
        None,
        "",
        "null",
        "[]",
        " [ ] ",
        "[[]]",
        "[null]",
        record(),
        f"[{record()},]",
        f"[{record()}] []",
        '"[]"',
    ],
    "[" + ",".join(record(third=str(index % 9)) for index in range(300)) + "]",
]


def _requests():
    trace_ids = [None, "ABC", "f" * 32, "A" * 40, ""]
    latencies_us = [None, -1_500, 1_005, 1_015, 2_675, 86_400_000_000]
    requests = [("/predict", body) for body in SINGLE_PAYLOADS] + [
        ("/predict_batch", body) for body in BATCH_PAYLOADS
    ]
    rows = []
    for index, (endpoint, body) in enumerate([*requests, ("/Predict", record())]):
        received_at = [
            timestamp_at(days=-1),
            datetime(2025, 3, 9),
            NOW,
            timestamp_at(hours=1),
            datetime(2025, 3, 12),
            timestamp_at(days=4),
            timestamp_at(days=5),
        ][index % 7]
        latency_us = latencies_us[index % len(latencies_us)]
        answered_at = (
            None
            if latency_us is None
            else received_at + timedelta(microseconds=latency_us)
        )
        rows.append(
            (
                index - 3,
                [None, 1, 2][index % 3],
                endpoint,
                trace_ids[index % len(trace_ids)],
                received_at,
                answered_at,
                body,
            )
        )
    return rows + rows[::2] + rows[:1] * 50


def _specimens():
    labels = [
        *SPECIES,
        *SPECIES,
        None,
        "",
        "NA",
        "10",
        "2",
        " corvella ",
        'a,"b"\\',
        "two\r\nlines",
        "ｔ",
        "\U0001f338",
        "#",
    ]
    values = [
        1.0,
        2.5,
        5.0,
        7.25,
        0.0,
        -0.0,
        1e-300,
        1 / 3,
        -1.0,
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    rows = [
        (
            index * 7 - 40,
            index % 5,
            [None, "", "north"][index % 3],
            values[index % 13],
            2.0,
            values[index % 4],
            1.0,
        )
        + (labels[index % len(labels)], [True, False, None, True, True][index % 5])
        for index in range(221)
    ]
    valid_lot = [
        (5_000 + index, 9, "south", 1.0, 1.0, 3.0 * index, 1.0, name, True)
        for index, name in enumerate(SPECIES)
    ]
    return [*rows, *valid_lot, (6_000, 10, "void", None, None, None, None, None, True)]


FILE_TEXTS = [
    f"{HEADER}\n{VALID_CSV_ROWS}",
    f"\ufeff\r\n{HEADER}\r\n\r\n" + VALID_CSV_ROWS.replace("\n", "\r\n"),
    '"'
    + f"{HEADER}\n{VALID_CSV_ROWS}".strip().replace(",", '","').replace("\n", '"\n"')
    + '"',
    *[
        None,
        "",
        "\ufeff",
        "\n\n",
        HEADER,
        f"{HEADER},species\n",
        HEADER.replace(",", ";") + "\n1;2;3;4;a",
        f" {HEADER}\n{VALID_CSV_ROWS}",
    ],
    *[
        f"{HEADER}\n{VALID_CSV_ROWS}{line}"
        for line in [
            *[
                "1,2,3,4,corvella,extra",
                "1,2,3,4,corvella,",
                '1,2,3,4,"open',
                '1,2,3,4,st"ray',
                '1,2,3,4,"a"b',
                '1,2,3,4, "a"',
            ],
            *[
                "1,2",
                ",,,,",
                " ",
                '1,2,3,"NA",None',
                "1,2,3,wide,corvella",
                "1,2,3,inf,corvella",
                "1,2,3,-0.1,corvella",
            ],
            *[
                " 1 ,+2.,.3e1,1e999,corvella",
                "1,2,3,-0,corvella",
                '1,2,3,4,"a,""b"""',
                "1,2,3,4,corvella\r",
                '1,2,3,4,""""',
            ],
        ]
    ],
    "species,flag,big,huge,gap,,petal_width\n"
    "1,TRUE,9223372036854775807,9223372036854775808,1,x, 7\n2,false,-5,1,,,+8\n",
    f"{HEADER}\n1,2,3,4,corvella\n",
]

METRICS = "metric,value\naccuracy,{}\nnum_samples,{}\nnum_features,4.9\nnum_classes,3\n"
METRIC_TEXTS = [
    *[
        METRICS.format(accuracy, 3)
        for accuracy in (
            "0.88",
            "0.8799",
            "1",
            "0",
            "95",
            "-0.1",
            "nan",
            "95%",
            " .9 ",
            '"0.91"',
        )
    ],
    *[
        METRICS.format("0.9", samples)
        for samples in ("3.99", "2.99", "1e999", "1e30", "-0.5", "")
    ],
    *[
        METRICS.format("0.9", 3) + suffix
        for suffix in (
            "accuracy,0.5",
            "accuracy",
            "NA,1",
            '"a,b",2',
            "a,b,c",
            "Accuracy,0.1",
        )
    ],
    *[None, "", "metric,value", "value,metric\n0.9,accuracy", "metric\naccuracy"],
]


def event_body(name, seconds=0.0, trace="a" * 32, **fields):
    return json.dumps(
        {"event": name, "trace_id": trace, "timestamp": NOW_SECONDS + seconds, **fields}
    )


def prediction_body(seconds, species="corvella", confidence=0.9, first=1.0, **fields):
    inputs = dict(zip(FEATURE_COLUMNS, [first, 2, 3.0, 4.0], strict=True))
    return event_body(
        "prediction",
        seconds,
        input=inputs,
        result={"species": species, "confidence": confidence},
        **fields,
    )


def format_log_lines(body, level="INFO"):
    return [
        f'{{"severity": "{level}", "message": "{body}", "timestamp": "2025-03-09 02:30:00,000"}}',
        f"{level}:     {body}",
    ]


def access_log_line(status_code, method="GET", path="/health"):
    return f'INFO:     10.0.0.1:4000 - "{method} {path} HTTP/1.1" {status_code} Reason'


def _log_lines():
    predictions = [
        ("corvella", 0.8),
        ("melandra", 1),
        (None, None),
        ("Corvella", -0.1),
        (7, "0.9"),
        ("melandra", 1.5),
        ("", 0),
    ]
    bodies = [
        *[
            prediction_body(index, *prediction, latency_ms=index)
            for index, prediction in enumerate(predictions)
        ],
        *[
            prediction_body(20, name, first=first)
            for name, first in [
                ("a", 0.0),
                ("b", -0.0),
                ("a", "1"),
                ("a", True),
                ("a", None),
            ]
        ],
        prediction_body(21)
        .replace("1.0, ", "1e999, ", 2)
        .replace(f"{NOW_SECONDS + 21}e999", str(NOW_SECONDS)),
        prediction_body(22).replace('"prediction"', '"\\u0070rediction"'),
        prediction_body(90_000.1234567, trace=None),
        *[
            event_body("prediction", 23, input=value, result=value, status=value)
            for value in ([{"a": 1}], 5, "text", {}, [])
        ],
        *[
            event_body(
                "batch_prediction", 30, "b" * 32, batch_size=size, latency_ms=2.5
            )
            for size in (0, 1, 3, 4.0, 2.5, "4", None, 2**40)
        ],
        *[
            event_body("batch_prediction", seconds, "c" * 32, batch_size=2)
            for seconds in (-60.000001, -60, 0, 60, 60.000001)
        ],
        *[
            event_body("batch_prediction", 0, trace, batch_size=2)
            for trace in ("0" * 32, None, "D" * 32)
        ],
        *[
            event_body("prediction_error", 40, "0" * 32, error=text)
            for text in ("", None, 5, 'say "no"\né', "No", "no")
        ],
        event_body(
            "unhandled_exception",
            41,
            "0x" + "e" * 32,
            error='", "timestamp": "x',
            path="/predict",
        ),
        event_body("other", 7_200),
        " " + event_body("padded") + " ",
        *[
            event_body("late")[:-1] + suffix
            for suffix in ("", ",}", "} x", '}, {"end": "end"}', ', "latency_ms": NaN}')
        ],
        *[
            json.dumps({"event": name, "timestamp": timestamp})
            for name, timestamp in [
                (5, 1),
                ("a", "1"),
                ("a", -1),
                ("a", 1e11),
                ("a", 0),
                ("a", 1e10),
            ]
        ],
    ]
    health_check_lines = [
        access_log_line(code)
        for code in (503, 503, 200, 200, 503, 500, 503, 200, 503, 503)
    ]
    other_lines = [
        access_log_line(503, "POST"),
        access_log_line(200, path="/healthz"),
        access_log_line(422, "POST", "/predict"),
        None,
        "Traceback",
        "INFO:     5",
    ]
    startup_lines = [
        f"startup: {step}"
        for step in (
            "model saved",
            "training",
            "training",
            "model saved",
            "model loaded",
            "training ",
            "training",
        )
    ]
    all_lines = [line for body in bodies for line in format_log_lines(body)]
    all_lines += (
        format_log_lines(event_body("a"), "DEBUG")
        + health_check_lines
        + other_lines
        + startup_lines
    )
    ids = count()
    rows = [
        (
            next(ids),
            pod,
            timestamp_at(milliseconds=250 * (index // 2)),
            timestamp_at(days=index % 3),
            text,
        )
        for pod, lines in [
            ("a", all_lines),
            ("b", all_lines[::3]),
            ("", all_lines[-30:]),
        ]
        for index, text in enumerate(lines)
    ]
    return (rows + rows[::4])[::-1]


def _spans():
    attributes = {
        "batch_size": 2,
        "model_type": "RandomForestClassifier",
        "feature_count": 4,
    }
    spans = [
        ("s1", "c", attributes),
        ("s2", "c", None),
        ("s1", "b", attributes),
        ("s3", "0", None),
        ("s4", "d", None),
        ("s5", "F", None),
    ]
    rows = [
        (
            span_id,
            f"0x{digit * 32}",
            None,
            "model_prediction_batch",
            timestamp_at(microseconds=-1_234),
            NOW,
            ["UNSET", "ERROR"][index % 2],
            span_attributes,
        )
        for index, (span_id, digit, span_attributes) in enumerate(spans)
    ]
    return [
        *rows,
        *rows[:2],
        (
            "s6",
            f"0x{'c' * 32}",
            "a",
            "model_inference",
            timestamp_at(seconds=1),
            NOW,
            "UNSET",
            None,
        ),
    ]


def leaf_node(*probabilities):
    return {"shares": list(probabilities)}


def split_node(feature, threshold, low_node, high_node):
    return {
        "measure": feature,
        "threshold": threshold,
        "low_node": low_node,
        "high_node": high_node,
    }


MODELS = [
    (1, NOW, ["petal_length"], ["corvella", "tessarine"]),
    (2, NOW, list(FEATURE_COLUMNS), list(SPECIES)),
    (3, NOW, list(reversed(FEATURE_COLUMNS)), list(SPECIES)),
    (4, NOW, list(FEATURE_COLUMNS), None),
]
TREES = [
    (
        10,
        1,
        [split_node("petal_length", 2.5, 1, 2), leaf_node(1, 0), leaf_node(0.5, 0.5)],
    ),
    (
        32,
        3,
        [
            split_node("petal_length", 2.5, 4, 1),
            split_node("petal_length", 5.0, 3, 2),
            leaf_node(0, 0, 1),
            leaf_node(0, 1, 0),
            leaf_node(1, 0, 0),
        ],
    ),
    (30, 3, [leaf_node(0.25, 0.375, 0.375)]),
    (
        31,
        3,
        [
            split_node("sepal_length", 0.0, 1, 2),
            leaf_node(0, 0, 1),
            leaf_node(0.5, 0.25, 0.25),
        ],
    ),
    (40, 4, [leaf_node(1, 0, 0)]),
    (90, 9, [leaf_node(1, 0, 0)]),
]


def make_edge_case_rows():
    """Return the edge-case rows for every table, keyed by table name."""
    paths = [f"in/{index}.csv" for index in range(len(FILE_TEXTS))]
    search_path_lists = [[path] for path in paths] + [
        None,
        [],
        [None],
        ["IN/0.csv"],
        [None, "gone", paths[3], paths[0]],
        [paths[0]] * 2,
    ]
    branches = ["main", "fix", None, "main", "Main"]
    return {
        "specimens": _specimens(),
        "csv_files": [
            (path, NOW, text) for path, text in zip(paths, FILE_TEXTS, strict=True)
        ],
        "datasets": [
            (index, search_paths, [3, 3, None, 4, 0][index % 5])
            for index, search_paths in enumerate(search_path_lists)
        ],
        "metric_files": [
            (
                index,
                [0, 0, 4, 0, None, 999, 2][index % 7],
                branches[index % 5],
                timestamp_at(hours=index // 9),
                text,
            )
            for index, text in enumerate(METRIC_TEXTS * 3)
        ],
        "saved_models": MODELS,
        "saved_trees": TREES,
        "rollouts": [
            (1, 1, datetime(2025, 3, 9)),
            (3, 3, NOW),
            (2, 2, NOW),
            (4, 4, timestamp_at(days=4)),
            (5, 8, timestamp_at(days=5)),
        ],
        "score_requests": _requests(),
        "service_logs": _log_lines(),
        "trace_spans": _spans(),
    }


def write_tables(data_dir, tables):
    """Write each table's row tuples to a Parquet file in `data_dir` and return the directory path."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
