"""Small synthetic input tables and hand-computed expected results for every job with exact output."""

from datetime import date, datetime
from math import inf, nan, sqrt

from coppice.spec import FEATURE_COLUMNS, SPECIES
from tests.odd_tables import (
    HEADER,
    NOW,
    VALID_CSV_ROWS,
    access_log_line,
    timestamp_at,
    event_body,
    split_node,
    leaf_node,
    prediction_body,
    format_log_lines,
    record,
)

C, M, T = SPECIES
SL, SW, PL, PW = FEATURE_COLUMNS
ONE, MANY = "/predict", "/predict_batch"
UNTRACED = "0" * 32
TODAY = date(2025, 3, 9)
HOUR = datetime(2025, 3, 9, 2)

_LINES = [
    ("a", "startup: training"),
    ("a", access_log_line(503)),
    ("a", access_log_line(503)),
    ("a", "startup: model saved"),
    ("a", access_log_line(200)),
    *[
        ("a", line)
        for line in format_log_lines(prediction_body(0, M, 0.9, latency_ms=2))
    ],
    (
        "b",
        format_log_lines(prediction_body(1, "weed", 1.5, latency_ms=4, trace="b" * 32))[
            1
        ],
    ),
    (
        "b",
        format_log_lines(
            event_body("batch_prediction", 2, "c" * 32, batch_size=5, latency_ms=10)
        )[0],
    ),
    (
        "b",
        format_log_lines(
            event_body("unhandled_exception", 3600, UNTRACED, error="boom", path=ONE),
            "ERROR",
        )[1],
    ),
    ("b", access_log_line(422, "POST", ONE)),
    ("b", "startup: model loaded"),
]

# For petal length <= 2, in (2, 5] and > 5, model 1 predicts (C, 1), (M, 0.75) and (M, 0.75) respectively. Model 2, the
# current model, returns the class probabilities (0.875, 0.125, 0), (0.375, 0.5, 0.125) and (0, 0.375, 0.625).
TABLES = {
    "saved_models": [
        (1, NOW, [PL], [C, M]),
        (2, NOW, FEATURE_COLUMNS, SPECIES),
        (3, NOW, FEATURE_COLUMNS, None),
    ],
    "saved_trees": [
        (1, 1, [split_node(PL, 2, 1, 2), leaf_node(1, 0), leaf_node(0.25, 0.75)]),
        (2, 2, [split_node(PL, 2, 1, 2), leaf_node(1, 0, 0), leaf_node(0, 0.75, 0.25)]),
        (3, 2, [split_node(PL, 5, 1, 2), leaf_node(0.75, 0.25, 0), leaf_node(0, 0, 1)]),
    ],
    "rollouts": [
        (1, 1, timestamp_at(days=-2)),
        (2, 2, NOW),
        (3, 1, timestamp_at(days=1)),
        (4, 3, timestamp_at(days=3)),
    ],
    "specimens": [
        (1, 1, "north", 1, 2, 1, 4, C, True),
        (2, 1, "north", 2, 2, 3, 4, M, False),
        (3, 1, "south", 3, 2, 5, 4, T, True),
        (4, 2, "south", -1, 2, 9, 4, C, None),
        (5, 2, None, nan, 2, 1, 4, None, False),
    ],
    "score_requests": [
        *[
            (
                1,
                7,
                ONE,
                "AB",
                timestamp_at(days=-1),
                timestamp_at(days=-1, microseconds=1005),
                record(1, 1),
            )
        ]
        * 2,
        (2, 7, MANY, None, NOW, None, f"[{record(1, 9)}, {record(1, 3)}]"),
        (3, None, ONE, None, NOW, NOW, record('" nan "')),
        (
            4,
            7,
            MANY,
            None,
            timestamp_at(days=4),
            timestamp_at(days=4),
            f"""[{record()}, {record('"inf"')}]""",
        ),
        (5, 7, MANY, None, timestamp_at(days=4), timestamp_at(days=4), "[]"),
        (
            6,
            7,
            ONE,
            None,
            timestamp_at(days=4),
            timestamp_at(days=4, milliseconds=2),
            record("true", '" 9 "'),
        ),
        (7, 7, "/other", None, NOW, NOW, record()),
    ],
    "service_logs": [
        (n, pod, timestamp_at(seconds=n), NOW, line)
        for n, (pod, line) in enumerate(_LINES, start=1)
    ]
    * 2,
    "trace_spans": [
        (
            "s1",
            "0x" + "c" * 32,
            "b",
            "model_prediction_batch",
            NOW,
            timestamp_at(milliseconds=8),
            "UNSET",
            (5, "Forest", 4),
        ),
        (
            "s2",
            "0x" + "d" * 32,
            "a",
            "model_inference",
            NOW,
            timestamp_at(milliseconds=1),
            "ERROR",
            None,
        ),
    ],
    "csv_files": [
        ("good", NOW, f"{HEADER}\n{VALID_CSV_ROWS}"),
        ("odd", NOW, f"species,{SL}\nx,NA"),
        ("bad", NOW, 'a\n"open'),
    ],
    "datasets": [(1, ["gone", "good"], 3), (2, ["bad", "good"], 3), (3, None, None)],
    "metric_files": [
        (
            1,
            1,
            "main",
            NOW,
            "metric,value\naccuracy,0.88\nnum_samples,3.9\nnum_features,4\nnum_classes,3",
        ),
        (2, 1, "fix", timestamp_at(hours=1), "metric,value\naccuracy,1\naccuracy,0.5"),
        (3, None, "fix", NOW, None),
    ],
}

_DATASET_CHECKS = (
    "exists shape columns no_missing numeric label_text classes non_negative".split()
)

_FILE_RESULTS = {
    "scan_csv_files": [
        ("good", 1, 1.0, 2.0, 1.0, 0.5, C),
        ("good", 2, 2.0, 2.0, 4.0, 1.5, M),
        ("good", 3, 3.0, 2.0, 7.0, 2.5, T),
        ("odd", 1, None, None, None, None, "x"),
    ],
    "infer_csv_types": [
        *[
            ("good", n, name, "bigint", 0, True)
            for n, name in enumerate([SL, SW, PL], start=1)
        ],
        ("good", 4, PW, "double", 0, True),
        ("good", 5, "species", "string", 0, True),
        ("odd", 1, "species", "string", 0, True),
        ("odd", 2, SL, "double", 1, True),
    ],
    "profile_csv_files": [
        ("good", True, 3, 5, [*FEATURE_COLUMNS, "species"], [], 3),
        ("odd", True, 1, 2, ["species", SL], [SW, PL, PW], 1),
        ("bad", False, None, None, None, None, None),
    ],
    "scan_first_existing": [
        (1, "good", 2, True, 3),
        (2, "bad", 1, False, None),
        (3, None, None, False, None),
    ],
    "validate_datasets": [
        (n, name, n == 1 or (n, name) == (2, "exists"))
        for n in (1, 2, 3)
        for name in _DATASET_CHECKS
    ],
    "stream_file_intake": [
        ("good", "accepted", 3),
        ("odd", "columns", 0),
        ("bad", "unreadable", 0),
    ],
    "read_metric_files": [
        *[
            (1, "accuracy", 0.88),
            (1, "num_samples", 3.9),
            (1, "num_features", 4.0),
            (1, "num_classes", 3.0),
        ],
        (2, "accuracy", 0.5),
    ],
    "gate_metric_files": [
        (1, 0.88, *[True] * 7),
        (2, 0.5, True, True, *[False] * 5),
        (3, None, *[False] * 7),
    ],
    "accuracy_against_main": [(2, 1, 0.5, 1, 0.88, -0.38)],
}

_SPECIMEN_RESULTS = {
    "validate_specimens": [
        *[
            (check, name, 5, 0, True)
            for check in ("no_missing", "non_negative", "numeric")
            for name in (SW, PL, PW)
        ],
        *[
            ("no_missing", SL, 5, 1, False),
            ("non_negative", SL, 5, 2, False),
            ("numeric", SL, 5, 0, True),
        ],
        ("no_missing", "species", 5, 1, False),
        ("label_text", "species", 5, 0, True),
        ("classes", "species", 5, 1, False),
    ],
    "check_lot_values": [(2, SL, 2, 1, 1, 4), (2, "species", 2, 1, 0, 5)],
    "check_lot_classes": [(1, 3, [], [], 0, True), (2, 2, [M, T], [], 1, False)],
    "quarantine_specimens": [
        (4, 2, False, False, True, False, False),
        (5, 2, True, False, False, True, False),
    ],
    "export_labelled_csv": [
        (1, 2, 1, 4, C),
        (2, 2, 3, 4, M),
        (3, 2, 5, 4, T),
        (-1, 2, 9, 4, C),
        (None, 2, 1, 4, None),
    ],
    "profile_specimens": [
        (
            5,
            9,
            ["specimen_id", "lot_id", "site", *FEATURE_COLUMNS, "species", "golden"],
            4,
        )
    ],
    "class_distribution": [(C, 2, 0.5, 1), (M, 1, 0.25, 2), (T, 1, 0.25, 3)],
    "classes_first_seen": [(1, C, 1, 4), (2, M, 2, 4), (3, T, 3, 4), (4, None, 5, 4)],
    "class_measure_profile": [
        *[(C, SL, 2, 2, -1, 1, 0, sqrt(2)), (C, SW, 2, 2, 2, 2, 2, 0)],
        *[(C, PL, 2, 2, 1, 9, 5, sqrt(32)), (C, PW, 2, 2, 4, 4, 4, 0)],
        *[
            (M, name, 1, 1, x, x, x, None)
            for name, x in zip(FEATURE_COLUMNS, (2, 2, 3, 4), strict=True)
        ],
        *[
            (T, name, 1, 1, x, x, x, None)
            for name, x in zip(FEATURE_COLUMNS, (3, 2, 5, 4), strict=True)
        ],
        *[
            (None, name, 1, x is not None, x, x, x, None)
            for name, x in zip(FEATURE_COLUMNS, (None, 2, 1, 4), strict=True)
        ],
    ],
    "encode_training_table": [
        *[(1, [1, 2, 1, 4], 0, C), (2, [2, 2, 3, 4], 1, M)],
        *[(3, [3, 2, 5, 4], 2, T), (4, [-1, 2, 9, 4], 0, C)],
    ],
}

_MODEL_RESULTS = {
    "describe_models": [
        (1, 1, True, "healthy", [PL], [C, M], False),
        (2, 2, True, "healthy", FEATURE_COLUMNS, SPECIES, True),
        (3, 0, False, "unavailable", None, None, False),
    ],
    "score_specimens": [
        (1, 0, C, 0.875),
        (2, 1, M, 0.5),
        (3, 1, M, 0.5),
        (4, 2, T, 0.625),
        (5, None, None, None),
    ],
    "class_probabilities": [
        *[(1, 0, C, 0.875, True), (1, 1, M, 0.125, False), (1, 2, T, 0, False)],
        *[
            (n, *row)
            for n in (2, 3)
            for row in [(0, C, 0.375, False), (1, M, 0.5, True), (2, T, 0.125, False)]
        ],
        *[(4, 0, C, 0, False), (4, 1, M, 0.375, False), (4, 2, T, 0.625, True)],
    ],
    "saved_model_accuracy": [
        (1, 3, 1, 3, 2, 2 / 3, False),
        (2, 3, 4, 3, 2, 2 / 3, False),
    ],
    "per_class_report": [
        (n, *row)
        for n in (1, 2)
        for row in [
            (C, 1, 1, 1, 1, 1, 1),
            (M, 1, 2, 1, 0.5, 1, 2 / 3),
            (T, 1, 0, 0, 0, 0, 0),
        ]
    ],
    "check_golden_specimens": [
        (1, 1, C, 1, True),
        (1, 3, M, 0.75, False),
        (2, 1, C, 0.875, True),
        (2, 3, M, 0.5, False),
    ],
    "confusion_matrix": [
        (C, C, 1, 0.5, 0.875),
        (C, T, 1, 0.5, 0.625),
        (M, M, 1, 1, 0.5),
        (T, M, 1, 1, 0.5),
    ],
    "confidence_calibration": [(5, 2, 0.5, 0.5, 3, 2 / 3), (8, 1, 0.875, 1, 1, 1)],
    "accuracy_by_tree_count": [(1, 2, 2 / 3, 0), (2, 2, 2 / 3, 0)],
    "stream_running_accuracy": [
        ("north", 2, 2, 2, 1, True),
        ("south", 2, 1, 0, 0, False),
        (None, 1, 0, 0, None, False),
    ],
}

_REQUEST_RESULTS = {
    "parse_single_records": [
        (1, True, 1, 2, 1, 4),
        (3, False, None, None, None, None),
        (6, True, 1, 2, 9, 4),
    ],
    "record_errors": [(3, 0, SL, "not_number")],
    "validate_batches": [
        (2, 2, 0, None, "ok"),
        (4, 2, 0, None, "failed"),
        (5, 0, 0, None, "ok"),
    ],
    "explode_batches": [
        (2, 0, 1, 2, 9, 4),
        (2, 1, 1, 2, 3, 4),
        (4, 0, 1, 2, 3, 4),
        (4, 1, inf, 2, 3, 4),
    ],
    "caller_outcomes": [
        (7, ONE, 2, 2, 0, 0, 2, 0),
        (7, MANY, 3, 2, 0, 1, 2, 0),
        (None, ONE, 1, 0, 1, 0, 0, 1),
    ],
    "collect_batch_results": [(2, 2, [T, M], [0.625, 0.5]), (5, 0, [], [])],
    "prediction_events": [
        (
            1,
            "prediction",
            "0" * 30 + "ab",
            timestamp_at(days=-1, microseconds=1005),
            1,
            2,
            1,
            4,
            C,
            0.875,
            1.0,
            "success",
        ),
        (
            6,
            "prediction",
            UNTRACED,
            timestamp_at(days=4, milliseconds=2),
            1,
            2,
            9,
            4,
            T,
            0.625,
            2.0,
            "success",
        ),
    ],
    "batch_events": [
        (
            2,
            "batch_prediction",
            UNTRACED,
            NOW,
            2,
            None,
            "success",
            "RandomForestClassifier",
            4,
        )
    ],
    "error_events": [
        (
            4,
            "batch_prediction_error",
            UNTRACED,
            timestamp_at(days=4),
            1,
            SL,
            f"{SL} of record 1 is not finite",
        )
    ],
    "compare_models": [
        (C, C, 1, 1, 1, 0.875),
        (M, M, 1, 1, 0.75, 0.5),
        (M, T, 2, 2, 0.75, 0.625),
    ],
    "least_confident_records": [
        *[(C, 1, 1, 0, 0.875, 1, 2, 1, 4), (M, 1, 2, 1, 0.5, 1, 2, 3, 4)],
        *[(T, 1, 2, 0, 0.625, 1, 2, 9, 4), (T, 2, 6, 0, 0.625, 1, 2, 9, 4)],
    ],
    "score_by_rollout": [(1, 1, 1, True, C, 1), (6, 4, 3, False, None, None)],
    "rescore_and_upsert": [
        (1, 0, 1, C, 1, None),
        (2, 0, 2, T, 0.625, M),
        (2, 1, 2, M, 0.5, M),
        (6, 0, 2, T, 0.625, None),
    ],
    "stream_score_records": [
        *[
            (1, 0, timestamp_at(days=-1), C, 0.875),
            (6, 0, timestamp_at(days=4), T, 0.625),
        ],
        *[(2, 0, NOW, T, 0.625), (2, 1, NOW, M, 0.5)],
    ],
    "stream_request_outcomes": [
        (HOUR.replace(day=8), ONE, 1, 0, 0, 1),
        *[(HOUR, ONE, 0, 1, 0, 0), (HOUR, MANY, 1, 0, 0, 2)],
        *[
            (HOUR.replace(day=13), ONE, 1, 0, 0, 1),
            (HOUR.replace(day=13), MANY, 1, 0, 1, 0),
        ],
    ],
    "rollout_report": [
        (1, 1, timestamp_at(days=-2), NOW, False, True, 2 / 3, False, 1, 0, 0, 0),
        (2, 2, NOW, timestamp_at(days=1), False, True, 2 / 3, False, 1, 1, 0, 0),
        (
            3,
            1,
            timestamp_at(days=1),
            timestamp_at(days=3),
            True,
            True,
            2 / 3,
            False,
            0,
            0,
            0,
            0,
        ),
        (4, 3, timestamp_at(days=3), None, False, False, None, False, 0, 0, 0, 3),
    ],
    "serve_by_rollout": [
        (1, 1, 200, "prediction", [C], None, None),
        (2, 2, 200, "batch_prediction", [T, M], None, None),
        (3, 2, 422, None, None, None, None),
        *[(n, None, 503, None, None, None, None) for n in (4, 5, 6)],
    ],
    "backfill_and_reconcile": [
        *[
            (1, ONE, "ok", 1, 0, 1, [C]),
            (2, MANY, "ok", 1, 0, 1, [T, M]),
            (3, ONE, "rejected", 0, 1, 0, None),
        ],
        *[
            (4, MANY, "failed", 0, 0, 1, None),
            (5, MANY, "ok", 1, 0, 0, []),
            (6, ONE, "ok", 1, 0, 1, [T]),
        ],
    ],
}

_LOG_RESULTS = {
    "parse_log_events": [
        (
            6,
            2,
            "a",
            "prediction",
            NOW,
            "a" * 32,
            1,
            2,
            3,
            4,
            M,
            0.9,
            None,
            2,
            None,
            None,
            None,
        ),
        (
            8,
            1,
            "b",
            "prediction",
            timestamp_at(seconds=1),
            "b" * 32,
            1,
            2,
            3,
            4,
            "weed",
            1.5,
            None,
            4,
            None,
            None,
            None,
        ),
        (
            9,
            1,
            "b",
            "batch_prediction",
            timestamp_at(seconds=2),
            "c" * 32,
            *[None] * 6,
            5,
            10,
            None,
            None,
            None,
        ),
        (
            10,
            1,
            "b",
            "unhandled_exception",
            timestamp_at(hours=1),
            UNTRACED,
            *[None] * 9,
            "boom",
            ONE,
        ),
    ],
    "hourly_service_report": [
        (HOUR, 2, 1, 7, 0, 0, 1, 2, 2),
        (HOUR.replace(hour=3), 0, 0, 0, 1, 1, 0, 0, 1),
    ],
    "latency_by_batch_size": [
        ("prediction", 1, 2, 2, 2, 4, 4, 3),
        ("batch_prediction", 4, 1, 5, 10, 10, 10, 2),
    ],
    "error_summary": [
        (
            "unhandled_exception",
            "boom",
            1,
            1,
            1,
            timestamp_at(hours=1),
            timestamp_at(hours=1),
        )
    ],
    "match_events_to_spans": [
        *[
            ("a" * 32, 1, 0, "event_only", 2, None, False),
            ("b" * 32, 1, 0, "event_only", 4, None, False),
        ],
        *[
            ("c" * 32, 1, 1, "both", 10, 8, False),
            ("d" * 32, 0, 1, "span_only", None, 1, True),
        ],
    ],
    "pod_startups": [
        (1, "a", timestamp_at(seconds=1), 1, "trained", 3),
        (12, "b", timestamp_at(seconds=12), 1, "loaded", None),
    ],
    "model_unavailable_spells": [
        (
            "a",
            2,
            timestamp_at(seconds=2),
            timestamp_at(seconds=3),
            2,
            timestamp_at(seconds=5),
        )
    ],
    "check_logged_predictions": [("a", 1, 0, 0, True), ("b", 1, 1, 1, False)],
    "replica_disagreement": [(1, 2, 3, 4, 2, 2, 2, M, 1)],
    "replay_logged_predictions": [
        (8, "b", timestamp_at(seconds=1), "weed", 1.5, M, 0.5)
    ],
    "input_drift": [
        *[(TODAY, SL, 2, 1, -1, 0, 0), (TODAY, SW, 2, 2, None, 0, 0)],
        *[(TODAY, PL, 2, 3, 0, 0, 0), (TODAY, PW, 2, 4, None, 0, 0)],
    ],
    "stream_prediction_mix": [(TODAY, M, 1, 0.9, 1), (TODAY, "weed", 1, None, 0)],
    "stream_batch_traces": [
        ("c" * 32, "s1", timestamp_at(seconds=2), 5, 10, "Forest", 4, 8)
    ],
}

EXPECTED_RESULTS = (
    _FILE_RESULTS | _SPECIMEN_RESULTS | _MODEL_RESULTS | _REQUEST_RESULTS | _LOG_RESULTS
)
