"""Tests that change reports are consistent with the results of the individual checks."""

from collections import Counter

from coppice.queries import files
from coppice.sources.tables import read_table


def test_reports_match_check_results(spark, odd_data):
    reports = files.change_reports(spark, odd_data).collect()
    runs = read_table(spark, odd_data, "metric_files").collect()
    assert sorted(row.run_id for row in reports) == sorted(
        run.run_id for run in runs if run.branch_name != "main"
    )
    assert {row.data_passed and row.gate_passed for row in reports} == {True, False}

    passed_checks = Counter(
        row.dataset_id
        for row in files.validate_datasets(spark, odd_data).collect()
        if row.passed
    )
    gate_results = {
        row.run_id: row for row in files.gate_metric_files(spark, odd_data).collect()
    }
    accuracy_deltas = {
        row.run_id: row.accuracy_change
        for row in files.accuracy_against_main(spark, odd_data).collect()
    }
    for row in reports:
        heading, data_section, model_section = row.report.split("\n## ")
        gate = gate_results[row.run_id]
        delta = accuracy_deltas.get(row.run_id)
        assert (row.data_passed, row.gate_passed) == (
            passed_checks[row.dataset_id] == 8,
            gate.passed,
        )
        assert ("All checks passed" in heading) == (row.data_passed and row.gate_passed)
        assert data_section.count("FAIL") == 8 - passed_checks[row.dataset_id]
        assert ("FAIL" in model_section) != gate.passed
        assert (
            "| Accuracy | n/a |"
            if gate.accuracy is None
            else f"| Accuracy | {gate.accuracy:.4f} |"
        ) in model_section
        assert (
            "no comparable run" if delta is None else f"changes by {delta:+.4f}"
        ) in model_section
