"""Model acceptance checks on the production scoring path. Every check is reported, even after a failure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.numbers import is_true
from coppice.operators.answers import score_requests
from coppice.operators.evaluation import passes_golden_check
from coppice.operators.forest import Forest
from coppice.operators.requests import (
    OK,
    REJECTED,
    has_outcome,
    is_single,
    parse_requests,
)
from coppice.operators.scoring import describe_model, score
from coppice.spec import Gate, TableSpec


def _check_result(name: str, cases: Column, failures: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.zeroifnull(cases).alias("cases"),
        F.zeroifnull(failures).alias("failures"),
    )


def _evaluate_check(name: str, is_applicable: Column, condition: Column) -> Column:
    return _check_result(
        name, F.count_if(is_applicable), F.count_if(is_applicable & ~is_true(condition))
    )


def _build_report(df: DataFrame, *check_aggs: Column) -> DataFrame:
    report_df = df.agg(F.array(*check_aggs).alias("tallies")).select(
        F.inline("tallies")
    )
    return report_df.withColumn("passed", F.col("failures") == 0)


def check_scored_requests(scored_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate prediction counts and format, returning ``(check_name, cases, failures, passed)`` per check."""

    def is_well_formed(prediction: Column) -> Column:
        return prediction[spec.label].isin(*spec.classes) & prediction[
            "confidence"
        ].between(0, 1)

    is_ok = has_outcome(OK)
    num_records = F.col("num_records")
    num_scored = F.array_size("answers")
    num_valid = F.zeroifnull(F.array_size(F.filter("answers", is_well_formed)))
    return _build_report(
        scored_df,
        _evaluate_check("single", is_ok & is_single(), num_scored == 1),
        _evaluate_check(
            "batch", is_ok & ~is_single() & (num_records > 0), num_scored == num_records
        ),
        _evaluate_check(
            "empty_batch", is_ok & ~is_single() & (num_records == 0), num_scored == 0
        ),
        _check_result(
            "answer_form",
            F.sum(F.when(is_ok, num_records)),
            F.sum(F.when(is_ok, F.greatest(num_records, num_scored) - num_valid)),
        ),
        _evaluate_check("rejection", has_outcome(REJECTED), F.col("answers").isNull()),
    )


def check_scoring(
    model: Forest,
    requests_df: DataFrame,
    golden_df: DataFrame,
    spec: TableSpec,
    gate: Gate = Gate(),
) -> DataFrame:
    """Check a model's health and its predictions for captured requests and the golden dataset."""
    all_rows = F.lit(True)
    is_healthy = F.col("model_loaded") & (F.size("classes") == len(spec.classes))
    scored_df = score_requests(
        parse_requests(requests_df, spec.features), model, spec.label
    )
    return (
        _build_report(
            describe_model(requests_df.sparkSession, model),
            _evaluate_check("health", all_rows, is_healthy),
        )
        .unionByName(check_scored_requests(scored_df, spec))
        .unionByName(
            _build_report(
                score(golden_df, model),
                _evaluate_check(
                    "golden", all_rows, passes_golden_check(spec.label, gate)
                ),
            )
        )
    )
