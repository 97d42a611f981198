"""Tests for combining all audit event types in a single DataFrame."""

from coppice.operators.answers import score_requests
from coppice.operators.events import (
    all_events,
    batch_events,
    error_events,
    prediction_events,
)
from coppice.queries.inputs import current_model, parsed_requests
from coppice.runtime import checkpoint
from coppice.spec import FEATURE_COLUMNS


def test_all_events_matches_union_of_event_types_in_single_scan(
    spark, odd_data, capsys
):
    scored_df = checkpoint(
        score_requests(
            parsed_requests(spark, odd_data), current_model(spark, odd_data), "species"
        )
    )
    expected_df = prediction_events(scored_df)
    for build_events in (batch_events, error_events):
        expected_df = expected_df.unionByName(
            build_events(scored_df, FEATURE_COLUMNS), allowMissingColumns=True
        )
    actual_df = all_events(scored_df, FEATURE_COLUMNS)
    assert actual_df.dtypes == expected_df.dtypes and sorted(
        actual_df.collect()
    ) == sorted(expected_df.collect())
    assert actual_df.select("event_name").distinct().count() == 4
    actual_df.explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 1
