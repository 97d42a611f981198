"""Check jobs with exact outputs against hand-computed results to catch bugs shared with their reference SQL."""

import pytest

from coppice.queries.catalog import jobs
from tests.support import assert_rows
from tests.worked_example import EXPECTED_RESULTS


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_computed_results(spark, worked_data, name):
    assert_rows(jobs()[name](spark, worked_data), EXPECTED_RESULTS[name])
