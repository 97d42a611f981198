"""Compare ordered scans and as-of joins with plain Python references, including groups that span partitions."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from coppice.operators.ordering import (
    INLINE_HISTORY_ROWS,
    Next,
    Previous,
    RunningSum,
    Total,
    as_of_join,
    scan_in_order,
)
from coppice.runtime import session_settings, small_table
from tests.support import assert_rows, get_final_plan, force_many_partitions


def reference_scan(rows):
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group_rows = list(group_rows)
        values = [value for *_, value in group_rows]
        for index, row in enumerate(group_rows):
            before = [value for value in values[:index] if value is not None]
            after = [value for value in values[index + 1 :] if value is not None]
            running_sum = sum(before) + (row[2] or 0)
            yield (
                *row,
                running_sum,
                running_sum + sum(after),
                before[-1] if before else None,
                after[0] if after else None,
            )


@pytest.mark.parametrize("coalesced", ["true", "false"])
@pytest.mark.parametrize("filled", [1.0, 0.01])
def test_scan_matches_reference_across_range_partitions(spark, filled, coalesced):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None, f"rare{index % 20}"]),
            index,
            rng.randrange(9) if rng.random() < filled else None,
        )
        for index in rng.sample(range(10_000), 800)
    ]
    value = F.col("value")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalesced}
    ):
        result_df = scan_in_order(
            small_table(spark, rows, "name string, time int, value int"),
            ["name"],
            ["time"],
            so_far=RunningSum(value),
            total=Total(value),
            before=Previous(value),
            after=Next(value),
        )
        assert_rows(result_df, reference_scan(rows))


def test_single_group_is_split_across_partitions(spark):
    with force_many_partitions(spark):
        numbered_df = scan_in_order(
            spark.range(80_000), [], ["id"], position=RunningSum(F.lit(1))
        )
        assert numbered_df.where(F.col("position") != F.col("id") + 1).isEmpty()
        partition_stats = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.max("position"))
            .collect()
        )
    assert max(stats.rows for stats in partition_stats) < 45_000


@pytest.mark.parametrize("history_rows", [0, 12, INLINE_HISTORY_ROWS + 1])
@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_matches_linear_search(spark, history_rows, strictly_before):
    rng = random.Random(2)
    rows = [(rng.randrange(40), index) for index in range(200)]
    history = [(rng.randrange(5, 35), index) for index in range(history_rows)]
    with force_many_partitions(spark):
        joined_df = as_of_join(
            small_table(spark, rows, "time int, id bigint"),
            small_table(spark, history, "start int, version bigint"),
            "latest",
            rows_order=("time", "id"),
            history_order=("start", "version"),
            strictly_before=strictly_before,
        )
        expected = [
            (
                time,
                row_id,
                max(
                    (entry for entry in history if entry[0] <= time - strictly_before),
                    default=None,
                ),
            )
            for time, row_id in rows
        ]
        assert_rows(joined_df, expected)
        assert ("Window" in get_final_plan(joined_df)) == (
            history_rows > INLINE_HISTORY_ROWS
        )
