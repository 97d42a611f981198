"""Skew-tolerant running sums, lag/lead lookups and as-of joins.

A plain window sorts each group in one task, which fails when a replica, class or dataset holds a large
share of the rows. This module range-partitions the rows by sort key into ranges of similar size.
Windows run within each range, and a second window over one summary row per range supplies the
carry-over from the group's earlier and later ranges.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.runtime import checkpoint

# An ungrouped as-of join inlines a history of up to this many rows as a scalar subquery to avoid a shuffle.
INLINE_HISTORY_ROWS = 256


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of ``value`` within the group, including the current row."""

    value: Column


@dataclass(frozen=True)
class Total:
    """The sum of ``value`` over all rows in the group."""

    value: Column


@dataclass(frozen=True)
class Previous:
    """The last non-null ``value`` before the current row in the group."""

    value: Column


@dataclass(frozen=True)
class Next:
    """The first non-null ``value`` after the current row in the group."""

    value: Column


Scan = RunningSum | Total | Previous | Next


class _WindowFrames:
    """Window specs for a whole partition and for the rows up to, before and after the current row."""

    def __init__(self, partition: Sequence[str], order_cols: Sequence[str]) -> None:
        self.whole = Window.partitionBy(*partition)
        ascending = self.whole.orderBy(*order_cols)
        descending = self.whole.orderBy(*map(F.desc, order_cols))
        self.up_to = ascending.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        self.before = ascending.rowsBetween(Window.unboundedPreceding, -1)
        # Spark recomputes an unbounded following frame for each row, so use a preceding frame in reverse order.
        self.after = descending.rowsBetween(Window.unboundedPreceding, -1)


class _ScanSteps(NamedTuple):
    """Expressions for a scan's per-range aggregate, carry-over from other ranges and per-row result."""

    summary: Column
    carry: Column
    result: Column


def _build_scan_steps(
    name: str,
    scan: Scan,
    order_cols: Sequence[str],
    rows: _WindowFrames,
    ranges: _WindowFrames,
) -> _ScanSteps:
    value = F.col(name)
    carry = F.col(f"_carried_{name}")
    if isinstance(scan, Total):
        return _ScanSteps(
            F.sum(value), F.sum(value).over(ranges.whole), F.zeroifnull(carry)
        )
    if isinstance(scan, RunningSum):
        total = F.sum(value)
        return _ScanSteps(
            total,
            total.over(ranges.before),
            F.zeroifnull(total.over(rows.up_to)) + F.zeroifnull(carry),
        )
    last_value = F.last(value, ignorenulls=True)
    sort_key = F.when(
        value.isNotNull(),
        F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0]),
    )
    if isinstance(scan, Previous):
        return _ScanSteps(
            F.max_by(value, sort_key),
            last_value.over(ranges.before),
            F.ifnull(last_value.over(rows.before), carry),
        )
    return _ScanSteps(
        F.min_by(value, sort_key),
        last_value.over(ranges.after),
        F.ifnull(last_value.over(rows.after), carry),
    )


def scan_in_order(
    rows: DataFrame, group: Sequence[str], order_cols: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed over each group sorted ascending by ``order_cols``.

    ``order_cols`` should be unique within a group. Null keys form their own group. If ``group`` is
    empty, the whole DataFrame is one group.
    """
    input_df = rows.withColumns({name: scan.value for name, scan in scans.items()})
    range_keys = {
        "_group": F.struct(*group) if group else F.lit(0),
        "_range": F.spark_partition_id(),
    }
    # Range bounds are sampled, so checkpoint to give both branches of the plan the same partition assignment.
    partitioned_df = checkpoint(
        input_df.repartitionByRange(*group, *order_cols).withColumns(range_keys)
    )
    within_range = _WindowFrames(list(range_keys), order_cols)
    across_ranges = _WindowFrames(["_group"], ["_range"])
    steps = {
        name: _build_scan_steps(name, scan, order_cols, within_range, across_ranges)
        for name, scan in scans.items()
    }
    carry_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*[step.summary.alias(name) for name, step in steps.items()])
        .select(
            *range_keys,
            *[step.carry.alias(f"_carried_{name}") for name, step in steps.items()],
        )
    )
    results = {name: step.result for name, step in steps.items()}
    return (
        partitioned_df.join(carry_df, list(range_keys))
        .withColumns(results)
        .select(*input_df.columns)
    )


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    output_col: str,
    *,
    rows_order: tuple[str, str],
    history_order: tuple[str, str],
    group: Sequence[str] = (),
    strictly_before: bool = False,
) -> DataFrame:
    """Add the struct ``output_col`` with the latest ``history`` row in the same group as of each row's time.

    ``rows_order`` and ``history_order`` are (time column, id column) pairs. Ties in the history go to the
    highest id. To avoid a range join, a small ungrouped history is inlined and searched per row. Any other
    history is unioned with the rows and forward-filled in one distributed sort.
    """

    def build_entry(
        order_cols: tuple[str, str], tiebreaker: bool, struct_name: str
    ) -> Column:
        time, row_id = map(F.col, order_cols)
        return F.struct(
            time.alias("_time"),
            F.lit(tiebreaker).alias("_turn"),
            row_id.alias("_id"),
            F.struct("*").alias(struct_name),
        )

    row_entry = build_entry(rows_order, not strictly_before, "_row")
    history_entry = build_entry(history_order, strictly_before, output_col)
    if (
        not group
        and history.limit(INLINE_HISTORY_ROWS + 1).count() <= INLINE_HISTORY_ROWS
    ):
        sorted_history_df = history.select(history_entry.alias("entry")).agg(
            F.sort_array(F.collect_list("entry"), asc=False)
        )
        precedes = operator.lt if strictly_before else operator.le
        candidates = F.filter(
            "_history", lambda entry: precedes(entry["_time"], F.col(rows_order[0]))
        )
        with_history_df = rows.withColumn("_history", sorted_history_df.scalar())
        return with_history_df.select(
            *rows.columns, F.get(candidates, 0)[output_col].alias(output_col)
        )
    union_df = rows.select(*group, F.inline(F.array(row_entry))).unionByName(
        history.select(*group, F.inline(F.array(history_entry))),
        allowMissingColumns=True,
    )
    filled_df = scan_in_order(
        union_df,
        group,
        ["_time", "_turn", "_id"],
        **{output_col: Previous(F.col(output_col))},
    )
    return filled_df.where(F.col("_row").isNotNull()).select("_row.*", output_col)
