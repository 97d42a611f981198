"""A single interpretable decision tree with exact splits.

MLlib evaluates only a few binned thresholds. This tree evaluates every midpoint between adjacent values,
level by level: rows are counted per node, feature and value, running sums give the class counts on both sides
of every candidate, and only each node's best split is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.operators.labels import class_sizes, select_features
from coppice.operators.ordering import Previous, RunningSum, scan_in_order
from coppice.runtime import cached, collect_bounded, small_table
from coppice.spec import TableSpec

MAX_DEPTH = 10

# Impurities within this tolerance are treated as ties, so that rounding error doesn't decide between candidates.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _Split:
    feature: str
    threshold: float
    low_counts: list[int]


def _node_of_row(splits: Mapping[int, _Split], node: int = 1) -> Column:
    if node not in splits:
        return F.lit(node)
    goes_left = F.col(splits[node].feature) <= splits[node].threshold
    return F.when(goes_left, _node_of_row(splits, 2 * node)).otherwise(
        _node_of_row(splits, 2 * node + 1)
    )


def _weighted_gini(counts: Sequence[Column]) -> Column:
    num_rows = sum(counts)
    return num_rows - F.try_divide(sum(F.pow(count, 2) for count in counts), num_rows)


def _candidate_splits(
    df: DataFrame, spec: TableSpec, classes: Sequence, counts: Mapping[int, list[int]]
) -> DataFrame:
    """Return every candidate ``split`` and its ``impurity`` for the nodes whose class ``counts`` are given."""
    codes = range(len(classes))
    exploded_df = df.select(
        "_node",
        F.col(spec.label).alias("_label"),
        F.posexplode(F.array(*spec.features)).alias("feature", "value"),
    )
    histogram_df = exploded_df.groupBy("_node", "feature", "value").agg(
        *[
            F.count_if(F.col("_label") == classes[code]).alias(f"rows_{code}")
            for code in codes
        ]
    )
    running_sums = {
        f"up_to_{code}": RunningSum(F.col(f"rows_{code}")) for code in codes
    }
    value = F.col("value")
    prev_value = F.col("smaller")
    cumulative_df = scan_in_order(
        histogram_df,
        ["_node", "feature"],
        ["value"],
        smaller=Previous(value),
        **running_sums,
    )

    # Each value represents the split between it and the previous value.
    totals = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("_node")
    ]
    left = [F.col(f"up_to_{code}") - F.col(f"rows_{code}") for code in codes]
    right = [totals[code] - left[code] for code in codes]
    # The midpoint of two adjacent doubles may round up to the greater one.
    midpoint = prev_value / 2 + value / 2
    threshold = F.when(midpoint < value, midpoint).otherwise(prev_value)
    return cumulative_df.where(prev_value.isNotNull()).select(
        "_node",
        ((_weighted_gini(left) + _weighted_gini(right)) / sum(left + right)).alias(
            "impurity"
        ),
        F.struct("feature", threshold, *left).alias("split"),
    )


def _best_splits(
    candidates_df: DataFrame, features: Sequence[str]
) -> dict[int, _Split]:
    """Return the lowest-impurity split for each node that has a candidate."""
    with cached(candidates_df):
        min_df = candidates_df.groupBy("_node").agg(F.min("impurity").alias("lowest"))
        tied_df = candidates_df.join(F.broadcast(min_df), "_node").where(
            F.col("impurity") <= F.col("lowest") + _TIE_TOLERANCE
        )
        best_rows = collect_bounded(
            tied_df.groupBy("_node").agg(F.min("split")),
            2**MAX_DEPTH,
            "nodes in one level",
        )
    return {
        node: _Split(features[feature], threshold, left)
        for node, (feature, threshold, *left) in best_rows
    }


def grow_tree(df: DataFrame, spec: TableSpec, max_depth: int = 4) -> DataFrame:
    """Fit a Gini decision tree on labelled rows with finite features and return one row per node.

    The root is node 1. Rows at or below a threshold go from node ``n`` to ``2n``, the others to
    ``2n + 1``. Ties between splits are broken by feature order, then by the smallest threshold.
    """
    if not 0 <= max_depth <= MAX_DEPTH:
        raise ValueError(f"max_depth must lie from 0 to {MAX_DEPTH}")
    df = select_features(df, spec)
    class_counts = class_sizes(df, [spec.label])
    classes = [label for (label,) in class_counts]
    node_counts = {1: list(class_counts.values())} if class_counts else {}
    splits: dict[int, _Split] = {}
    for depth in range(max_depth):
        impure_nodes = {
            node: counts
            for node, counts in node_counts.items()
            if node >= 2 ** depth and max(counts) < sum(counts)
        }
        if not impure_nodes:
            break
        assigned_df = df.withColumn("_node", _node_of_row(splits)).where(
            F.col("_node").isin(*impure_nodes)
        )
        for node, split in _best_splits(
            _candidate_splits(assigned_df, spec, classes, impure_nodes), spec.features
        ).items():
            splits[node], node_counts[2 * node] = split, split.low_counts
            node_counts[2 * node + 1] = [
                total - left
                for total, left in zip(node_counts[node], split.low_counts, strict=True)
            ]

    nodes = []
    for node, counts in sorted(node_counts.items()):
        gini = 1 - sum(count * count for count in counts) / sum(counts) ** 2
        rule = (
            (splits[node].feature, splits[node].threshold)
            if node in splits
            else (None, None)
        )
        nodes.append(
            (node, sum(counts), gini, classes[counts.index(max(counts))], *rule)
        )
    label_ddl = f"`{spec.label}` {df.schema[spec.label].dataType.simpleString()}"
    schema = f"node_no int, num_rows bigint, gini double, {label_ddl}, measure_name string, threshold double"
    return small_table(df.sparkSession, nodes, schema)
