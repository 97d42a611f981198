"""Distributed tree training for large tables, with bounded data per task and only the top levels on the driver.

Rows are binned, and those with the same bins and label are aggregated into one weighted point. The few nodes with many
points form a tree's top levels, which are split level by level from histograms that Spark sums over all blocks of
points. The points are then shuffled to the nodes below, where one task grows each subtree to completion, and the
subtrees are grouped by tree. A tree that fits in a single subtree is grown and packed by one task. All sampling depends
on the rows and the seed alone, so the same data gives the same forest on any cluster.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.operators.branching import Splitter
from coppice.operators.growth_tasks import PAYLOAD_SCHEMA, ForestGrowthState, TreeTop
from coppice.operators.tree_walk import PACKED_TREE_SCHEMA
from coppice.runtime import cached, checkpoint
from coppice.spec import ForestSettings

MAX_BRANCH_POINTS = 400_000

# Subtrees and blocks hold fewer points when there are many features or classes.
_MAX_BRANCH_VALUES = 2**24
_BLOCKS_PER_BRANCH = 8
_QUANTILE_ROWS_PER_BIN = 256
_BRANCHES_PER_TASK = 2


def _apply_per_group(
    df: DataFrame,
    keys: list[str],
    func: Callable,
    num_tasks: int,
    schema: str = PAYLOAD_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to small but compute-heavy groups, which adaptive execution would coalesce into too few tasks."""
    return (
        df.repartition(num_tasks, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda group: func(group), schema)
    )


def _estimate_bin_thresholds(
    coded: DataFrame, num_rows: int, settings: ForestSettings
) -> np.ndarray:
    """Estimate each feature's quantile bin edges from a sample, as MLlib does, and pad them with infinity."""
    stride = max(1.0, num_rows / (_QUANTILE_ROWS_PER_BIN * settings.max_bins))
    uniform_hash = (
        F.pmod(F.xxhash64(F.lit(settings.seed), *coded.columns), F.lit(2**40)) / 2**40
    )
    distinct_df = coded.groupBy(*coded.columns).agg(F.count("*").alias("_rows"))
    sample = (
        distinct_df.where(uniform_hash * stride < F.col("_rows"))
        .toArrow()
        .sort_by("_rows")
    )
    weights = np.maximum(sample["_rows"].to_numpy(), stride)
    thresholds = np.full((len(coded.columns) - 1, settings.max_bins), np.inf)
    for bin_edges, column in zip(thresholds, sample.columns, strict=False):
        values, value_indices = np.unique(column.to_numpy(), return_inverse=True)
        split_idx = np.arange(len(values) - 1)
        if len(values) > settings.max_bins:
            value_weights = np.bincount(value_indices, weights)
            bins = (
                (np.cumsum(value_weights) - value_weights / 2)
                / value_weights.sum()
                * settings.max_bins
            ).astype(int)
            split_idx = np.flatnonzero(np.diff(bins))
        midpoints = values[split_idx] / 2 + values[split_idx + 1] / 2
        bin_edges[: len(split_idx)] = np.where(
            midpoints < values[split_idx + 1], midpoints, values[split_idx]
        )
    return thresholds


def _blocks(
    coded: DataFrame, thresholds: np.ndarray, points_per_block: int
) -> tuple[DataFrame, int]:
    """Bin rows into weighted points. Return numbered blocks of ``(bins, labels, counts)`` and the number of points."""
    bin_dtype = np.min_scalar_type(thresholds.shape[1] - 1)

    @F.arrow_udf("binary")
    def bin_features(*columns: pa.Array) -> pa.Array:
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(thresholds, columns, strict=True)]
        ).astype(bin_dtype)
        binary_type = pa.binary(len(columns) * bin_dtype.itemsize)
        return pa.Array.from_buffers(
            binary_type, len(bins), [None, pa.py_buffer(bins)]
        ).cast(pa.binary())

    def serialize_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("cell", "ascending"), ("label", "ascending")])
        bins = np.frombuffer(b"".join(rows["cell"].to_pylist()), bin_dtype).reshape(
            len(rows), -1
        )
        block = bins, rows["label"].to_numpy(), rows["count"].to_numpy()
        return pa.table(
            {"block_no": rows["block_no"][:1], "block": [pickle.dumps(block)]}
        )

    *features, label_col = coded.columns
    binned_df = coded.select(
        bin_features(*features).alias("cell"),
        F.col(label_col).cast("int").alias("label"),
    )
    with cached(binned_df.groupBy("cell", "label").count()) as points_df:
        num_points = points_df.count()
        num_blocks = math.ceil(num_points / points_per_block)
        assigned_df = points_df.withColumn(
            "block_no", F.pmod(F.hash("cell", "label"), F.lit(num_blocks))
        )
        block_groups = assigned_df.repartitionById(num_blocks, "block_no").groupBy(
            "block_no"
        )
        return (
            checkpoint(
                block_groups.applyInArrow(serialize_block, "block_no int, block binary")
            ),
            num_points,
        )


def grow_trees(
    coded: DataFrame, num_rows: int, num_classes: int, settings: ForestSettings
) -> DataFrame:
    """Train a forest and return one packed tree per row, with its ``tree_id`` and ``importances``.

    ``coded`` holds the feature columns followed by the class code.
    """
    features = coded.columns[:-1]
    thresholds = _estimate_bin_thresholds(coded, num_rows, settings)
    max_subtree_points = min(
        MAX_BRANCH_POINTS, _MAX_BRANCH_VALUES // (len(features) + 4 * num_classes)
    )
    blocks_df, num_points = _blocks(
        coded, thresholds, math.ceil(max_subtree_points / _BLOCKS_PER_BRANCH)
    )
    splitter = Splitter(len(features), settings.max_bins, num_classes)
    tree_tops = [
        TreeTop([], np.array([num_points > max_subtree_points]))
        for _ in range(settings.num_trees)
    ]
    state = ForestGrowthState(
        splitter,
        features,
        thresholds,
        settings.max_depth,
        settings.seed,
        max_subtree_points,
        tree_tops,
    )

    num_cores = coded.sparkSession.sparkContext.defaultParallelism
    while any(tree_top.is_open.any() for tree_top in tree_tops):
        histograms_df = blocks_df.mapInArrow(state.tally_open_nodes, PAYLOAD_SCHEMA)
        for row in _apply_per_group(
            histograms_df, ["tree_id"], state.split_open_nodes, num_cores
        ).collect():
            level, is_open = pickle.loads(row.parcel)
            tree_tops[row.tree_id] = TreeTop(
                [*tree_tops[row.tree_id].levels, level], is_open
            )

    routed_df = blocks_df.mapInArrow(state.deal_points, PAYLOAD_SCHEMA)
    num_tasks = max(
        num_cores,
        settings.num_trees * num_points // (_BRANCHES_PER_TASK * max_subtree_points),
    )
    if num_points > max_subtree_points:
        parts_df, finalize = (
            _apply_per_group(
                routed_df, ["tree_id", "depth", "node"], state.grow_branch, num_tasks
            ),
            state.join_tree,
        )
    else:
        parts_df, finalize = routed_df, state.grow_tree
    tree_ids_df = coded.sparkSession.range(
        settings.num_trees, numPartitions=1
    ).selectExpr("id AS tree_id")
    parts_df = parts_df.unionByName(tree_ids_df, allowMissingColumns=True).withColumn(
        "turn", F.col("tree_id").cast("int")
    )
    # Assign trees to partitions round-robin, because hash partitioning on so few keys would cause heavy skew.
    tree_groups = parts_df.repartitionById(
        min(num_tasks, settings.num_trees), "turn"
    ).groupBy("turn")
    schema = f"tree_id bigint, importances array<double>, {PACKED_TREE_SCHEMA}"
    return checkpoint(tree_groups.applyInArrow(lambda group: finalize(group), schema))
