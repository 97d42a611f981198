"""Executor-side steps that process point blocks, subtrees and trees for :mod:`coppice.operators.growing`."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from coppice.operators.branching import (
    NO_SPLIT,
    WeightedPoints,
    Splitter,
    weighted_purity,
)
from coppice.operators.tree_walk import Tree, nodes_by_level, low_children

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pickled arrays passed between steps, keyed by tree, depth and the node's index within its level.
PAYLOAD_SCHEMA = "tree_id bigint, depth bigint, node bigint, parcel binary"

_BOOTSTRAP, _TRUNK, _BRANCH = range(3)


def _serialize_payload(
    tree_id: int, depth: int, node: int, payload: Sequence
) -> dict[str, list]:
    return {
        "tree_id": [tree_id],
        "depth": [depth],
        "node": [node],
        "parcel": [pickle.dumps(payload)],
    }


def _deserialize_payloads(payloads: pa.Table) -> list:
    return [pickle.loads(payload) for payload in payloads["parcel"].to_pylist()]


def _concat_parts(
    parts: Sequence[Sequence[np.ndarray]], axis: int = 0
) -> list[np.ndarray]:
    return [np.concatenate(arrays, axis=axis) for arrays in zip(*parts, strict=True)]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


@dataclass(frozen=True, eq=False)
class TreeTop:
    """A tree's top levels, and a mask of the nodes in the next level that still need a distributed split.

    A node whose class counts are all zero is a placeholder for the root of a subtree.
    """

    levels: list[tuple]
    is_open: np.ndarray


@dataclass(frozen=True, eq=False)
class ForestGrowthState:
    """A forest's training settings and the top levels built so far for each tree (``trunks``)."""

    splitter: Splitter
    features: list[str]
    thresholds: np.ndarray
    max_depth: int
    seed: int
    branch_points: int
    trunks: list[TreeTop]

    def _draw(self, *seed_keys: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, *seed_keys])

    def _samples(
        self, batches: Iterator[pa.RecordBatch], tree_ids: Sequence[int]
    ) -> Iterator[tuple[int, WeightedPoints]]:
        """Yield a bootstrap sample per block and tree. The Poisson(1) weights of n equal rows sum to a Poisson(n)."""
        for row in (row for batch in batches for row in batch.to_pylist()):
            bins, labels, row_counts = pickle.loads(row["block"])
            for tree_id in tree_ids:
                weights = self._draw(_BOOTSTRAP, tree_id, row["block_no"]).poisson(
                    row_counts
                )
                yield tree_id, WeightedPoints.at_root(bins, labels, weights)

    def _finished_levels(self, tree_id: int) -> list[tuple]:
        tree_top = self.trunks[tree_id]
        unsplit = np.full(len(tree_top.is_open), NO_SPLIT)
        return [
            *tree_top.levels,
            (unsplit, unsplit, np.zeros((self.splitter.num_classes, len(unsplit)))),
        ]

    def tally_open_nodes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute the point counts and histograms of the open nodes for each block and tree."""
        active_tree_ids = [
            tree_id
            for tree_id, tree_top in enumerate(self.trunks)
            if tree_top.is_open.any()
        ]
        for tree_id, points in self._samples(batches, active_tree_ids):
            tree_top, num_classes = self.trunks[tree_id], self.splitter.num_classes
            for feature, split_bin, _ in tree_top.levels:
                points = points.below(feature, split_bin)
            points = points.where(tree_top.is_open)
            depth = len(tree_top.levels)
            histograms = []
            candidate_features = self.splitter.tried(
                self._draw(_TRUNK, tree_id, depth), len(tree_top.is_open)
            )
            for keys, counts in self.splitter.histograms(points, candidate_features):
                labels, key_idx = np.nonzero(counts)
                histograms.append(
                    (
                        _downcast(keys[key_idx] * num_classes + labels),
                        _downcast(counts[labels, key_idx]),
                    )
                )
            node_sizes = np.bincount(points.nodes, minlength=len(tree_top.is_open))
            yield pa.record_batch(
                _serialize_payload(tree_id, depth, 0, (node_sizes, *histograms))
            )

    def split_open_nodes(self, payloads: pa.Table) -> pa.Table:
        """Choose the splits of a tree's next level, and flag the children that may still be too large for one task."""
        tree_id = payloads["tree_id"][0].as_py()
        depth = payloads["depth"][0].as_py()
        splitter = self.splitter
        node_sizes, *partials = zip(*_deserialize_payloads(payloads), strict=True)
        node_sizes, partials = sum(node_sizes), map(_concat_parts, partials)
        histograms = [
            (*np.divmod(keys.astype(np.intp), splitter.num_classes), weights)
            for keys, weights in partials
        ]
        keys, labels, weights = histograms[0]
        counts = splitter.by_class(
            keys // splitter.num_bins, len(node_sizes), labels, weights
        )
        candidate_features = splitter.tried(
            self._draw(_TRUNK, tree_id, depth), len(node_sizes)
        )
        feature, _, _ = level = splitter.best_splits(
            candidate_features, histograms, counts
        )
        if depth == self.max_depth:
            feature[:] = NO_SPLIT
        is_open = np.repeat(node_sizes[feature != NO_SPLIT] > self.branch_points, 2)
        return pa.table(_serialize_payload(tree_id, depth, 0, (level, is_open)))

    def deal_points(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route points to their subtrees, yielding ``(bins, labels, weights)`` for each block and subtree."""
        for tree_id, points in self._samples(batches, range(len(self.trunks))):
            for depth, (feature, split_bin, counts) in enumerate(
                self._finished_levels(tree_id)
            ):
                for node in np.flatnonzero(~counts.any(axis=0)).tolist():
                    if len(point_idx := np.flatnonzero(points.nodes == node)):
                        bins = points.bins.take(
                            points.starts[point_idx] // len(self.features), axis=0
                        )
                        payload = (
                            bins,
                            _downcast(points.labels[point_idx]),
                            _downcast(points.weights[point_idx]),
                        )
                        yield pa.record_batch(
                            _serialize_payload(tree_id, depth, node, payload)
                        )
                points = points.below(feature, split_bin)

    def grow_branch(self, payloads: pa.Table) -> pa.Table:
        """Grow one subtree and return its nodes in level order."""
        tree_id, depth, node = (
            payloads[name][0].as_py() for name in ("tree_id", "depth", "node")
        )
        points = WeightedPoints.at_root(*_concat_parts(_deserialize_payloads(payloads)))
        rng = self._draw(_BRANCH, tree_id, depth, node)
        feature, split_bin, counts = _concat_parts(
            self.splitter.grow(points, self.max_depth - depth, rng), axis=-1
        )
        return pa.table(
            _serialize_payload(
                tree_id,
                depth,
                node,
                (feature.astype(np.int32), _downcast(split_bin), _downcast(counts)),
            )
        )

    def grow_tree(self, payloads: pa.Table) -> pa.Table:
        """Grow and pack a whole tree as one subtree. An empty bootstrap sample gives a single leaf."""
        point_payloads = payloads.drop_null()
        return self.join_tree(
            self.grow_branch(point_payloads) if len(point_payloads) else payloads
        )

    def join_tree(self, payloads: pa.Table) -> pa.Table:
        """Attach the subtrees to a tree's top levels and pack the result.

        As in MLlib, sibling leaves that predict the same class are merged.
        """
        tree_id = payloads["tree_id"][0].as_py()
        subtrees = payloads.drop_null()
        levels = self._finished_levels(tree_id)
        parts = [_concat_parts(levels, axis=-1), *_deserialize_payloads(subtrees)]
        feature, split_bin, counts = _concat_parts(parts, axis=-1)
        offsets = np.cumsum([0, *(len(part[0]) for part in parts[:-1])])
        left_child = np.concatenate(
            [
                low_children(part[0] != NO_SPLIT) + offset
                for part, offset in zip(parts, offsets, strict=True)
            ]
        )
        level_offsets = np.cumsum([0, *(len(level[0]) for level in levels)])
        placeholder_idx = (
            level_offsets[subtrees["depth"].to_numpy()] + subtrees["node"].to_numpy()
        )
        for column in (feature, split_bin, counts, left_child):
            column[..., placeholder_idx] = column[..., offsets[1:]]

        is_split = feature != NO_SPLIT
        predictions = counts.argmax(axis=0)
        gains = np.zeros(len(self.features))
        children = np.column_stack([left_child, left_child + 1])
        purities = weighted_purity(counts)
        for level in reversed(nodes_by_level(is_split, children)):
            splits = level[is_split[level]]
            left, right = children[splits].T
            is_split[splits] = (
                is_split[left]
                | is_split[right]
                | (predictions[left] != predictions[right])
            )
            gain = (purities[left] + purities[right] - purities[splits]) * is_split[
                splits
            ]
            gains += np.bincount(feature[splits], gain, len(gains))
        # A tree with an empty bootstrap sample predicts uniform class probabilities.
        counts[:, ~counts.any(axis=0)] = 1
        counts /= counts.sum(axis=0)
        tree = Tree.of(
            is_split, children, feature, self.thresholds[feature, split_bin], counts.T
        )
        return pa.table(
            {
                "tree_id": [tree_id],
                "importances": [gains / (gains.sum() or 1)],
                **tree.pack(self.features),
            }
        )
