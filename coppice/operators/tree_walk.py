"""Vectorized decision tree traversal over a batch of rows, given as one array per feature. Runs on executors."""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for a chunk's arrays to fit in the CPU cache.
_ROWS_PER_STEP = 10_000
_SMALL_TREE_NODES = 63
_LEVELS_PER_SWEEP = 4
_MIN_MOVING_SHARE = 0.7
_MAX_CELLS = 2**62
_WORD_BITS = 63
_TREE_OVERHEAD_BYTES = 1024

# One row per serialized tree: its unpacked size, the feature names that its feature indices refer to, and its arrays.
PACKED_TREE_SCHEMA = (
    "num_bytes bigint, measures array<string>, depth bigint, "
    "rule binary, feature array<bigint>, threshold array<double>, shares array<double>"
)


def low_children(is_split: np.ndarray) -> np.ndarray:
    """Return the left child of each node in level order. The right child is the next index; leaves self-reference."""
    return np.where(is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(is_split)))


def nodes_by_level(is_split: np.ndarray, children: np.ndarray) -> list[np.ndarray]:
    """Return the node indices at each level of a tree rooted at node 0."""
    levels, num_nodes = [np.array([0])], 1
    while len(splits := levels[-1][is_split[levels[-1]]]):
        levels.append(children[splits].ravel())
        if (num_nodes := num_nodes + 2 * len(splits)) > len(children):
            raise ValueError("the nodes don't form a tree")
    return levels


def _unique_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row_bytes = (
        np.ascontiguousarray(rows).view(f"V{rows.itemsize * rows.shape[1]}").ravel()
    )
    _, first_indices, inverse = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return rows[first_indices], inverse


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree in level order. Each node's left child (``low``) and ``rule`` index take about six bytes.

    Large trees have few distinct rules, so the other arrays are deduplicated to one entry per rule. Leaf rules come
    first: only they have class probabilities (``shares``), and their infinite threshold keeps a row at the leaf.
    """

    rule: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    shares: np.ndarray
    depth: int
    _derived: dict[str, np.ndarray] = field(
        default_factory=dict, init=False, repr=False
    )

    @property
    def low(self) -> np.ndarray:
        """Left child indices, derived lazily from the rules because they take two thirds of the tree's memory."""
        if not self._derived:
            self._derived["low"] = low_children(self.rule >= len(self.shares)).astype(
                self._node_type
            )
        return self._derived["low"]

    @property
    def _node_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.rule))

    @classmethod
    def of(
        cls,
        is_split: np.ndarray,
        children: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        probs: np.ndarray,
    ) -> Tree:
        """Build a tree from per-node arrays with the root first. ``children`` holds (left, right) pairs."""
        levels = nodes_by_level(is_split, children)
        nodes = np.concatenate(levels)
        is_split = is_split[nodes]
        rule = np.zeros(len(nodes), np.intp)
        probs, rule[~is_split] = _unique_rows(probs[nodes[~is_split]])
        split_rules, rule[is_split] = _unique_rows(
            np.column_stack([feature, threshold])[nodes[is_split]]
        )
        feature, threshold = np.concatenate(
            [np.tile([0, np.inf], (len(probs), 1)), split_rules]
        ).T.copy()
        return cls._with_rules(
            rule + is_split * len(probs), feature, threshold, probs, len(levels) - 1
        )

    @classmethod
    def _with_rules(
        cls,
        rule: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        probs: np.ndarray,
        depth: int,
    ) -> Tree:
        rule = rule.astype(np.min_scalar_type(len(feature)))
        return cls(rule, feature.astype(np.intp), threshold, probs, depth)

    @classmethod
    def unpack(
        cls, row: pa.StructScalar, features: Sequence[str], num_classes: int
    ) -> Tree:
        """Deserialize a ``PACKED_TREE_SCHEMA`` row, remapping its feature indices to the forest's ``features``."""
        feature_indices = np.array(
            [features.index(name) for name in row["measures"].as_py()] or [0]
        )
        feature, threshold, probs = (
            np.array(row[name].values) for name in ("feature", "threshold", "shares")
        )
        rule = np.frombuffer(zlib.decompress(row["rule"].as_py()), "<u4")
        depth = row["depth"].as_py()
        return cls._with_rules(
            rule,
            feature_indices[feature],
            threshold,
            probs.reshape(-1, num_classes),
            depth,
        )

    def pack(self, features: Sequence[str]) -> dict[str, Sequence]:
        """Serialize the tree to single-row columns matching ``PACKED_TREE_SCHEMA``."""
        return {
            "num_bytes": [self.num_bytes],
            "measures": pa.array([features], pa.list_(pa.string())),
            "depth": [self.depth],
            "rule": [zlib.compress(self.rule.astype("<u4").tobytes(), 3)],
            "feature": [self.feature],
            "threshold": [self.threshold],
            "shares": [self.shares.ravel()],
        }

    @property
    def num_bytes(self) -> int:
        """In-memory size of the tree, including the child indices computed on first traversal."""
        arrays = self.rule, self.feature, self.threshold, self.shares
        return (
            _TREE_OVERHEAD_BYTES
            + len(self.rule) * self._node_type.itemsize
            + sum(array.nbytes for array in arrays)
        )

    def leaf_shares(self, columns: np.ndarray) -> np.ndarray:
        """Return the class probabilities of the leaf that each row reaches."""
        rules = (
            self._select(columns, 0)
            if len(self.low) <= _SMALL_TREE_NODES
            else self._descend(columns)
        )
        return self.shares.take(np.broadcast_to(rules, columns.shape[1]), axis=0)

    def _select(self, columns: np.ndarray, node: int) -> np.ndarray:
        """Evaluate every split on all rows. This avoids lookups, so it is fastest for small trees."""
        rule = int(self.rule[node])
        child = int(self.low[node])
        if child == node:
            return np.int8(rule)
        left = self._select(columns, child)
        right = self._select(columns, child + 1)
        return left + (columns[self.feature[rule]] > self.threshold[rule]).view(
            np.int8
        ) * (right - left)

    def _descend(self, columns: np.ndarray) -> np.ndarray:
        """Traverse level by level, periodically removing rows that have reached a leaf from the active set."""
        values = columns.ravel()
        rows = np.arange(columns.shape[1])
        offsets = self.feature * columns.shape[1]
        nodes = np.zeros_like(rows)
        rules = np.full_like(rows, self.rule[0])
        leaf_rules = np.empty_like(rows)
        for level in range(1, self.depth + 1):
            goes_right = values.take(offsets.take(rules) + rows) > self.threshold.take(
                rules
            )
            nodes = (self.low.take(nodes) + goes_right).astype(np.intp)
            rules = self.rule.take(nodes).astype(np.intp)
            if level % _LEVELS_PER_SWEEP == 0:
                leaf_rules[rows], active = rules, np.flatnonzero(
                    rules >= len(self.shares)
                )
                rows = rows.take(active)
                nodes = nodes.take(active)
                rules = rules.take(active)
        leaf_rules[rows] = rules
        return leaf_rules


def build_tree(nodes: pa.Table, features: Sequence[str]) -> Tree:
    """Build a tree from node rows: splits have ``measure``, ``threshold`` and children; leaves have ``shares``."""
    is_split = nodes["measure"].is_valid().to_numpy()
    feature = (
        pc.index_in(nodes["measure"], pa.array(features, pa.string()))
        .fill_null(0)
        .to_numpy()
    )
    children = np.column_stack(
        [nodes[child_col].fill_null(0) for child_col in ("low_node", "high_node")]
    )
    leaf_probs = (
        pc.list_flatten(nodes["shares"].filter(~is_split))
        .to_numpy()
        .reshape(np.count_nonzero(~is_split), -1)
    )
    probs = np.zeros((len(nodes), leaf_probs.shape[1]))
    probs[~is_split] = leaf_probs
    return Tree.of(
        is_split, children, feature, nodes["threshold"].fill_null(0.0).to_numpy(), probs
    )


def _iter_chunks(columns: np.ndarray) -> Iterator[np.ndarray]:
    num_chunks = max(1, math.ceil(columns.shape[1] / _ROWS_PER_STEP))
    return map(np.ascontiguousarray, np.array_split(columns, num_chunks, axis=1))


def _mean_leaf_probabilities(trees: Sequence[Tree], columns: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            sum(tree.leaf_shares(chunk) for tree in trees)
            for chunk in _iter_chunks(columns)
        ]
    ) / len(trees)


class _BitPackedTraversal:
    """Tree traversal with one lookup per level, for when a row's bins and a node index fit in one machine word.

    A row's word has one bit field per feature: its bin index among that feature's ``bin_edges``, below a carry bit.
    A node's word stores its left child above all fields. In the split feature's field it stores an addend that
    overflows into the carry bit only for bins above the threshold.
    """

    def __init__(self, trees: Sequence[Tree], bin_edges: Sequence[np.ndarray]) -> None:
        *starts, self._shift = bit_offsets = self._borders(bin_edges)
        self._trees = trees
        self._cuts = bin_edges
        self._starts = starts
        self._spare_bits = [1 << (end - 1) for end in bit_offsets[1:]]
        self._words = [
            self._words_of(tree) if len(tree.rule) > _SMALL_TREE_NODES else None
            for tree in trees
        ]

    @staticmethod
    def _borders(bin_edges: Sequence[np.ndarray]) -> list[int]:
        return list(
            accumulate((len(edges).bit_length() + 1 for edges in bin_edges), initial=0)
        )

    @classmethod
    def suits(cls, trees: Sequence[Tree], bin_edges: Sequence[np.ndarray]) -> bool:
        """Return whether the feature bit fields and the node indices of these trees fit in one word."""
        return (
            cls._borders(bin_edges)[-1]
            + max(len(tree.rule) for tree in trees).bit_length()
            <= _WORD_BITS
        )

    def _words_of(self, tree: Tree) -> np.ndarray:
        addends = np.zeros(len(tree.feature), np.int64)
        for feature, (edges, start, carry) in enumerate(
            zip(self._cuts, self._starts, self._spare_bits, strict=True)
        ):
            uses_feature = tree.feature == feature
            addends[uses_feature] = carry - (
                (np.searchsorted(edges, tree.threshold[uses_feature]) + 1) << start
            )
        return (
            low_children(tree.rule >= len(tree.shares)) << self._shift
        ) | addends.take(tree.rule)

    def _leaves(
        self, node_words: np.ndarray, depth: int, row_words: np.ndarray
    ) -> np.ndarray:
        fields_mask = (1 << self._shift) - 1
        child_and_carry_mask = ~fields_mask | sum(self._spare_bits)
        rows = np.arange(len(row_words))
        nodes = np.zeros_like(rows)
        leaf_nodes = np.empty_like(rows)
        for level in range(1, depth + 1):
            prev_nodes, nodes = nodes, node_words.take(nodes)
            nodes += row_words
            nodes &= child_and_carry_mask
            # A set carry bit propagates into the child index, incrementing it to select the right child.
            nodes += fields_mask
            nodes >>= self._shift
            if level % _LEVELS_PER_SWEEP == 0 and np.count_nonzero(
                nodes != prev_nodes
            ) < _MIN_MOVING_SHARE * len(rows):
                leaf_nodes[rows], active = nodes, np.flatnonzero(nodes != prev_nodes)
                rows = rows.take(active)
                nodes = nodes.take(active)
                row_words = row_words.take(active)
        leaf_nodes[rows] = nodes
        return leaf_nodes

    def _summed_shares(self, columns: np.ndarray) -> np.ndarray:
        fields = zip(self._cuts, columns, self._starts, strict=True)
        row_words = sum(
            np.searchsorted(edges, values) << start for edges, values, start in fields
        )

        def predict_tree(tree: Tree, node_words: np.ndarray | None) -> np.ndarray:
            if node_words is None:
                return tree.leaf_shares(columns)
            return tree.shares.take(
                tree.rule.take(self._leaves(node_words, tree.depth, row_words)), axis=0
            )

        return sum(map(predict_tree, self._trees, self._words))

    def __call__(self, columns: np.ndarray) -> np.ndarray:
        return np.concatenate(
            list(map(self._summed_shares, _iter_chunks(columns)))
        ) / len(self._trees)


class CachingPredictor:
    """Scores a task's successive batches with one forest, whose features are the columns at ``input_indices``.

    The split thresholds partition the feature space into cells, and all rows in a cell reach the same leaves. Even a
    large table occupies few cells, so recent predictions are cached by cell and one row is scored per uncached cell.
    """

    def __init__(
        self, trees: Sequence[Tree], input_indices: list[int], cache_bytes: int
    ) -> None:
        features = np.concatenate([tree.feature for tree in trees])
        thresholds = np.concatenate([tree.threshold for tree in trees])
        self._trees = trees
        self._inputs = input_indices
        self._num_classes = trees[0].shares.shape[1]
        self._cuts = [
            np.unique(thresholds[features == feature])
            for feature in range(len(input_indices))
        ]
        # An odd slot count distributes cell IDs more evenly, reducing collisions.
        self._num_slots = cache_bytes // (8 * (1 + self._num_classes)) | 1
        # Each slot's cell ID (0 if empty) and prediction. Allocated lazily in the task to avoid serializing them.
        self._cells = self._means = self._walk = None

    def __call__(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's class probabilities averaged over all trees. Feature values must be finite."""
        columns = columns[self._inputs]
        if math.prod(len(edges) + 1 for edges in self._cuts) >= _MAX_CELLS:
            return _mean_leaf_probabilities(self._trees, columns)
        if self._cells is None:
            self._cells = np.zeros(self._num_slots, np.int64)
            self._means = np.zeros((self._num_slots, self._num_classes))
            can_bit_pack = _BitPackedTraversal.suits(self._trees, self._cuts)
            self._walk = (
                _BitPackedTraversal(self._trees, self._cuts)
                if can_bit_pack
                else partial(_mean_leaf_probabilities, self._trees)
            )
        cell_ids = np.ones(columns.shape[1], np.int64)
        for edges, values in zip(self._cuts, columns, strict=True):
            cell_ids = cell_ids * (len(edges) + 1) + np.searchsorted(edges, values)
        slots = cell_ids % self._num_slots
        probs = self._means.take(slots, axis=0)
        cache_misses = np.flatnonzero(self._cells.take(slots) != cell_ids)
        new_cell_ids, first_indices, inverse = np.unique(
            cell_ids[cache_misses], return_index=True, return_inverse=True
        )
        new_probs = self._walk(columns[:, cache_misses[first_indices]])
        probs[cache_misses] = new_probs.take(inverse, axis=0)
        target_slots, source_indices = np.unique(
            new_cell_ids % self._num_slots, return_index=True
        )
        self._cells[target_slots], self._means[target_slots] = (
            new_cell_ids[source_indices],
            new_probs[source_indices],
        )
        return probs


def to_list_array(values: pa.Array | np.ndarray, lengths: pa.Array) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths. A null length produces a null list."""
    offsets = np.concatenate([[0], np.cumsum(lengths.fill_null(0))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=lengths.is_null())
