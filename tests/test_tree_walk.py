"""Tests that batched tree prediction matches a row-by-row reference traversal."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from coppice.operators.forest import Forest
from coppice.operators.tree_walk import CachingPredictor, Tree

NODE_FIELDS = ("measure", "threshold", "low_node", "high_node", "shares")


def random_tree(rng, features, depth):
    nodes = []

    def build_subtree(remaining_depth):
        node_index = len(nodes)
        nodes.append(node := dict.fromkeys(NODE_FIELDS))
        if remaining_depth and (node_index == 0 or rng.random() < 0.9):
            node.update(measure=rng.choice(features), threshold=rng.randint(-8, 8) / 2)
            node.update(
                high_node=build_subtree(remaining_depth - 1),
                low_node=build_subtree(remaining_depth - 1),
            )
        else:
            node.update(
                shares=[probability := rng.randint(0, 64) / 64, 1 - probability]
            )
        return node_index

    build_subtree(depth)
    return nodes


def reference_predict_proba(trees, row):
    leaf_probabilities = []
    for nodes in trees:
        node = nodes[0]
        while node["measure"]:
            node = nodes[
                node[
                    (
                        "low_node"
                        if row[node["measure"]] <= node["threshold"]
                        else "high_node"
                    )
                ]
            ]
        leaf_probabilities.append(node["shares"])
    return np.mean(leaf_probabilities, axis=0).tolist()


@pytest.mark.parametrize("memory_bytes", [0, 200, 2**20])
@pytest.mark.parametrize("num_features", [1, 3, 40])
def test_predictions_match_reference_for_any_cache_size(num_features, memory_bytes):
    rng = random.Random(6)
    features = [f"x{index}" for index in range(num_features)]
    trees = [random_tree(rng, features, depth) for depth in (0, 1, 3, 5, 8, 9)]
    nodes = [
        node | {"tree_id": i, "node_no": j}
        for i, tree in enumerate(trees)
        for j, node in enumerate(tree)
    ]
    forest = Forest.from_nodes(
        pa.Table.from_pylist(rng.sample(nodes, len(nodes))), features, ["a", "b"]
    )
    columns = features[::-1]
    predictor = CachingPredictor(
        forest.trees, [columns.index(name) for name in features], memory_bytes
    )
    for batch_size in (500, 0, 1, 500):
        rows = [
            {name: rng.randint(-20, 20) / 4 for name in features}
            for _ in range(batch_size)
        ]
        values = np.array([[row[name] for row in rows] for name in columns])
        assert predictor(values).tolist() == [
            reference_predict_proba(trees, row) for row in rows
        ]


def make_forest(trees, features):
    nodes = [
        node | {"tree_id": i, "node_no": j}
        for i, tree in enumerate(trees)
        for j, node in enumerate(tree)
    ]
    return Forest.from_nodes(pa.Table.from_pylist(nodes), features, ["a", "b"])


@pytest.mark.parametrize("num_features", [1, 4, 8, 9])
def test_deep_trees_use_packed_traversal_when_features_fit_in_one_word(
    monkeypatch, num_features
):
    rng = random.Random(7)
    features = [f"x{index}" for index in range(num_features)]
    trees = [random_tree(rng, features, 13) for _ in range(3)]
    descend_calls = []
    original_descend = Tree._descend
    monkeypatch.setattr(
        Tree,
        "_descend",
        lambda *args: descend_calls.append(1) or original_descend(*args),
    )
    predictor = CachingPredictor(
        make_forest(trees, features).trees, list(range(num_features)), 0
    )
    rows = [{name: rng.randint(-20, 20) / 4 for name in features} for _ in range(2_000)]
    values = np.array([[row[name] for row in rows] for name in features])
    assert predictor(values).tolist() == [
        reference_predict_proba(trees, row) for row in rows
    ]
    assert bool(descend_calls) == (num_features > 8)


def test_cache_misses_are_deduplicated_within_a_batch(monkeypatch):
    trees = [random_tree(random.Random(8), ["x"], 3)]
    row_counts = []
    original = Tree.leaf_shares
    monkeypatch.setattr(
        Tree,
        "leaf_shares",
        lambda tree, rows: row_counts.append(rows.shape[1]) or original(tree, rows),
    )
    values = np.linspace(-5, 5, 5_000)
    probabilities = CachingPredictor(make_forest(trees, ["x"]).trees, [0], 2**20)(
        values[None]
    )
    assert probabilities.tolist() == [
        reference_predict_proba(trees, {"x": value}) for value in values
    ]
    assert 1 < sum(row_counts) <= 2**3


def test_large_tree_serializes_to_about_two_bytes_per_node():
    nodes = np.arange(2**18 - 1)
    children = 2 * nodes[:, None] + [1, 2]
    probabilities = np.eye(2)[nodes % 2]
    tree = Tree.of(
        nodes < len(nodes) // 2, children, nodes % 64, nodes % 7 / 7, probabilities
    )
    assert tree.num_bytes > 6 * len(nodes)
    serialized = cloudpickle.dumps(CachingPredictor([tree], list(range(64)), 0))
    values = np.eye(64)
    assert len(serialized) < 2.5 * len(nodes)
    assert (
        cloudpickle.loads(serialized)(values).tolist()
        == tree.leaf_shares(values).tolist()
    )
