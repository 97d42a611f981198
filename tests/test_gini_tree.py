"""Compare the distributed Gini tree with an in-memory reference that uses exhaustive split search."""

import random
from collections import Counter
from itertools import pairwise

from coppice.operators.gini_tree import grow_tree
from coppice.queries import training
from coppice.queries.inputs import clean_specimens
from coppice.runtime import small_table
from coppice.spec import SPECIMEN_SPEC, TableSpec
from tests.support import assert_rows, force_many_partitions, collect_sorted_tuples

SPEC = TableSpec(("x", "y"), "label")
SCHEMA = "x double, y double, label string"


def gini(rows):
    return 1 - sum(
        (count / len(rows)) ** 2 for count in Counter(row[-1] for row in rows).values()
    )


def split_rows(rows, feature, threshold):
    return [row for row in rows if row[feature] <= threshold], [
        row for row in rows if row[feature] > threshold
    ]


def reference_grow_tree(rows, features, node_id=1):
    labels = sorted(row[-1] for row in rows)
    summary = (node_id, len(rows), gini(rows), max(labels, key=labels.count))
    impurities = {
        (feature, (left + right) / 2): sum(
            len(side) * gini(side) for side in split_rows(rows, feature, left)
        )
        / len(rows)
        for feature in range(len(features))
        for left, right in pairwise(sorted({row[feature] for row in rows}))
    }
    if node_id >= 16 or labels[0] == labels[-1] or not impurities:
        return [(*summary, None, None)]
    min_impurity = min(impurities.values())
    feature, threshold = min(
        split
        for split, impurity in impurities.items()
        if impurity <= min_impurity + 1e-12
    )
    left, right = split_rows(rows, feature, threshold)
    descendants = reference_grow_tree(
        left, features, 2 * node_id
    ) + reference_grow_tree(right, features, 2 * node_id + 1)
    return [(*summary, features[feature], threshold), *descendants]


def test_tree_matches_reference_on_specimens(spark, small_data):
    rows = collect_sorted_tuples(
        clean_specimens(spark, small_data), *SPECIMEN_SPEC.columns
    )
    assert_rows(
        training.grow_gini_tree(spark, small_data),
        reference_grow_tree(rows, SPECIMEN_SPEC.features),
    )


def test_tree_matches_reference_with_ties_duplicates_and_many_partitions(spark):
    rng = random.Random(6)
    base_rows = [
        (float(rng.randrange(4)), float(rng.randrange(4)), rng.choice("abc"))
        for _ in range(40)
    ]
    rows = base_rows + [(y, x, label) for x, y, label in base_rows]
    with force_many_partitions(spark):
        assert_rows(
            grow_tree(small_table(spark, rows, SCHEMA), SPEC),
            reference_grow_tree(rows, SPEC.features),
        )


def test_rows_with_identical_features_form_a_leaf(spark):
    rows = [(1.0, 1.0, "b"), (1.0, 1.0, "a")]
    assert collect_sorted_tuples(grow_tree(small_table(spark, rows, SCHEMA), SPEC)) == [
        (1, 2, 0.5, "a", None, None)
    ]
    assert grow_tree(small_table(spark, [], SCHEMA), SPEC).isEmpty()
