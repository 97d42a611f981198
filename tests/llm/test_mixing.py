"""Tests that per-source token targets respect weights and caps, and are met as closely as whole documents allow."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coppice.llm.mixing import (
    MixSettings,
    solve_bounded_knapsack,
    fit_budget,
    mix_sources,
    plan_mix,
)
from tests.llm.support import with_conflicting_columns
from tests.support import force_many_partitions, collect_sorted_tuples

SCHEMA = "doc_id long, text string, source string"


def reference_mixing_targets(sizes, weights):
    targets, budget, remaining = {}, sum(sizes.values()), set(sizes)
    while remaining:
        shares = {
            source: budget * weights[source] / sum(map(weights.get, remaining))
            for source in remaining
        }
        capped = {
            source: 3 * sizes[source]
            for source in remaining
            if shares[source] > 3 * sizes[source]
        }
        targets |= capped or shares
        budget, remaining = budget - sum(capped.values()), remaining - set(targets)
    return targets


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    doc_counts = {"B": 4, "a": 900, "b": 150, "c": 60, "é": 200, "😀": 90, None: 120}
    rows = [
        ("w " * rng.randrange(40), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [("one hot copy", "a")] * 800 + [(None, "a"), ("", "zero"), (None, "zero")]
    docs = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )
    plan = collect_sorted_tuples(plan_mix(docs, MixSettings((5, 2, 1))))
    with force_many_partitions(spark):
        assert (
            collect_sorted_tuples(plan_mix(docs.repartition(5), MixSettings((5, 2, 1))))
            == plan
        )

    sizes, sampled_tokens = Counter(), Counter()
    for doc_id, source, n_tokens, _, _, copies in plan:
        assert n_tokens == len((rows[doc_id][0] or "").split()) and 0 <= copies <= 3
        sizes[source] += n_tokens
        sampled_tokens[source] += n_tokens * copies
    source_order = ["B", "a", "b", "c", "zero", "é", "😀", None]
    targets = reference_mixing_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(source_order)}
    )
    assert len(plan) == len(rows)
    for _, source, _, source_size, target, _ in plan:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert abs(sampled_tokens[source] - target) <= 0.5


def test_named_weights_upsample_listed_sources_and_drop_unlisted(spark):
    rows = [
        (None, "a b", None),
        (1, "c d", "x"),
        (1, "c d", "x"),
        (2, "e f g h i j", "unnamed"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "copies", "target"
    )
    mixed_df = mix_sources(docs, MixSettings({None: 1, "x": 2}))
    assert mixed_df.columns == docs.columns
    assert (
        collect_sorted_tuples(mixed_df, "doc_id", "text")
        == [(None, "a b")] * 2 + [(1, "c d")] * 4
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(spark.createDataFrame([], SCHEMA), MixSettings((1,))).collect() == []
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 400),
)
def test_knapsack_finds_sum_closest_to_budget(counts_by_length, budget):
    lengths = np.array(list(counts_by_length))
    available_counts = np.array(list(counts_by_length.values()))
    selected_counts = solve_bounded_knapsack(lengths, available_counts, budget, seed=1)
    reachable_sums = {
        int(lengths @ choice)
        for choice in product(*(range(count + 1) for count in available_counts))
    }
    assert ((selected_counts >= 0) & (selected_counts <= available_counts)).all()
    assert lengths @ selected_counts == min(
        reachable_sums, key=lambda total: (abs(total - budget), total)
    )


def test_fits_trillion_token_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    available_counts = 10**9 // lengths
    budget = int(lengths @ available_counts) // 3
    selected_counts = fit_budget(lengths, available_counts, budget, seed=1)
    assert lengths @ selected_counts == budget
    assert np.allclose(selected_counts / available_counts, 1 / 3, atol=0.01)
