"""Tests that splits have exact sizes, are random but reproducible, and preserve all rows."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coppice.operators.split import (
    class_quotas,
    fold_sizes,
    nested_samples,
    number_copies,
    stable_split,
    stratified_folds,
    stratified_sample,
    stratified_split,
)
from coppice.queries import labelled
from coppice.runtime import small_table
from coppice.spec import SplitSettings, TableSpec
from tests.support import (
    assert_rows,
    connect_duckdb,
    get_final_plan,
    force_many_partitions,
    collect_sorted_tuples,
)

KEYED_SPEC = TableSpec(("x",), "label", key=("id",))
KEYLESS_SPEC = TableSpec(("x", "y"), "label")
CLASS_SIZES = st.dictionaries(
    st.tuples(st.text(max_size=2)), st.integers(1, 10**15), min_size=1
)


def make_table(spark, **sizes):
    labels = [label for label, size in sizes.items() for _ in range(size)]
    return small_table(
        spark,
        [(index, 1.0, label) for index, label in enumerate(labels)],
        "id bigint, x double, label string",
    )


def held_out(split):
    return Counter(label for (label,) in collect_sorted_tuples(split.test, "label"))


@given(CLASS_SIZES)
def test_quotas_sum_to_test_size_and_are_proportional(sizes):
    total = sum(sizes.values())
    test_size = SplitSettings().test_rows(total)
    quotas = class_quotas(sizes, test_size)
    assert sum(quotas.values()) == test_size == -(-3 * total // 10)
    assert all(
        abs(quotas[class_key] * total - size * test_size) < total
        for class_key, size in sizes.items()
    )


@given(CLASS_SIZES, st.integers(2, 7))
def test_folds_are_balanced_within_classes_and_overall(sizes, num_folds):
    class_fold_sizes = fold_sizes(sizes, num_folds)
    assert {
        class_key: sum(counts) for class_key, counts in class_fold_sizes.items()
    } == sizes
    for counts in [
        *class_fold_sizes.values(),
        [sum(fold) for fold in zip(*class_fold_sizes.values(), strict=True)],
    ]:
        assert max(counts) - min(counts) <= 1


def test_balanced_classes_get_equal_test_counts(spark):
    split = stratified_split(make_table(spark, a=50, b=50, c=50), KEYED_SPEC)
    assert held_out(split) == {"a": 15, "b": 15, "c": 15}
    assert collect_sorted_tuples(split.train.union(split.test), "id") == [
        (index,) for index in range(150)
    ]


def test_quota_remainder_ties_are_broken_by_label_order(spark):
    assert held_out(stratified_split(make_table(spark, c=5, b=5, a=5), KEYED_SPEC)) == {
        "a": 2,
        "b": 2,
        "c": 1,
    }


@pytest.mark.parametrize("sizes", [{"a": 2, "b": 1, "c": 1}, {"a": 2, "b": 2, "c": 2}])
def test_raises_when_classes_are_too_small_to_stratify(spark, sizes):
    with pytest.raises(ValueError, match="can't be stratified"):
        stratified_split(make_table(spark, **sizes), KEYED_SPEC)


def test_rare_classes_can_be_allowed(spark):
    assert held_out(
        stratified_split(make_table(spark, a=19, b=1), KEYED_SPEC, allow_rare=True)
    ) == {"a": 6}


def test_empty_input_returns_empty_split(spark):
    assert stratified_split(make_table(spark), KEYED_SPEC).rows.isEmpty()


def test_raises_on_duplicate_keys(spark):
    with pytest.raises(ValueError, match="must be unique"):
        stratified_split(make_table(spark, a=10).withColumn("id", F.lit(1)), KEYED_SPEC)


def test_large_split_is_exact_random_and_avoids_shuffle(spark):
    df = spark.range(600_001).select(
        "id", F.lit(1.0).alias("x"), (F.col("id") > 500_000).cast("int").alias("label")
    )
    split = stratified_split(df, KEYED_SPEC)
    assert collect_sorted_tuples(split.test.groupBy("label").count()) == [
        (0, 150_001),
        (1, 30_000),
    ]
    assert (
        abs(split.rows.select(F.corr("id", F.col("is_test").cast("int"))).first()[0])
        < 0.01
    )
    assert "ShuffleQueryStage" not in get_final_plan(split.rows.where("id < 10"))


def test_split_is_exact_with_skewed_high_cardinality_labels(spark):
    label = (
        F.when(F.col("id") < 500_000, F.col("id") % 200_000)
        .otherwise(-1)
        .alias("label")
    )
    split = stratified_split(
        spark.range(750_001).select("id", F.lit(1.0).alias("x"), label),
        KEYED_SPEC,
        allow_rare=True,
    )
    sizes = {(-1,): 250_001} | {
        (label,): 2 + (label < 100_000) for label in range(200_000)
    }
    test_counts = (
        split.rows.groupBy("label")
        .agg(F.count_if("is_test"))
        .toArrow()
        .to_pydict()
        .values()
    )
    assert {
        (label,): count for label, count in zip(*test_counts, strict=True)
    } == class_quotas(sizes, 225_001)


def test_sample_is_exact_proportional_and_keeps_all_rare_class_rows(spark):
    sizes = {("a",): 9_100, ("b",): 1_100, ("c",): 7}
    sample_df = stratified_sample(
        make_table(spark, a=9_100, b=1_100, c=7), KEYED_SPEC, sizes, 604, seed=42
    )
    assert Counter(collect_sorted_tuples(sample_df, "label")) == {
        ("a",): 100 + 357,
        ("b",): 100 + 40,
        ("c",): 7,
    }


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_table(spark, a=300, b=77)
    baseline = collect_sorted_tuples(stratified_split(df, KEYED_SPEC).rows)
    with force_many_partitions(spark):
        assert (
            collect_sorted_tuples(
                stratified_split(
                    df.repartition(5).sortWithinPartitions(F.desc("id")), KEYED_SPEC
                ).rows
            )
            == baseline
        )
    assert (
        collect_sorted_tuples(
            stratified_split(df, KEYED_SPEC, SplitSettings(seed=1)).rows
        )
        != baseline
    )


def test_keyless_split_preserves_duplicates_and_divides_them_between_train_and_test(
    spark,
):
    rows = [(1.0, 1.0, "a")] * 25_000 + [
        (None, 1.0, "a"),
        (1.0, None, "a"),
        (math.nan, None, "b"),
    ] * 10
    split = stratified_split(
        small_table(spark, rows, "x double, y double, label string"), KEYLESS_SPEC
    )
    assert_rows(split.rows.drop("is_test"), rows)
    assert held_out(split) == {"a": 7_506, "b": 3}


def test_skewed_duplicates_are_numbered_across_multiple_partitions(spark):
    numbered_df = number_copies(
        spark.range(400_000).select(F.lit("hot").alias("label")), 400_000
    )
    assert numbered_df.distinct().count() == numbered_df.count() == 400_000
    assert (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 300_000
    )


def test_folds_match_planned_sizes(spark):
    class_fold_sizes = fold_sizes({("a",): 10, ("b",): 1, ("c",): 2}, 3)
    folds_df = stratified_folds(
        make_table(spark, a=10, b=1, c=2), KEYED_SPEC, class_fold_sizes, seed=42
    )
    expected = {
        (label, fold + 1): size
        for (label,), sizes in class_fold_sizes.items()
        for fold, size in enumerate(sizes)
        if size
    }
    assert Counter(collect_sorted_tuples(folds_df, "label", "fold_no")) == expected


def test_samples_are_nested_and_exact(spark):
    samples_df = nested_samples(
        make_table(spark, a=60, b=40), KEYED_SPEC, [13, 13, 50, 100], seed=42
    )
    assert Counter(collect_sorted_tuples(samples_df, "sample_no")) == {
        (1,): 13,
        (3,): 37,
        (4,): 50,
    }


def test_stable_split_preserves_assignments_as_data_grows(spark):
    larger_split = collect_sorted_tuples(
        stable_split(make_table(spark, a=400), KEYED_SPEC)
    )
    assert (
        collect_sorted_tuples(stable_split(make_table(spark, a=100), KEYED_SPEC))
        == larger_split[:100]
    )


def test_specimen_splits_have_expected_sizes(spark, medium_data):
    count_exprs = [F.count("*").alias("rows"), F.count_if("is_test").alias("held")]
    exact_counts = (
        labelled.stratified_split(spark, medium_data)
        .groupBy("species", "class_test_rows")
        .agg(*count_exprs)
        .collect()
    )
    assert [row.held for row in exact_counts] == [
        row.class_test_rows for row in exact_counts
    ]
    assert sum(row.held for row in exact_counts) == math.ceil(
        3 * sum(row.rows for row in exact_counts) / 10
    )
    for row in (
        labelled.approx_stratified_split(spark, medium_data)
        .groupBy("species")
        .agg(*count_exprs)
        .collect()
    ):
        assert abs(row.held - 0.3 * row.rows) <= 2 * math.sqrt(row.rows)


def test_order_lines_are_split_without_loss(spark, small_data):
    split_counts_df = labelled.split_keyless_table(spark, small_data)
    expected_counts = connect_duckdb(small_data).sql(
        "SELECT l_quantity, l_discount, l_tax, l_returnflag, count(*) FROM lineitem GROUP BY ALL"
    )
    assert_rows(
        split_counts_df.select(
            *labelled.ORDER_LINES.columns, F.col("train_rows") + F.col("test_rows")
        ),
        expected_counts.fetchall(),
    )
    for _, quota, test_count in collect_sorted_tuples(
        split_counts_df.groupBy("l_returnflag", "class_test_rows").sum("test_rows")
    ):
        assert test_count == quota
