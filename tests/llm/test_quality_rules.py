"""Tests for the quality ledger's counts and for the policies and ablations computed from its failure bitmask alone."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coppice.llm import quality_rules as quality
from coppice.sources.tables import read_table
from tests.llm.support import (
    prose,
    make_text_table,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_final_plan, collect_sorted_tuples

# Synthetic data: one deliberately failing text per rule.
TEXTS_BY_FAILED_RULE = {
    "": prose(200, 0),
    "too_short": prose(19, 1),
    "repeated_passages": f"{prose(30, 2)} {prose(30, 2)}",
    "symbol_noise": prose(40, 3).replace(" ", "# "),
    "repeated_lines": "\nmore\nmore\n".join(prose(10, seed) for seed in range(5)),
    "odd_word_length": " ".join(prose(5, seed).replace(" ", "") for seed in range(30)),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "shouting": prose(40, 4).upper(),
    "small_vocabulary": " ".join(random.Random(5).choices(prose(9, 5).split(), k=60)),
    "abusive": f"{prose(40, 6)} you Stupid idiots",
}


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_ledger_counts_match_reference(spark):
    rng = random.Random(0)
    texts = [None, "", " \n\n ", "😀 a\u00a0b\x0bc\x1cd", "a\r\na\na \na\n\n\n"]
    texts += ["x " * 8, "x " * 9, "y " * 30_000, prose(30_000, 0)]
    fragments = ["a ", "b ", "a\n", "<|> "]
    texts += [
        "".join(rng.choices(fragments, [9, 9, 2, 1], k=rng.randrange(90)))
        for _ in range(150)
    ]
    ledger = quality.build_ledger(make_text_table(spark, texts))
    actual = collect_sorted_tuples(
        ledger,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_has_independent_failure_bit_and_ablation_effect(spark, tmp_path):
    ledger = quality.write_ledger(
        make_text_table(spark, TEXTS_BY_FAILED_RULE.values()), str(tmp_path / "ledger")
    )
    decisions = collect_sorted_tuples(
        quality.apply_policy(ledger), "doc_id", "failed_rules", "kept"
    )
    assert decisions == [
        (doc_id, name, not name) for doc_id, name in enumerate(TEXTS_BY_FAILED_RULE)
    ]
    for row in quality.compute_ablations(ledger).collect():
        assert (row.n_failing, row.n_kept) == (
            1,
            {1: 8, 2: 2, 3: 1}[row.policy_version],
        )
        assert row.n_kept_if_toggled == row.n_kept + (1 if row.enforced else -1)


def test_base_policy_thresholds_are_exact(spark):
    def make_text_with_repeats(n_words):
        return f"{prose(15, 0)} {prose(n_words - 30, 1)} {prose(15, 0)}"

    docs = make_text_table(
        spark,
        [
            prose(19, 0),
            prose(20, 0),
            make_text_with_repeats(99),
            make_text_with_repeats(100),
        ],
    )
    assert collect_sorted_tuples(
        quality.filter_by_policy(docs, quality.BASE_POLICY), "doc_id"
    ) == [(1,), (3,)]


def test_filter_preserves_passing_rows_without_shuffle_or_python_udf(spark):
    rows = [
        (None, TEXTS_BY_FAILED_RULE[""]),
        (1, TEXTS_BY_FAILED_RULE[""]),
        (1, TEXTS_BY_FAILED_RULE[""]),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "n_words",
        "_failure_bits",
    )
    filtered_df = quality.filter_by_policy(docs)
    assert (filtered_df.columns, collect_sorted_tuples(filtered_df, "doc_id")) == (
        docs.columns,
        [(None,), (1,), (1,)],
    )
    plan = get_final_plan(filtered_df)
    assert "Exchange" not in plan and "Python" not in plan


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.compute_ablations(
            quality.build_ledger(make_text_table(spark, []))
        ).collect()
        == []
    )


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="misspelt"):
        quality.Policy(9, ("misspelt",))


def test_current_policy_agrees_with_human_labels(spark, medium_data):
    decisions = quality.apply_policy(
        quality.build_ledger(read_table(spark, medium_data, "documents"))
    )
    labels = read_table(spark, medium_data, "labels")
    labelled_df = decisions.where(
        quality.BASE_POLICY.keeps(F.col("failure_bits"))
    ).join(labels, "doc_id")
    category = F.when(F.col("quality") == 0, "junk").when(F.col("toxic") == 0, "clean")
    # Some texts labelled toxic contain no abusive words, so no rule can detect them.
    category = category.when(F.col("n_insults") > 0, "toxic")
    pass_rates = dict(
        collect_sorted_tuples(
            labelled_df.groupBy(category).agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert (
        pass_rates["clean"] > 0.99
        and pass_rates["junk"] < 0.1
        and pass_rates["toxic"] < 0.1
    )
    assert (
        labelled_df.where("toxic = 1").agg(F.avg(F.sign("n_insults"))).first()[0] > 0.7
    )
