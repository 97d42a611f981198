"""Tests that seed-and-extend substring deduplication removes the same words as a brute-force n-gram comparison."""

import random
from collections import Counter

import pytest

from coppice.llm.substrings import find_repeats, remove_repeats
from coppice.llm.winnowing import Winnower
from tests.llm.support import (
    prose,
    make_text_table,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_tuples


def reference_substring_dedup(texts, length):
    tokens = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in tokens
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(tokens, ngrams_by_doc, strict=True):
        repeated_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(length)
        }
        yield len(words), len(repeated_positions), [
            word for i, word in enumerate(words) if i not in repeated_positions
        ]


def assert_matches_reference(spark, texts, length):
    actual = collect_sorted_tuples(
        find_repeats(make_text_table(spark, texts), min_words=length)
    )
    expected = list(reference_substring_dedup(texts, length))
    assert [
        (n_words, n_removed, split_words(deduped_text))
        for _, n_words, n_removed, _, deduped_text in actual
    ] == expected
    for *_, spans, _ in actual:
        assert all(end - start >= length for start, end in spans)
        assert all(prev.end < curr.start for prev, curr in zip(spans, spans[1:]))


def test_duplicated_edited_and_periodic_texts_match_reference(spark):
    rng = random.Random(1)
    passage = prose(60, "passage")
    long_text = prose(30_000, "long")
    base_words = prose(300, "base").split()
    edited_texts = [
        " ".join(word if rng.random() > 0.02 else "edit" for word in base_words)
        for _ in range(40)
    ]
    texts = [None, "", " \n", long_text, long_text[90_000:91_000]]
    texts += [
        "x " * 500,
        "x " * 35,
        "y " * 35,
        "z " * 36,
        "a b c " * 100,
        *edited_texts,
    ]
    texts += [f"{prose(n, n)}\n{passage}\t{prose(50 - n, 100 + n)}" for n in range(50)]
    texts += [
        f"{prose(9, 1000 * n + k)} {prose(n, 100 * n)} end{k}"
        for n in (34, 35, 36)
        for k in range(2)
    ]
    texts += [
        passage.upper(),
        passage.replace(" ", "\u00a0"),
        f"{prose(40, 'self')} between {prose(40, 'self')}",
    ]
    assert_matches_reference(spark, texts, 35)


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, range(900)), (9, "abc"), (14, "ab")]
)
def test_small_vocabulary_texts_match_reference_despite_false_positive_seeds(
    spark, length, alphabet
):
    rng = random.Random(length)
    assert_matches_reference(
        spark,
        [
            " ".join(map(str, rng.choices(alphabet, k=rng.randrange(120))))
            for _ in range(60)
        ],
        length,
    )


def test_remove_repeats_preserves_rows_columns_and_whitespace_regardless_of_ids(spark):
    shared_passage = prose(35, 1)
    duplicate_text = prose(40, 2)
    rows = [
        (None, f"one\ntwo {shared_passage}\nthree"),
        (None, " untouched\n"),
        (1, f"{shared_passage} four"),
        (1, "other"),
    ]
    rows += [(2, duplicate_text), (2, duplicate_text), (3, None)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "repeats", "anchor"
    )
    deduped_df = remove_repeats(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (None, " untouched\n"),
        (None, "one\ntwo\nthree"),
        (1, "four"),
        (1, "other"),
        (2, ""),
        (2, ""),
        (3, None),
    ]
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(make_text_table(spark, [])).collect() == []


def test_winnowing_covers_every_window_with_few_anchors():
    words = prose(5000, 3).encode().split()
    anchors = Winnower(35, 14).anchors(words)
    window_starts = [
        i
        for start, end in zip(anchors.reach_starts, anchors.reach_ends)
        for i in range(start, end - 34)
    ]
    assert window_starts == list(range(len(words) - 34))
    assert len(anchors.hashes) < len(words) / 9
