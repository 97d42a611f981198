"""Heuristic quality rules, with results stored in a ledger of per-document metrics and failure bitmasks.

Texts are scanned once: every rule is evaluated and its result is stored as one bit alongside the metrics. A policy is
just a mask over those bits, so applying a new version or running rule ablations never rescans the text.
Only built-in Spark expressions are used, and computing the metrics requires no shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.arrays import let
from coppice.llm.documents import WORD_PATTERN, text_or_empty, words
from coppice.operators.joins import unused_column_name
from coppice.sources.sinks import store

REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"

# Common English insults, matched case-insensitively as whole words, including plurals.
INSULTS = (
    "bastard",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)


@dataclass(frozen=True)
class Rule:
    """A quality check on a document's metrics. Stored ledgers depend on ``bit``, so a changed rule needs a new bit."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


RULES = (
    Rule(0, "too_short", lambda m: m.n_words < 20),
    Rule(1, "repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    Rule(2, "symbol_noise", lambda m: 100 * m.n_symbols > 25 * m.n_words),
    Rule(3, "repeated_lines", lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
    Rule(
        4,
        "odd_word_length",
        lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    ),
    Rule(5, "few_letters", lambda m: 100 * m.n_letters < 50 * m.word_chars),
    Rule(6, "shouting", lambda m: 100 * m.n_capitals > 50 * m.n_letters),
    # Vocabulary grows roughly as the square root of text length (Heaps' law), so a fixed ratio would reject every book.
    Rule(
        7,
        "small_vocabulary",
        lambda m: m.n_distinct_words * m.n_distinct_words < 5 * m.n_words,
    ),
    Rule(8, "abusive", lambda m: 1000 * m.n_insults > 2 * m.n_words),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass to be kept."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - {rule.name for rule in RULES}:
            raise ValueError(f"there are no such quality rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        """The bitmask of the rules this policy enforces."""
        return sum(1 << rule.bit for rule in RULES if rule.name in self.rules)

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        return failure_bits.bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, ("too_short", "repeated_passages"))
WELL_FORMED_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "symbol_noise",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
        "small_vocabulary",
    ),
)
CURRENT_POLICY = Policy(3, (*WELL_FORMED_POLICY.rules, "abusive"))
POLICIES = (BASE_POLICY, WELL_FORMED_POLICY, CURRENT_POLICY)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one window, given the window start positions in ascending order."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(increments, F.lit(0), operator.add)


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of windows that occur more than once. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == F.get(sorted_windows, i - 1).window) | (
                entry.window == F.get(sorted_windows, i + 1).window
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    return let(F.sort_array(indexed_windows), find_duplicate_starts)


def _count_repeated_words(tokens: Column) -> Column:
    def count_covered(windows: Column) -> Column:
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            let(_find_repeated_window_starts(windows), _count_covered_words)
        )

    starts = F.sequence(F.lit(1), F.size(tokens) - (REPEAT_WINDOW - 1))
    windows = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(tokens, start, REPEAT_WINDOW))
    )
    return F.when(
        F.size(tokens) > REPEAT_WINDOW, let(windows, count_covered)
    ).otherwise(0)


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of the counts used by the rules, computed over the full text. All are 0 for null or blank text.

    Characters are counted as code points. Lines are split on ``\\n`` and counted only if they contain a word.
    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by any
    eight-word window that occurs more than once.
    """
    text = text_or_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(tokens: Column) -> Column:
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_insults": F.regexp_count(
                text, F.lit(rf"(?i)\b(?:{'|'.join(INSULTS)})s?\b")
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    return let(words(text), build_metrics)


def failure_bits(measurements: Column) -> Column:
    """Return a bitmask with one bit set for each failed rule."""
    bits = (
        F.shiftleft(rule.fails(measurements).cast("long"), rule.bit) for rule in RULES
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def build_ledger(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the ID, the :func:`compute_text_metrics` counts and ``failure_bits`` for each row of ``docs``.

    Rows are evaluated independently, so null and duplicate IDs are preserved. A null or empty text fails only
    ``too_short``. Other columns are ignored, and empty input produces an empty ledger.
    """
    entry = let(
        compute_text_metrics(text_col),
        lambda metrics: metrics.withField("failure_bits", failure_bits(metrics)),
    )
    return docs.select(id_col, F.inline(F.array(entry)))


def write_ledger(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write the output of :func:`build_ledger` to Parquet and return the stored ledger."""
    return store(build_ledger(docs, id_col, text_col), path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules``, which includes rules the policy doesn't enforce."""
    bits = F.col("failure_bits")
    failed_rules = F.concat_ws(
        ",",
        *(F.when(F.getbit(bits, F.lit(rule.bit)) == 1, rule.name) for rule in RULES),
    )
    result_cols = {
        "kept": policy.keeps(bits),
        "policy_version": F.lit(policy.version),
        "failed_rules": failed_rules,
    }
    return ledger.withColumns(result_cols)


def filter_by_policy(
    docs: DataFrame, policy: Policy = CURRENT_POLICY, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, unchanged and without a shuffle. Duplicate rows get the same result."""
    bits_col = unused_column_name(docs, "failure_bits")
    evaluated = docs.withColumn(
        bits_col, F.explode(F.array(let(compute_text_metrics(text_col), failure_bits)))
    )
    return evaluated.where(policy.keeps(F.col(bits_col))).drop(bits_col)


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute each rule's impact under each policy from a single count of ledger rows by failure bitmask.

    ``n_failing`` counts the documents that fail the rule, and ``n_kept`` counts those that pass the policy.
    ``n_kept_if_toggled`` counts those that would pass with the rule removed (if ``enforced``) or added (if not).
    An empty ledger produces no rows.
    """
    cases = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule.name in policy.rules).alias("enforced"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(1 << rule.bit).cast("long").alias("flag"),
        )
        for policy in policies
        for rule in RULES
    ]

    def count_passing(mask: Column) -> Column:
        return F.sum(
            F.when(
                F.col("failure_bits").bitwiseAND(mask) == 0, F.col("count")
            ).otherwise(0)
        )

    bitmask_counts = (
        ledger.groupBy("failure_bits").count().select("*", F.inline(F.array(*cases)))
    )
    return bitmask_counts.groupBy("policy_version", "rule", "enforced").agg(
        (F.sum("count") - count_passing(F.col("flag"))).alias("n_failing"),
        count_passing(F.col("mask")).alias("n_kept"),
        count_passing(F.col("mask").bitwiseXOR(F.col("flag"))).alias(
            "n_kept_if_toggled"
        ),
    )
