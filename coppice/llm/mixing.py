"""Mix sources to target weights by fitting whole documents into each source's token budget.

Each source is repeated for as many full epochs as its target allows. Filling the remaining budget is a subset-sum
problem, solved on the source's document length histogram: a source with ``n`` tokens has fewer than ``sqrt(2n) + 1``
distinct lengths, so even the largest source's problem fits in one task. Seeded sampling then selects the required
number of documents of each length. Nothing is collected to the driver, so the number of sources is unbounded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.llm.documents import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    take,
    word_count,
)
from coppice.operators.joins import null_safe_join
from coppice.operators.ordering import RunningSum, Total, scan_in_order
from coppice.runtime import checkpoint
from coppice.sources.scratch import ScratchFolder

# Tokens per budget reserved for the exact knapsack solver. The rest is allocated to preserve the length distribution.
KNAPSACK_TOKENS = 2**17


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing sources.

    Attributes:
        weights: Either a mapping from source to weight, where unlisted sources get 0, or a sequence of weights
            assigned cyclically to the sources in sorted order, nulls last.
        budget_share: Size of the mix as a multiple of the corpus size.
        max_epochs: Maximum number of copies of a document. A source's shortfall is redistributed to the other
            sources by weight.
        seed: Random seed for sampling the documents in the final partial epoch.
        size: Function that returns a token count expression for a text column.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 42
    size: Callable[[str], Column] = word_count

    def __post_init__(self) -> None:
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or min(values) < 0
            or self.budget_share < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "a recipe needs weights and a budget that aren't negative, and at least one epoch"
            )


def solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many items of each length to select, up to ``counts``, so their total is closest to the budget.

    Lengths must be positive. Ties go to the smaller total. Each count is split into chunks of 1, 2, 4, ..., which
    are tried in seeded random order to avoid bias towards any length.
    """
    chunks = []
    for index, remaining in enumerate(
        np.minimum(counts, 2 * budget // lengths).tolist()
    ):
        chunk_size = 1
        while remaining:
            chunks.append((index, min(chunk_size, remaining)))
            remaining = remaining - min(chunk_size, remaining)
            chunk_size = 2 * chunk_size
    reachable = np.zeros(2 * budget + 1, bool)
    last_chunk = np.zeros(2 * budget + 1, np.int32)
    reachable[0] = True
    for chunk_index in np.random.default_rng(seed).permutation(len(chunks)):
        if reachable[budget]:
            break
        tokens = lengths[chunks[chunk_index][0]] * chunks[chunk_index][1]
        new_sums = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_sums], last_chunk[new_sums] = True, chunk_index
    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        index, chunk_size = chunks[last_chunk[total]]
        selected[index] += chunk_size
        total -= lengths[index] * chunk_size
    return selected


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each length to select to fill the token budget.

    ``lengths`` must be ascending, and the budget must not exceed the total token count. All but the last
    ``KNAPSACK_TOKENS`` are allocated proportionally across lengths. Any allocation that whole documents of one
    length can't fill carries over to the next shorter length.
    """
    proportional_budget = max(budget - KNAPSACK_TOKENS, 0)
    total_tokens = int(lengths @ counts)
    selected = np.zeros_like(counts)
    cumulative_tokens = 0
    used_tokens = 0
    for index in reversed(range(len(lengths))):
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_tokens += length * count
        selected[index] = min(
            count,
            (cumulative_tokens * proportional_budget // total_tokens - used_tokens)
            // length,
        )
        used_tokens += length * int(selected[index])
    return selected + solve_bounded_knapsack(
        lengths, counts - selected, budget - used_tokens, seed
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    flagged = sources.withColumn("unnamed", source.isNull())
    ranked = scan_in_order(
        flagged, [], ["unnamed", "source"], rank=RunningSum(F.lit(1))
    )
    weight = F.get(
        F.lit([float(value) for value in weights]),
        ((F.col("rank") - 1) % len(weights)).cast("int"),
    )
    return ranked.select(*sources.columns, weight.alias("weight"))


def compute_source_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add a ``target`` token count to each ``(source, source_size)`` row using weighted water-filling.

    Sources saturate in order of capacity per unit weight. For each source, assume all earlier ones are saturated and
    divide the remaining budget by the remaining weight. The largest ratio is the final allocation per unit weight.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = size * settings.max_epochs
    sums = scan_in_order(
        _with_source_weights(sources, settings.weights).withColumn(
            "runs_out_at", F.try_divide(capacity, weight)
        ),
        [],
        ["runs_out_at", "source"],
        corpus_size=Total(size),
        all_weight=Total(weight),
        weight_so_far=RunningSum(weight),
        supply_so_far=RunningSum(F.when(weight > 0, capacity)),
    )
    remaining_budget = F.col("corpus_size") * settings.budget_share - (
        F.col("supply_so_far") - capacity
    )
    remaining_weight = F.col("all_weight") - F.col("weight_so_far") + weight
    tokens_per_weight = (
        sums.where(weight > 0).agg(F.max(remaining_budget / remaining_weight)).scalar()
    )
    return sums.select(
        "source",
        "source_size",
        F.least(capacity, weight * F.zeroifnull(tokens_per_weight)).alias("target"),
    )


def _compute_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Compute how many documents per source and length get one extra copy beyond the full epochs."""

    def solve(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("size")
        quotas = fit_budget(
            counts["size"].to_numpy(),
            counts["count"].to_numpy(),
            counts["rest"][0].as_py(),
            seed,
        )
        return counts.select(["source", "size"]).append_column(
            "quota", pa.array(quotas)
        )

    eligible_bins = histogram.where((F.col("size") > 0) & (F.col("rest") > 0)).select(
        "source", "size", "count", "rest"
    )
    schema = eligible_bins.select(
        "source", "size", F.col("count").alias("quota")
    ).schema.toNullable()
    return (
        eligible_bins.groupBy("source")
        .applyInArrow(solve, schema)
        .where(F.col("quota") > 0)
    )


def _build_plan(
    docs: DataFrame, settings: MixSettings, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    size = F.zeroifnull(settings.size(text_col)).cast("long").alias("size")
    doc_sizes = docs.select(
        *build_identity_columns(id_col, text_col, source_col),
        F.col(source_col).alias("source"),
        size,
    )
    with ScratchFolder(docs.sparkSession) as scratch:
        doc_sizes = scratch.table(doc_sizes)
        histogram = scratch.table(doc_sizes.groupBy("source", "size").count())
        targets = compute_source_targets(
            histogram.groupBy("source").agg(F.expr("sum(size * count) AS source_size")),
            settings,
        )
        budget = F.round("target").cast("long")
        epoch_size = F.greatest("source_size", F.lit(1))
        epoch_cols = {
            "epochs": F.call_function("div", budget, epoch_size),
            "rest": budget % epoch_size,
        }
        targets = scratch.table(targets.withColumns(epoch_cols))
        quotas = _compute_quotas(
            null_safe_join(histogram, targets, ["source"]), settings.seed
        )

        hashed = doc_sizes.withColumn("draw", F.xxhash64(F.lit(settings.seed), "key"))
        ranked = scan_in_order(
            hashed, ["source", "size"], ["draw", "id"], rank=RunningSum(F.lit(1))
        )
        joined = null_safe_join(
            null_safe_join(ranked, quotas, ["source", "size"], "left"),
            targets,
            ["source"],
        )
        copies = F.col("epochs") + F.when(F.col("rank") <= F.col("quota"), 1).otherwise(
            0
        )
        return checkpoint(
            joined.select(
                *IDENTITY_COLUMNS,
                "source",
                "size",
                "source_size",
                "target",
                copies.alias("copies"),
            )
        )


def plan_mix(
    docs: DataFrame,
    settings: MixSettings,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's ID, source, ``size`` and ``copies``, along with its source's ``source_size`` and ``target``.

    The plan depends only on the rows and settings, not on row order or partitioning. Null is treated as its own source.
    Null and blank texts have size 0 and appear only in full epochs; a source with only such texts has target 0.
    Null IDs are preserved, duplicate rows count separately, other columns are ignored, and empty input gives no rows.
    """
    plan = _build_plan(docs, settings, id_col, text_col, source_col)
    renamed_cols = [F.col("id").alias(id_col), F.col("source").alias(source_col)]
    return plan.select(*renamed_cols, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    settings: MixSettings,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated according to its ``copies`` in :func:`plan_mix`."""
    plan = _build_plan(docs, settings, id_col, text_col, source_col)
    copy_counts = plan.groupBy(*IDENTITY_COLUMNS).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("n_rows")
    )
    return take(docs, copy_counts, [id_col, text_col, source_col])
