"""Exact substring deduplication: find and remove all repeated passages in a corpus using seed-and-extend.

1. *Seed.* Winnowing selects anchors from each text, and those that occur more than once are seeds. Context is
   extracted only for seeds: the words on either side that belong to the windows which selected them.
2. *Extend.* Every occurrence of a seed is joined to one pivot occurrence, never to all the others, and the match is
   extended word by word in both directions. A match at least one window long is a repeat in both occurrences.
3. *Resolve.* Two occurrences may also match where both differ from the pivot. The few windows not covered by a
   pivot match are counted by content hash.
4. *Merge.* Overlapping or adjacent matches are merged into maximal repeats.

Every window has an anchor, so the result is equivalent to comparing all windows. The cost is linear in the number of
occurrences, and even a passage shared by a third of all documents is spread over many tasks without skew.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.functions.arrays import let
from coppice.llm.batches import limit_arrow_batch_size, map_rows
from coppice.llm.documents import (
    IDENTITY_COLUMNS,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    join_results,
    build_identity_columns,
    word_count,
)
from coppice.llm.winnowing import Winnower
from coppice.operators.joins import null_safe_join, unused_column_name
from coppice.runtime import checkpoint, with_fields
from coppice.sources.scratch import ScratchFolder

MIN_WORDS = 35


def _count_anchors(texts: DataFrame, winnower: Winnower) -> DataFrame:
    """Return ``(key, anchor, count)`` for each distinct anchor in each text."""

    @F.arrow_udf("array<struct<anchor: bigint, count: int>>")
    def count_anchors(batch: pa.Array) -> pa.Array:
        counts = [
            list(Counter(winnower.anchors(text.split()).hashes).items())
            for text in batch.to_pylist()
        ]
        return pa.array(
            counts, pa.list_(pa.struct({"anchor": pa.int64(), "count": pa.int32()}))
        )

    return texts.select("key", F.inline(count_anchors("text")))


def _find_seeds(anchors: DataFrame) -> DataFrame:
    """Return each text's repeated anchors as ``seeds``, and those whose pivot is in that text as ``leads``."""
    totals = anchors.groupBy("anchor").agg(
        F.sum("count").alias("total"), F.min("key").alias("leader")
    )
    repeated_anchors = null_safe_join(
        anchors.drop("count"),
        totals.where(F.col("total") > 1).drop("total"),
        ["anchor"],
    )
    pivot_anchors = F.collect_set(
        F.when(F.col("key") == F.col("leader"), F.col("anchor"))
    )
    return repeated_anchors.groupBy("key").agg(
        F.collect_set("anchor").alias("seeds"), pivot_anchors.alias("leads")
    )


def _find_seed_occurrences(
    texts: DataFrame, seeds: DataFrame, winnower: Winnower
) -> DataFrame:
    """Return seed occurrences with their left and right context, ordered outwards from the seed.

    Occurrences in a text with the same seed and context share one row that lists all their ``positions``.
    """

    def extract_occurrences(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, key, text, seed_anchors, pivot_anchors in rows:
            words = text.split()
            seed_anchors = set(seed_anchors)
            pivot_anchors = set(pivot_anchors)
            occurrences = {}
            for anchor, position, start, end in zip(
                *winnower.anchors(words), strict=True
            ):
                if anchor in seed_anchors:
                    context = b" ".join(words[start:position][::-1]), b" ".join(
                        words[position + winnower.anchor_words : end]
                    )
                    occurrences.setdefault((anchor, *context), []).append(position)
            for (anchor, left, right), positions in occurrences.items():
                yield doc_id, key, anchor, left, right, positions, anchor in pivot_anchors
                pivot_anchors.discard(anchor)

    schema = "key long, anchor long, left binary, right binary, positions array<int>, leads boolean"
    return map_rows(
        null_safe_join(texts, seeds, ["key"]),
        extract_occurrences,
        f"id {dict(texts.dtypes)['id']}, {schema}",
    )


def _split_context_words(context: Column) -> Column:
    return F.array_remove(F.split(context.cast("string"), " "), "")


def _common_prefix_length(context: Column, other_context: Column) -> Column:
    """Return the length, in words, of the longest common prefix of two contexts."""
    word_matches = F.zip_with(
        _split_context_words(context),
        _split_context_words(other_context),
        lambda x, y: x.eqNullSafe(y),
    )
    prefix_length = F.array_position(F.array_append(word_matches, False), False) - 1
    return (
        F.when(context == other_context, F.size(_split_context_words(context)))
        .otherwise(prefix_length)
        .cast("int")
    )


def _extend_seeds(occurrences: DataFrame) -> DataFrame:
    """Count the words before (``back``) and after (``ahead``) each seed occurrence that match its pivot.

    Context is retained only for occurrences that differ from their pivot, since they may have unresolved windows.
    """
    location = F.struct(*IDENTITY_COLUMNS, F.col("positions")[0].alias("position"))
    candidates = occurrences.where("leads").groupBy("anchor")
    first_occurrence = F.min(F.struct(location.alias("place"), "left", "right"))
    pivots = candidates.agg(
        first_occurrence.alias("pivot"), F.count("*").alias("n_rows")
    )
    pivot = F.col("pivot")
    is_pivot = (
        (location == pivot.place) & (F.col("n_rows") == 1) & (F.size("positions") == 1)
    )
    differs_from_pivot = (F.col("left") != pivot.left) | (F.col("right") != pivot.right)
    return (
        null_safe_join(occurrences, pivots, ["anchor"])
        .where(~is_pivot)
        .select(
            *IDENTITY_COLUMNS,
            "positions",
            pivot.place.alias("pivot"),
            _common_prefix_length(F.col("left"), pivot.left).alias("back"),
            _common_prefix_length(F.col("right"), pivot.right).alias("ahead"),
            F.when(differs_from_pivot, F.struct("anchor", "left", "right")).alias(
                "unsettled"
            ),
        )
    )


def _find_pivot_matches(extended_seeds: DataFrame, context_words: int) -> DataFrame:
    """Return both the occurrence and its pivot for every extended match that is at least one window long."""
    matches = extended_seeds.where(F.col("back") + F.col("ahead") >= context_words)
    occurrence_matches = matches.select(
        *IDENTITY_COLUMNS, F.explode("positions").alias("position"), "back", "ahead"
    )
    return occurrence_matches.union(matches.select("pivot.*", "back", "ahead"))


def _find_non_pivot_matches(
    extended_seeds: DataFrame, context_words: int, scratch: ScratchFolder
) -> DataFrame:
    """Find repeated windows among those that extend beyond an occurrence's match with its pivot."""
    unresolved = F.col("unsettled")
    context = F.struct(
        _split_context_words(unresolved.left).alias("left"),
        _split_context_words(unresolved.right).alias("right"),
    )
    occurrences = with_fields(extended_seeds.where(unresolved.isNotNull()), context)

    def is_unresolved(words_before: Column) -> Column:
        return (words_before > F.col("back")) | (
            context_words - words_before > F.col("ahead")
        )

    def hash_window(words_before: Column) -> Column:
        content_hash = F.xxhash64(
            words_before,
            F.slice("left", 1, words_before),
            F.slice("right", 1, context_words - words_before),
        )
        return F.struct(words_before.alias("back"), content_hash.alias("content"))

    unresolved_windows = F.transform(
        F.filter(
            F.sequence(context_words - F.size("right"), F.size("left")), is_unresolved
        ),
        hash_window,
    )
    windows = scratch.table(
        occurrences.select(
            *IDENTITY_COLUMNS,
            "positions",
            "unsettled.anchor",
            F.inline(unresolved_windows),
        )
    )
    counts = windows.groupBy("anchor", "content").agg(
        F.sum(F.size("positions")).alias("count")
    )
    repeated_windows = null_safe_join(
        windows, counts.where(F.col("count") > 1), ["anchor", "content"]
    )
    words_after = (context_words - F.col("back")).alias("ahead")
    return repeated_windows.select(
        *IDENTITY_COLUMNS, F.explode("positions").alias("position"), "back", words_after
    )


def _merge_spans(matches: DataFrame, anchor_words: int) -> DataFrame:
    """Merge each text's overlapping or adjacent matches into maximal spans."""
    start = F.col("position") - F.col("back")
    end = F.col("position") + anchor_words + F.col("ahead")
    spans = matches.groupBy(*IDENTITY_COLUMNS, start.alias("start")).agg(
        F.max(end).alias("end")
    )
    window_spec = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spans.withColumn("after_gap", F.col("start") > prev_max_end)
    with_group_ids = with_gap_flags.withColumn(
        "chain", F.count_if("after_gap").over(window_spec)
    )
    return with_group_ids.groupBy(*IDENTITY_COLUMNS, "chain").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


def _repeats(
    docs: DataFrame, id_col: str, text_col: str, min_words: int, spans_col: str
) -> DataFrame:
    """Return one row per document identity that has repeats, with its spans in ascending order in ``spans_col``."""
    if min_words < 1:
        raise ValueError("a repeat must have at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    winnower = Winnower(min_words, anchor_words=max(1, min_words * 2 // 5))
    context_words = min_words - winnower.anchor_words
    text = F.col(text_col)
    texts = docs.where(text.isNotNull()).select(
        *build_identity_columns(id_col, text_col), text.cast("binary").alias("text")
    )
    with ScratchFolder(docs.sparkSession) as scratch:
        seeds = scratch.table(
            _find_seeds(scratch.table(_count_anchors(texts, winnower)))
        )
        extended_seeds = scratch.table(
            _extend_seeds(scratch.table(_find_seed_occurrences(texts, seeds, winnower)))
        )
        matches = _find_pivot_matches(extended_seeds, context_words).union(
            _find_non_pivot_matches(extended_seeds, context_words, scratch)
        )
        spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(spans_col)
        return checkpoint(
            _merge_spans(matches, winnower.anchor_words)
            .groupBy(*IDENTITY_COLUMNS)
            .agg(spans)
        )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` from the text. Each remaining word but the first keeps its leading whitespace."""

    def join_remaining_words(spaced_words: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.size(spaced_words))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.slice(spaced_words, start + 1, end - start),
        )
        return F.btrim(F.concat_ws("", F.flatten(gaps)), F.lit(" \t\n\v\f\r"))

    cleaned_text = let(
        F.regexp_extract_all(
            text, F.lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
        ),
        join_remaining_words,
    )
    return F.when(F.size(spans) > 0, cleaned_text).otherwise(text)


def find_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return each row's id, ``n_words``, ``n_removed``, ``repeats`` and ``kept_text``, the text with repeats removed.

    A word is repeated if it is part of ``min_words`` consecutive words that also occur at another position, in the
    same text or another. All occurrences count, including the first, and words must match exactly. ``repeats`` lists
    the maximal spans of such words as ``(start, end)`` zero-based word offsets, with ``end`` exclusive.

    Texts without repeats are unchanged, including those that are null, empty or shorter than ``min_words``. Rows with
    a null or duplicate id are processed like any other, and duplicate rows count as separate occurrences. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(id_col, text_col)
    spans_col = unused_column_name(texts, "repeats")
    spans = F.coalesce(spans_col, F.array())
    return join_results(
        texts,
        _repeats(texts, id_col, text_col, min_words, spans_col),
        [id_col, text_col],
    ).select(
        id_col,
        word_count(text_col).alias("n_words"),
        F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ).alias("n_removed"),
        spans.alias("repeats"),
        _remove_spans(F.col(text_col), spans).alias("kept_text"),
    )


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return all rows and columns of ``docs``, replacing each text with its ``kept_text`` from :func:`find_repeats`."""
    spans_col = unused_column_name(docs, "repeats")
    docs_with_spans = join_results(
        docs, _repeats(docs, id_col, text_col, min_words, spans_col), [id_col, text_col]
    )
    return docs_with_spans.withColumn(
        text_col, _remove_spans(F.col(text_col), F.col(spans_col))
    ).drop(spans_col)
