"""Parse raw chat transcripts into turns and render them in a canonical format.

Speaker markers alone are unreliable: they can be missing, use personal names, or be quoted inside messages. A hidden
Markov model combines them with layout features and the typical order of roles. Each state encodes a line's role and
whether it starts a turn, and the Viterbi algorithm finds the most likely state sequence for a transcript.

Training is count-based, so it covers all labelled transcripts in one aggregation. Parsing requires no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.llm.batches import limit_arrow_batch_size, map_rows
from coppice.llm.documents import text_or_empty
from coppice.llm.transcript_lines import (
    FEATURE_SIZES,
    FENCED,
    ROLES,
    Line,
    extract_line_features,
)
from coppice.runtime import collect_bounded

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# State 2r starts a turn for role r, and state 2r + 1 continues it. An extra start state precedes the first line.
_NUM_STATES = 2 * len(ROLES)
_START_STATE = _NUM_STATES
_TRANSITION_TABLE_INDEX = len(FEATURE_SIZES)
_SMOOTHING = 0.1
_EMISSION_FLOOR = 1e-4


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log-probabilities: ``transitions[from, to]`` and one ``emissions[value, state]`` table per feature."""

    transitions: np.ndarray
    emissions: tuple[np.ndarray, ...]

    def likeliest_states(self, lines: list[Line]) -> list[int]:
        """Return the Viterbi path for the given lines. Ties resolve to the lowest state index."""
        features = np.array([line.features for line in lines]).T
        emission_scores = sum(
            table[values]
            for table, values in zip(self.emissions, features, strict=True)
        )
        scores = self.transitions[_START_STATE] + emission_scores[0]
        backpointers = np.zeros(emission_scores.shape, np.int8)
        for step in range(1, len(lines)):
            path_scores = scores[:, None] + self.transitions[:_NUM_STATES]
            scores, backpointers[step] = path_scores.max(axis=0) + emission_scores[
                step
            ], path_scores.argmax(axis=0)
        states = [int(scores.argmax())]
        for step in range(len(lines) - 1, 0, -1):
            states.append(int(backpointers[step, states[-1]]))
        return states[::-1]

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """Split a transcript into ``(role, text)`` turns, stripping speaker markers and surrounding newlines."""
        lines = transcript.replace("\r\n", "\n").split("\n")
        if not (observations := extract_line_features(lines)):
            return []
        states = self.likeliest_states(observations)
        turn_starts = [
            (line, ROLES[state // 2])
            for line, state in zip(observations, states, strict=True)
            if state % 2 == 0
        ]
        turn_ends = [line.number for line, _ in turn_starts[1:]] + [len(lines)]
        return [
            (role, "\n".join(lines[line.number : end])[line.marker_end :].strip("\n"))
            for (line, role), end in zip(turn_starts, turn_ends, strict=True)
        ]


def _count_events(rows: Iterator[tuple]) -> Iterator[tuple[int, int, int, int]]:
    """Count ``(table, value, state)`` events in a partition. For transitions, ``value`` is the previous state."""
    counts = Counter()
    for transcript, turn_starts in rows:
        role_by_line = {start["line"]: start["role"] for start in turn_starts if start}
        prev_state = _START_STATE
        for line in extract_line_features(transcript.replace("\r\n", "\n").split("\n")):
            if line.number in role_by_line:
                state = (
                    2 * ROLES.index(role_by_line[line.number])
                    if role_by_line[line.number] in ROLES
                    else None
                )
            else:
                state = None if prev_state in (None, _START_STATE) else prev_state | 1
            if state is not None:
                values = (
                    line.features
                    if prev_state is None
                    else (*line.features, prev_state)
                )
                counts.update(
                    (table_index, value, state)
                    for table_index, value in enumerate(values)
                )
            prev_state = state
    return ((*event, count) for event, count in counts.items())


def _estimate_transitions(counts: np.ndarray) -> np.ndarray:
    """Estimate smoothed transition log-probabilities.

    A turn can only continue with the same role. Roles absent from the labels are unreachable, unless all are absent.
    """
    from_state, to_state = np.indices(counts.shape)
    role_seen = counts.sum(axis=0).reshape(-1, 2).any(axis=1)
    allowed = ((to_state % 2 == 0) & (role_seen[to_state // 2] | ~role_seen.any())) | (
        to_state // 2 == from_state // 2
    )
    smoothed = np.where(allowed, counts + _SMOOTHING, 0)
    return np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True),
        where=allowed,
        out=np.full(smoothed.shape, -np.inf),
    )


def _estimate_emissions(counts: np.ndarray) -> np.ndarray:
    """Estimate emission log-probabilities, with a probability floor so that unseen values favour no state."""
    return np.log(
        counts / counts.sum(axis=0).clip(1) * (1 - _EMISSION_FLOOR * len(counts))
        + _EMISSION_FLOOR
    )


def fit_transcript_model(
    labelled_df: DataFrame,
    text_col: str = "transcript",
    starts_col: str = "turn_starts",
) -> TranscriptModel:
    """Fit the HMM on transcripts with labelled turns.

    ``starts_col`` lists ``(line, role)`` for the first line of each turn, with 0-based line numbers. Rows with a null
    in either column are skipped, as are turns whose role is not in ``ROLES``. Empty input yields a uniform model.
    """
    training_df = labelled_df.select(F.make_valid_utf8(text_col), starts_col).dropna()
    events_df = map_rows(
        training_df, _count_events, "table int, value int, state int, count long"
    )
    tables = [
        np.zeros((size, _NUM_STATES)) for size in (*FEATURE_SIZES, _NUM_STATES + 1)
    ]
    totals_df = events_df.groupBy("table", "value", "state").sum("count")
    for table, value, state, count in collect_bounded(
        totals_df, sum(table.size for table in tables), "kinds of event"
    ):
        tables[table][value, state] = count
    emissions = tuple(map(_estimate_emissions, tables[:_TRANSITION_TABLE_INDEX]))
    # Never start a turn inside a fenced code block, regardless of the training labels.
    emissions[0][FENCED, ::2] = -np.inf
    return TranscriptModel(
        _estimate_transitions(tables[_TRANSITION_TABLE_INDEX]), emissions
    )


def render_turns(turns: Column | str) -> Column:
    """Render ``(role, text)`` turns as ChatML. Control tokens in the text are escaped by inserting a space."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(
            text_or_empty(turn.text), r"<\|(?=im_(?:start|end)\|>)", "< |"
        )
        return F.concat(
            F.lit(TURN_START), turn.role, F.lit("\n"), text, F.lit(f"{TURN_END}\n")
        )

    return F.concat_ws("", F.transform(turns, render_turn))


def format_transcripts(
    transcripts_df: DataFrame, model: TranscriptModel, text_col: str = "transcript"
) -> DataFrame:
    """Parse each transcript into ``turns`` and ``rendered`` columns, replacing any existing columns of those names.

    Every non-blank line is assigned to exactly one turn, and the speaker marker is stripped from a turn's first line.
    A null or blank transcript has no turns and renders as an empty string. Duplicate rows are preserved, and empty
    input produces empty output.
    """
    limit_arrow_batch_size(transcripts_df.sparkSession)

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def parse(texts: pa.Array) -> pa.Array:
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        return pa.array(
            [model.turns(text) for text in texts.to_pylist()], pa.list_(turn_type)
        )

    parsed_df = transcripts_df.withColumn(
        "turns", parse(F.make_valid_utf8(text_or_empty(text_col)))
    )
    return parsed_df.withColumn("rendered", render_turns("turns"))
