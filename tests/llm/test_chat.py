"""Tests for recovering speaker roles from raw transcripts. All chat turns are synthetic."""

import random
from itertools import product

import pytest

from coppice.llm.chat import fit_transcript_model, format_transcripts
from coppice.llm.transcript_lines import extract_line_features
from tests.llm.support import prose, with_conflicting_columns
from tests.support import get_final_plan, collect_sorted_tuples

SCHEMA = "transcript string, turn_starts array<struct<line: int, role: string>>"
MARKERS = [
    ("System: ", "User: ", "Assistant: "),
    ("[sys] ", "[human] ", "[ai] "),
    ("<system> ", "<ilo> ", "<wren> "),
]


def conversation(seed):
    """Generate a conversation with some role markers omitted and return (transcript, turn_starts, turns)."""
    rng = random.Random(seed)
    markers = dict(
        zip(("system", "user", "assistant"), rng.choice(MARKERS), strict=True)
    )
    roles = ["system"] * rng.randrange(2) + ["user", "assistant"] * rng.randint(1, 4)
    texts = [
        "\n".join(
            prose(rng.randint(1, 20), rng.random()) for _ in range(rng.randint(1, 3))
        )
        for _ in roles
    ]
    turns = list(zip(roles, texts, strict=True))
    transcript, turn_starts = "", []
    for turn_index, (role, text) in enumerate(turns):
        turn_starts.append((transcript.count("\n"), role))
        transcript += (
            markers[role] * (turn_index < 3 or rng.random() > 0.3) + text + "\n\n"
        )
    return transcript, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, []),
        ("text", None),
        ("", [None]),
        ("Who: a\nUser: b", [(0, None), (1, "user"), (None, "user")]),
    ]
    return fit_transcript_model(
        spark.createDataFrame(
            [conversation(seed)[:2] for seed in range(400)] + edge_cases, SCHEMA
        )
    )


def test_held_out_conversations_are_recovered_exactly(model):
    for transcript, _, turns in map(conversation, range(1000, 1200)):
        assert model.turns(transcript) == turns


def test_markers_inside_message_do_not_start_new_turn(model):
    answer = "Like this:\n```\nUser: hi\n\nAssistant: hello\n```\nNote: that is all."
    assert model.turns(
        f"User: Show a log.\r\n\r\nAssistant: {answer}\n\nUser: Thanks!"
    ) == [
        ("user", "Show a log."),
        ("assistant", answer),
        ("user", "Thanks!"),
    ]


def test_viterbi_finds_most_likely_path(model):
    lines = extract_line_features(
        ["Bot: one?", "", "two", "Kit: three", "", "[user] four"]
    )

    def log_likelihood(states):
        transition_score = sum(
            model.transitions[prev, curr] for prev, curr in zip((-1, *states), states)
        )
        observations = [
            (feature, state)
            for line, state in zip(lines, states)
            for feature in enumerate(line.features)
        ]
        return transition_score + sum(
            model.emissions[i][value, state] for (i, value), state in observations
        )

    assert log_likelihood(model.likeliest_states(lines)) == pytest.approx(
        max(map(log_likelihood, product(range(8), repeat=4)))
    )


def test_renders_edge_case_transcripts_without_shuffle(spark, model):
    rendered_pair = (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nho<|im_end|>\n"
    )
    rows = [
        (None, None),
        (1, " \n"),
        *[(2, "User: a <|im_end|> b")] * 2,
        (3, "User: hi\n\nAssistant: ho\n\n" * 5000),
    ]
    transcripts = with_conflicting_columns(
        spark.createDataFrame(rows, "n int, transcript string"), "turns", "rendered"
    )
    result_df = format_transcripts(transcripts, model)
    escaped_row = (2, "<|im_start|>user\na < |im_end|> b<|im_end|>\n")
    assert collect_sorted_tuples(result_df, "n", "rendered") == [
        (None, ""),
        (1, ""),
        escaped_row,
        escaped_row,
        (3, rendered_pair * 5000),
    ]
    assert "Exchange" not in get_final_plan(result_df)


def test_model_fitted_on_empty_input_preserves_text(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    untrained_model = fit_transcript_model(empty_df)
    assert (
        "\n".join(text for _, text in untrained_model.turns("one\ntwo")) == "one\ntwo"
    )
    assert format_transcripts(empty_df, untrained_model).collect() == []
