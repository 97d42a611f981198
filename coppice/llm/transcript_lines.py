"""Per-line feature extraction for raw transcripts: speaker marker, layout, length and final punctuation."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

ROLES = ("system", "user", "assistant", "tool")

# Common aliases for each role.
_ROLE_ALIASES = {
    "system": "context developer instructions sys system",
    "user": "client customer human instruction me prompt q question u user you",
    "assistant": "a agent ai answer assistant bot chatbot gpt model response support",
    "tool": "function observation tool",
}
_ROLE_INDEX_BY_ALIAS = {
    alias: ROLES.index(role)
    for role, aliases in _ROLE_ALIASES.items()
    for alias in aliases.split()
}

# Supported marker styles, optionally preceded by a timestamp: "### Name:", "**Name:**", "<|name|>", "[Name]",
# "<Name>", "Name:" and "Name>".
_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.-]{0,23})"
_MARKER_STYLES = (
    r"#{1,6} ?NAME(?::|(?=\s*$))",
    r"\*\*NAME(?::\*\*|\*\*:)",
    r"<\|NAME\|>",
    r"\[NAME\]:?",
    "<NAME>",
    "NAME ?:(?!//)",
    "NAME>",
)
_MARKER_PATTERN = re.compile(
    r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?(?:"
    + "|".join(_MARKER_STYLES).replace("NAME", _SPEAKER_NAME_PATTERN)
    + ") ?"
)

# A marker identifies either a known role or the first, second or any later unknown speaker.
_NUM_SPEAKER_TYPES = len(ROLES) + 3
FENCED = 2 * _NUM_SPEAKER_TYPES
_UNMARKED = 2 * _NUM_SPEAKER_TYPES + 1
_END_PUNCTUATION = "?.!:"
_NUM_LENGTH_BUCKETS = 6

# Cardinality of each line feature: marker, layout, length and last character.
FEATURE_SIZES = (_UNMARKED + 2, 5, _NUM_LENGTH_BUCKETS, len(_END_PUNCTUATION) + 1)


class Line(NamedTuple):
    """A non-blank line: its index among all lines, the end offset of its marker, and its feature values."""

    number: int
    marker_end: int
    features: tuple[int, int, int, int]


def _detect_marker_style(markers: dict[int, re.Match]) -> int | None:
    """Return the transcript's dominant marker style. Known role aliases and the first marker get extra weight."""
    style_scores = Counter()
    for index, match in enumerate(markers.values()):
        style_scores[match.lastindex] += (
            4 if match[match.lastindex].lower() in _ROLE_INDEX_BY_ALIAS else 1
        ) * (1 if index else 2)
    return max(style_scores, key=style_scores.get, default=None)


def extract_line_features(lines: list[str]) -> list[Line]:
    """Extract features for each non-blank line of a transcript."""
    non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
    fence_indices = [
        index for index in non_blank_indices if lines[index].count("```") % 2
    ]
    code_blocks = zip(fence_indices[::2], fence_indices[1::2], strict=False)
    code_indices = {
        index for start, end in code_blocks for index in range(start + 1, end + 1)
    }
    markers = {
        index: match
        for index in non_blank_indices
        if index not in code_indices and (match := _MARKER_PATTERN.match(lines[index]))
    }
    style = _detect_marker_style(markers)
    unknown_speakers = {}
    line_features = []
    later_turns = [
        index
        for index, match in markers.items()
        if index > non_blank_indices[0] and match.lastindex == style
    ]
    preceded_by_blank = [not lines[index - 1].strip() for index in later_turns]
    uses_blank_separators = 2 * sum(preceded_by_blank) >= len(preceded_by_blank)

    for index in non_blank_indices:
        match, text = markers.get(index), lines[index].rstrip()
        if match:
            name = match[match.lastindex].lower()
            is_other_style = match.lastindex != style
            if (speaker := _ROLE_INDEX_BY_ALIAS.get(name)) is None:
                speaker = len(ROLES) + (
                    2
                    if is_other_style
                    else min(
                        2, unknown_speakers.setdefault(name, len(unknown_speakers))
                    )
                )
            marker = speaker + _NUM_SPEAKER_TYPES * is_other_style
        else:
            marker = FENCED if index in code_indices else _UNMARKED + bool(markers)
        layout = (
            0
            if index == non_blank_indices[0]
            else 1 + 2 * uses_blank_separators + (not lines[index - 1].strip())
        )
        length_bucket = min(len(text).bit_length() // 2, _NUM_LENGTH_BUCKETS - 1)
        end_punctuation = _END_PUNCTUATION.find(text[-1]) + 1
        line_features.append(
            Line(
                index,
                match.end() if match else 0,
                (marker, layout, length_bucket, end_punctuation),
            )
        )
    return line_features
