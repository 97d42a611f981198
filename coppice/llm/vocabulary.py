"""Load a byte-level BPE tokenizer from the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from coppice.llm.merge_tree import MergeTable
from coppice.runtime import TooLargeError

# Limit the file size because the vocabulary is broadcast to every executor.
MAX_FILE_BYTES = 64 * 2**20

# The published split patterns for byte-level tokenizers, and for those that mark word ends and drop whitespace.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer configuration and lookup tables for encoding and decoding.

    Attributes:
        normalizers: Text normalization steps, applied in order.
        pattern: Pre-tokenization regex. BPE merges are applied within each match.
        drops_spaces: Whether whitespace only separates pre-tokens, so that words can be encoded independently.
        special_ids: Ids of special tokens, each encoded as one token wherever it appears in the raw text.
        special_pattern: Regex that matches and captures special tokens.
        byte_ids: The token id of each byte.
        last_byte_ids: The token id of each byte at the end of a pre-token.
        merges: The merge table.
        spellings: The decoded bytes for each token id.
        separator: The bytes inserted between decoded tokens.
    """

    normalizers: list[Callable[[str], str]]
    pattern: regex.Pattern
    drops_spaces: bool
    special_ids: dict[str, int]
    special_pattern: regex.Pattern
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    merges: MergeTable
    spellings: pa.Array
    separator: bytes


def _require_supported(condition: object, feature: str) -> None:
    if not condition:
        raise ValueError(f"the tokenizer's {feature} is not supported")


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def _lowercase_per_char(text: str) -> str:
    """Lowercase each character independently. ``str.lower`` alone would use the final sigma at the end of a word."""
    return text.replace("Σ", "σ").lower()


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    if step is None:
        return []
    return (
        [
            leaf
            for child in step[children_key]
            for leaf in _flatten_steps(child, children_key)
        ]
        if step["type"] == "Sequence"
        else [step]
    )


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("the tokenizer's way of splitting is not supported")


def _build_normalizers(
    steps: list[dict], drops_spaces: bool
) -> list[Callable[[str], str]]:
    normalizers_by_type = {
        form: partial(unicodedata.normalize, form)
        for form in ("NFC", "NFD", "NFKC", "NFKD")
    }
    normalizers_by_type["Lowercase"] = _lowercase_per_char
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    required_types = [
        step["type"]
        for step in steps
        if not (drops_spaces and step == collapse_whitespace)
    ]
    _require_supported(set(required_types) <= set(normalizers_by_type), "normalizer")
    return [normalizers_by_type[step_type] for step_type in required_types]


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a tokenizer file. Unsupported features that would change token ids are rejected, never approximated."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise TooLargeError(f"{path} has more than {MAX_FILE_BYTES:,} bytes")
    spec = json.loads(Path(path).read_text("utf-8"))
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    decoder = spec["decoder"]
    _require_supported(model["type"] == "BPE", "model")
    _require_supported(
        not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "kind of BPE",
    )
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    _require_supported(
        not any(
            token[option] for token in added_tokens for option in unsupported_options
        ),
        "kind of added token",
    )
    _require_supported(decoder is None or decoder["type"] == "ByteLevel", "decoder")

    token_to_id = model["vocab"]
    alphabet = _build_byte_alphabet()
    suffix = model.get("end_of_word_suffix") or ""
    _require_supported(
        all(char in token_to_id and char + suffix in token_to_id for char in alphabet),
        "incomplete alphabet",
    )
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    special_regex = (
        "|".join(map(regex.escape, sorted(special_ids, key=len, reverse=True)))
        or "(?!)"
    )
    pattern = _get_split_pattern(_flatten_steps(spec["pre_tokenizer"], "pretokenizers"))
    drops_spaces = pattern == _WORD_PATTERN and not regex.search(
        r"\s", "".join(special_ids)
    )
    merge_pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )

    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    id_to_bytes = {
        token_id: (
            bytes(map(char_to_byte.get, token))
            if decoder and token not in special_ids
            else token.encode()
        )
        for token, token_id in (token_to_id | special_ids).items()
    }
    return Vocabulary(
        normalizers=_build_normalizers(
            _flatten_steps(spec["normalizer"], "normalizers"), drops_spaces
        ),
        pattern=regex.compile(pattern),
        drops_spaces=drops_spaces,
        special_ids=special_ids,
        special_pattern=regex.compile(f"({special_regex})"),
        byte_ids=np.array([token_to_id[char] for char in alphabet]),
        last_byte_ids=np.array([token_to_id[char + suffix] for char in alphabet]),
        merges=MergeTable(
            {
                (token_to_id[left], token_to_id[right]): token_to_id[left + right]
                for left, right in merge_pairs
            }
        ),
        spellings=pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        ),
        separator=b"" if decoder else b" ",
    )
