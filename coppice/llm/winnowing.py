"""Select text anchors (fingerprints) by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

The anchor of each sliding window is its word n-gram with the minimum hash, taking the leftmost on ties. Selection
depends only on the window's contents, so identical windows have the same anchor at the same offset. Adjacent
windows usually share an anchor, which gives about one anchor per ten words.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import xxhash

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Anchors(NamedTuple):
    """Anchor hashes, their word positions, and the word range covered by the windows that selected each anchor."""

    hashes: list[int]
    positions: list[int]
    reach_starts: list[int]
    reach_ends: list[int]


@dataclass(frozen=True)
class Winnower:
    """Selects an n-gram of ``anchor_words`` words as the anchor of each window of ``window_words`` words."""

    window_words: int
    anchor_words: int

    def _picks(self, words: list[bytes]) -> np.ndarray:
        """Return the anchor position for each window. Hash collisions here do not affect correctness."""
        word_hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
        ngram_hashes = np.convolve(
            word_hashes, np.full(self.anchor_words, _HASH_MULTIPLIER).cumprod(), "valid"
        )
        minima = ngram_hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        span = 1
        ngrams_per_window = self.window_words - self.anchor_words + 1
        while step := min(span, ngrams_per_window - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return (minima & _LOW_32_BITS_MASK).astype(np.int64)

    def anchors(self, words: list[bytes]) -> Anchors:
        """Return the anchors of ``words`` in position order. A text shorter than one window has no anchors."""
        if len(words) < self.window_words:
            return Anchors([], [], [], [])
        selected = self._picks(words)
        bounds = np.concatenate(
            [[0], np.flatnonzero(selected[1:] != selected[:-1]) + 1, [len(selected)]]
        )
        positions = selected[bounds[:-1]].tolist()
        length = self.anchor_words
        hashes = [
            xxhash.xxh3_64_intdigest(b" ".join(words[start : start + length])) - 2**63
            for start in positions
        ]
        return Anchors(
            hashes,
            positions,
            bounds[:-1].tolist(),
            (bounds[1:] - 1 + self.window_words).tolist(),
        )
