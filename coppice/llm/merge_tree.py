"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair starting at position ``i``, and each internal node stores the
minimum of its children. The root is therefore the leftmost pair with the lowest rank. Each merge updates three
leaves in O(log n) time, and merging stops when the root holds no pair.

Each piece is padded with at least one empty position and stored as a circular doubly linked list, so neither end
needs special handling.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

EMPTY = -1

# Pieces shorter than one of these widths are merged in vectorised batches. Longer ones are too rare to batch.
_PADDED_WIDTHS = (8, 16, 32, 64)
_TREE_BATCH_SIZE = 8192
_NO_PAIR = 2**62


class MergeTable:
    """A BPE merge table, built from a ``(left id, right id) -> merged id`` mapping in ascending rank order."""

    def __init__(self, merged_by_pair: Mapping[tuple[int, int], int]) -> None:
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merged_by_pair], dtype=np.int64
        )
        self._rank_of = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
        self._merged = np.array(list(merged_by_pair.values()), np.int64)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges to each piece ``symbols[offsets[i]:offsets[i + 1]]``, setting vacated positions to ``EMPTY``."""
        merged = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        length_buckets = np.searchsorted(_PADDED_WIDTHS, lengths, side="right")
        for bucket, width in enumerate(_PADDED_WIDTHS):
            piece_indices = np.flatnonzero(length_buckets == bucket)
            for start in range(0, len(piece_indices), _TREE_BATCH_SIZE):
                batch_indices = piece_indices[start : start + _TREE_BATCH_SIZE, None]
                valid_mask = np.arange(width) < lengths[batch_indices]
                positions = (offsets[batch_indices] + np.arange(width))[valid_mask]
                padded = np.full(valid_mask.shape, EMPTY)
                padded[valid_mask] = merged[positions]
                merged[positions] = self.merge_side_by_side(padded)[valid_mask]
        for piece_index in np.flatnonzero(length_buckets == len(_PADDED_WIDTHS)):
            positions = slice(offsets[piece_index], offsets[piece_index + 1])
            merged[positions] = self.merge_one(merged[positions].tolist())
        return merged

    def merge_one(self, piece: list[int]) -> list[int]:
        """Apply merges to a single piece of any length."""
        width = 1 << len(piece).bit_length()
        symbols = piece + [EMPTY] * (width - len(piece))
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def compute_leaf(pos: int) -> int:
            rank = self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            return _NO_PAIR if rank is None else rank * width + pos

        tree = [_NO_PAIR] * width + [compute_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NO_PAIR:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), EMPTY
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left, right):
                node, value = width + pos, compute_leaf(pos)
                while node and tree[node] != value:
                    tree[node], value, node = (
                        value,
                        min(value, tree[node ^ 1]),
                        node >> 1,
                    )
        return symbols[: len(piece)]

    def merge_side_by_side(self, pieces: np.ndarray) -> np.ndarray:
        """Apply merges to a padded batch of pieces. Each row has its own tree, and each step merges one pair per row."""
        batch_size, width = pieces.shape
        symbols = pieces.ravel().copy()
        positions = np.arange(batch_size * width).reshape(batch_size, width)
        next_pos = np.roll(positions, -1, axis=1).ravel()
        prev_pos = np.roll(positions, 1, axis=1).ravel()

        def compute_leaves(indices: np.ndarray) -> np.ndarray:
            ranks = self._pairs.get_indexer(
                symbols[indices] << 32 | symbols[next_pos[indices]]
            )
            return np.where(
                ranks < 0, _NO_PAIR, ranks * width + (indices & (width - 1))
            )

        levels = [compute_leaves(positions.ravel())]
        while len(levels[-1]) > batch_size:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        roots = levels.pop()
        active_rows = np.arange(batch_size)
        while len(active_rows := active_rows[roots[active_rows] != _NO_PAIR]):
            ranks, offsets = np.divmod(roots[active_rows], width)
            left = active_rows * width + offsets
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged[ranks], EMPTY
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for nodes, values in (
                (right, _NO_PAIR),
                (left, compute_leaves(left)),
                (prev_pos[left], compute_leaves(prev_pos[left])),
            ):
                for level in levels:
                    level[nodes], values, nodes = (
                        values,
                        np.minimum(values, level[nodes ^ 1]),
                        nodes >> 1,
                    )
                roots[nodes] = values
        return symbols.reshape(batch_size, width)
