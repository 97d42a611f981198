"""Deterministic hash-based sampling: a row's hash depends only on the seed, the salt and the row's key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEAST, _GREATEST = -(2**63), 2**63 - 1


def seeded_hash(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniformly distributed 64-bit hash of the key columns. Different salts give independent hashes."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def hash_threshold(fraction: float) -> int:
    """Return the threshold below which ``fraction`` of all hashes fall. The fraction is clamped to [0, 1]."""
    return min(max(_LEAST + math.floor(fraction * 2**64), _LEAST), _GREATEST)
