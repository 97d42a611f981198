"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using a segment-popcount grid index.

A fingerprint is embedded as the bit counts of its 32 two-bit segments. Flipping a bit changes one count by one, so
the Manhattan distance between two embeddings is a lower bound on the Hamming distance between their fingerprints.
Points within distance ``d`` differ in at most ``d`` bands of coordinates, so they share a cell in the grid that
masks out those bands. Candidate pairs in each cell are filtered by Manhattan distance and then verified by exact
Hamming distance. There are no false negatives.

Wider segments would not be selective enough: two-bit segment counts carry 45 bits of entropy, per-byte counts 19.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.llm.batches import limit_arrow_batch_size
from coppice.llm.components import label_components
from coppice.llm.documents import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    take,
    text_or_empty,
)
from coppice.operators.joins import null_safe_join
from coppice.runtime import checkpoint
from coppice.sources.scratch import ScratchFolder

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Cells with more points than this use a neighbour lookup instead of a self-join.
DENSE_CELL_THRESHOLD = 64

_NUM_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555_5555_5555_5555
_EQUAL_COUNT_PROBABILITY = 3 / 8
_SHINGLE_BATCH_SIZE = 2**15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    tokens = text.lower().split()
    shifted_tokens = (
        tokens[offset:] for offset in range(min(shingle_words, len(tokens)))
    )
    hashes = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted_tokens, strict=False)),
        repeat(HASH_SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text. A bit is set if more than half of the shingles' XXH64 hashes set it.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text shorter than ``shingle_words`` is
    treated as one shingle, and a null or blank text has the fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return simhash(text_or_empty(text).cast("binary"))


def embed_fingerprint(bits: Column) -> Column:
    """Encode each segment's bit count in unary, so the Manhattan distance of embeddings is ``bit_count(a ^ b)``."""
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def _masks_to_column(unsigned_masks: list[int]) -> Column:
    return F.from_json(
        F.lit(str(np.array(unsigned_masks, np.uint64).view(np.int64).tolist())),
        "array<bigint>",
    )


def build_grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return each grid's bitmask for deriving a cell key. More points get finer grids, so cells stay sparse."""
    num_bands = max_distance + 1
    while (
        num_bands < _NUM_SEGMENTS
        and num_points
        * _EQUAL_COUNT_PROBABILITY ** (_NUM_SEGMENTS * (1 - max_distance / num_bands))
        > 0.1
    ):
        num_bands += 1
    return [
        sum(
            0b11 << 2 * segment
            for segment in range(_NUM_SEGMENTS)
            if segment % num_bands not in excluded_bands
        )
        for excluded_bands in combinations(range(num_bands), max_distance)
    ]


def _range_join(cells: DataFrame, max_distance: int) -> DataFrame:
    left, right = F.col("fingerprint"), F.col("other")
    pairs = cells.join(cells.withColumnRenamed("fingerprint", "other"), "cell").where(
        left < right
    )
    candidates = pairs.where(
        _hamming_distance(embed_fingerprint(left), embed_fingerprint(right))
        <= max_distance
    )
    return candidates.where(_hamming_distance(left, right) <= max_distance).select(
        left, right
    )


def _link_via_midpoints(points: DataFrame, max_distance: int) -> DataFrame:
    """Return a subset of the near-duplicate edges with the same connected components, at a cost linear in the points.

    Two fingerprints within ``max_distance`` share a midpoint that is within half that distance of each, rounded down
    for one and up for the other. Every fingerprint within the larger radius of a midpoint is linked to the smallest
    fingerprint within the smaller radius.
    """

    def enumerate_midpoints(radius: int) -> DataFrame:
        flip_masks = [
            sum(1 << bit for bit in bits)
            for n in range(radius + 1)
            for bits in combinations(range(64), n)
        ]
        exploded = points.select(
            "fingerprint", F.explode(_masks_to_column(flip_masks)).alias("flips")
        )
        return exploded.select(
            "fingerprint",
            F.col("fingerprint").bitwiseXOR(F.col("flips")).alias("midpoint"),
        )

    representatives = (
        enumerate_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("other"))
    )
    pairs = null_safe_join(
        enumerate_midpoints(max_distance - max_distance // 2),
        representatives,
        ["midpoint"],
    )
    return pairs.where(F.col("fingerprint") != F.col("other")).select(
        "fingerprint", "other"
    )


def link_fingerprints(
    points: DataFrame, max_distance: int, scratch: ScratchFolder
) -> DataFrame:
    """Return enough ``(fingerprint, other)`` edges to connect all distinct fingerprints within ``max_distance``."""
    masks = _masks_to_column(build_grid_masks(points.count(), max_distance))
    cell_key = F.xxhash64(
        "mask", embed_fingerprint(F.col("fingerprint")).bitwiseAND(F.col("mask"))
    )
    cells = points.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", cell_key.alias("cell")
    )
    shared_cells = scratch.table(
        null_safe_join(
            cells, cells.groupBy("cell").count().where(F.col("count") > 1), ["cell"]
        )
    )
    is_dense = F.col("count") > DENSE_CELL_THRESHOLD
    sparse_edges = _range_join(
        shared_cells.where(~is_dense).drop("count"), max_distance
    )
    return sparse_edges.union(
        _link_via_midpoints(
            shared_cells.where(is_dense).select("fingerprint").distinct(), max_distance
        )
    )


def _assign_components(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance <= 6:
        raise ValueError(
            "shingles need at least one word, and the distance must be from 0 to 6 bits"
        )
    limit_arrow_batch_size(docs.sparkSession)
    with ScratchFolder(docs.sparkSession) as scratch:
        fingerprint_expr = fingerprint(text_col, shingle_words).alias("fingerprint")
        doc_fingerprints = scratch.table(
            docs.select(*build_identity_columns(id_col, text_col), fingerprint_expr)
        )
        edges = link_fingerprints(
            scratch.table(doc_fingerprints.select("fingerprint").distinct()),
            max_distance,
            scratch,
        )
        return checkpoint(
            label_components(doc_fingerprints, "fingerprint", edges, scratch)
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. They are deduplicated before the search,
    so identical texts, duplicate rows and null or blank texts each form a group at no extra cost. Rows with a null id
    are linked like any other, and a group with only null ids gets a null ``component_id``. Other columns are ignored,
    and empty input returns no rows.
    """
    groups = _assign_components(docs, id_col, text_col, shingle_words, max_distance)
    return groups.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from :func:`find_near_duplicate_groups`: the one with the smallest id.

    If several rows share that id, or all ids are null, a hash of the text breaks the tie.
    """
    groups = _assign_components(docs, id_col, text_col, shingle_words, max_distance)
    min_id_rows = groups.where(F.col("id").eqNullSafe(F.col("component_id")))
    candidates = min_id_rows.groupBy("root", *IDENTITY_COLUMNS).agg(
        F.count("*").alias("n_rows")
    )
    representatives = candidates.groupBy("root").agg(
        F.min(F.struct(*IDENTITY_COLUMNS, "n_rows")).alias("first")
    )
    return take(
        docs,
        representatives.select("first.*", F.lit(1).alias("copies")),
        [id_col, text_col],
    )
