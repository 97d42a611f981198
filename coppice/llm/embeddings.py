"""Near-duplicate detection for embeddings: cross-polytope LSH candidates, verified by exact cosine similarity.

Vector pairs are never materialized as rows, so a large group of duplicates can't blow up a shuffle:

- Identical vectors are deduplicated into one weighted *point*.
- Points that share a bucket in the first hash table form a *cell*, which probes all of its members' buckets. Nearly
  all cells hold one point. Large ones are split into *blocks* of bounded size.
- Blocks of a cell that are close enough for all their points to link form one *cluster*, with no size limit.
  Every other block is its own cluster.
- Cluster pairs from candidate cells are first compared by centre and radius. The triangle inequality on angles
  usually proves that none or all of their point pairs link. Only the rest need exact cosines, computed per block pair.
- Each block pair yields a link count per point and just enough edges to preserve connectivity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.arrays import let
from coppice.llm.batches import limit_arrow_batch_size
from coppice.llm.components import label_components
from coppice.llm.cross_polytope import HashFamily, padded_width, tune_hash_family
from coppice.operators.joins import null_safe_join
from coppice.runtime import collect_bounded, checkpoint
from coppice.sources.scratch import ScratchFolder

# Tolerance in radians, well above rounding error. Borderline cases fall back to the exact cosine.
_ANGLE_MARGIN = 1e-5
_MAX_WIDTHS = 32


@dataclass(frozen=True)
class SearchSettings:
    """Similarity threshold and LSH search parameters.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to link.
        miss_rate: Probability of missing a pair exactly at the threshold. It drops quickly for more similar pairs.
        probes: Number of buckets each vector probes per hash table.
        block_size: Approximate number of points per block when a large cell is split.
        seed: Random seed for the rotations.
    """

    threshold: float = 0.9
    miss_rate: float = 1e-4
    probes: int = 8
    block_size: int = 512
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.probes > 0
            and self.block_size > 0
        ):
            raise ValueError(
                "threshold and miss rate must lie between 0 and 1, and the sizes must be positive"
            )


def _rescale_vector(vector: Column) -> Column:
    """Divide by a power of two, which is exact and keeps squares in range. Zero or invalid vectors become null."""
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    scale = F.pow(2, F.least(F.floor(F.log2(max_abs)), F.lit(1023)))
    return F.when(
        is_finite & (max_abs > 0),
        let(scale, lambda divisor: F.transform(vector, lambda value: value / divisor)),
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _build_hash_families(
    points: DataFrame, settings: SearchSettings
) -> dict[int, HashFamily]:
    """Build one hash family for each padded width in the data."""
    length_stats = points.groupBy(F.length(F.bin(F.size("vector") - 1))).agg(
        F.max(F.size("vector")), F.count("*")
    )
    stats_rows = collect_bounded(length_stats, _MAX_WIDTHS, "vector widths")
    tuning_args = (
        sum(count for *_, count in stats_rows),
        settings.threshold,
        settings.miss_rate,
        settings.probes,
        settings.seed,
    )
    return {
        width: tune_hash_family(width, *tuning_args)
        for width in {padded_width(length) for _, length, _ in stats_rows}
    }


def _with_lsh_buckets(points: DataFrame, families: dict[int, HashFamily]) -> DataFrame:
    """Add each point's ``cell``, ``homes`` (its home bucket in each table) and ``probes`` (other probed buckets)."""

    def to_list_array(matrix: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix[0].size, matrix.ravel()
        )

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                rows, family = (
                    batch.filter(lengths == length),
                    families[padded_width(length)],
                )
                vectors = _to_matrix(rows["vector"])
                buckets = np.stack(
                    [
                        family.buckets(vectors, table_index)
                        for table_index in range(family.tables)
                    ],
                    axis=1,
                )
                bucket_columns = [
                    pa.array(buckets[:, 0, 0]),
                    to_list_array(buckets[:, :, 0]),
                    to_list_array(buckets[:, :, 1:]),
                ]
                yield pa.record_batch(
                    [*rows.columns, *bucket_columns],
                    [*rows.column_names, "cell", "homes", "probes"],
                )

    schema = "point binary, vector array<double>, weight long, cell long, homes array<long>, probes array<long>"
    return points.select("point", "vector", "weight").mapInArrow(add_buckets, schema)


def _with_cell_sizes(points: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Add the ``count`` of points in each point's cell. Only the few multi-point cells need a lookup."""
    multi_point_cells = scratch.table(
        points.groupBy("cell").count().where(F.col("count") > 1)
    )
    return null_safe_join(points, multi_point_cells, ["cell"], "left").fillna(
        1, "count"
    )


def _get_cell_buckets(points: DataFrame, buckets: Column) -> DataFrame:
    """Return distinct ``(cell, bucket)`` pairs. Those of single-point cells are already unique and skip the shuffle."""
    single_point, multi_point = (
        points.where(condition).select("cell", F.explode(buckets).alias("bucket"))
        for condition in ("count = 1", "count > 1")
    )
    return single_point.union(multi_point.distinct())


def _find_candidate_pairs(points: DataFrame) -> DataFrame:
    """Return distinct cell pairs, including self-pairs, where one cell probes a home bucket of the other."""
    home_buckets = _get_cell_buckets(points, F.col("homes")).withColumnRenamed(
        "cell", "other"
    )
    collisions = null_safe_join(
        _get_cell_buckets(points, F.concat("homes", "probes")), home_buckets, ["bucket"]
    )
    return collisions.select(
        F.least("cell", "other").alias("a_cell"),
        F.greatest("cell", "other").alias("b_cell"),
    ).distinct()


def _blocks(points: DataFrame, block_size: int) -> DataFrame:
    """Group points into blocks, each with its smallest point key as ID and a bounding ``ball``.

    Balls are shuffled with every candidate pair, so centres are quantized to int8. The radius covers that error.
    """

    @F.arrow_udf("centre array<tinyint>, norm double, radius double")
    def compute_bounding_balls(blocks: pa.Array) -> pa.Array:
        balls = []
        for block in blocks:
            vectors = _to_matrix(block.values)
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            mean = unit_vectors.mean(axis=0)
            centre = np.round(127 * mean / np.abs(mean).max())
            norm = np.linalg.norm(centre)
            balls.append(
                (
                    centre.astype(np.int8),
                    norm,
                    math.acos(np.clip((unit_vectors @ centre).min() / norm, -1, 1)),
                )
            )
        fields = {
            "centre": pa.list_(pa.int8()),
            "norm": pa.float64(),
            "radius": pa.float64(),
        }
        return pa.array(balls, pa.struct(fields))

    salt = F.pmod(F.xxhash64("point"), F.ceil(F.col("count") / block_size))
    blocks = points.groupBy("cell", salt.alias("part")).agg(
        F.min("point").alias("block"),
        F.sum("weight").alias("weight"),
        F.sort_array(F.collect_list(F.struct("point", "weight", "vector"))).alias(
            "members"
        ),
    )
    return blocks.select(
        "cell",
        "block",
        "weight",
        "members",
        compute_bounding_balls("members.vector").alias("ball"),
    )


def _select_with_prefix(df: DataFrame, side: str, *columns: str) -> DataFrame:
    return df.select(*(F.col(name).alias(f"{side}_{name}") for name in columns))


def _angle_between_centres(a: Column, b: Column) -> Column:
    """Return the angle between the centres of two bounding balls, or null if their dimensions differ."""
    products = F.zip_with(a.centre, b.centre, lambda x, y: x.cast("int") * y)
    cosine = F.aggregate(
        products, F.lit(0.0), lambda total, product: total + product
    ) / (a.norm * b.norm)
    return F.when(
        F.size(a.centre) == F.size(b.centre),
        F.acos(F.greatest(F.lit(-1.0), F.least(cosine, F.lit(1.0)))),
    )


def _cluster_blocks(blocks: DataFrame, threshold: float) -> DataFrame:
    """Assign each block a ``cluster`` and a bounding ``ball`` around the cluster's centre, dropping its members.

    A cell's smallest-radius block is the leader. Blocks within half the threshold angle of its centre join its cluster.
    """
    summaries = blocks.select(
        "cell", "block", "weight", "ball", F.size("members.point").alias("size")
    )
    min_radius_block = F.min_by(
        F.struct("block", "ball"), F.struct("ball.radius", "block")
    )
    leaders = (
        summaries.groupBy("cell")
        .agg(min_radius_block.alias("lead"), F.count("*").alias("count"))
        .where("count > 1")
    )
    ball = F.col("ball")
    leader = F.col("lead")
    enclosing_radius = F.col("reach")
    with_leaders = null_safe_join(summaries, leaders, ["cell"], "left").withColumn(
        "reach", _angle_between_centres(ball, leader.ball) + ball.radius
    )
    in_leader_cluster = enclosing_radius + _ANGLE_MARGIN <= math.acos(threshold) / 2
    cluster = F.when(in_leader_cluster, leader.block).otherwise(F.col("block"))
    recentred_ball = F.when(
        in_leader_cluster, leader.ball.withField("radius", enclosing_radius)
    ).otherwise(ball)
    return with_leaders.select(
        "cell",
        "block",
        "weight",
        "size",
        cluster.alias("cluster"),
        recentred_ball.alias("ball"),
    )


def _close_clusters(
    candidates: DataFrame, clustered: DataFrame, threshold: float
) -> DataFrame:
    """Return cluster pairs that may contain a link, with ``all_link`` set if every point pair is sure to link."""
    clusters = clustered.groupBy("cell", "cluster").agg(
        F.sum("weight").alias("weight"),
        F.sum("size").alias("size"),
        F.max_by("ball", "ball.radius").alias("ball"),
    )
    pairs = candidates
    a = F.col("a_ball")
    b = F.col("b_ball")
    for side in "ab":
        pairs = null_safe_join(
            pairs,
            _select_with_prefix(clusters, side, *clusters.columns),
            [f"{side}_cell"],
        )
    is_self_pair = (F.col("a_cluster") == F.col("b_cluster")) & (F.col("a_size") > 1)
    is_canonical_pair = (
        (F.col("a_cell") < F.col("b_cell"))
        | (F.col("a_cluster") < F.col("b_cluster"))
        | is_self_pair
    )
    angle = _angle_between_centres(a, b)
    margin = a.radius + b.radius + _ANGLE_MARGIN
    max_angle = math.acos(threshold)
    close_pairs = pairs.where(is_canonical_pair & (angle - margin <= max_angle))
    return close_pairs.select(
        "a_cluster",
        "b_cluster",
        "a_weight",
        "b_weight",
        (angle + margin <= max_angle).alias("all_link"),
    )


def _iter_bipartite_components(
    adjacency: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices of each connected component of a bipartite graph, by breadth-first search."""
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    while unvisited_rows.any():
        rows = [np.flatnonzero(unvisited_rows)[:1]]
        columns = []
        while len(rows[-1]):
            unvisited_rows[rows[-1]] = False
            columns.append(
                np.flatnonzero(adjacency[rows[-1]].any(axis=0) & unvisited_columns)
            )
            unvisited_columns[columns[-1]] = False
            rows.append(
                np.flatnonzero(adjacency[:, columns[-1]].any(axis=1) & unvisited_rows)
            )
        yield np.concatenate(rows), np.concatenate(columns)


def _verify_block_pair(
    a: pa.StructArray, b: pa.StructArray, threshold: float
) -> Iterator[tuple[bytes, int, bytes]]:
    """Compare two blocks, or a block with itself, and yield ``(point, n_links, hub)`` for the linked points."""
    x = _to_matrix(a.field("vector"))
    y = _to_matrix(b.field("vector"))
    a_points = a.field("point")
    b_points = b.field("point")
    adjacency = (
        x @ y.T / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1))
        >= threshold
    )
    if a_points[0] == b_points[0]:
        adjacency = np.triu(adjacency, 1)
    a_link_counts = adjacency @ b.field("weight").to_numpy()
    b_link_counts = a.field("weight").to_numpy() @ adjacency
    for rows, columns in _iter_bipartite_components(adjacency):
        points = a_points.take(rows).to_pylist() + b_points.take(columns).to_pylist()
        for point, count in zip(
            points,
            a_link_counts[rows].tolist() + b_link_counts[columns].tolist(),
            strict=True,
        ):
            yield point, count, points[0]


def _compute_verified_links(
    pairs: DataFrame, clustered: DataFrame, blocks: DataFrame, threshold: float
) -> DataFrame:
    """Return verified ``(point, n_links, hub)`` rows: a point, a partial link count and a point in its component."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                row
                for a, b in zip(*batch.columns, strict=True)
                for row in _verify_block_pair(a.values, b.values, threshold)
            ]
            if links:
                yield pa.record_batch(
                    list(map(pa.array, zip(*links, strict=True))),
                    ["point", "n_links", "hub"],
                )

    for side in "ab":
        pairs = null_safe_join(
            pairs,
            _select_with_prefix(clustered, side, "cluster", "block"),
            [f"{side}_cluster"],
        )
    for side in "ab":
        pairs = null_safe_join(
            pairs,
            _select_with_prefix(blocks, side, "block", "members"),
            [f"{side}_block"],
        )
    return pairs.select("a_members", "b_members").mapInArrow(
        verify_pairs, "point binary, n_links long, hub binary"
    )


def _compute_guaranteed_links(
    pairs: DataFrame, clustered: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return rows in the schema of :func:`_compute_verified_links` for cluster pairs in which all points link."""
    is_self_pair = F.col("cluster") == F.col("hub")
    forward_links = pairs.select("a_cluster", "b_weight", "b_cluster").toDF(
        "cluster", "n_links", "hub"
    )
    cluster_links = forward_links.union(
        pairs.select("b_cluster", "a_weight", "a_cluster")
        .toDF(*forward_links.columns)
        .where(~is_self_pair)
    )
    cluster_totals = cluster_links.groupBy("cluster").agg(
        F.sum("n_links").alias("n_links"),
        F.bool_or(is_self_pair).alias("counts_itself"),
    )
    block_totals = null_safe_join(
        clustered.select("cluster", "block"), cluster_totals, ["cluster"]
    )
    points = null_safe_join(
        blocks.select("block", F.inline("members")).drop("vector"),
        block_totals,
        ["block"],
    )
    links_excluding_self = F.col("n_links") - F.when(
        F.col("counts_itself"), F.col("weight")
    ).otherwise(0)
    point_links = points.select(
        "point", links_excluding_self.alias("n_links"), F.col("cluster").alias("hub")
    )
    return point_links.union(cluster_links.select("cluster", F.lit(0), "hub"))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    settings: SearchSettings = SearchSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's ID, ``n_links`` to other rows, ``component_id`` (its component's smallest ID) and ``kept``.

    Pairs whose double-precision cosine similarity is below the threshold never link, nor do vectors of different
    lengths. Vectors that are null, empty or zero, or that contain a null or non-finite value, have no links.
    Repeated rows count as duplicates and share the result for their ID. A row with a null ID links normally and is kept
    only if no row in its component has an ID. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(vectors.sparkSession)
    rescaled = let(F.col(vector_col).cast("array<double>"), _rescale_vector)
    rows = vectors.select(F.col(id_col).alias("id"), rescaled.alias("vector"))
    with ScratchFolder(vectors.sparkSession) as scratch:
        rows = scratch.table(
            rows.withColumn("point", F.unhex(F.md5(F.col("vector").cast("string"))))
        )
        valid_rows = rows.where(F.col("point").isNotNull())
        points = valid_rows.groupBy("point").agg(
            F.first("vector").alias("vector"), F.count("*").alias("weight")
        )
        hashed_points = scratch.table(
            _with_lsh_buckets(points, _build_hash_families(valid_rows, settings))
        )
        with_cell_sizes = _with_cell_sizes(hashed_points, scratch)
        blocks = scratch.table(_blocks(with_cell_sizes, settings.block_size))
        clustered = scratch.table(_cluster_blocks(blocks, settings.threshold))
        pairs = scratch.table(
            _close_clusters(
                _find_candidate_pairs(with_cell_sizes), clustered, settings.threshold
            )
        )
        verified_links = _compute_verified_links(
            pairs.where(~F.col("all_link")), clustered, blocks, settings.threshold
        )
        links = scratch.table(
            verified_links.union(
                _compute_guaranteed_links(pairs.where("all_link"), clustered, blocks)
            )
        )

        duplicate_counts = hashed_points.where(F.col("weight") > 1).select(
            "point", F.col("weight") - 1
        )
        link_counts = (
            links.drop("hub")
            .union(duplicate_counts)
            .groupBy("point")
            .agg(F.sum("n_links").alias("n_links"))
        )
        labelled = label_components(
            valid_rows.drop("vector"), "point", links.drop("n_links"), scratch
        )
        valid_results = null_safe_join(labelled, link_counts, ["point"], "left").select(
            "id", F.zeroifnull("n_links"), "component_id"
        )
        invalid_results = rows.where(F.col("point").isNull()).select(
            "id", F.lit(0), "id"
        )
        result = checkpoint(
            valid_results.union(invalid_results).toDF(id_col, "n_links", "component_id")
        )
    return result.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
