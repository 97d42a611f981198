"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Each step is an aggregation and a join, so no task has to collect a node's adjacency list. The edge count never
increases, and the number of steps is logarithmic in the length of the longest chain.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.operators.joins import null_safe_join
from coppice.sources.scratch import ScratchFolder


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return null_safe_join(edges, min_neighbours, ["root"], "left").select(
        "node",
        F.coalesce("smallest", "root").alias("root"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    root_changed = F.col("root") != F.col("smallest")
    return null_safe_join(edges, min_neighbours, ["node"]).select(
        F.when(root_changed, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("smallest").alias("root"),
        root_changed.alias("moved"),
    )


def find_component_roots(input_edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the minimum node in its component.

    ``input_edges`` has one column per endpoint. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    oriented_edges = input_edges.select(
        F.greatest(*input_edges.columns).alias("node"),
        F.least(*input_edges.columns).alias("root"),
    )
    edges = scratch.table(
        oriented_edges.where(F.col("node") != F.col("root")).distinct()
    )
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 2 if edges.isEmpty() else 0
    while unchanged_steps < 2:
        edges = scratch.table(
            next(steps)(edges)
            .groupBy("node", "root")
            .agg(F.bool_or("moved").alias("moved"))
        )
        unchanged_steps = unchanged_steps + 1 if edges.where("moved").isEmpty() else 0
    return edges.select("node", "root")


def label_components(
    df: DataFrame, node_col: str, edges: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Add ``root`` and ``component_id``, the minimum node and minimum ``id`` in each row's connected component.

    Multiple rows, such as exact duplicates, may share the same ``node_col`` value.
    """
    with_root_df = null_safe_join(
        df,
        find_component_roots(edges, scratch).withColumnRenamed("node", node_col),
        [node_col],
        "left",
    )
    with_root_df = with_root_df.withColumn("root", F.coalesce("root", node_col))
    return null_safe_join(
        with_root_df,
        with_root_df.groupBy("root").agg(F.min("id").alias("component_id")),
        ["root"],
    )
