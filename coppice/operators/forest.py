"""The forest representation used for inference, whether newly fitted or loaded from the registry."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.operators.tree_walk import (
    PACKED_TREE_SCHEMA,
    Tree,
    to_list_array,
    build_tree,
)
from coppice.runtime import TooLargeError, fetch_bounded, schema_with

# Memory limit for all the forests of one job, in each process that scores with them.
MAX_MODEL_BYTES = 512 * 2**20

_NODE_SCHEMA = "measure string, threshold double, low_node int, high_node int, shares array<double>"


@dataclass(frozen=True, eq=False)
class Forest:
    """Trees and their class labels. A class's code is its index in ``classes``."""

    features: tuple[str, ...]
    classes: tuple
    trees: Sequence[Tree]
    model_id: int | None = None

    @classmethod
    def from_nodes(
        cls,
        nodes: pa.Table,
        features: Sequence[str],
        classes: Sequence,
        model_id: int | None = None,
    ) -> Forest:
        """Build a forest from one row per node.

        Every node has ``tree_id`` and ``node_no``, which is 0 at the root. A split has ``measure``,
        ``threshold``, ``low_node`` and ``high_node``; a leaf has only ``shares``, its class probabilities.
        """
        nodes = nodes.sort_by([("tree_id", "ascending"), ("node_no", "ascending")])
        features = tuple(
            dict.fromkeys(
                [*features, *nodes["measure"].drop_null().unique().to_pylist()]
            )
        )
        tree_offsets = [*np.flatnonzero(nodes["node_no"].to_numpy() == 0), len(nodes)]
        trees = [
            build_tree(nodes[start:end], features)
            for start, end in pairwise(tree_offsets)
        ]
        return cls(features, tuple(classes), trees, model_id)

    @classmethod
    def from_packed(
        cls,
        packed: pa.Table,
        features: Sequence[str],
        classes: Sequence,
        model_id: int | None = None,
    ) -> Forest:
        """Build a forest from one packed tree per ``tree_id``."""
        features = tuple(
            dict.fromkeys(
                [*features, *pc.list_flatten(packed["measures"]).unique().to_pylist()]
            )
        )
        rows = sorted(packed.to_struct_array(), key=lambda row: row["tree_id"].as_py())
        trees = [Tree.unpack(row, features, len(classes)) for row in rows]
        return cls(features, tuple(classes), trees, model_id)


def pack_trees(trees_df: DataFrame) -> DataFrame:
    """Replace each row's ``nodes`` array with the much smaller packed representation of the tree."""
    other_cols = [name for name in trees_df.columns if name != "nodes"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            nodes = pa.Table.from_struct_array(row["nodes"].flatten())
            features = nodes["measure"].drop_null().unique().to_pylist()
            yield pa.record_batch(
                {name: row[name] for name in other_cols}
                | build_tree(nodes, features).pack(features)
            )

    return trees_df.where(F.size("nodes") > 0).mapInArrow(
        pack, schema_with(trees_df, other_cols, PACKED_TREE_SCHEMA)
    )


def list_nodes(
    packed_df: DataFrame, features: Sequence[str], num_classes: int
) -> DataFrame:
    """Unpack each tree into its ``tree_id`` and ``nodes`` array."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            tree = Tree.unpack(row, features, num_classes)
            is_leaf = tree.rule < len(tree.shares)
            left_child = tree.low.astype(np.int32)
            lengths = pa.array(is_leaf * num_classes, mask=~is_leaf)
            fields = {
                "measure": pa.array(features).take(
                    pa.array(tree.feature[tree.rule], mask=is_leaf)
                ),
                "threshold": pa.array(tree.threshold[tree.rule], mask=is_leaf),
                "low_node": pa.array(left_child, mask=is_leaf),
                "high_node": pa.array(left_child + 1, mask=is_leaf),
                "shares": to_list_array(
                    tree.shares[tree.rule[is_leaf]].ravel(), lengths
                ),
            }
            nodes = to_list_array(
                pa.record_batch(fields).to_struct_array(), pa.array([len(left_child)])
            )
            yield pa.record_batch({"tree_id": [row["tree_id"].as_py()], "nodes": nodes})

    return packed_df.mapInArrow(
        unpack, f"tree_id bigint, nodes array<struct<{_NODE_SCHEMA}>>"
    )


def fetch_packed(packed_df: DataFrame) -> pa.Table:
    """Collect packed trees to the driver, or raise if they exceed ``MAX_MODEL_BYTES``. The input is read twice."""
    if (packed_df.agg(F.sum("num_bytes")).first()[0] or 0) > MAX_MODEL_BYTES:
        raise TooLargeError(
            f"the trees take more than {MAX_MODEL_BYTES:,} bytes; fit on fewer rows or levels"
        )
    return packed_df.toArrow()


def fetch_nodes(nodes_df: DataFrame, num_classes: int) -> pa.Table:
    """Collect tree nodes to the driver, or raise if they would exceed ``MAX_MODEL_BYTES``."""
    bytes_per_node = 8 * (4 + num_classes)
    return fetch_bounded(
        nodes_df,
        MAX_MODEL_BYTES // bytes_per_node,
        "nodes in the trees; fit on fewer rows or levels",
    )
