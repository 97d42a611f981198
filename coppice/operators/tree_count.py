"""Forest accuracy as a function of tree count, to show how many trees it needs to converge."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.numbers import cast_to_doubles
from coppice.operators.forest import Forest
from coppice.operators.labels import class_code
from coppice.runtime import small_table

_COUNTS_SCHEMA = "num_trees int, num_rows bigint, correct bigint, changed bigint"


def accuracy_by_tree_count(df: DataFrame, label: str, model: Forest) -> DataFrame:
    """Compute accuracy and counts of correct and changed predictions using the first ``k`` trees, for every ``k``.

    The features must be finite. Each task pre-aggregates its rows, so only one row per tree and task is shuffled.
    """
    trees = model.trees

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(trees), 3), dtype=np.int64)
        for batch in batches:
            features = np.stack(batch.columns[:-1])
            labels = batch["_code"].to_numpy()
            probability_sums, previous_predictions = 0, None
            for index, tree in enumerate(trees):
                probability_sums += tree.leaf_shares(features)
                predictions = probability_sums.argmax(axis=1)
                num_changed = (
                    0
                    if previous_predictions is None
                    else np.count_nonzero(predictions != previous_predictions)
                )
                counts[index] += (
                    batch.num_rows,
                    np.count_nonzero(predictions == labels),
                    num_changed,
                )
                previous_predictions = predictions
        num_trees = np.arange(1, len(trees) + 1, dtype=np.int32)
        yield pa.record_batch(
            [num_trees, *counts.T],
            names=["num_trees", "num_rows", "correct", "changed"],
        )

    label_index = F.coalesce(class_code(model.classes, label), F.lit(-1))
    encoded = df.select(*cast_to_doubles(model.features), label_index.alias("_code"))
    zero_counts = small_table(
        df.sparkSession,
        [(index + 1, 0, 0, 0) for index in range(len(trees))],
        _COUNTS_SCHEMA,
    )
    return (
        encoded.mapInArrow(evaluate_partition, _COUNTS_SCHEMA)
        .unionByName(zero_counts)
        .groupBy("num_trees")
        .agg(
            F.sum("correct").alias("correct"),
            F.try_divide(F.sum("correct"), F.sum("num_rows")).alias("accuracy"),
            F.sum("changed").alias("changed"),
        )
    )
