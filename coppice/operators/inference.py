"""Column expressions for forest inference. Trees are sent to the tasks, which score one Arrow batch at a time.

MLlib can't load trees it didn't write and scores its own row by row, several times slower; thousands of
nested ``CASE`` branches are too large for code generation. Only tree traversal runs in Python: filtering,
decoding and grouping stay in Spark.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, StructType

from coppice.functions.numbers import all_finite, cast_to_doubles
from coppice.operators.forest import Forest
from coppice.operators.tree_walk import CachingPredictor, to_list_array

# Prediction cache budget per task, shared by all its forests. Large forests get more, as they cost more to score.
_CACHE_BYTES = 12 * 2**20
_LARGE_CACHE_BYTES = 64 * 2**20
_LARGE_FOREST_BYTES = 2**20


@dataclass(frozen=True)
class _PortablePredictor:
    """A wrapper that unpickles as its predictor, even where this package isn't installed."""

    walk: CachingPredictor

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.walk),)


def _walk(
    forest: Forest, columns: Sequence[str], num_forests: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a predictor. A large forest is broadcast, so each worker reuses one copy and its cache across tasks."""
    feature_indices = [columns.index(name) for name in forest.features]
    if sum(tree.num_bytes for tree in forest.trees) < _LARGE_FOREST_BYTES:
        return CachingPredictor(
            forest.trees, feature_indices, _CACHE_BYTES // num_forests
        )
    predictor = CachingPredictor(
        forest.trees, feature_indices, _LARGE_CACHE_BYTES // num_forests
    )
    broadcast_predictor = SparkSession.active().sparkContext.broadcast(
        _PortablePredictor(predictor)
    )
    return lambda values: broadcast_predictor.value(values)


def _build_predictors(
    forests: Sequence[Forest], columns: Sequence[str]
) -> list[Callable[[np.ndarray], np.ndarray]]:
    return [_walk(forest, columns, len(forests)) for forest in forests]


def predict_probabilities(
    forests: Sequence[Forest], forest_index: Column, required_cols: Sequence[str]
) -> Column:
    """Return the class probabilities from the forest at ``forest_index``, averaged over its trees.

    The result is null if ``forest_index`` is null or any of ``required_cols`` is not finite. These columns must
    include the features of all the forests.
    """
    predictors = _build_predictors(forests, required_cols)
    # The last entry is for the sentinel index -1, which means no forest.
    num_classes = np.array([len(forest.classes) for forest in forests] + [0])

    @F.arrow_udf("array<double>")
    def score_selected(forest_indices: pa.Array, *columns: pa.Array) -> pa.Array:
        selected = forest_indices.to_numpy()
        values = np.stack(columns)
        probs = np.zeros((len(selected), num_classes.max()))
        lengths = num_classes[selected]
        for index in np.unique(selected[selected >= 0]):
            rows = np.flatnonzero(selected == index)
            probs[rows, : num_classes[index]] = predictors[index](values[:, rows])
        valid_mask = np.arange(probs.shape[1]) < lengths[:, None]
        return to_list_array(probs[valid_mask], pa.array(lengths, mask=selected < 0))

    return score_selected(
        F.coalesce(F.when(all_finite(required_cols), forest_index), F.lit(-1)),
        *cast_to_doubles(required_cols),
    )


def predict_class_codes(
    forests: Sequence[Forest], required_cols: Sequence[str]
) -> Column:
    """Return an array of each forest's predicted class code; empty if any of ``required_cols`` is not finite."""
    predictors = _build_predictors(forests, required_cols)

    @F.arrow_udf("array<int>")
    def score_all(is_valid: pa.Array, *columns: pa.Array) -> pa.Array:
        valid_mask = np.asarray(is_valid)
        values = np.stack(columns)[:, valid_mask]
        codes = np.array(
            [predictor(values).argmax(axis=1) for predictor in predictors], np.int32
        )
        return to_list_array(codes.T.ravel(), pa.array(valid_mask * len(predictors)))

    return score_all(all_finite(required_cols), *cast_to_doubles(required_cols))


def predict_records(
    records: Column,
    forests: Sequence[Forest],
    label: str,
    forest_index: Column | int = 0,
) -> Column:
    """Predict ``(label, confidence)`` for each record in an array, using the forest at ``forest_index``.

    Features must be finite. The result is null if the array is null or there are no forests.
    Scoring the arrays directly avoids an explode and the shuffle needed to regroup the records.
    """
    if not forests:
        return F.lit(None).cast(
            ArrayType(StructType().add(label, "string").add("confidence", "double"))
        )
    features = list(
        dict.fromkeys(name for forest in forests for name in forest.features)
    )
    predictors = _build_predictors(forests, features)
    classes = pa.array([name for forest in forests for name in forest.classes])
    class_offsets = np.cumsum([0, *(len(forest.classes) for forest in forests)])
    schema = (
        StructType()
        .add(label, from_arrow_type(classes.type))
        .add("confidence", "double")
    )

    @F.arrow_udf(ArrayType(schema))
    def score_records(forest_indices: pa.Array, *columns: pa.Array) -> pa.Array:
        values = np.stack([column.flatten() for column in columns])
        lengths = columns[0].value_lengths()
        selected = np.repeat(
            forest_indices.fill_null(0).to_numpy(), lengths.fill_null(0)
        )
        codes = np.zeros(len(selected), np.intp)
        confidences = np.zeros(len(selected))
        for index in np.unique(selected):
            rows = np.flatnonzero(selected == index)
            probs = predictors[index](values[:, rows])
            codes[rows], confidences[rows] = class_offsets[index] + probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return to_list_array(
            pa.StructArray.from_arrays(
                [classes.take(codes), confidences], schema.names
            ),
            lengths,
        )

    return score_records(F.lit(forest_index), *[records[name] for name in features])
