"""Random forest training with Gini splits, bootstrap samples and sqrt(p) features per split.

MLlib keeps all the trees of a fit on the driver and sends them to each of its tasks, at every level. For fully grown
trees this is the main cost, so a small table's forest is trained as several subforests: independent, concurrent fits
of a few trees each on the same rows. The trees of a larger table are too big for that. They are trained by
:mod:`coppice.operators.growing` under the same rules, and stored in a DataFrame.
"""

from __future__ import annotations

import math
import re
import threading
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.numbers import all_finite
from coppice.operators.forest import Forest, fetch_nodes, fetch_packed, list_nodes
from coppice.operators.growing import grow_trees
from coppice.operators.labels import class_code, class_sizes, select_features
from coppice.operators.split import stratified_sample
from coppice.runtime import CONCURRENT_JOBS, concurrently, checkpoint
from coppice.sources import files
from coppice.sources.scratch import ScratchFolder
from coppice.spec import ForestSettings, TableSpec

TREES_PER_SUBFOREST = 25
MAX_MLLIB_ROWS = 10_000
MAX_DEPTH = 30

# A class that fills fewer than RARE_BELOW_BINS bins is rare, and the bin count is then raised until it fills
# RARE_CLASS_BINS. Each node counts rows per bin and class, so the increase is capped at MAX_COUNTERS per feature.
RARE_BELOW_BINS = 4
RARE_CLASS_BINS = 16
MAX_COUNTERS = 4096

_CODE, _VECTOR = "_code", "_features"
_SUBFOREST_FOLDER_PATTERN = r"grove-(\d+)-of-(\d+)"
_PACKED_FOLDER = "packed"

# MLlib adds the partition index to the seed, so subforest seeds are spaced far apart.
_SEED_STRIDE = 1_000_003

# Sending a task's histograms costs about as much as processing this many points.
_HISTOGRAM_COST_IN_POINTS = 500

# Fitting and saving subforests uses driver memory, so all forests share this concurrency limit.
_subforest_semaphore = threading.Semaphore(CONCURRENT_JOBS)


class _Model(RandomForestClassificationModel):
    @property
    def trees(self) -> list:
        # PySpark evaluates every cached property of a new model, and wrapping a hundred trees takes a second.
        return super().trees


class _Classifier(RandomForestClassifier):
    """An MLlib random forest classifier whose model creates its Python tree wrappers lazily."""

    def _create_model(self, java_model) -> _Model:
        return _Model(java_model)


def _subforest_paths(path: str, count: int) -> list[str]:
    """Return the path of each subforest. Folder names include the total count so that a missing one is detected."""
    return (
        [path]
        if count == 1
        else [f"{path}/grove-{index + 1}-of-{count}" for index in range(count)]
    )


def read_nodes(
    spark: SparkSession, path: str, features: Sequence[str], classes: Sequence
) -> DataFrame:
    """Read saved subforests as one row per node, in the schema expected by :meth:`Forest.from_nodes`."""
    matches = filter(
        None,
        (
            re.fullmatch(_SUBFOREST_FOLDER_PATTERN, name)
            for name in files.list_names(spark, path)
        ),
    )
    folders = _subforest_paths(
        path, max((int(match[2]) for match in matches), default=1)
    )
    subforest_no = F.regexp_extract(
        "_metadata.file_path", rf"{_SUBFOREST_FOLDER_PATTERN}/data/[^/]+$", 1
    ).try_cast("int")
    tree_id = F.zeroifnull(subforest_no - 1) * TREES_PER_SUBFOREST + F.col("treeID")
    nodes_df = spark.read.parquet(*(f"{folder}/data" for folder in folders)).select(
        tree_id.alias("tree_id"), "nodeData.*"
    )
    is_split = F.col("leftChild") >= 0
    weight = F.aggregate("impurityStats", F.lit(0.0), lambda acc, x: acc + x)
    # On a tiny table a bootstrap sample can be empty; its tree then predicts uniform class probabilities.
    probabilities = F.transform(
        "impurityStats",
        lambda count: F.coalesce(
            F.try_divide(count, "weight"), F.lit(1 / len(classes))
        ),
    )
    return nodes_df.withColumn("weight", weight).select(
        "tree_id",
        F.col("id").alias("node_no"),
        F.get(F.lit(list(features)), F.col("split.featureIndex")).alias("measure"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.when(is_split, F.col("leftChild")).alias("low_node"),
        F.when(is_split, F.col("rightChild")).alias("high_node"),
        F.when(~is_split, probabilities).alias("shares"),
    )


def _read_packed(spark: SparkSession, path: str) -> DataFrame | None:
    return (
        spark.read.parquet(f"{path}/{_PACKED_FOLDER}")
        if _PACKED_FOLDER in files.list_names(spark, path)
        else None
    )


def read_trees(
    spark: SparkSession, path: str, features: Sequence[str], classes: Sequence
) -> DataFrame:
    """Read a saved forest as one row per tree, with its ``tree_id`` and ``nodes`` array."""
    if (packed_df := _read_packed(spark, path)) is not None:
        # An unpacked tree can take many megabytes, so each gets its own partition, and thus its own file.
        return list_nodes(
            packed_df.repartitionById(packed_df.count(), F.col("tree_id").cast("int")),
            features,
            len(classes),
        )
    node = F.struct("measure", "threshold", "low_node", "high_node", "shares").alias(
        "node"
    )
    nodes = F.sort_array(F.collect_list(F.struct("node_no", node)))["node"].alias(
        "nodes"
    )
    return read_nodes(spark, path, features, classes).groupBy("tree_id").agg(nodes)


def read_forest(
    spark: SparkSession, path: str, features: Sequence[str], classes: Sequence
) -> Forest:
    """Load a saved forest for scoring."""
    if (packed_df := _read_packed(spark, path)) is not None:
        trees = fetch_packed(packed_df)
        if trees["num_trees"].unique().to_pylist() != [len(trees)]:
            raise ValueError(f"some trees of the forest at {path} are missing")
        return Forest.from_packed(trees, features, classes)
    return Forest.from_nodes(
        fetch_nodes(read_nodes(spark, path, features, classes), len(classes)),
        features,
        classes,
    )


@dataclass(frozen=True)
class FittedForest:
    """A trained forest, held as MLlib subforests (``groves``) or a DataFrame of ``packed`` trees.

    ``classes`` lists the labels in class code order. The fit used ``sampled_rows`` of the table's ``training_rows``:
    all of them, unless they exceed the configured row limit.
    """

    features: tuple[str, ...]
    classes: tuple
    training_rows: int
    sampled_rows: int
    groves: tuple[RandomForestClassificationModel, ...] = ()
    packed: DataFrame | None = None

    @property
    def importances(self) -> dict[str, float]:
        """Each feature's normalized decrease in Gini impurity, averaged over the trees."""
        if self.packed is None:
            totals = sum(
                subforest.featureImportances.toArray() * subforest.getNumTrees
                for subforest in self.groves
            )
        else:
            totals = sum(
                np.array(values)
                for _, values in sorted(
                    self.packed.select("tree_id", "importances").collect()
                )
            )
        return dict(
            zip(self.features, (totals / (totals.sum() or 1)).tolist(), strict=True)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the packed trees, or each subforest in MLlib format, at or under ``path``, which must hold no data."""
        if self.packed is not None:
            self.packed.withColumn(
                "num_trees", F.lit(self.packed.count())
            ).write.parquet(f"{path}/{_PACKED_FOLDER}")
            return
        subforests_by_path = dict(
            zip(_subforest_paths(path, len(self.groves)), self.groves, strict=True)
        )

        def save_subforest(subforest_path: str) -> None:
            with _subforest_semaphore:
                subforests_by_path[subforest_path].save(subforest_path)

        concurrently(spark, save_subforest, subforests_by_path)

    def export(self, spark: SparkSession, path: str | None = None) -> Forest:
        """Return a :class:`Forest` for scoring, and save the model to ``path`` if one is given.

        MLlib subforests can only be read from a saved copy, so they are saved to a scratch folder by default.
        """
        if self.packed is not None and not path:
            return Forest.from_packed(
                fetch_packed(self.packed), self.features, self.classes
            )
        with ScratchFolder(spark) as scratch:
            path = path or scratch.new_path()
            self.save(spark, path)
            return read_forest(spark, path, self.features, self.classes)


def _num_tasks(num_points: int, num_subforests: int) -> int:
    """Choose the number of tasks per subforest.

    With more tasks, each processes fewer points but more histograms are sent; the square root balances the two costs.
    The result is divided among the subforests that are fitted concurrently.
    """
    optimal_tasks = math.sqrt(num_points / _HISTOGRAM_COST_IN_POINTS) / min(
        num_subforests, CONCURRENT_JOBS
    )
    return 2 ** max(0, round(math.log2(optimal_tasks)))


def _encode_training_rows(
    df: DataFrame, spec: TableSpec, classes: Sequence
) -> DataFrame:
    code = class_code(classes, spec.label)
    validated_code = F.when(
        all_finite(spec.features) & code.isNotNull(), code
    ).otherwise(
        F.raise_error(
            "every training row needs finite features and a label of the dictionary"
        )
    )
    return df.select(*spec.features, validated_code.cast("double").alias(_CODE))


def _build_training_points(
    encoded_df: DataFrame, spec: TableSpec, classes: Sequence, num_tasks: int
) -> DataFrame:
    """Build the feature vectors and class codes that MLlib trains on.

    MLlib samples bootstrap weights by partition and row position. Both are derived from the row values alone,
    so the same data gives the same forest on any cluster, and a lost executor doesn't change the sample.
    """
    sorted_df = encoded_df.repartition(
        num_tasks, *encoded_df.columns
    ).sortWithinPartitions(*encoded_df.columns)
    vector = array_to_vector(F.array(*spec.features)).alias(_VECTOR)
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    return checkpoint(
        sorted_df.select(vector, F.col(_CODE).alias(_CODE, metadata=label_metadata))
    )


def get_num_bins(class_counts: Collection[int], min_bins: int) -> int:
    """Return the number of quantile bins per feature: ``min_bins``, or more if a class is rare.

    Trees split only between bins, so at each class boundary up to half a bin can go to the neighbouring class.
    """
    min_fraction = min(count for count in class_counts if count) / sum(class_counts)
    if min_fraction * min_bins >= RARE_BELOW_BINS:
        return min_bins
    return max(
        min_bins,
        min(
            math.ceil(RARE_CLASS_BINS / min_fraction), MAX_COUNTERS // len(class_counts)
        ),
    )


def _subforest_settings(settings: ForestSettings) -> list[ForestSettings]:
    """Derive the settings of each subforest from the forest's settings alone."""
    sizes = [
        min(TREES_PER_SUBFOREST, remaining)
        for remaining in range(settings.num_trees, 0, -TREES_PER_SUBFOREST)
    ]
    return [
        replace(settings, num_trees=size, seed=settings.seed + i * _SEED_STRIDE)
        for i, size in enumerate(sizes)
    ]


def fit_forests(
    df: DataFrame,
    spec: TableSpec,
    class_counts: Mapping[tuple, int],
    configs: Sequence[ForestSettings],
) -> list[FittedForest]:
    """Fit one forest per entry of ``configs`` on the same rows, with bounded concurrency. Features must be finite.

    ``class_counts`` maps each ``(label,)``, in class code order, to its row count, which may be 0. The training row
    limit of the first config applies to all of them.
    """
    classes = tuple(label for (label,) in class_counts)
    num_rows = sum(class_counts.values())
    if not num_rows:
        raise ValueError("there are no rows to train on")
    if any(config.num_trees < 1 for config in configs):
        raise ValueError("a forest needs at least one tree")
    if any(
        config.max_bins < 2 or not 0 <= config.max_depth <= MAX_DEPTH
        for config in configs
    ):
        raise ValueError(
            f"a forest needs at least two bins and a depth from 0 to {MAX_DEPTH}"
        )
    sampled_rows = min(num_rows, configs[0].max_training_rows or num_rows)
    sample_df = stratified_sample(
        select_features(df, spec), spec, class_counts, sampled_rows, configs[0].seed
    )
    encoded_df = _encode_training_rows(sample_df, spec, classes)
    configs = [
        replace(config, max_bins=get_num_bins(class_counts.values(), config.max_bins))
        for config in configs
    ]
    if sampled_rows > MAX_MLLIB_ROWS:
        packed_dfs = concurrently(
            df.sparkSession,
            partial(grow_trees, encoded_df, sampled_rows, len(classes)),
            configs,
        )
        return [
            FittedForest(spec.features, classes, num_rows, sampled_rows, packed=trees)
            for trees in packed_dfs
        ]
    config_groups = [_subforest_settings(config) for config in configs]
    points_df = _build_training_points(
        encoded_df,
        spec,
        classes,
        _num_tasks(sampled_rows, sum(map(len, config_groups))),
    )

    def fit_subforest(settings: ForestSettings) -> RandomForestClassificationModel:
        estimator = _Classifier(
            featuresCol=_VECTOR,
            labelCol=_CODE,
            rawPredictionCol="",
            numTrees=settings.num_trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            seed=settings.seed,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
        )
        with _subforest_semaphore:
            return estimator.fit(points_df)

    models = iter(
        concurrently(
            df.sparkSession,
            fit_subforest,
            [config for group in config_groups for config in group],
        )
    )
    model_groups = [tuple(islice(models, len(group))) for group in config_groups]
    return [
        FittedForest(spec.features, classes, num_rows, sampled_rows, subforests)
        for subforests in model_groups
    ]


def fit_forest(
    df: DataFrame,
    spec: TableSpec,
    settings: ForestSettings = ForestSettings(),
    class_counts: Mapping[tuple, int] | None = None,
) -> FittedForest:
    """Fit a single forest. If ``class_counts`` is omitted, classes are counted and encoded in sorted order."""
    class_counts = (
        class_sizes(select_features(df, spec), [spec.label])
        if class_counts is None
        else class_counts
    )
    return fit_forests(df, spec, class_counts, [settings])[0]
