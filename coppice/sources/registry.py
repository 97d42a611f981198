"""Model registry for saved forests, backed by a models table and a trees table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coppice.operators.forest import Forest, fetch_packed, pack_trees
from coppice.operators.scoring import HEALTHY, UNAVAILABLE, NoModelError
from coppice.runtime import cached, collect_bounded
from coppice.sources.tables import read_table, table_path

MAX_MODELS = 100_000


@dataclass(frozen=True)
class ModelRegistry:
    """Saved models and trees. A model is complete if it has a label dictionary and at least one tree."""

    models: DataFrame
    trees: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> ModelRegistry:
        """Read the registry tables from ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "saved_models"),
            read_table(spark, data_dir, "saved_trees"),
        )

    def write(self, data_dir: str) -> None:
        """Write both tables, which must not exist yet. Models are written last so none appears without its trees."""
        self.trees.write.parquet(table_path(data_dir, "saved_trees"))
        self.models.write.parquet(table_path(data_dir, "saved_models"))

    def among(self, df: DataFrame) -> ModelRegistry:
        """Return a registry filtered to the models whose ``model_id`` appears in ``df``."""
        return ModelRegistry(self.models.join(df, "model_id", "left_semi"), self.trees)

    def with_model(
        self, trees_df: DataFrame, features: Sequence[str], classes: Sequence
    ) -> ModelRegistry:
        """Return a registry with a model added from ``(tree_id, nodes)`` rows, assigning IDs unused in either table."""
        model_ids_df = self.models.select("model_id").union(
            self.trees.select("model_id")
        )
        model_id = (
            F.lit((model_ids_df.agg(F.max("model_id")).first()[0] or 0) + 1)
            .cast("bigint")
            .alias("model_id")
        )
        first_tree_id = F.lit(
            (self.trees.agg(F.max("tree_id")).first()[0] or 0) + 1
        ).cast("bigint")
        trees_df = trees_df.select(
            (first_tree_id + F.col("tree_id")).alias("tree_id"), model_id, "nodes"
        )
        model_df = trees_df.sparkSession.range(1, numPartitions=1).select(
            model_id,
            F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()).alias(
                "saved_at"
            ),
            F.lit(list(features)).alias("feature_names"),
            F.lit([str(label) for label in classes]).alias("classes"),
        )
        return ModelRegistry(
            self.models.unionByName(model_df), self.trees.unionByName(trees_df)
        )

    def describe(self) -> DataFrame:
        """Return the health status of each model and flag the current one."""
        tree_counts_df = self.trees.groupBy("model_id").agg(
            F.count("*").cast("int").alias("num_trees")
        )
        models_df = self.models.join(tree_counts_df, "model_id", "left")
        is_complete = F.col("classes").isNotNull() & F.col("num_trees").isNotNull()
        current_id = models_df.where(is_complete).agg(F.max("model_id")).scalar()
        return models_df.select(
            "model_id",
            F.zeroifnull("num_trees").alias("num_trees"),
            is_complete.alias("model_loaded"),
            F.when(is_complete, HEALTHY).otherwise(UNAVAILABLE).alias("status"),
            F.when(is_complete, F.col("feature_names")).alias("feature_names"),
            F.when(is_complete, F.col("classes")).alias("classes"),
            F.col("model_id").eqNullSafe(current_id).alias("is_current"),
        )

    def complete(self) -> list[Forest]:
        """Return all complete models, newest first."""
        return self._fetch(self._with_dictionary())

    def newest(self, count: int) -> list[Forest]:
        """Return the top ``count`` complete models by descending ID, or raise ``NoModelError`` if there are fewer."""
        candidates = iter(self._with_dictionary())
        forests = []
        while batch := list(islice(candidates, count - len(forests))):
            forests += self._fetch(batch)
        if len(forests) < count:
            raise NoModelError(
                f"the job needs {count} complete model(s), and the registry has {len(forests)}"
            )
        return forests

    def current(self) -> Forest:
        """Return the latest complete model."""
        return self.newest(1)[0]

    def _with_dictionary(self) -> list[Row]:
        model_rows = collect_bounded(
            self.models.where(F.col("classes").isNotNull()), MAX_MODELS, "saved models"
        )
        return sorted(model_rows, key=lambda model: -model.model_id)

    def _fetch(self, model_rows: Sequence[Row]) -> list[Forest]:
        """Load a forest for each model, skipping models that have no trees."""
        trees_df = self.trees.where(
            F.col("model_id").isin([model.model_id for model in model_rows])
        )
        with cached(
            pack_trees(trees_df.select("model_id", "tree_id", "nodes"))
        ) as packed_df:
            packed_trees = fetch_packed(packed_df)
        return [
            Forest.from_packed(
                model_trees, model.feature_names, model.classes, model.model_id
            )
            for model in model_rows
            if len(
                model_trees := packed_trees.filter(
                    pc.equal(packed_trees["model_id"], model.model_id)
                )
            )
        ]
