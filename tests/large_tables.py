"""Synthetic labelled data for testing training on tables too large for MLlib."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from coppice.spec import ForestSettings, TableSpec

SPEC = TableSpec(("a", "b", "c", "d"), "label", key=("id",))
SMALL_FOREST_SETTINGS = ForestSettings(num_trees=6)


def uniform_column(salt):
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**6)) / 1e6


def make_noisy_table(spark, num_rows):
    """Generate a three-class dataset with labels derived from two features and 4% of labels assigned at random."""
    df = spark.range(num_rows).withColumns(
        {name: uniform_column(name) for name in SPEC.features}
    )
    score = F.when(uniform_column("wrong") < 0.04, uniform_column("label")).otherwise(
        (F.col("a") + F.col("b")) / 2
    )
    return df.withColumn("label", F.floor(3 * score).cast("int"))


def forbid_mllib(monkeypatch):
    """Fail the test if training uses MLlib, which builds trees on the driver and sends them to every task per level."""
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("a large table went to MLlib"),
    )
