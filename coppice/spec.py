"""Labelled table specifications and settings for the train/test split, training and the model quality gate."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from fractions import Fraction


@dataclass(frozen=True)
class TableSpec:
    """Column roles and validation rules for a labelled table.

    Attributes:
        features: Numeric feature columns, in model input order.
        label: The label column, of string or integer type.
        key: The columns that uniquely identify a row. Empty if the table has no key.
        classes: The allowed labels. ``None`` accepts any label.
        minimum: The minimum allowed feature value in training data. ``None`` accepts any value.
    """

    features: tuple[str, ...]
    label: str
    key: tuple[str, ...] = ()
    classes: tuple[str, ...] | tuple[int, ...] | None = None
    minimum: float | None = None

    def __post_init__(self) -> None:
        column_names = (*self.key, *self.columns)
        if not self.features:
            raise ValueError("a labelled table needs at least one feature")
        if len(set(column_names)) < len(column_names):
            raise ValueError(f"a column can play only one role: {column_names}")
        if self.minimum is not None and not math.isfinite(self.minimum):
            raise ValueError(f"the minimum must be finite, not {self.minimum}")
        if any("." in name or "`" in name for name in column_names):
            raise ValueError(
                f"column names must not contain dots or backticks: {column_names}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature columns followed by the label column."""
        return (*self.features, self.label)

    def keyed_by(self, *key_cols: str) -> TableSpec:
        """Return a copy of this spec with the given key columns."""
        return replace(self, key=key_cols)


@dataclass(frozen=True)
class SplitSettings:
    """The test fraction and random seed for a train/test split."""

    test_share: float = 0.3
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie strictly between 0 and 1, not {self.test_share}"
            )

    def test_rows(self, num_rows: int) -> int:
        """Return the test set size, rounded up. Uses exact arithmetic to avoid floating-point error."""
        return math.ceil(Fraction(str(self.test_share)) * num_rows)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and training settings.

    Attributes:
        num_trees: The number of trees.
        max_depth: The maximum tree depth, up to 30. By default, trees grow until no split improves the fit.
        max_bins: The number of quantile bins used to find candidate splits. If a class is so rare that it
            would fill fewer than four bins, the count is increased, up to 4,096 divided by the number of classes.
        seed: The random seed for bootstrap sampling and feature subsets.
        max_training_rows: The maximum number of labelled rows used to train a forest; unlimited by default. Larger
            tables are reduced to a seeded, stratified sample of exactly this size that includes every class.
    """

    num_trees: int = 100
    max_depth: int = 30
    max_bins: int = 64
    seed: int = 42
    max_training_rows: int | None = None


@dataclass(frozen=True)
class Gate:
    """Model quality thresholds: lower bounds on accuracy (inclusive) and golden-row confidence (exclusive)."""

    min_accuracy: float = 0.88
    golden_confidence: float = 0.8


# The header and row order of a metrics file.
METRIC_HEADER = ("metric", "value")
METRIC_NAMES = ("accuracy", "num_samples", "num_features", "num_classes")

# Specs for the flower classification service used by the bundled queries.
FEATURE_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
SPECIES = ("corvella", "melandra", "tessarine")
FLOWER_SPEC = TableSpec(
    features=FEATURE_COLUMNS, label="species", classes=SPECIES, minimum=0.0
)
SPECIMEN_SPEC = FLOWER_SPEC.keyed_by("specimen_id")
