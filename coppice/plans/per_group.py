"""Train a separate forest for each group in a table, such as each site.

All groups are split into train and test sets together, then staged partitioned by group. Each fit reads only
its own partition, and a large group still uses the whole cluster instead of a single task.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.operators.evaluation import count_correct, passes_quality_gate
from coppice.operators.fitting import fit_forest
from coppice.operators.labels import class_sizes, select_features
from coppice.operators.split import class_quotas, flag_sampled_rows, get_split_error
from coppice.runtime import concurrently, schema_with, small_table
from coppice.sources.metrics_file import Metrics, write_metrics
from coppice.sources.scratch import ScratchFolder
from coppice.spec import ForestSettings, Gate, SplitSettings, TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Group:
    """A value of the grouping column and its row counts per ``(value, label)``."""

    number: int
    name: str | int
    sizes: dict[tuple, int]

    @property
    def num_rows(self) -> int:
        return sum(self.sizes.values())

    def obstacle(self, split: SplitSettings) -> str | None:
        smallest_class = min((size, label) for (_, label), size in self.sizes.items())
        return get_split_error(self.num_rows, len(self.sizes), smallest_class, split)

    def quotas(self, split: SplitSettings) -> dict[tuple, int]:
        return class_quotas(self.sizes, split.test_rows(self.num_rows))

    @property
    def file_stem(self) -> str:
        """A unique file stem made of the group number and its sanitized, truncated name."""
        return f"{self.number:04d}-{re.sub('[^0-9A-Za-z]+', '-', str(self.name)):.40}"


def _find_groups(df: DataFrame, strata_cols: Sequence[str]) -> list[_Group]:
    sizes_by_group = groupby(
        class_sizes(df, strata_cols).items(), key=lambda item: item[0][0]
    )
    return [
        _Group(number, name, dict(sizes))
        for number, (name, sizes) in enumerate(sizes_by_group, start=1)
    ]


def _split_groups(
    df: DataFrame,
    spec: TableSpec,
    group_col: str,
    groups: Sequence[_Group],
    split: SplitSettings,
) -> DataFrame:
    """Return the groups' rows with an ``is_test`` flag and with ``group_no`` replacing the grouping column."""
    sizes, quotas = {}, {}
    for group in groups:
        sizes |= group.sizes
        quotas |= group.quotas(split)
    split_df = flag_sampled_rows(
        df, [group_col, spec.label], spec.key, sizes, quotas, split.seed, "is_test"
    )
    schema = schema_with(df, [group_col], "group_no int")
    group_lookup_df = small_table(
        df.sparkSession, [(group.name, group.number) for group in groups], schema
    )
    return split_df.join(F.broadcast(group_lookup_df), group_col).drop(group_col)


def train_per_group(
    df: DataFrame,
    spec: TableSpec,
    group_col: str,
    metrics_dir: str,
    split: SplitSettings = SplitSettings(),
    forest: ForestSettings = ForestSettings(),
    gate: Gate = Gate(),
) -> DataFrame:
    """Train, evaluate and gate one forest per non-null value of ``group_col``, writing a metrics file for each.

    A group that can't be stratified is reported as not trained.
    """
    spark = df.sparkSession
    df = select_features(df, spec, group_col).where(F.col(group_col).isNotNull())
    groups = _find_groups(df, [group_col, spec.label])
    split_df = _split_groups(
        df,
        spec,
        group_col,
        [group for group in groups if not group.obstacle(split)],
        split,
    )

    def train_and_evaluate_group(staged_df: DataFrame, group: _Group) -> tuple:
        if split_error := group.obstacle(split):
            log.warning("skipping %s %r: %s", group_col, group.name, split_error)
            return group.name, group.num_rows, len(group.sizes), False, None, None
        group_df = staged_df.where(F.col("group_no") == group.number)
        test_rows = split.test_rows(group.num_rows)
        train_sizes = {
            stratum[1:]: group.sizes[stratum] - quota
            for stratum, quota in group.quotas(split).items()
        }
        model = fit_forest(
            group_df.where(~F.col("is_test")), spec, forest, train_sizes
        ).export(spark)
        [correct] = count_correct(group_df.where("is_test"), spec.label, [model])
        metrics = Metrics(
            correct / test_rows, group.num_rows, len(spec.features), len(group.sizes)
        )
        write_metrics(spark, metrics, f"{metrics_dir}/{group.file_stem}.csv")
        return (
            group.name,
            group.num_rows,
            len(group.sizes),
            True,
            test_rows,
            metrics.accuracy,
        )

    with ScratchFolder(spark) as scratch:
        largest_first = sorted(groups, key=lambda group: -group.num_rows)
        results = concurrently(
            spark,
            partial(train_and_evaluate_group, scratch.table(split_df, "group_no")),
            largest_first,
        )
    metrics_ddl = "num_samples bigint, num_classes int, trained boolean, test_rows bigint, accuracy double"
    return small_table(
        spark, results, schema_with(df, [group_col], metrics_ddl)
    ).withColumn("passed", passes_quality_gate(gate))
