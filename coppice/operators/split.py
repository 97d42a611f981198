"""Seeded random splits of exact size that neither sort nor shuffle the table.

Each row gets a random sort key (``_ticket``), a hash of the seed and the row's key. Selecting exactly ``q`` of a
class's ``n`` rows only requires its ``q``-th smallest sort key. Hashes are uniform, so that cutoff lies in a narrow
band around ``q / n``: one scan counts the sort keys below the band and ranks the few inside it (Meng, "Scalable
simple random sampling and stratified sampling", 2013). Each row is then compared with the cutoff in its own
partition. The result depends only on the rows, not on their order, the file layout or task retries.

Sizes, quotas and cutoffs are DataFrames, so any number of classes is supported. They are broadcast when small.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, pairwise

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from coppice.functions.draws import seeded_hash, hash_threshold
from coppice.operators.labels import MAX_CLASSES
from coppice.operators.ordering import RunningSum, Total, scan_in_order
from coppice.runtime import collect_bounded, checkpoint, schema_with, small_table
from coppice.spec import SplitSettings, TableSpec

_COPY_NO = "_copy_no"
_MIN_COPIES_PER_TASK = 50_000
_MAX_COPIES_PER_TASK = 10_000_000
_CHUNKS_PER_TASK = 100
_MAX_BROADCAST_STRATA = 10_000

# Rows reserved for each class, where possible, before the rest of a sample is allocated proportionally.
_SAMPLE_FLOOR = 1_000


def class_quotas(sizes: Mapping[tuple, int], sample_size: int) -> dict[tuple, int]:
    """Allocate ``sample_size`` proportionally using the largest remainder method, breaking ties by class label."""
    total = sum(sizes.values())
    quotas = {label: size * sample_size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * sample_size % total), label)
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def get_split_error(
    num_rows: int,
    num_classes: int,
    smallest_class: tuple[int, object],
    settings: SplitSettings,
) -> str | None:
    """Return an error message if the training and test sets can't both contain every class, otherwise ``None``.

    ``smallest_class`` is a ``(size, label)`` pair.
    """
    test_rows = settings.test_rows(num_rows)
    if num_classes and smallest_class[0] < 2:
        return f"the class {smallest_class[1]!r} has only one row"
    if min(test_rows, num_rows - test_rows) < num_classes:
        return f"sides of {num_rows - test_rows} and {test_rows} rows can't both hold {num_classes} classes"
    return None


def number_copies(df: DataFrame, num_rows: int) -> DataFrame:
    """Number each row's duplicates in a table of ``num_rows`` rows, so that all columns together form a unique key.

    Duplicates are counted and then exploded in chunks, so a heavily skewed row is neither shuffled once per
    duplicate nor expanded by a single task. The partition count is explicit because Spark would otherwise
    derive it from the chunks' size in bytes, which does not reflect their exploded size.
    """
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        num_rows // _MIN_COPIES_PER_TASK,
    )
    num_partitions = max(1, parallelism, math.ceil(num_rows / _MAX_COPIES_PER_TASK))
    chunk_size = num_rows // (num_partitions * _CHUNKS_PER_TASK) + 1
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    starts = F.sequence(F.lit(1).cast("bigint"), F.col("_copies"), F.lit(chunk_size))
    chunks = checkpoint(
        counts.withColumn("_start", F.explode(starts)).repartition(
            num_partitions, *df.columns, "_start"
        )
    )
    stop = F.least(F.col("_start") + (chunk_size - 1), F.col("_copies"))
    return chunks.select(
        *df.columns, F.explode(F.sequence("_start", stop)).alias(_COPY_NO)
    )


@dataclass(frozen=True)
class StratumCuts:
    """The cut points that divide each stratum's rows into splits.

    Attributes:
        rows: One row per stratum, with its key columns, ``_size`` and ``_ranks`` (the row count before each cut point).
        num_strata: The number of strata.
        num_cuts: The number of cut points per stratum.
        num_rows: The total row count across all strata.
    """

    rows: DataFrame
    num_strata: int
    num_cuts: int
    num_rows: int

    @classmethod
    def between(
        cls,
        df: DataFrame,
        strata: Sequence[str],
        split_sizes: Mapping[tuple, Sequence[int]],
    ) -> StratumCuts:
        """Build cut points for a small number of strata. Each stratum's split sizes must sum to its row count."""
        records = [
            (*stratum, sum(sizes), list(accumulate(sizes[:-1])))
            for stratum, sizes in split_sizes.items()
        ]
        rows = small_table(
            df.sparkSession,
            records,
            schema_with(df, strata, "_size bigint, _ranks array<bigint>"),
        )
        return cls(
            rows,
            len(split_sizes),
            max(map(len, split_sizes.values()), default=2) - 1,
            sum(map(sum, split_sizes.values())),
        )

    @property
    def strata(self) -> list[str]:
        """The key columns that identify a stratum."""
        return self.rows.columns[:-2]


def _broadcast_if_small(strata_df: DataFrame, num_strata: int) -> DataFrame:
    """Add a broadcast hint if there are few strata. Otherwise, adaptive query execution handles skew in the join."""
    return F.broadcast(strata_df) if num_strata <= _MAX_BROADCAST_STRATA else strata_df


def _cutoffs(hashed: DataFrame, cuts: StratumCuts) -> DataFrame:
    """Return one row per stratum with ``_cutoffs``: the last sort key before each cut point, or null at rank 0."""
    bands = cuts.rows.select("*", F.posexplode("_ranks").alias("_cut", "_rank")).where(
        F.col("_rank") > 0
    )
    # The hash at a given rank is within this margin of its expected quantile, except with probability below 1e-13.
    margin = 4 / F.sqrt("_size") + 1 / F.col("_size")
    offset = F.col("_ticket.draw") / 2.0**64 + 0.5 - F.col("_rank") / F.col("_size")
    group_cols = [*cuts.strata, "_cut", "_rank"]
    # Sort keys below a band are aggregated into one row, so a stratum of n rows leaves about 8 * sqrt(n) to rank.
    counts = (
        hashed.join(_broadcast_if_small(bands, cuts.num_strata), cuts.strata)
        .where(offset <= margin)
        .groupBy(
            *group_cols, F.when(offset >= -margin, F.col("_ticket")).alias("_near")
        )
        .agg(F.count("*").alias("_rows"))
    )
    rank = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(F.asc_nulls_first("_near"))
    )
    nullable_sort_key_type = hashed.schema.toNullable()["_ticket"].dataType

    def build_cutoff_agg(index: int) -> Column:
        is_cutoff = (F.col("_cut") == index) & (F.col("_reached") == F.col("_rank"))
        cutoff = F.max(F.when(is_cutoff, F.col("_near").cast(nullable_sort_key_type)))
        is_missing = F.bool_or(F.col("_cut") == index) & cutoff.isNull()
        error_expr = F.raise_error(
            "the rows can't be dealt out exactly; their key must be unique"
        )
        return F.when(is_missing, error_expr).otherwise(cutoff)

    ranked = counts.repartition(*cuts.strata).withColumn("_reached", rank)
    try:
        return checkpoint(
            ranked.groupBy(*cuts.strata).agg(
                F.array(*map(build_cutoff_agg, range(cuts.num_cuts))).alias("_cutoffs")
            )
        )
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise ValueError(error.getMessageParameters()["errorMessage"]) from error


def assign_random_splits(
    df: DataFrame, key: Sequence[str], cuts: StratumCuts, seed: int, output_col: str
) -> DataFrame:
    """Randomly assign each stratum's rows to the splits defined by its cut points.

    ``output_col`` holds the zero-based split index. Different column names give independent assignments.
    Without a ``key``, rows are identified by their values and a duplicate index.
    """
    if not key:
        numbered = number_copies(df, cuts.num_rows)
        return assign_random_splits(
            numbered, numbered.columns, cuts, seed, output_col
        ).drop(_COPY_NO)
    hashed = df.withColumn(
        "_ticket",
        F.struct(
            seeded_hash(key, seed, output_col).alias("draw"),
            F.struct(*key).alias("key"),
        ),
    )
    above_cutoff = [
        F.coalesce(F.col("_ticket") > F.col("_cutoffs")[cut], F.lit(True))
        for cut in range(cuts.num_cuts)
    ]
    with_cutoffs = hashed.join(
        _broadcast_if_small(_cutoffs(hashed, cuts), cuts.num_strata),
        cuts.strata,
        "left",
    )
    return with_cutoffs.select(
        *df.columns,
        sum((flag.cast("int") for flag in above_cutoff), F.lit(0)).alias(output_col),
    )


def flag_sampled_rows(
    df: DataFrame,
    strata: Sequence[str],
    key: Sequence[str],
    sizes: Mapping[tuple, int],
    quotas: Mapping[tuple, int],
    seed: int,
    output_col: str,
) -> DataFrame:
    """Add the boolean ``output_col``, true for a random sample of exactly each stratum's quota of rows.

    Intended for a small number of strata. No rows are sampled from a stratum without a quota.
    """
    split_sizes = {
        stratum: [quota, sizes[stratum] - quota] for stratum, quota in quotas.items()
    }
    return assign_random_splits(
        df, key, StratumCuts.between(df, strata, split_sizes), seed, output_col
    ).withColumn(output_col, F.col(output_col) == 0)


def stratified_sample(
    df: DataFrame,
    spec: TableSpec,
    sizes: Mapping[tuple, int],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample exactly ``sample_size`` rows in proportion to class ``sizes``, with a minimum that keeps rare classes."""
    if sample_size >= sum(sizes.values()):
        return df
    if sample_size < len(sizes):
        raise ValueError(
            f"a sample of {sample_size} rows can't hold {len(sizes)} classes"
        )
    min_per_class = min(_SAMPLE_FLOOR, max(1, sample_size // (2 * len(sizes))))
    reserved = {label: min(size, min_per_class) for label, size in sizes.items()}
    extra = class_quotas(
        {label: size - reserved[label] for label, size in sizes.items()},
        sample_size - sum(reserved.values()),
    )
    quotas = {label: reserved[label] + extra[label] for label in sizes}
    return (
        flag_sampled_rows(df, [spec.label], spec.key, sizes, quotas, seed, "_sampled")
        .where("_sampled")
        .drop("_sampled")
    )


@dataclass(frozen=True)
class Split:
    """A train/test split: a table with an ``is_test`` column that is true for ``test_rows`` of its ``num_rows``.

    ``quotas`` has one row per label, with its total (``class_rows``) and test (``class_test_rows``) row counts.
    """

    rows: DataFrame
    label: str
    quotas: DataFrame
    num_classes: int
    num_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.where(~F.col("is_test")).drop("is_test")

    @property
    def test(self) -> DataFrame:
        """The test set."""
        return self.rows.where("is_test").drop("is_test")

    @property
    def train_rows(self) -> int:
        """The number of rows in the training set."""
        return self.num_rows - self.test_rows

    @cached_property
    def _classes(self) -> list[Row]:
        return sorted(
            collect_bounded(
                self.quotas, MAX_CLASSES, "classes, which is too many to predict"
            )
        )

    @property
    def sizes(self) -> dict[tuple, int]:
        """The row count per ``(label,)``, sorted by label. Requires at most ``MAX_CLASSES`` classes."""
        return {(label,): size for label, size, _ in self._classes}

    @property
    def train_sizes(self) -> dict[tuple, int]:
        """Like :attr:`sizes`, but for the training set only."""
        return {(label,): size - test_size for label, size, test_size in self._classes}

    def pinned(self) -> Split:
        """Return a checkpointed copy, so the training and test sets can be reused without recomputing the split."""
        return replace(self, rows=checkpoint(self.rows))

    def with_quota(self, df: DataFrame) -> DataFrame:
        """Add ``class_test_rows``, the number of test rows in each row's class."""
        quotas = _broadcast_if_small(self.quotas, self.num_classes)
        return df.join(quotas, self.label, "left").select(
            *df.columns, "class_test_rows"
        )

    def count_copies(self) -> DataFrame:
        """Return each distinct row with its total, training and test counts, and its class's test quota."""
        counts = self.rows.groupBy(*self.train.columns).agg(
            F.count("*").alias("num_rows"),
            F.count_if(~F.col("is_test")).alias("train_rows"),
            F.count_if("is_test").alias("test_rows"),
        )
        return self.with_quota(counts)


def _quota_table(
    sizes: DataFrame, label: str, num_rows: int, test_rows: int
) -> DataFrame:
    """Compute ``class_test_rows`` from ``class_rows``: a distributed :func:`class_quotas` for any number of classes."""
    numerator = F.col("class_rows").cast("decimal(19,0)") * F.lit(test_rows).cast(
        "decimal(18,0)"
    )
    total = F.lit(max(num_rows, 1))
    base_quotas = sizes.withColumns(
        {
            "_whole": F.call_function("div", numerator, total),
            "_behind": -(numerator % total),
        }
    )
    ranked = scan_in_order(
        base_quotas,
        [],
        ["_behind", label],
        _turn=RunningSum(F.lit(1)),
        _given=Total(F.col("_whole")),
    )
    quota = F.col("_whole") + (F.col("_turn") <= test_rows - F.col("_given")).cast(
        "int"
    )
    return ranked.select(label, "class_rows", quota.alias("class_test_rows"))


def stratified_split(
    df: DataFrame,
    spec: TableSpec,
    settings: SplitSettings = SplitSettings(),
    allow_rare: bool = False,
) -> Split:
    """Split into training and test sets of exact size, preserving the class proportions.

    Raises ``ValueError`` if a class is too small to appear in both sets, unless ``allow_rare`` is set.
    """
    sizes = checkpoint(df.groupBy(spec.label).agg(F.count("*").alias("class_rows")))
    num_rows, num_classes, smallest_class, has_null_labels = sizes.agg(
        F.zeroifnull(F.sum("class_rows")),
        F.count("*"),
        F.min(F.struct("class_rows", spec.label)),
        F.bool_or(F.isnull(spec.label)),
    ).first()
    if has_null_labels:
        raise ValueError(
            f"{spec.label} must not be null; set unlabelled rows aside first"
        )
    if not allow_rare and (
        split_error := get_split_error(num_rows, num_classes, smallest_class, settings)
    ):
        raise ValueError(f"the table can't be stratified: {split_error}")
    test_rows = settings.test_rows(num_rows)
    quotas = checkpoint(_quota_table(sizes, spec.label, num_rows, test_rows))
    ranks = quotas.select(
        spec.label,
        F.col("class_rows").alias("_size"),
        F.array("class_test_rows").alias("_ranks"),
    )
    assigned = assign_random_splits(
        df,
        spec.key,
        StratumCuts(ranks, num_classes, 1, num_rows),
        settings.seed,
        "is_test",
    )
    rows = assigned.withColumn("is_test", F.col("is_test") == 0)
    return Split(rows, spec.label, quotas, num_classes, num_rows, test_rows)


def stable_split(
    df: DataFrame, spec: TableSpec, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add ``is_test`` by hashing each row's key, so assignments stay the same as the table grows.

    Every class is held out at the same rate, but sizes are only approximate.
    """
    if not spec.key:
        raise ValueError("a stable split needs a key")
    return df.withColumn(
        "is_test",
        seeded_hash(spec.key, settings.seed, "is_test")
        < hash_threshold(settings.test_share),
    )


def fold_sizes(sizes: Mapping[tuple, int], num_folds: int) -> dict[tuple, list[int]]:
    """Return each class's row count per fold. Fold sizes differ by at most one, both per class and overall."""
    if num_folds < 2:
        raise ValueError("there must be at least two folds")
    split_sizes, rows_assigned = {}, 0
    for label, size in sizes.items():
        base_size, remainder = divmod(size, num_folds)
        split_sizes[label] = [
            base_size + ((fold - rows_assigned) % num_folds < remainder)
            for fold in range(num_folds)
        ]
        rows_assigned += size
    return split_sizes


def stratified_folds(
    df: DataFrame,
    spec: TableSpec,
    split_sizes: Mapping[tuple, Sequence[int]],
    seed: int,
) -> DataFrame:
    """Add a one-based ``fold_no``, using the per-class sizes returned by :func:`fold_sizes`."""
    assigned = assign_random_splits(
        df,
        spec.key,
        StratumCuts.between(df, [spec.label], split_sizes),
        seed,
        "fold_no",
    )
    return assigned.withColumn("fold_no", F.col("fold_no") + 1)


def nested_samples(
    df: DataFrame, spec: TableSpec, sizes: Sequence[int], seed: int
) -> DataFrame:
    """Add ``sample_no`` so that the rows with ``sample_no <= i`` form a random sample of ``sizes[i - 1]`` rows.

    ``sizes`` must be in ascending order and end with the table's row count.
    """
    split_sizes = {
        (0,): [size - previous_size for previous_size, size in pairwise([0, *sizes])]
    }
    stratum_df = df.withColumn("_whole", F.lit(0))
    assigned = assign_random_splits(
        stratum_df,
        spec.key,
        StratumCuts.between(stratum_df, ["_whole"], split_sizes),
        seed,
        "sample_no",
    )
    return assigned.drop("_whole").withColumn("sample_no", F.col("sample_no") + 1)
