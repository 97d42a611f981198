"""A partitioned table that supports upserts by key.

Each upsert rewrites the affected partitions in full as a new numbered revision. Reads use the latest revision of
each partition, so an upsert is atomic and its cost is independent of the unaffected partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coppice.runtime import cached, small_table
from coppice.sources import files
from coppice.sources.publishing import publish
from coppice.sources.sinks import filter_to_matching_partitions, partitioned_writer

_REVISION = "revision"


@dataclass(frozen=True)
class UpsertTable:
    """A copy-on-write table with one row per key. A key must always map to the same partition.

    Concurrent writers are not supported. Stale partition copies are deleted only by the instance that wrote them, so
    they don't accumulate while a stream runs, and each restart leaves at most one extra copy. Always read the table
    through :meth:`read`, which skips stale copies.

    Attributes:
        path: The table directory.
        key: The columns that uniquely identify a row.
        partition: The partition column.
    """

    path: str
    key: Sequence[str]
    partition: str
    _own_revisions: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if nothing has been written yet."""
        partition_paths = [
            f"{revision}/{name}"
            for name, revision in self._newest_revisions(spark).items()
        ]
        if not partition_paths:
            return small_table(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
            .drop(_REVISION)
        )

    def upsert(self, df: DataFrame, remember: Mapping[str, str] | None = None) -> None:
        """Insert new rows and replace existing ones, matching keys with null-safe equality.

        With ``remember={"a": "b"}``, column ``a`` of an incoming row is set to column ``b`` of the row it replaces.
        """
        if _REVISION in df.columns:
            raise ValueError(f"the column name {_REVISION} is reserved")
        spark = df.sparkSession
        prev_revisions = self._newest_revisions(spark)
        revision = files.next_numbered_path(spark, self.path, f"{_REVISION}=")
        with cached(df) as df:
            if not df.count():
                return
            merged_df = self._merged(df, remember or {}) if prev_revisions else df
            publish(
                spark, revision, partitioned_writer(merged_df, self.partition).parquet
            )
        self._own_revisions.add(revision)
        for name in self._partitions(spark, revision):
            if prev_revisions.get(name) in self._own_revisions:
                is_only_partition = self._partitions(spark, prev_revisions[name]) == [
                    name
                ]
                files.remove(
                    spark,
                    (
                        prev_revisions[name]
                        if is_only_partition
                        else f"{prev_revisions[name]}/{name}"
                    ),
                )

    def _partitions(self, spark: SparkSession, revision: str) -> list[str]:
        return [name for name in files.list_names(spark, revision) if "=" in name]

    def _newest_revisions(self, spark: SparkSession) -> dict[str, str]:
        """Map each partition directory name to the path of the latest revision that contains it."""
        revisions = files.list_numbered_paths(spark, self.path, f"{_REVISION}=")
        return {
            name: revision
            for revision in revisions
            for name in self._partitions(spark, revision)
        }

    def _merged(self, df: DataFrame, remember: Mapping[str, str]) -> DataFrame:
        row_struct, old, new = F.struct(*df.columns), F.col("old"), F.col("new")
        existing_df = filter_to_matching_partitions(
            self.read(df.sparkSession, df.schema), df, self.partition
        )
        target_df = existing_df.select(row_struct.alias("old"))
        source_df = df.select(row_struct.alias("new"))
        joined_df = target_df.join(
            source_df, [old[name].eqNullSafe(new[name]) for name in self.key], "full"
        )
        for new_col, old_col in remember.items():
            new = new.withField(f"`{new_col}`", old[old_col])
        return joined_df.select(F.coalesce(new, old).alias("row")).select("row.*")
