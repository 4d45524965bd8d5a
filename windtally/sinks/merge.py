"""Crash-safe upserts into a plain partitioned Parquet table."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windtally.runtime import files
from windtally.sinks.tables import write_table
from windtally.sources.tables import (
    collect_partition_values,
    read_partitions,
    read_table,
)

_ROWS = "rows"
_PENDING = "pending"
_RECOVERED = "recovered"


@dataclass(frozen=True)
class UpsertTable:
    """A Parquet table with one row per key. Concurrent writers are not supported.

    ``winners`` deduplicates the union of existing and incoming rows, which are distinguished by
    ``is_incoming``. If it ranks rows by a total order, merging a batch is idempotent.

    Partition overwrites are not atomic, so the new contents of the affected partitions are staged
    first. If a merge is interrupted, the next access to the table publishes the staged data.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    winners: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> Self:
        """Create an instance whose schema is inferred by applying ``deduplicate`` to ``df``."""
        schema = deduplicate(_with_incoming_flag(df, is_incoming=True)).schema
        return cls(df.sparkSession, path, schema, partition_by, deduplicate)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been merged yet."""
        self._finish_interrupted_merge()
        return read_table(self.spark, self.path, self.schema, self.partition_by)

    def read_touched_by(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows of the partitions present in ``batch_df``."""
        return self._read_partitions(self._labels(batch_df))

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch, listing and rewriting only the affected partitions."""
        batch_df = _with_incoming_flag(
            batch_df.select(*self.schema.names), is_incoming=True
        )
        if not files.exists(self.spark, self.path):
            write_table(
                self.winners(batch_df), self.path, self.partition_by, covering=False
            )
            return
        affected_partitions = self._labels(batch_df)
        if affected_partitions.isEmpty():
            return
        existing_df = _with_incoming_flag(
            self._read_partitions(affected_partitions), is_incoming=False
        )
        staging_dir = files.ManagedFolder(
            self.spark, f"{self._aside_root}/{uuid.uuid4().hex}"
        )
        self.winners(existing_df.unionByName(batch_df)).write.parquet(
            f"{staging_dir.path}/{_ROWS}"
        )
        # Create the marker once staging is complete, and remove it before deleting any staged data.
        pending_marker = files.ManagedFolder(
            self.spark, f"{staging_dir.path}/{_PENDING}"
        )
        self._publish(staging_dir.path)
        pending_marker.remove()
        staging_dir.remove()

    @property
    def _aside_root(self) -> str:
        return f"{self.path}/_merging"

    def _labels(self, batch_df: DataFrame) -> DataFrame:
        return collect_partition_values(batch_df, self.partition_by, self.spark)

    def _read_partitions(self, partition_values: DataFrame) -> DataFrame:
        self._finish_interrupted_merge()
        return read_partitions(self.path, self.schema, partition_values)

    def _publish(self, staging_path: str) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{staging_path}/{_ROWS}"
        )
        write_table(staged_df, self.path, self.partition_by, covering=False)

    def _finish_interrupted_merge(self) -> None:
        for name in files.children(self.spark, self._aside_root):
            staging_path = f"{self._aside_root}/{name}"
            entries = files.children(self.spark, staging_path)
            if _PENDING in entries and _RECOVERED not in entries:
                self._publish(staging_path)
                files.touch(self.spark, f"{staging_path}/{_RECOVERED}")


def _with_incoming_flag(df: DataFrame, is_incoming: bool) -> DataFrame:
    return df.withColumn("is_incoming", F.lit(is_incoming))
