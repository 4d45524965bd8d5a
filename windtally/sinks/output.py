"""Manage the output folder of a job run."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from windtally.runtime import files
from windtally.runtime.scratch import make_unique_path
from windtally.sinks.exports import write_report
from windtally.sinks.tables import Spread, write_table
from windtally.sources.tables import (
    PartitionScope,
    collect_partition_values,
    read_partitions_in_scope,
)

log = logging.getLogger(__name__)

_MAX_PARALLEL_WRITES = 4


class Output:
    """Writer for a job's tables (``<root>/<name>``) and reports (``<root>/reports/<name>``).

    The root defaults to a new folder under ``spark.checkpoint.dir``. Writes with no downstream
    dependencies run in background threads. Exiting the ``with`` block waits for them and raises
    the first failure.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or make_unique_path(spark, "output")

    def __enter__(self) -> Self:
        log.info("writing to %s", self.root)
        self._pool = ThreadPoolExecutor(_MAX_PARALLEL_WRITES)
        self._started: list[Future] = []
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._pool.shutdown(cancel_futures=exc_value is not None)
        if exc_value is None:
            for future in self._started:
                future.result()

    def path(self, name: str) -> str:
        """Return the path of the named output table."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str] = (),
        *,
        covering: PartitionScope,
        spread: Spread = Spread.BY_SIZE,
        sized_by: DataFrame | None = None,
    ) -> DataFrame:
        """Write a Parquet table and read back the partitions in scope; see ``write_table``."""
        path = self.path(name)
        if not files.exists(self.spark, path):
            covering = True
        elif isinstance(covering, DataFrame):
            covering = collect_partition_values(
                covering, sorted({*partition_by} & {*covering.columns})
            )
        write_table(
            df,
            path,
            partition_by,
            order_by,
            covering=covering,
            spread=spread,
            sized_by=sized_by,
        )
        return read_partitions_in_scope(
            self.spark, path, df.schema, partition_by, covering
        )

    def new_version(self, name: str) -> str:
        """Return the path for the next version of a report or model. Earlier versions are kept."""
        return self.path(f"{name}/{self._last_number(name) + 1:04d}")

    def latest_version(self, name: str) -> str:
        """Return the path of the latest version of a report or model."""
        if not (version := self._last_number(name)):
            raise FileNotFoundError(self.path(name))
        return self.path(f"{name}/{version:04d}")

    def side_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        *,
        covering: PartitionScope,
        **options,
    ) -> None:
        """Asynchronously write a table that the job does not read back; see ``write_table``."""
        self.start(
            write_table, df, self.path(name), partition_by, covering=covering, **options
        )

    def report(self, name: str, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Asynchronously write a new version of a CSV report, keeping those of earlier runs."""
        self.start(write_report, df, self.new_version(f"reports/{name}"), order_by)

    def start(self, write_fn: Callable[..., None], *args, **kwargs) -> None:
        """Run a write in a background thread that inherits the caller's Spark job group."""
        thread_target = inheritable_thread_target(self.spark)(write_fn)
        self._started.append(self._pool.submit(thread_target, *args, **kwargs))

    def _last_number(self, name: str) -> int:
        versions = filter(str.isdecimal, files.children(self.spark, self.path(name)))
        return max(map(int, versions), default=0)
