"""Write partitioned tables so that a rerun overwrites exactly the partitions in its scope."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from enum import Enum, auto

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from windtally.operators.ordering import ranges_for, range_partition_and_sort
from windtally.runtime import files
from windtally.runtime.session import get_shuffle_partitions
from windtally.sources.tables import CSV_OPTIONS, PartitionScope, list_folders_in_scope
from windtally.study import Scenarios

# Name prefixes of the marker files and staging folders stored alongside a table's data.
_METADATA_PREFIXES = ("_", "spark-staging-")


class Spread(Enum):
    """Strategy for distributing a table's rows across write tasks."""

    BY_SIZE = auto()
    """Combine small partitions and split skewed ones into more files to avoid straggler tasks."""

    TOTALS = auto()
    """Like ``BY_SIZE``, but skip the upfront count. For small aggregates that are expensive to compute."""

    ONE_FILE = auto()
    """Write one file per partition, sorting without sampling. For partitions that are small by design."""

    AS_READ = auto()
    """Skip the shuffle. For unordered rows read from a table with the same partitioning."""


def requested(scenarios: Scenarios, default: PartitionScope = True) -> PartitionScope:
    """Return a scope for the requested scenarios, including any that are no longer in the input."""
    return default if scenarios is None else {"scenario": scenarios}


def create_writer(df: DataFrame, fmt: str) -> DataFrameWriter:
    """Create a writer for ``fmt``. CSV uses a header, and empty fields for nulls and empty strings."""
    options = {**CSV_OPTIONS, "emptyValue": ""} if fmt == "csv" else {}
    return df.write.format(fmt).options(**options)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    order_by: Sequence[str] = (),
    fmt: str = "parquet",
    *,
    covering: PartitionScope,
    spread: Spread = Spread.BY_SIZE,
    sized_by: DataFrame | None = None,
) -> None:
    """Write ``df`` as a partitioned table, leaving partitions outside ``covering`` unchanged.

    With ``order_by``, each partition is sorted across its files in file name order, nulls last. An
    existing partition that is in scope but has no rows in ``df`` is archived; see ``replacing``.
    ``sized_by`` is counted instead of ``df`` to size the sort. It should be cheaper to count and
    have at least as many rows.
    """
    if not partition_by:
        raise ValueError("a table needs at least one partition column")
    sort_columns = [*partition_by, *map(F.asc_nulls_last, order_by)]
    if spread is Spread.ONE_FILE:
        # File creation dominates the cost of small files, which Spark cannot infer from data size.
        output_df = df.repartition(
            get_shuffle_partitions(df.sparkSession), *partition_by
        )
        output_df = output_df.sortWithinPartitions(*sort_columns)
    elif order_by:
        sizing_df = df if sized_by is None else sized_by
        n_ranges = None if spread is Spread.TOTALS else ranges_for(sizing_df)
        output_df = range_partition_and_sort(df, sort_columns, n_ranges)
    else:
        output_df = (
            df if spread is Spread.AS_READ else df.hint("rebalance", *partition_by)
        )
    writer = (
        create_writer(output_df, fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    with replacing(df.sparkSession, path, partition_by, covering):
        writer.partitionBy(*partition_by).save(path)


def write_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a batch to a table. Retrying the same batch overwrites the earlier attempt."""
    batch_df = df.withColumn("batch", F.lit(batch_id))
    write_table(batch_df, path, ["batch", *partition_by], covering=False)


@contextmanager
def replacing(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    covering: PartitionScope,
    file_name: str = "part-",
) -> Iterator[set[str]]:
    """Wrap a write, then archive the partitions in ``covering`` that it did not overwrite.

    Stale partitions are not deleted but moved to ``_superseded``, which readers ignore. A folder
    counts as written if its file names changed, or if the caller adds it to the yielded set.
    ``file_name`` is the data file prefix, as a format string over the partition columns. Folders
    containing unexpected files raise ``FileExistsError``. The first write marks the table as
    validated, so later writes check only the folders in their scope.
    """
    marker_path = f"{path}/_TABLE_BY_{partition_by[0]}"
    if not (has_marker := files.exists(spark, marker_path)):
        _check_no_unexpected_files(
            path, files.children(spark, path), f"{partition_by[0]}="
        )
    folders = list_folders_in_scope(spark, path, partition_by, covering)
    partitions_in_scope = {
        folder: dict(zip(partition_by, values)) for values, folder in folders.items()
    }

    def list_data_files(folder: str) -> list[str]:
        names = files.children(spark, folder)
        _check_no_unexpected_files(
            folder, names, format_file_name(file_name, partitions_in_scope[folder])
        )
        return [
            name for name in names if not name.startswith((".", *_METADATA_PREFIXES))
        ]

    previous_files = dict(
        zip(
            partitions_in_scope,
            files.parallel_map(list_data_files, partitions_in_scope),
        )
    )
    written_paths: set[str] = set()
    yield written_paths

    if not has_marker:
        files.touch(spark, marker_path)
    archive_path = f"{path}/_superseded/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"

    def archive_if_stale(folder: str) -> None:
        if (
            folder not in written_paths
            and previous_files[folder]
            and list_data_files(folder) == previous_files[folder]
        ):
            files.rename(spark, folder, archive_path + folder.removeprefix(path))
            files.touch(spark, f"{folder}/_NO_ROWS")

    files.parallel_map(archive_if_stale, partitions_in_scope)


def format_file_name(pattern: str, partition_values: dict[str, str]) -> str:
    """Format ``pattern`` with partition values, replacing ``/`` and ``:`` with underscores."""
    return pattern.format(**partition_values).translate(str.maketrans("/:", "__"))


def _check_no_unexpected_files(
    folder: str, names: Sequence[str], data_prefix: str
) -> None:
    for name in names:
        if not name.removeprefix(".").startswith((data_prefix, *_METADATA_PREFIXES)):
            raise FileExistsError(
                f"{folder} holds {name}, which is not output of this kind"
            )
