"""Materialization of intermediate results on shared storage, and size-aware broadcast hints."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.runtime.files import ManagedFolder, parallel_map, unpacked_bytes

BROADCAST_LIMIT_BYTES = 10 << 20
UNCOMPRESSED_LIMIT_BYTES = 128 << 20

# Small row groups let a file written by one task be split across several read tasks.
_ROW_GROUP_BYTES = 8 << 20

_step_cleanup: ContextVar[ExitStack | None] = ContextVar("step_cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="windtally-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/windtally-{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder, deleted when the enclosing ``staging_step`` or application exits."""
    folder = ManagedFolder(spark, make_unique_path(spark, purpose))
    if cleanup := _step_cleanup.get():
        cleanup.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder.path


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. ``spark`` is the session to read with and defaults to that of ``df``.
    """
    spark = spark or df.sparkSession
    folder = create_scratch_folder(spark, "stage")
    df.write.mode("append").option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        folder
    )
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def staging_step() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long jobs do not accumulate scratch data."""
    with ExitStack() as cleanup:
        cleanup.callback(_step_cleanup.reset, _step_cleanup.set(cleanup))
        yield


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its source data is within the size limits.

    A larger table, or one of unknown size, is returned unchanged and uses a shuffle join. A table
    that is small only because it compresses well would also mislead Spark's own size estimate, so
    it gets a sort-merge join hint.
    """
    if estimate_source_bytes(df) > BROADCAST_LIMIT_BYTES:
        return df
    return (
        F.broadcast(df)
        if _estimate_uncompressed_bytes(df) <= UNCOMPRESSED_LIMIT_BYTES
        else df.hint("merge")
    )


def reads_little(df: DataFrame) -> bool:
    """Return whether the total source data of ``df`` is within the broadcast size limits."""
    return _is_within_size_limits(df)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the source data of ``df`` is too small to benefit from parallelism."""
    return _is_within_size_limits(df, share=0.1)


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a very small DataFrame to one partition, so aggregating it needs no shuffle."""
    return df.coalesce(1) if fits_one_task(df) else df


def prepare_aggregate_lookup(aggregate_df: DataFrame) -> DataFrame:
    """Prepare an aggregate of a growing table for a join back to hourly rows.

    Source size is a poor estimate of aggregate size, and Spark would shuffle the hourly rows before
    runtime statistics are available. The aggregate of a large source is therefore materialized, and
    its actual size determines whether it is broadcast.
    """
    if _is_within_size_limits(aggregate_df):
        return F.broadcast(aggregate_df)
    return broadcast_if_small(materialize(aggregate_df))


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of all sources of ``df``. Unknown sizes give a very large value."""
    return sum(
        int(source.computeStats().sizeInBytes()) for source in _get_leaf_nodes(df)
    )


def _is_within_size_limits(df: DataFrame, share: float = 1) -> bool:
    return (
        estimate_source_bytes(df) <= share * BROADCAST_LIMIT_BYTES
        and _estimate_uncompressed_bytes(df) <= share * UNCOMPRESSED_LIMIT_BYTES
    )


def _estimate_uncompressed_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of the Parquet sources of ``df`` without running a Spark job."""
    relations = [
        node.relation()
        for node in _get_leaf_nodes(df)
        if node.nodeName() == "LogicalRelation"
    ]
    uris = {
        uri
        for relation in relations
        if relation.toString() == "parquet"
        for uri in relation.inputFiles()
    }
    return sum(parallel_map(partial(unpacked_bytes, df.sparkSession), uris))


def _get_leaf_nodes(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]
