"""Skew-tolerant row numbering and ranking for groups of any size.

A window over a whole group sorts that group in a single task. This module splits large groups into
blocks along the sort order and sorts each block independently, so only the block sizes are combined
in one task. Key columns must not be null.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from windtally.runtime.scratch import (
    reads_little,
    materialize,
    prepare_aggregate_lookup,
)

MAX_GROUP_ROWS = 500_000
ROWS_PER_RANGE = 500_000
COPIES_PER_CHUNK = 4096

_MAX_COLLECTED_GROUPS = 10_000

# Spark pads the partition number in file names to five digits, so more would not sort correctly.
_MAX_RANGE_PARTITIONS = 100_000

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Transform,
    hot: Transform,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``ordinary`` to groups that fit in one task, and the more expensive ``hot`` to the rest.

    ``sizes`` gives an upper bound on each group's row ``count``. If omitted, the groups are counted
    first, in a pass that reads only the keys and shuffles one row per task and group. ``df`` is not
    cached, so materialize it if it is expensive to compute. If there are too many hot keys to
    collect, all groups are treated as hot.
    """
    sizes = df.groupBy(*keys).count() if sizes is None else sizes
    oversized = sizes.filter(F.col("count") > MAX_GROUP_ROWS)
    hot_keys = oversized.select(*keys).limit(_MAX_COLLECTED_GROUPS + 1).toArrow()
    if not hot_keys.num_rows:
        return ordinary(df)
    if hot_keys.num_rows > _MAX_COLLECTED_GROUPS:
        return hot(df)
    hot_keys_df = F.broadcast(df.sparkSession.createDataFrame(hot_keys))
    return ordinary(df.join(hot_keys_df, list(keys), "anti")).unionByName(
        hot(df.join(hot_keys_df, list(keys), "semi"))
    )


def with_range_bucket(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add ``band``, a range partition ID that is non-decreasing along each group's sort order.

    The boundaries are quantiles of Spark's row sample, so buckets are roughly equal in size even
    for a narrow value range. Materializing keeps them stable for all downstream steps.
    """
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn("band", F.spark_partition_id())
    )


def number_rows_by_block(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column
) -> DataFrame:
    """Add a 1-based ``position``, ordered by ``block`` and then ``order``, and the ``group_size``."""
    counted = _count_preceding(df, keys, order, block, F.lit(1))
    return counted.select(
        *df.columns, (F.col("preceding") + 1).alias("position"), "group_size"
    )


def ranges_for(df: DataFrame) -> int | None:
    """Return a partition count for sorting ``df`` with at most about ``ROWS_PER_RANGE`` rows each.

    Spark sizes partitions by compressed bytes, which greatly underestimates sort memory for rows
    with repeated labels, so the row count is used instead. Returns ``None`` if the rows fit in one
    task, or if the input is too small to be worth counting.
    """
    if reads_little(df) or (n_rows := df.count()) <= ROWS_PER_RANGE:
        return None
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(max(math.ceil(n_rows / ROWS_PER_RANGE), n_cores), _MAX_RANGE_PARTITIONS)


def repartition_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition small groups into enough partitions for a window sort; see ``ranges_for``."""
    n_partitions = ranges_for(df)
    return df if n_partitions is None else df.repartition(n_partitions, *keys)


def range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str], n_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort by ``order``. Spark picks the count if ``n_partitions`` is omitted.

    The input partition ID acts as a salt, so rows with equal sort keys are also distributed.
    """
    salted = df.withColumn("input_split", F.spark_partition_id())
    if n_partitions is None:
        partitioned = salted.repartitionByRange(*order, "input_split")
    else:
        partitioned = salted.repartitionByRange(n_partitions, *order, "input_split")
    return partitioned.drop("input_split").sortWithinPartitions(*order)


def number_rows_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Like ``number_rows_by_block``, but without predefined blocks. The rows are shuffled once.

    Each task sorts and numbers one range partition. The row IDs are materialized to keep them
    stable, and each partition's offset within its group is then added to them.
    """
    id_cols = {
        "band": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    bucketed = materialize(
        range_partition_and_sort(df, [*keys, *order], ranges_for(df)).withColumns(
            id_cols
        )
    )
    bucket_stats = bucketed.groupBy(*keys, "band").agg(
        F.min("serial").alias("first_serial"), F.count("*").alias("band_size")
    )
    window = Window.partitionBy(*keys).orderBy("band")
    offsets = bucket_stats.select(
        *keys,
        "band",
        (
            _exclusive_running_sum(F.col("band_size"), window)
            - F.col("first_serial")
            + 1
        ).alias("band_offset"),
        F.sum("band_size").over(_unbounded_frame(window)).alias("group_size"),
    )
    return bucketed.join(prepare_aggregate_lookup(offsets), [*keys, "band"]).select(
        *df.columns,
        (F.col("serial") + F.col("band_offset")).alias("position"),
        "group_size",
    )


def count_values(
    df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct value, with its (optionally weighted) count in ``ties``."""
    ties = F.sum(weight) if weight else F.count("*")
    return df.groupBy(*keys, value).agg(ties.alias("ties"))


def rank_values(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    descending: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add each value's ``preceding`` row count and the ``group_size`` to ``count_values`` output.

    Nulls sort last. See ``apply_by_group_size`` for ``sizes``.
    """
    order = (F.desc_nulls_last if descending else F.asc_nulls_last)(value)
    ties = F.col("ties")

    def rank_small_groups(group_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(order)
        group_size = F.sum(ties).over(_unbounded_frame(window))
        return group_df.withColumns(
            {
                "preceding": _exclusive_running_sum(ties, window),
                "group_size": group_size,
            }
        )

    def rank_large_groups(group_df: DataFrame) -> DataFrame:
        bucketed = with_range_bucket(group_df, keys, [order])
        return _count_preceding(bucketed, keys, [order], F.col("band"), ties).drop(
            "band"
        )

    return apply_by_group_size(
        counts, keys, rank_small_groups, rank_large_groups, sizes
    )


def number_rows_descending(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each group's values with a 1-based ``position`` in descending order, nulls last."""
    order = F.desc_nulls_last(value)

    def number_small_groups(group_df: DataFrame) -> DataFrame:
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
        return group_df.select(*keys, position.alias("position"), value)

    def number_large_groups(group_df: DataFrame) -> DataFrame:
        position = F.col("position").cast("int")
        return number_rows_by_range(group_df, keys, [order]).select(
            *keys, position, value
        )

    return apply_by_group_size(
        df.select(*keys, value), keys, number_small_groups, number_large_groups
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a 0-based ``copy_no``. Counts must be positive.

    Copies are generated in chunks, so a single row's fan-out is distributed across tasks.
    """
    last_copy_no = F.col(count_col) - 1
    chunk_starts = F.sequence(
        F.lit(0).cast("bigint"), last_copy_no, F.lit(COPIES_PER_CHUNK)
    )
    chunks = df.withColumn("chunk_start", F.explode(chunk_starts))
    chunk_end = F.least(F.col("chunk_start") + COPIES_PER_CHUNK - 1, last_copy_no)
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("copy_no", F.explode(F.sequence("chunk_start", chunk_end)))
        .drop("chunk_start", count_col)
    )


def _count_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    block: Column,
    weight: Column,
) -> DataFrame:
    # Make the block non-nullable. Otherwise Spark would add a null filter to one side of the join
    # below, and the two sides could no longer reuse the shuffles upstream of ``df``.
    with_block = df.withColumn("block", F.coalesce(block, F.lit(0)))
    window = Window.partitionBy(*keys).orderBy("block")
    block_offsets = (
        with_block.groupBy(*keys, "block")
        .agg(F.sum(weight).alias("block_size"))
        .withColumns(
            {
                "block_start": _exclusive_running_sum(F.col("block_size"), window),
                "group_size": F.sum("block_size").over(_unbounded_frame(window)),
            }
        )
    )
    offset_in_block = _exclusive_running_sum(
        weight, Window.partitionBy(*keys, "block").orderBy(*order)
    )
    return with_block.join(block_offsets, [*keys, "block"]).select(
        *df.columns,
        (F.col("block_start") + offset_in_block).alias("preceding"),
        "group_size",
    )


def _exclusive_running_sum(weight: Column, window: WindowSpec) -> Column:
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(weight).over(running_frame) - weight


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
