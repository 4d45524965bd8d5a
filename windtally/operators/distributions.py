"""Histogram and box plot statistics for profits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windtally.operators.ordering import repeat_rows
from windtally.operators.profit import to_tenths
from windtally.operators.selection import exact_quantiles
from windtally.operators.tidy import filter_not_null
from windtally.runtime.scratch import prepare_aggregate_lookup

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_WHISKER_IQR_FACTOR = 1.5


def histogram(
    totals: DataFrame, key: str, width: int = 10, align: int = 100
) -> DataFrame:
    """Count each key's totals in equal-width bins, including empty bins.

    The first bin starts at a multiple of ``align``, and the last starts at or above the maximum total.
    """
    start = F.col("bin_start")
    bin_counts = totals.groupBy(
        key, (F.floor(F.col("total") / width) * width).alias("bin_start")
    ).agg(F.count("*").alias("n_paths"), F.max("total").alias("greatest"))
    # Each non-empty bin expands into itself and the empty bins that precede it.
    bin_window = Window.partitionBy(key).orderBy(start)
    first = F.coalesce(
        F.lag(start).over(bin_window) + width, F.floor(start / align) * align
    )
    is_last = F.lead(start).over(bin_window).isNull()
    last = F.when(is_last, F.ceil(F.col("greatest") / width) * width).otherwise(start)
    spans = bin_counts.withColumns(
        {"first": first, "n_bins": F.floor((last - first) / width) + 1}
    )
    edge = F.col("first") + F.col("copy_no") * width
    return repeat_rows(spans, "n_bins").select(
        key,
        edge.alias("bin_start"),
        (edge + width).alias("bin_end"),
        F.when(edge == start, F.col("n_paths")).otherwise(0).alias("n_paths"),
    )


def box_stats(profits: DataFrame, key: str, column: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of one-decimal values, for groups of any size.

    The input is scanned more than once, so it should be materialized.
    """
    values = filter_not_null(profits, column).select(
        key, to_tenths(F.col(column)).alias("value")
    )
    quartiles = exact_quantiles(values, [key], "value", _QUARTILES)
    return _with_whiskers(
        values.join(prepare_aggregate_lookup(quartiles), key), key, "n_values"
    )


def path_box_stats(totals: DataFrame, key: str) -> DataFrame:
    """Compute ``box_stats`` for sampled totals in one pass, as the sample size bounds each group."""
    values = totals.select(key, to_tenths(F.col("total")).alias("value"))
    quartiles = F.percentile("value", list(_QUARTILES.values())).over(
        Window.partitionBy(key)
    )
    with_quartiles = values.withColumn("quartiles", quartiles).withColumns(
        {name: F.col("quartiles")[index] for index, name in enumerate(_QUARTILES)}
    )
    return _with_whiskers(with_quartiles, key, "n_paths")


def _with_whiskers(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Aggregate box plot stats. Inputs are in tenths, so a value exactly on a fence is not an outlier."""
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = _WHISKER_IQR_FACTOR * (q3 - q1)
    is_inlier = value.between(q1 - fence_offset, q3 + fence_offset)
    return df.groupBy(key).agg(
        F.count("*").alias(count_col),
        *((F.max(name) / 10).alias(name) for name in _QUARTILES),
        (F.min(F.least(F.when(is_inlier, value), q1)) / 10).alias("whisker_low"),
        (F.max(F.greatest(F.when(is_inlier, value), q3)) / 10).alias("whisker_high"),
        F.count_if(~is_inlier).alias("n_outliers"),
    )
