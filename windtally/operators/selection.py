"""Exact quantiles for groups of any size, without sorting or collecting all their values.

The first scan builds a quantile sketch per group. The sketch's rank error has a hard bound, so two
of its points are guaranteed to bracket each requested quantile. The second scan snaps every value
outside the brackets to the nearest edge below it, or to the lowest edge if there is none. This
preserves ranks inside the brackets, while partial aggregation reduces the snapped values to a few
counts before the shuffle. Only the values inside the brackets are sorted: at most 0.6% of a group
per quantile.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.operators.ordering import count_values, rank_values
from windtally.runtime.scratch import broadcast_if_small, materialize

# The relative rank error of a quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

# A bracket extends twice that error on each side. The extra margin must contain the two values
# used for interpolation, so smaller groups are not bracketed and keep all their values.
_BRACKET_HALF_WIDTH = 2 / SKETCH_ACCURACY
_MIN_BRACKETED_VALUES = 2 * SKETCH_ACCURACY
_MAX_BRACKET_SHARE = 2 * (_BRACKET_HALF_WIDTH + 1 / SKETCH_ACCURACY)


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n_values``, ``aggregates`` and an exact quantile per named probability, by group.

    ``value_column`` must be a double, and quantiles are interpolated linearly. Nulls are ignored,
    so an all-null group has null quantiles. Keys must not be null. ``df`` is scanned twice.
    """
    summaries = materialize(
        df.groupBy(*keys).agg(
            F.count(value_column).alias("n_values"),
            *aggregates,
            _bracket_edges(value_column, probabilities.values()).alias("edges"),
        )
    )
    counts = count_in_brackets(
        df, summaries.select(*keys, "edges"), value_column, len(probabilities)
    )
    max_bracketed_count = F.col("n_values") * len(probabilities) * _MAX_BRACKET_SHARE
    ranked = rank_values(
        counts,
        keys,
        value_column,
        sizes=summaries.withColumn("count", max_bracketed_count),
    )
    quantiles = ranked.groupBy(*keys).agg(
        *(
            _quantile(value_column, probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
    return summaries.drop("edges").join(quantiles, list(keys), "left")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Apply ``describe_groups`` to the groups with at least one non-null value."""
    return describe_groups(
        df.filter(F.isnotnull(value_column)), keys, value_column, probabilities
    )


def count_in_brackets(
    df: DataFrame, brackets: DataFrame, value_column: str, n_brackets: int
) -> DataFrame:
    """Snap values outside a group's brackets to its ``edges``, then apply ``count_values``."""
    keys = brackets.drop("edges").columns
    edges = F.col("edges")
    value = F.col(value_column)
    capped_values = [
        F.when(value >= edges[2 * i], F.least(value, edges[2 * i + 1]))
        for i in range(n_brackets)
    ]
    snapped_value = F.when(edges.isNull(), value).otherwise(
        F.greatest(edges[0], *capped_values)
    )
    non_null_rows = df.filter(value.isNotNull()).select(*keys, value_column)
    bracketed = non_null_rows.join(broadcast_if_small(brackets), keys).withColumn(
        value_column, snapped_value
    )
    return count_values(bracketed, keys, value_column)


def _bracket_edges(value_column: str, probabilities: Iterable[float]) -> Column:
    """Return an aggregate of each quantile's lower and upper edges, by ascending probability."""
    bounds = [
        (max(p - _BRACKET_HALF_WIDTH, 0.0), min(p + _BRACKET_HALF_WIDTH, 1.0))
        for p in sorted(probabilities)
    ]
    edges = F.percentile_approx(
        value_column, [bound for pair in bounds for bound in pair], SKETCH_ACCURACY
    )
    return F.when(F.count(value_column) >= _MIN_BRACKETED_VALUES, edges)


def _quantile(value_column: str, probability: float) -> Column:
    """Return an aggregate that linearly interpolates a quantile from ``rank_values`` output."""
    target_rank = (F.col("group_size") - 1) * probability
    lower = F.max(
        F.when(F.col("preceding") <= F.floor(target_rank), F.col(value_column))
    )
    upper = F.max(
        F.when(F.col("preceding") <= F.ceil(target_rank), F.col(value_column))
    )
    return lower + (upper - lower) * F.max(target_rank - F.floor(target_rank))
