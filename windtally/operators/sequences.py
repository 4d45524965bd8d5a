"""Time-series window operators for hourly profiles.

Each window partition covers one series in one scenario, which is a single year of hourly rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.labels import is_wind
from windtally.functions.numbers import clamp
from windtally.operators.profiles import (
    SCENARIO_HOUR_KEYS,
    REGION_SERIES_KEYS,
    ZONE_SERIES_KEYS,
    ensemble_mean,
)

_MAX_INTERPOLATION_DISTANCE = 3
_FALLBACK_ESTIMATE = 0.5


def find_calm_spells(regions: DataFrame, threshold: float, min_hours: int) -> DataFrame:
    """Find runs of consecutive hours with wind unavailability at or above ``threshold``.

    A missing hour or null value ends a run. Runs shorter than ``min_hours`` are dropped.
    """
    partition_keys = [*REGION_SERIES_KEYS, "scenario"]
    calm_hours = regions.filter(
        is_wind(F.col("tech")) & (F.col("unavailability") >= threshold)
    )
    # Gaps and islands: hour minus row number is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy("hour_no")
    )
    return (
        calm_hours.withColumn("run", F.col("hour_no").cast("bigint") - row_number)
        .groupBy(*partition_keys, "run")
        .agg(
            F.min("hour_no").alias("first_hour"),
            F.max("hour_no").alias("last_hour"),
            F.count("*").cast("int").alias("n_hours"),
            F.avg("unavailability").alias("mean_unavailability"),
        )
        .filter(F.col("n_hours") >= min_hours)
        .drop("run")
    )


def fill_gaps(zones: DataFrame, is_held_out: Column) -> DataFrame:
    """Impute ``missing`` values, and ``held_out`` values for validation, from the remaining data.

    Weather changes slowly, so hours close to a known value are linearly interpolated between their
    known neighbours. Hours further into a gap use the mean of that hour in the other scenarios.
    """
    value = F.col("unavailability")
    hour = F.col("hour_no").cast("bigint")
    gap_kind = F.when(value.isNull(), "missing").when(is_held_out, "held_out")
    masked = zones.withColumns(
        {"kind": gap_kind, "unavailability": F.when(~is_held_out, value)}
    )

    known_point = F.when(
        value.isNotNull(), F.struct(hour.alias("hour"), value.alias("value"))
    )
    series_window = Window.partitionBy(*ZONE_SERIES_KEYS, "scenario").orderBy("hour_no")
    neighbours = {
        "before": F.expr("lag(known) IGNORE NULLS").over(series_window),
        "after": F.expr("lead(known) IGNORE NULLS").over(series_window),
    }
    gaps = (
        masked.withColumn("known", known_point)
        .withColumns(neighbours)
        .filter(F.isnotnull("kind"))
    )

    prev_distance = hour - F.col("before.hour")
    next_distance = F.col("after.hour") - hour
    interpolated = (
        F.col("before.value") * next_distance + F.col("after.value") * prev_distance
    ) / (prev_distance + next_distance)
    neighbour_estimate = F.coalesce(interpolated, "before.value", "after.value")
    estimate = F.coalesce(
        F.when(
            F.least(prev_distance, next_distance) <= _MAX_INTERPOLATION_DISTANCE,
            neighbour_estimate,
        ),
        "mean_unavailability",
        neighbour_estimate,
        F.lit(_FALLBACK_ESTIMATE),
    )
    return gaps.join(ensemble_mean(masked), [*ZONE_SERIES_KEYS, "hour_no"]).select(
        *ZONE_SERIES_KEYS,
        *SCENARIO_HOUR_KEYS,
        "kind",
        clamp(estimate, 0.0, 1.0).alias("estimate")
    )
