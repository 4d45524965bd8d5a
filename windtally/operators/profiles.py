"""Hourly unavailability profiles of weather zones and market regions.

``extra_keys`` lists additional key columns, such as the delivery, that distinguish datasets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.labels import delivered_shape, series_name, tech_code
from windtally.functions.numbers import round_even
from windtally.operators.ordering import number_rows_by_block, repartition_groups
from windtally.operators.tidy import build_expected_rows
from windtally.runtime.scratch import (
    broadcast_if_small,
    materialize,
    prepare_aggregate_lookup,
)

DECIMALS = 4
ZONE_SERIES_KEYS = ("zone_name", "technology", "target_year")
REGION_SERIES_KEYS = ("region_name", "technology", "target_year")
SCENARIO_HOUR_KEYS = ("scenario", "hour_no")

_HOURS_PER_BLOCK = 128


def compute_unavailability(
    cells: DataFrame, capacity_factor: Column, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``1 - capacity_factor`` per zone cell, rounded to four decimals and not clamped."""
    unavailability = round_even(1 - capacity_factor, DECIMALS)
    return _to_profile_schema(
        cells, [*extra_keys, *ZONE_SERIES_KEYS], "zone_name", unavailability
    )


def region_profiles(
    zones: DataFrame,
    weights: DataFrame,
    extra_keys: Sequence[str] = (),
    available_series: DataFrame | None = None,
) -> DataFrame:
    """Build the profile of each mapped region by blending or copying its zone profiles.

    Pass ``available_series`` if the series in ``zones`` are known without scanning it.
    """
    blended = blend_zones(zones, weights, extra_keys, available_series)
    combined = alias_zones(zones, weights, extra_keys).unionByName(blended)
    return _to_profile_schema(
        combined,
        [*extra_keys, *REGION_SERIES_KEYS],
        "region_name",
        F.col("unavailability"),
    )


def alias_zones(
    zones: DataFrame, weights: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Copy zone profiles to their single-zone regions without a shuffle."""
    aliases = broadcast_if_small(weights.filter(F.col("mode") == "alias"))
    aliased = zones.join(aliases, ["zone_name", "technology"])
    return aliased.select(
        *extra_keys, *REGION_SERIES_KEYS, *SCENARIO_HOUR_KEYS, "unavailability"
    )


def blend_zones(
    zones: DataFrame,
    weights: DataFrame,
    extra_keys: Sequence[str] = (),
    available_series: DataFrame | None = None,
) -> DataFrame:
    """Compute the weighted sum of each region's zone profiles.

    Zones with no rows are skipped, and the remaining weights are not renormalized. The first
    available zone determines the output scenarios and hours. The sum is null if any available zone
    has no value. Terms are summed in mapping order, because the order affects rounding ties.
    """
    region_keys = [*extra_keys, *REGION_SERIES_KEYS]
    available_series = (
        (zones if available_series is None else available_series)
        .select(*extra_keys, *ZONE_SERIES_KEYS)
        .distinct()
    )
    blend_weights = broadcast_if_small(weights.filter(F.col("mode") == "blend"))
    source_zones = available_series.join(
        blend_weights, ["zone_name", "technology"]
    ).withColumns(
        {
            "n_zones": F.count("*").over(Window.partitionBy(*region_keys)),
            "leads": F.col("zone_order")
            == F.min("zone_order").over(Window.partitionBy(*region_keys)),
        }
    )
    terms = zones.join(
        prepare_aggregate_lookup(source_zones), [*extra_keys, *ZONE_SERIES_KEYS]
    ).withColumn("term", F.col("unavailability") * F.col("weight"))
    region_hour_keys = ["hour_no", "scenario", *region_keys]
    hour_window = (
        Window.partitionBy(*region_hour_keys)
        .orderBy("zone_order")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_complete = F.count("term").over(hour_window) == F.col("n_zones")
    weighted_sum = F.when(
        is_complete, round_even(F.sum("term").over(hour_window), DECIMALS)
    )
    blended = repartition_groups(terms, region_hour_keys).select(
        *region_keys, *SCENARIO_HOUR_KEYS, weighted_sum.alias("unavailability"), "leads"
    )
    return blended.filter("leads").drop("leads")


def mapped_zone_rows(zones: DataFrame, weights: DataFrame) -> DataFrame:
    """Join zone rows to the mapping. The row count is an upper bound for ``region_profiles``."""
    return zones.join(broadcast_if_small(weights), ["zone_name", "technology"])


def build_status(
    zones: DataFrame, weights: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Classify region profiles as ``blended``, ``aliased`` or ``failed`` and list missing zones."""
    available_series = (
        zones.select(*extra_keys, *ZONE_SERIES_KEYS)
        .distinct()
        .withColumn("found", F.lit(True))
    )
    expected = build_expected_rows(
        available_series.select(*extra_keys, "target_year").distinct(), weights
    )
    missing_zone = F.when(F.col("found").isNull(), F.struct("zone_order", "zone_name"))
    status = (
        F.when(F.count("found") == 0, "failed")
        .when(F.max("mode") == "blend", "blended")
        .otherwise("aliased")
    )
    status_window = Window.partitionBy(*extra_keys, "target_year", "status")
    return (
        expected.join(available_series, [*extra_keys, *ZONE_SERIES_KEYS], "left")
        .groupBy(*extra_keys, *REGION_SERIES_KEYS)
        .agg(
            status.alias("status"),
            F.count("found").alias("zones_used"),
            F.array_join(
                F.sort_array(F.collect_list(missing_zone))["zone_name"], ", "
            ).alias("missing_zones"),
        )
        .withColumn("status_count", F.count("*").over(status_window))
    )


def incomplete_regions(status: DataFrame) -> DataFrame:
    """Return the ``build_status`` rows with missing zones, including all failed regions."""
    return status.filter(F.col("missing_zones") != "").drop("status_count")


def ensemble_mean(zones: DataFrame) -> DataFrame:
    """Compute each zone's hourly mean across weather scenarios, ignoring nulls."""
    return zones.groupBy(*ZONE_SERIES_KEYS, "hour_no").agg(
        F.count("unavailability").alias("n_scenarios"),
        F.avg("unavailability").alias("mean_unavailability"),
    )


def to_wide_csv_lines(
    profiles: DataFrame, id_columns: Sequence[str], cell_text: Column
) -> DataFrame:
    """Format profiles as numbered CSV lines, with one file per series and one column per scenario.

    Scenarios vary by series, so lines are built by string concatenation rather than a pivot. Each
    aggregation group holds at most one output line of data.
    """
    series_keys = [*id_columns, "series_name"]
    scenarios_by_series = (
        profiles.select(*series_keys, "scenario").distinct().groupBy(*series_keys)
    )
    headers = materialize(
        scenarios_by_series.agg(
            F.sort_array(F.collect_list("scenario")).alias("labels")
        )
    )
    text = F.coalesce(cell_text, F.lit(""))
    hourly_cells = profiles.groupBy("hour_no", *series_keys).agg(
        F.collect_list(F.struct("scenario", text.alias("text"))).alias("cells")
    )
    block = F.floor(F.col("hour_no") / _HOURS_PER_BLOCK)
    missing_cells = F.transform(
        F.array_except("labels", "cells.scenario"),
        lambda scenario: F.struct(scenario.alias("scenario"), F.lit("").alias("text")),
    )
    fields = F.sort_array(F.concat("cells", missing_cells))["text"]
    data_lines = (
        number_rows_by_block(hourly_cells, series_keys, [F.col("hour_no")], block)
        .join(broadcast_if_small(headers), series_keys)
        .select(
            *series_keys,
            (F.col("position") + 1).cast("int").alias("line_no"),
            F.concat_ws(",", F.col("hour_no").cast("string"), fields).alias(
                "line_text"
            ),
        )
    )
    header_text = F.concat_ws(",", F.lit("Hour"), "labels")
    return headers.select(
        *series_keys, F.lit(1).alias("line_no"), header_text.alias("line_text")
    ).unionByName(data_lines)


def _to_profile_schema(
    df: DataFrame, series_keys: Sequence[str], area_column: str, value: Column
) -> DataFrame:
    tech = F.col("tech")
    name = series_name(
        tech, F.col("target_year"), F.col(area_column), delivered_shape(tech)
    )
    return df.withColumn("tech", tech_code(F.col("technology"))).select(
        *series_keys,
        *SCENARIO_HOUR_KEYS,
        "tech",
        name.alias("series_name"),
        value.alias("unavailability"),
    )
