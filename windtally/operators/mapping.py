"""The mapping from weather zones to market regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.functions.numbers import nan_to_null
from windtally.operators.tidy import build_expected_rows, filter_not_null
from windtally.study import SOLAR_TECHNOLOGIES, WIND_TECHNOLOGIES


def flatten_mapping(regions: DataFrame) -> DataFrame:
    """Flatten the mapping to one row per region, technology and zone, with order, mode and weight.

    Multiple weighted zones form a ``blend``, whose weights are not normalized. Otherwise, a single
    source zone is an ``alias``. Other entries, and wind entries without a shape A plant, are dropped.
    """
    is_blend = F.size("zones") > 1
    is_alias = (F.size("source_zones") == 1) & F.get("source_zones", 0).isNotNull()
    zones = F.when(is_blend, F.col("zones.zone")).when(is_alias, F.col("source_zones"))
    weight = nan_to_null(F.get("zones.weight", F.col("place")))
    return (
        _active_entries(regions)
        .select("*", F.posexplode(zones).alias("place", "zone_name"))
        .select(
            "region_name",
            "technology",
            (F.col("place") + 1).alias("zone_order"),
            "zone_name",
            F.when(is_blend, "blend").otherwise("alias").alias("mode"),
            F.when(is_blend, weight).otherwise(1.0).alias("weight"),
        )
    )


def required_pairs(regions: DataFrame) -> DataFrame:
    """Return the (source zone, technology) pairs that plants depend on, with their region counts."""
    solar_without_plant = (
        F.col("technology").isin(*SOLAR_TECHNOLOGIES) & F.col("kwid").isNull()
    )
    sources = (
        _active_entries(regions)
        .filter(~solar_without_plant)
        .select(
            F.explode(F.array_distinct("source_zones")).alias("zone_name"), "technology"
        )
    )
    pairs = filter_not_null(sources, "zone_name").groupBy("zone_name", "technology")
    return pairs.agg(F.count("*").alias("n_regions"))


def find_missing_inputs(required: DataFrame, catalog: DataFrame) -> DataFrame:
    """List the required zones with no selected file, per delivery, naming scheme and technology."""
    deliveries = (
        filter_not_null(catalog, "scheme").select("delivery", "scheme").distinct()
    )
    expected = build_expected_rows(
        deliveries, required.select("zone_name", "technology")
    )
    missing = expected.join(catalog.filter("selected"), expected.columns, "anti")
    return missing.groupBy("delivery", "scheme", "technology").agg(
        F.array_join(F.sort_array(F.collect_list("zone_name")), ", ").alias("zones"),
        F.count("*").alias("n_zones"),
    )


def _active_entries(regions: DataFrame) -> DataFrame:
    entries = regions.select("region_name", F.inline("entries"))
    is_wind = F.col("technology").isin(*WIND_TECHNOLOGIES)
    return entries.filter(~is_wind | F.col("kwid_shape_a").isNotNull())
