"""Convert region profiles into hourly plant unavailability inputs for the market model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.labels import delivered_shape, is_wind, shape_label
from windtally.functions.numbers import round_even
from windtally.operators.curves import lookup_nearest_knot
from windtally.operators.profiles import DECIMALS
from windtally.operators.tidy import build_expected_rows, union_all, filter_not_null
from windtally.runtime.scratch import broadcast_if_small, coalesce_if_small
from windtally.study import MODEL_VARIANT, SHAPE_A, SHAPE_B

PLANT_MAP_COLUMNS = (
    "plant_id",
    "region_name",
    "region_id",
    "technology",
    "tech",
    "shapetype",
)

_SERIES_KEYS = ["region_name", "tech", "shape"]


def build_shape_profiles(profiles: DataFrame, knots: DataFrame) -> DataFrame:
    """Build every series a plant can reference: wind in shapes A and B, the rest with no shape."""
    delivered = F.struct(
        delivered_shape(F.col("tech")).alias("shape"), "unavailability"
    )
    mapped = F.struct(
        F.lit(SHAPE_B).alias("shape"), F.col("mapped").alias("unavailability")
    )
    wind_shapes = F.when(is_wind(F.col("tech")), F.array(delivered, mapped))
    shapes = wind_shapes.otherwise(F.array(delivered))
    keys = profiles.drop("series_name", "unavailability").columns
    return lookup_nearest_knot(profiles, knots).select(*keys, F.inline(shapes))


def combine_stored_shapes(
    profiles: DataFrame, shape_b_profiles: DataFrame
) -> DataFrame:
    """Like ``build_shape_profiles``, but reuse stored shape B and solar rows to skip the knot lookup."""
    shape_a_profiles = profiles.filter(is_wind(F.col("tech"))).withColumn(
        "shape", F.lit(SHAPE_A)
    )
    return shape_a_profiles.unionByName(shape_b_profiles).drop("series_name")


def attach_profiles(plant_map: DataFrame, shape_profiles: DataFrame) -> DataFrame:
    """Join each plant map entry to its hourly series on region, technology and shape."""
    return _with_shape_key(shape_profiles).join(
        broadcast_if_small(_plant_map_entries(plant_map)), _SERIES_KEYS
    )


def to_model_input(
    plant_profiles: DataFrame,
    variant_id: int = MODEL_VARIANT,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Project the output of ``attach_profiles`` to the schema of the model's input files."""
    return plant_profiles.select(
        *group_cols,
        "scenario",
        F.lit(variant_id).cast("bigint").alias("variant_id"),
        "plant_id",
        "hour_no",
        round_even(F.col("unavailability"), DECIMALS).alias("unavailability"),
        F.lit("").alias("rid"),
    )


def coverage_gaps(
    plant_map: DataFrame,
    shape_profiles: DataFrame,
    scenarios: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the plant map entries that lack a usable profile in a scenario, with the reason.

    ``gap`` is ``no_series`` if the series is missing entirely, ``no_scenario`` if it is missing
    for this scenario, and ``no_values`` if all its hours in this scenario are null.
    """
    join_keys = [*group_cols, *_SERIES_KEYS, "scenario"]
    counts = (
        _with_shape_key(shape_profiles)
        .groupBy(*join_keys)
        .agg(F.count("unavailability").alias("n"))
    )
    n_matched_scenarios = F.count("n").over(Window.partitionBy(*group_cols, "row_no"))
    gap = (
        F.when(n_matched_scenarios == 0, "no_series")
        .when(F.col("n").isNull(), "no_scenario")
        .when(F.col("n") == 0, "no_values")
    )
    coverage = (
        build_expected_rows(coalesce_if_small(scenarios), _plant_map_entries(plant_map))
        .join(broadcast_if_small(counts), join_keys, "left")
        .select(
            *group_cols,
            "row_no",
            "scenario",
            "plant_id",
            "region_name",
            "tech",
            gap.alias("gap"),
        )
    )
    return filter_not_null(coverage, "gap")


def file_status(written: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the written row count (``n_rows``) and status of each expected input file."""
    by_file = coalesce_if_small(union_all(expected, written)).groupBy(*expected.columns)
    counts = by_file.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"))
    return counts.withColumn(
        "status", F.when(F.col("n_rows") > 0, "written").otherwise("empty")
    )


def plant_registry(plant_map: DataFrame, target_year: int) -> DataFrame:
    """Build one profile name per plant from its last entry, and add the distinct plant count."""
    entries = filter_not_null(plant_map, "plant_id")
    zone = F.lower("price_zone")
    suffix = F.when(
        shape_label(F.col("shapetype")).isin(SHAPE_A, "a"), f"_{SHAPE_A}"
    ).otherwise("")
    name = F.concat(zone, F.lit(f"_{target_year}_"), zone, suffix)
    registry = entries.groupBy("plant_id").agg(
        F.max_by(name, "row_no").alias("registry_name"),
        F.count("*").alias("times_listed"),
    )
    return registry.withColumn(
        "distinct_plants", count_distinct_ids(plant_map, "plant_id").scalar()
    )


def count_distinct_ids(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with the number of distinct non-null values of ``key``."""
    return df.agg(F.count_distinct(key).alias("n_distinct"))


def _plant_map_entries(plant_map: DataFrame) -> DataFrame:
    shape = shape_label(F.col("shapetype")).alias("shape")
    entries = filter_not_null(plant_map, "plant_id")
    return _with_shape_key(
        entries.select("row_no", "plant_id", "region_name", "tech", shape)
    )


def _with_shape_key(df: DataFrame) -> DataFrame:
    """Replace null shapes with an empty string, because null join keys never match."""
    return df.fillna("", ["shape"])
