"""Transfer curves that convert shape A wind profiles to shape B."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.labels import is_wind, series_name, tech_code
from windtally.functions.numbers import clamp
from windtally.functions.text import to_number
from windtally.operators.tidy import build_expected_rows, filter_not_null
from windtally.runtime.scratch import broadcast_if_small
from windtally.study import SHAPE_B

_N_BUCKETS = 1024


def build_monotone_curve(
    curves: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse manually maintained curve sheets into knots ``a``, ``b`` with strictly decreasing ``a``.

    Row 0 is the header. A duplicate ``a`` keeps its first ``b``, and an increasing ``a`` is dropped.
    """
    parsed = curves.filter(F.col("row_no") != 0).select(
        *group_cols,
        "tech",
        "row_no",
        to_number(F.col("a_text"), decimal_comma=True).alias("a"),
        to_number(F.col("b_text"), decimal_comma=True).alias("b"),
    )
    sheet_window = Window.partitionBy(*group_cols, "tech").orderBy("row_no")
    preceding_rows = sheet_window.rowsBetween(Window.unboundedPreceding, -1)
    is_decreasing = F.col("a") < F.coalesce(
        F.min("a").over(preceding_rows), F.lit(math.inf)
    )
    return (
        filter_not_null(parsed, "a")
        .withColumn("keep", is_decreasing)
        .filter("keep")
        .drop("keep")
    )


def lookup_nearest_knot(profiles: DataFrame, knots: DataFrame) -> DataFrame:
    """Add ``mapped``, the ``b`` of the knot nearest to each row's unavailability for its ``tech``.

    Ties resolve to the lower knot, and out-of-range values use the first or last knot. Spark would
    run a plain range join as a nested loop join, so each interval between two knots is exploded
    into the value buckets it overlaps, which allows a hash join.
    """
    curve_window = Window.partitionBy("tech").orderBy("a")
    knot = F.struct("a", "b")
    knot_pairs = knots.select(
        "tech",
        knot.alias("knot"),
        F.lead(knot).over(curve_window).alias("next"),
        (F.row_number().over(curve_window) == 1).alias("is_lowest"),
    )
    above = _interval(F.col("knot"), F.coalesce("next", _sentinel_knot(math.inf)))
    below = F.when(
        F.col("is_lowest"), _interval(_sentinel_knot(-math.inf), F.col("knot"))
    )
    intervals = knot_pairs.select(
        F.col("tech").alias("curve_tech"), F.inline(F.array(below, above))
    ).withColumn(
        "bucket",
        F.explode(F.sequence(_bucket(F.col("low.a")), _bucket(F.col("high.a")))),
    )

    x = F.col("unavailability")
    low = F.col("low.a")
    high = F.col("high.a")
    keys_match = (F.col("tech") == F.col("curve_tech")) & (
        _bucket(x) == F.col("bucket")
    )
    mapped = F.when(high - x < x - low, F.col("high.b")).otherwise(F.col("low.b"))
    return profiles.join(
        broadcast_if_small(intervals), keys_match & (low <= x) & (x < high), "left"
    ).select(*profiles.columns, mapped.alias("mapped"))


def wind_series(plant_map: DataFrame) -> DataFrame:
    """Return the regions and wind technologies that need shape B (shape label contains an A)."""
    shape_a_plants = plant_map.filter(
        is_wind(F.col("tech")) & F.col("shapetype").rlike("[aA]")
    )
    return shape_a_plants.select("region_name", "tech").distinct()


def missing_shape_a(plant_map: DataFrame, status: DataFrame) -> DataFrame:
    """Return the ``wind_series`` with no profile in a target year, based on region build status."""
    built = status.filter(F.col("status") != "failed")
    expected = build_expected_rows(
        status.select("target_year").distinct(), wind_series(plant_map)
    )
    return expected.join(
        built.withColumn("tech", tech_code(F.col("technology"))),
        expected.columns,
        "anti",
    )


def shape_b(profiles: DataFrame, plant_map: DataFrame, knots: DataFrame) -> DataFrame:
    """Convert the wind profiles required by the plant map to shape B; pass solar through unchanged."""
    is_wind_tech = is_wind(F.col("tech"))
    required = broadcast_if_small(
        wind_series(plant_map).withColumn("wanted", F.lit(True))
    )
    selected = profiles.join(required, ["region_name", "tech"], "left").filter(
        ~is_wind_tech | F.col("wanted")
    )
    shape = F.when(is_wind_tech, SHAPE_B)
    name = series_name(F.col("tech"), F.col("target_year"), F.col("region_name"), shape)
    return lookup_nearest_knot(selected, knots).select(
        *profiles.drop("series_name", "unavailability").columns,
        name.alias("series_name"),
        shape.alias("shape"),
        F.when(is_wind_tech, F.col("mapped"))
        .otherwise(F.col("unavailability"))
        .alias("unavailability"),
    )


def _interval(low: Column, high: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high"))


def _sentinel_knot(a: float) -> Column:
    return F.struct(F.lit(a).alias("a"), F.lit(None).cast("double").alias("b"))


def _bucket(value: Column) -> Column:
    return F.floor(clamp(value, 0.0, 1.0) * _N_BUCKETS)
