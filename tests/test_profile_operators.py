"""Tests for blending, transfer curves and profile analysis against hand-computed cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, frame, collect_rows
from windtally.operators import (
    calibration,
    clustering,
    curves,
    profiles,
    sequences,
    similarity,
)


def zone_profiles(spark, rows):
    """Build onshore wind profiles from (zone, scenario, hour, unavailability) rows."""
    df = frame(
        spark, "zone_name string, scenario string, hour_no int, value double", rows
    )
    series_df = df.withColumns(
        {"technology": F.lit("Wind_Onshore"), "target_year": F.lit(2033)}
    )
    return profiles.compute_unavailability(series_df, 1 - F.col("value"))


def test_region_profiles_blend_zones_by_weight(spark):
    zones_df = zone_profiles(
        spark,
        [
            ("A", "s", 1, 0.4),
            ("B", "s", 1, 0.8),
            ("Null", "s", 1, None),
            ("Later", "s", 2, 0.5),
        ]
        + [(name, "s", 1, 1.0) for name in "XYZ"],
    )
    weights_by_region = {
        "plain": {"A": 0.25, "B": 0.75},
        "absent zone is skipped": {"Absent": 0.75, "A": 0.25},
        "null spreads even at weight 0": {"A": 1.0, "Null": 0.0},
        "first zone sets the hours": {"Later": 0.5, "A": 0.5},
        "weights stay as written": dict.fromkeys("XYZ", 0.333),
        "failed": {"Absent": 0.5, "Gone": 0.5},
    }
    weights_df = frame(
        spark,
        "region_name string, technology string, zone_order int, zone_name string, mode string, "
        "weight double",
        [
            (region, "Wind_Onshore", order, zone, "blend", weight)
            for region, zone_weights in weights_by_region.items()
            for order, (zone, weight) in enumerate(zone_weights.items(), start=1)
        ],
    )
    assert_same_rows(
        profiles.region_profiles(zones_df, weights_df).select(
            "region_name", "hour_no", "unavailability"
        ),
        [
            ("plain", 1, 0.7),
            ("absent zone is skipped", 1, 0.1),
            ("null spreads even at weight 0", 1, None),
            ("first zone sets the hours", 2, None),
            ("weights stay as written", 1, 0.999),
        ],
    )


def test_curve_keeps_descending_knots_and_ties_resolve_to_lower_knot(spark):
    sheet = [
        ("B", "A"),
        ("0.9", "1"),
        ("0,4", "0,5"),
        ("0.3", "0.5"),
        (".6", ".75"),
        (".1", ".25"),
    ]
    rows = [("wind_on", row_no, b, a) for row_no, (b, a) in enumerate(sheet)]
    schema = "tech string, row_no int, b_text string, a_text string"
    knots_df = curves.build_monotone_curve(frame(spark, schema, rows))
    assert_same_rows(knots_df.select("row_no"), [(1,), (2,), (5,)])

    cases = [
        (0.0, 0.1),
        (0.375, 0.1),
        (0.75, 0.4),
        (0.76, 0.9),
        (2.0, 0.9),
        (None, None),
    ]
    expected = [("wind_on", x, b) for x, b in cases] + [("wind_off", 0.5, None)]
    values_df = frame(
        spark, "tech string, unavailability double", [row[:2] for row in expected]
    )
    assert_same_rows(curves.lookup_nearest_knot(values_df, knots_df), expected)


def test_nearest_knot_lookup_matches_brute_force_search(spark):
    rng = random.Random(1)
    knots = [
        ("t", a, rng.random())
        for a in {round(rng.gauss(0.5, 0.4), 4) for _ in range(300)}
    ]
    points = [round(rng.uniform(-1.5, 2.5), 4) for _ in range(3000)] + [
        a for _, a, _ in knots
    ]
    result_df = curves.lookup_nearest_knot(
        frame(spark, "tech string, unavailability double", [("t", x) for x in points]),
        frame(spark, "tech string, a double, b double", knots),
    )
    expected = [
        ("t", x, min(knots, key=lambda k: (abs(k[1] - x), k[1]))[2]) for x in points
    ]
    assert_same_rows(result_df, expected)


def test_gaps_are_filled_from_neighbours_then_from_other_scenarios(spark):
    values_by_hour = {1: 0.2, 2: None, 3: 0.99, 4: 0.8, 20: None, 30: None}
    rows = [("A", "s", hour, value) for hour, value in values_by_hour.items()]
    zones_df = zone_profiles(
        spark, [*rows, ("A", "other", 20, 1.3), ("Void", "s", 1, None)]
    )
    filled_df = sequences.fill_gaps(zones_df, F.col("hour_no") == 3)
    assert_same_rows(
        filled_df.select("zone_name", "hour_no", "kind", "estimate"),
        [
            ("A", 2, "missing", 0.4),
            ("A", 3, "held_out", 0.6),
            ("A", 20, "missing", 1.0),
            ("A", 30, "missing", 0.8),
            ("Void", 1, "missing", 0.5),
        ],
    )


def test_representative_scenarios_are_independent_of_tile_size(spark):
    rng = random.Random(2)
    rows = [
        ("A", f"s{n:02d}", hour, rng.random())
        for n in range(14)
        for hour in (1, 30, 60)
    ]
    duplicates = [
        ("A", "twin", hour, value) for _, name, hour, value in rows if name == "s03"
    ]
    zones_df = zone_profiles(spark, [*rows, *duplicates, ("B", "apart", 1, 0.5)])
    baseline = collect_rows(similarity.select_representative_scenarios(zones_df, 3))
    assert_same_rows(
        similarity.select_representative_scenarios(zones_df, 3, tile_size=2), baseline
    )
    assert {row[0]: row[2:] for row in baseline}["apart"] == ("apart", 0.0)


def test_clustering_separates_equal_mean_day_shapes_with_few_bundles(spark):
    rng = np.random.default_rng(4)
    shapes = [np.linspace(0.1, 0.9, 24), np.linspace(0.9, 0.1, 24)]
    rows = [
        ("A", "s", day * 24 + hour + 1, shapes[day % 2][hour] + rng.normal(0, 0.02))
        for day in range(60)
        for hour in range(24)
    ]
    result = clustering.cluster_typical_days(
        zone_profiles(spark, rows), 2, 0.0, n_bundles=2
    )
    assert result.days.select(F.col("day_no") % 2, "cluster_no").distinct().count() == 2
    assert_same_rows(result.clusters.select("n_days"), [(30,), (30,)])


def test_fit_recovers_known_blend_weights_with_collinear_zones(spark):
    rng = np.random.default_rng(6)
    values = dict(zip("ABC", rng.random((3, 50)).round(4)))
    values["D"] = values["C"]
    rows = [
        (zone, "s", 100 * n, v)
        for zone, series in values.items()
        for n, v in enumerate(series)
    ]
    blended = 0.3 * values["A"] + 0.7 * values["C"]
    actuals_df = frame(
        spark,
        "tech string, series string, scenario string, hour_no int, unavailability double",
        [("wind_on", "m", "s", 100 * n, v) for n, v in enumerate(blended)],
    )
    fit = calibration.fit_blend_weights(
        actuals_df, zone_profiles(spark, rows)
    ).toPandas()
    weights = fit.set_index("zone_name")["weight"]
    actual = [
        weights["A"],
        weights["B"],
        weights["C"] + weights["D"],
        fit["rmse"].max(),
    ]
    assert actual == pytest.approx([0.3, 0, 0.7, 0], abs=1e-7)


def test_scale_factor_edge_cases(spark):
    cases = {
        "capped": [(0.2, 0.0), (0.9, 0.5)],
        "just reachable": [(0.5, 0.0), (1.0, 1.0)],
        "out of reach": [(0.5, 0.0), (1.0, 0.9)],
        "nothing measured": [(1.0, 1.0)],
    }
    rows = [("pv", series, *pair) for series, pairs in cases.items() for pair in pairs]
    residuals_df = frame(
        spark, "tech string, series string, modelled double, actual double", rows
    )
    factors_df = calibration.fit_scale_factors(residuals_df).select(
        "series", "scale_factor"
    )
    assert_same_rows(factors_df, zip(cases, [5.0, 2.0, None, 0.0]))
