"""Hand-calculated test cases for report and audit operators, with nulls, duplicates and ties."""

from tests.support.compare import assert_same_rows
from windtally.operators import actuals, audit, calibration, mapping, margins, reconcile
from windtally.sources.profile_files import build_file_catalog, select_inputs

WIND = "Wind_Onshore"


def test_selects_latest_edition_for_target_year_and_reports_missing_inputs(spark):
    expected_selection = {
        "d/CF_Wind_Onshore_2033_AA00_edition 1.csv": False,
        "d/CF_Wind_Onshore_2033_AA00_edition 2.csv": True,
        "d/CF_Wind_Onshore_2030_BB00_edition 1.csv": False,
        "d/CF_Wind_Onshore_2033_ZZ00_edition 1.csv": False,
        "d/notes.txt": False,
        "e/CC00_CapacityFactors_Wind_Onshore_2035.csv": True,
    }
    zones = [(zone, WIND) for zone in ("CC00", "BB00", "AA00")]
    required_df = spark.createDataFrame(zones, "zone_name string, technology string")
    listing_df = spark.createDataFrame(
        [(path,) for path in expected_selection], "file_path string"
    )
    catalog_df = select_inputs(build_file_catalog(listing_df), required_df)
    assert (
        dict(catalog_df.select("file_path", "selected").collect()) == expected_selection
    )
    assert_same_rows(
        mapping.find_missing_inputs(required_df, catalog_df).toArrow(),
        [("d", "year", WIND, "BB00, CC00", 2), ("e", "ws", WIND, "AA00, BB00", 2)],
    )


def test_summary_matrix_orders_columns_by_code_then_series_and_keeps_nulls(spark):
    rows = [("FR", "a", 1.0, 2.0), ("DE", "c", 3.0, None), ("DE", "b", 3.0, 4.0)]
    comparison_df = spark.createDataFrame(
        [("s", "pv", *row) for row in rows],
        "scenario string, tech string, code string, series string, x double, y double",
    )
    matrix_df = actuals.summary_matrix(comparison_df, ["y", "x"])
    assert_same_rows(
        matrix_df.select(
            "metric_no", "metric", "column_no", "series", "figure"
        ).toArrow(),
        [(1, "y", 1, "b", 4), (1, "y", 2, "c", None), (1, "y", 3, "a", 2)]
        + [(2, "x", 1, "b", 3), (2, "x", 2, "c", 3), (2, "x", 3, "a", 1)],
    )


def test_swap_report_shows_swapped_shape_pairs_in_sorted_preview(spark):
    def make_input_df(*rows):
        schema = "scenario string, plant_id long, unavailability double"
        return spark.createDataFrame([("s", *row) for row in rows], schema)

    old_df = make_input_df((1, 0.1), (1, 0.1), (2, 0.2), (4, 0.4), (9, None))
    new_df = make_input_df((1, 0.2), (2, 0.1), (3, 0.3), (9, None))
    plant_names = [(1, "w_shape_a"), (2, " W_SHAPE_B"), (9, "pv")]
    plants_df = spark.createDataFrame(plant_names, "plant_id long, plant_name string")
    pairs_df = reconcile.shape_pairs(plants_df)
    report_df = reconcile.swap_report(
        reconcile.swap_outcomes(old_df, new_df, pairs_df), pairs_df, plants_df
    )
    preview_df = reconcile.order_report(report_df, 4).drop("scenario", "name_after")
    assert list(map(tuple, preview_df.collect())) == [
        (1, 9, "pv", "Match", 9, "Match"),
        (2, 1, "w_shape_a", "Different", 2, "Match"),
        (3, 2, " W_SHAPE_B", "Different", 1, "Match"),
        (4, 4, "KWID_4_unbekannt", "Only in OLD", 4, "Only in OLD"),
    ]


def test_bias_correction_trains_on_four_days_and_holds_out_the_fifth(spark):
    linear_rows = [(1, 0.0, 0.1), (1, 0.0, 0.1), (96, 1.0, 0.6), (97, 0.8, 0.4)]
    constant_rows = [(1, 0.5, 0.1), (2, 0.5, 0.2), (120, 0.5, 0.2)]
    rows_by_series = {
        "line": linear_rows,
        "flat": constant_rows,
        "untested": linear_rows[:3],
    }
    residuals_df = spark.createDataFrame(
        [
            ("pv", name, *row, row[1] - row[2])
            for name, rows in rows_by_series.items()
            for row in rows
        ],
        "tech string, series string, hour_no int, modelled double, actual double, residual double",
    )
    assert_same_rows(
        calibration.fit_bias_correction(residuals_df).drop("tech").toArrow(),
        [
            ("line", 3, 1, 0.1, 0.5, 0.4, 0.1),
            ("flat", 2, 1, None, None, 0.3, None),
            ("untested", 3, 0, 0.1, 0.5, None, None),
        ],
    )


def test_dispatch_excess_uses_minimum_unavailability_per_hour(spark):
    key_schema = "scenario string, plant_id long, hour_no int"
    model_input_df = spark.createDataFrame(
        [
            ("s", 1, *row)
            for row in [(1, 0.5), (1, 0.75), (1, None), (2, 0.0), (3, None)]
        ],
        f"{key_schema}, unavailability double",
    )
    valid_rows = [(1, 2030, 10.0, 7.0), (1, 2030, 10.0, 7.0), (2, 2030, 10.0, 10.0)]
    invalid_rows = [
        (3, 2030, 10.0, 1.0),
        (1, None, 10.0, 1.0),
        (1, 2030, 0.0, 1.0),
        (2, 2030, 9.0, None),
    ]
    results_df = spark.createDataFrame(
        [("s", 1, *row) for row in valid_rows + invalid_rows],
        f"{key_schema}, model_year int, capacity_mw double, dispatch_mw double",
    )
    excess_df = audit.dispatch_excess(results_df, audit.hourly_limits(model_input_df))
    assert_same_rows(excess_df.toArrow(), [("s", 1, 2030, 3, 20, 24, 4)])


def test_curtailment_counts_duplicates_and_keeps_unpriced_rows(spark):
    key_schema = "scenario string, model_year int, hour_no int"
    valid_rows = [
        (1, 1, 10.0, 4.0),
        (1, 1, 10.0, 4.0),
        (1, 1, 10.0, 12.0),
        (2, 1, 10.0, 9.0),
    ]
    valid_rows += [
        (3, 1, 10.0, 8.0),
        (1, 2, 5.0, 1.0),
        (1, 3, 5.0, 1.0),
        (1, 4, 0.0, 0.0),
    ]
    invalid_rows = [
        (0, 1, 9.0, 1.0),
        (None, 1, 9.0, 1.0),
        (1, 1, None, 1.0),
        (1, 1, 9.0, None),
    ]
    invalid_rows += [(1, None, 9.0, 1.0), (1, 99, 9.0, 1.0)]
    null_key_rows = [(None, 2030, 1, 1, 8.0, 6.0), ("s", None, 1, 1, 8.0, 6.0)]
    results_df = spark.createDataFrame(
        [("s", 2030, *row) for row in valid_rows + invalid_rows] + null_key_rows,
        f"{key_schema}, plant_id long, available_mw double, dispatch_mw double",
    )
    price_rows = [
        (1, 7, 0.0),
        (1, 7, -5.0),
        (1, 7, 9.0),
        (2, 7, 9.0),
        (3, 7, None),
        (1, None, -1.0),
    ]
    prices_df = spark.createDataFrame(
        [("s", 2030, *row) for row in price_rows] + [(None, 2030, 1, 7, -1.0)],
        f"{key_schema}, region_id long, price double",
    )
    plants_df = spark.createDataFrame(
        [(1, 7), (2, None), (3, 7), (3, 8), (4, 7)], "plant_id long, region_id long"
    )
    expected = [
        (1, 50, 15, 12, 0.3),
        (2, 5, 4, 0, 0.8),
        (3, 10, 8, 4, 0.8),
        (4, 0, 0, 0, None),
    ]
    assert_same_rows(
        margins.curtailment(results_df, prices_df, plants_df).toArrow(),
        [("s", 2030, *row) for row in expected] + [(None, 2030, 1, 8, 2, 0, 0.25)],
    )
    unpriced_df = margins.curtailment(results_df, prices_df.limit(0), plants_df)
    assert [row["unused_surplus_mwh"] for row in unpriced_df.collect()] == [0] * 5
    assert margins.curtailment(results_df.limit(0), prices_df, plants_df).isEmpty()
