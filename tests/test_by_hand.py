"""End-to-end job tests on a tiny study, checked against hand-calculated results.

The study has nulls, duplicate rows and ties. Its 2030 final prices for region North are:

========  ======  =======  ======  =========
scenario  hour 1  hour 2   hour 3  hour 4
========  ======  =======  ======  =========
a         20      30, 30   null    no factor
b         20, 40  -10
========  ======  =======  ======  =========

Plants 1 and 2 earn 0.1 and 0.2 per kW in scenario a, and both earn 0.1 in scenario b.
"""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_same_rows
from tests.support.studies import START, zone_mapping_entry, write_study
from windtally.catalog import all_jobs

WIND, SOLAR = "Wind_Onshore", "LFSolarPV"
ANNUITY_FACTOR = sum(1.08**-age for age in range(21))

# Job name -> (filter condition, selected columns, expected rows).
CASES = {
    "hourly_prices": (
        "true",
        "scenario hour_no final_price",
        [("a", 1, 20), ("a", 2, 30), ("a", 2, 30), ("a", 3, None)]
        + [("b", 1, 20), ("b", 1, 40), ("b", 2, -10)],
    ),
    "yearly_prices": (
        "true",
        "scenario region_name n_prices mean_price",
        [("a", "North", 3, 80 / 3), ("b", "North", 3, 50 / 3)],
    ),
    "yearly_price_matrix": (
        "true",
        "scenario y2029 y2030",
        [("a", None, 80 / 3), ("b", None, 50 / 3)],
    ),
    "price_summary": (
        "scenario = 'a'",
        "n_prices mean_price variance_price median_price max_price min_price",
        [(4, 18, 4 * 12**2 / 3, 18, 30, 6)],
    ),
    "hourly_margins": (
        "scenario = 'a' AND plant_id = 1",
        "hour_no final_price margin",
        [(1, 20, 20), (2, 30, 40), (2, 30, 40), (3, None, None), (4, None, None)],
    ),
    "unpriced_hours": (
        "true",
        "plant_id hour_no reason",
        [(1, 3, "null_price"), (1, 4, "no_price_row")],
    ),
    "plant_profitability": (
        "true",
        "scenario plant_id region_name margin_sum profit_per_kw",
        [("a", 1, "North", 100, 0.1), ("a", 2, "North", 200, 0.2)]
        + [("b", 1, "North", 80, 0.1), ("b", 2, "North", 100, 0.1)],
    ),
    "capture_prices": (
        "scenario = 'a'",
        "plant_id energy_mwh capture_price base_price value_factor",
        [(1, 6, 80 / 3, 80 / 3, 1), (2, 20, 20, 80 / 3, 0.75)],
    ),
    "peak_margin_share": (
        "true",
        "plant_id n_rows n_peak margin_sum peak_margin peak_threshold peak_share",
        [(1, 5, 1, 180, 60, 60, 1 / 3), (2, 5, 1, 300, 100, 100, 1 / 3)],
    ),
    "curtailed_energy": (
        "plant_id = 2",
        "scenario available_mwh unused_mwh unused_surplus_mwh unused_share",
        [("a", 10, 0, 0, 0), ("b", 10, 6, 4, 0.6)],
    ),
    "shape_b_uplift": (
        "true",
        "a_plant_id b_plant_id n_scenarios n_b_ahead mean_profit_b min_uplift max_uplift",
        [(1, 2, 2, 1, 0.15, 0, 0.1)],
    ),
    "profit_rollup": (
        "scenario = 'a'",
        "grain region_name tech n_plants profit_per_kw",
        [
            ("region_tech", "North", "wind_on", 2, 0.15),
            ("region", "North", "ALL", 2, 0.15),
        ]
        + [("tech", "ALL", "wind_on", 2, 0.15), ("total", "ALL", "ALL", 2, 0.15)],
    ),
    "scenario_npv": (
        "scenario = 'a' AND plant_id = 2",
        "start_year years_covered npv",
        [
            (2025, 16, 0.2 * sum(1.08**-age for age in range(5, 21))),
            (2030, 21, 0.2 * ANNUITY_FACTOR),
        ],
    ),
    "profit_weather_ranking": (
        "true",
        "plant_id scenario position probability shortfall",
        [
            (1, "a", 1, 0.5, 0),
            (1, "b", 2, 1, 0),
            (2, "b", 1, 0.5, 0.1),
            (2, "a", 2, 1, 0),
        ],
    ),
    "peak_price_hours": (
        "true",
        "position scenario hour_no final_price",
        [(1, "b", 1, 40), (2, "a", 2, 30), (3, "a", 1, 20), (4, "b", 2, -10)],
    ),
    "hourly_price_bands": (
        "true",
        "hour_no n_scenarios mean_price p10 p50 p90",
        [(1, 2, 25, 21, 25, 29), (2, 2, 10, -6, 10, 26)],
    ),
    "run_completeness": (
        "scenario = 'a'",
        "region_id n_rows hours_present hours_repeated hours_missing longest_gap",
        [(1, 5, 4, 1, 8756, 8756), (2, 0, 0, 0, 8760, 8760)],
    ),
    "rerun_price_changes": (
        "true",
        "scenario hours_rerun hours_changed max_abs_shift",
        [("a", 1, 0, 0), ("b", 1, 1, 10)],
    ),
    "approx_result_coverage": (
        "true",
        "scenario n_rows approx_plants approx_plant_hours",
        [("a", 7, 3, 6), ("b", 3, 2, 3)],
    ),
    "plant_id_audit": (
        "true",
        "plant_id in_plants map_rows input_rows result_rows result_scenarios",
        [(1, True, 2, 7, 5, 2), (2, True, 1, 1, 4, 2), (9, False, 0, 0, 1, 1)],
    ),
    "model_input_changes": (
        "true",
        "plant_id hour_no change_kind old_value new_value delta",
        [(1, 1, "changed", 0.5, 0.25, -0.25), (1, 3, "removed", 0.1, None, None)]
        + [(1, 4, "added", None, 0.2, None)],
    ),
    "plant_registry": (
        "true",
        "plant_id registry_name times_listed distinct_plants",
        [(1, "de00_2033_de00_shape_a", 2, 2), (2, None, 1, 2)],
    ),
    "required_zone_series": (
        "true",
        "zone_name technology n_regions",
        [("DE00", WIND, 2)],
    ),
    "low_wind_spells": (
        "region_name = 'North'",
        "scenario first_hour last_hour n_hours mean_unavailability",
        [("a", 2, 7, 6, 0.95)],
    ),
    "zone_profile_correlation": (
        "true",
        "zone_a zone_b n_points correlation",
        [("DE00", "FR00", 2, -1), ("DE00", "PL00", 2, None), ("FR00", "PL00", 2, None)],
    ),
    "actuals_series_matches": (
        "true",
        "series zone_name",
        [("01_DE", "DE00"), ("01_DE", "DE01")],
    ),
    "actuals_vs_scenario": (
        "true",
        "zone_name model_sum actual_sum sum_diff model_mean actual_mean"
        " model_variance actual_variance",
        [("DE01", 1.4, 0.9, 0.5, 0.7, 0.3, 0.02, 0.03)],
    ),
    "actuals_vs_ensemble": (
        "true",
        "zone_name model_sum sum_diff model_mean model_variance",
        [("DE01", 1.5, 0.6, 0.5, 0.03)],
    ),
    "full_load_hours": (
        "true",
        "model_hours actual_hours hours_diff",
        [(8758.6, 8759.1, -0.5)],
    ),
    "stream_daily_prices": (
        "price_date = DATE '2030-01-01'",
        "scenario n_prices mean_price min_price max_price",
        [("a", 3, 80 / 3, 20, 30), ("b", 3, 50 / 3, -10, 40)],
    ),
    "ensemble_mean_profiles": (
        "zone_name = 'DE01'",
        "hour_no n_scenarios mean_unavailability",
        [(1, 2, 0.6), (2, 2, 0.6), (3, 1, 0.3)],
    ),
    "model_input_key_sets": (
        "true",
        "plant_id in_old in_new",
        [(1, True, True), (2, True, False)],
    ),
}


def _build_input_tables() -> dict:
    def price_row(scenario, hour, value, run_id=1):
        markup = 4.0 if hour == 1 else 0.0
        return (scenario, 1, 1, run_id, 2030, hour, value, markup, 0.0, START)

    def dispatch_row(scenario, plant_id, hour, dispatch_mw):
        keys = {
            "scenario": scenario,
            "plant_id": plant_id,
            "model_year": 2030,
            "hour_no": hour,
        }
        defaults = {
            "capacity_mw": 1.0,
            "available_mw": 5.0,
            "var_cost": -10.0,
            "written_at": START,
        }
        return keys | defaults | {"dispatch_mw": dispatch_mw}

    def series_rows(zone, technology, year, scenario, cells):
        return [
            (zone, technology, year, scenario, *cell)
            for cell in enumerate(cells.split(), 1)
        ]

    def plant_map_row(row_no, plant_id, shape, zone):
        return {
            "row_no": row_no,
            "plant_id": plant_id,
            "shapetype": shape,
            "price_zone": zone,
        }

    prices = [
        ("a", 1, 6),
        ("a", 2, 30),
        ("a", 2, 30, 2),
        ("a", 3, math.nan),
        ("a", 4, 6),
    ]
    prices += [("b", 1, 6), ("b", 1, 16, 2), ("b", 2, -10)]
    dispatch = (
        [("a", 1, hour, 2) for hour in (1, 2, 3, 4)]
        + [("a", 2, 1, 10)] * 2
        + [("a", 9, 1, 1)]
    )
    dispatch += [("b", 1, 1, 2), ("b", 2, 1, 3), ("b", 2, 2, 1), ("b", None, 1, 7)]
    inputs = [
        ("old", 1, 1, 0.25),
        ("old_beta", 1, 1, 0.5),
        ("new", 1, 1, 0.25),
        ("old", 1, 2, None),
    ]
    inputs += [
        ("new", 1, 2, math.nan),
        ("old", 1, 3, 0.1),
        ("new", 1, 4, 0.2),
        ("old", 2, 1, 0.3),
    ]
    actuals = enumerate(["99", "0.2", "0.2", "0.5", "n/a"])
    return {
        "market_regions": [
            (
                1,
                "North",
                [
                    zone_mapping_entry(WIND, ["DE00"]),
                    zone_mapping_entry(SOLAR, ["DE00"], plant=None),
                ],
            ),
            (2, "South", [zone_mapping_entry(WIND, ["DE00", "DE00", None])]),
        ],
        "plants": [
            (n, f"wind_on_2033_DE00_shape_{shape}", 1, True)
            for n, shape in enumerate("ab", 1)
        ],
        "plant_map": [
            plant_map_row(1, 1, "b", "X"),
            plant_map_row(2, 1, " A", "DE00"),
            plant_map_row(3, 2, "a", None),
        ],
        "low_cut_factors": [
            (0, 0, 2030, hour, factor)
            for hour, factor in ((1, 2.0), (2, 1.0), (3, 1.0))
        ],
        "region_results": [price_row(*row) for row in prices],
        "plant_results": [dispatch_row(*row) for row in dispatch],
        "model_inputs": [(vintage, "a", 1, *rest, None) for vintage, *rest in inputs],
        "actual_vectors": [("a", "PV_Vektor", "01_DE", *cell) for cell in actuals],
        "capacity_factors": [
            *series_rows(
                "DE00", WIND, 2033, "a", "0.5 0.1 0 0.1 0 0.1 0 bad 0 0 0 0 0"
            ),
            *series_rows("FR00", WIND, 2033, "a", "0.2 0.3 bad"),
            *series_rows("PL00", WIND, 2033, "a", "0.4 0.4"),
            *series_rows("DE00", SOLAR, 2025, "a", "1 1"),
            *series_rows("DE01", SOLAR, 2025, "a", "0.2 0.4 bad"),
            *series_rows("DE01", SOLAR, 2025, "b", "0.6 0.4 0.7"),
        ],
    }


@pytest.fixture(scope="module")
def tiny_study(spark, tmp_path_factory) -> str:
    return write_study(tmp_path_factory.mktemp("by_hand"), **_build_input_tables())


@pytest.fixture(scope="module")
def results(spark, tiny_study):
    def run_job(name: str):
        condition, columns, _ = CASES[name]
        return (
            all_jobs()[name](spark, tiny_study)
            .filter(condition)
            .select(*columns.split())
            .toArrow()
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_calculated_result(results, name):
    assert_same_rows(results[name].result(), CASES[name][2])


def test_price_preview_is_sorted_by_hour_then_scenario(spark, tiny_study):
    rows = all_jobs()["hourly_price_preview"](spark, tiny_study).collect()
    assert [
        f"{row.hour_no}{row.scenario}" for row in rows
    ] == "1a 1b 1b 2a 2a 2b 3a".split()


def test_coverage_gaps_are_classified_by_type(spark, tmp_path):
    cells = [
        (WIND, "full", "0.5"),
        (WIND, "unreadable", "bad"),
        (SOLAR, "sun only", "0.5"),
    ]
    plant_defaults = {"region_name": "North", "shapetype": "shape_a"}
    data_dir = write_study(
        tmp_path,
        capacity_factors=[
            ("DE00", tech, 2033, scenario, 1, value) for tech, scenario, value in cells
        ],
        market_regions=[(1, "North", [zone_mapping_entry(WIND, ["DE00"])])],
        plant_map=[
            plant_defaults | {"row_no": plant_id, "plant_id": plant_id, "tech": tech}
            for plant_id, tech in enumerate(["wind_on", "wind_off"], start=1)
        ],
        transfer_curves=[],
    )
    gaps_df = all_jobs()["profile_coverage_gaps"](spark, data_dir)
    expected = [(1, "unreadable", "no_values"), (1, "sun only", "no_scenario")]
    expected += [(2, scenario, "no_series") for _, scenario, _ in cells]
    assert_same_rows(gaps_df.select("plant_id", "scenario", "gap"), expected)
