"""Tests for price, profit and lifetime statistics operators against hand-calculated results."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.brute_force import LifetimeDistribution
from tests.support.compare import assert_same_rows, frame, collect_rows
from windtally.operators import (
    convolution,
    distributions,
    lifetime,
    prices,
    profit,
    reconcile,
    similarity,
)

HOUR_SCHEMA = "scenario string, region_id bigint, model_year int, hour_no int"
POOL_SCHEMA = "plant_id bigint, scenario string, model_year int, profit_per_kw double"


def totals(spark, *values):
    return frame(
        spark, "key string, total double", [("k", float(value)) for value in values]
    )


def test_weekly_resampling_splits_at_year_boundary(spark):
    schema = (
        "scenario string, region_name string, model_year int, hour_no int, price double"
    )
    rows = [
        ("s", "r", 2022, 8760, 7.0),
        ("s", "r", 2023, 24, 1.0),
        ("s", "r", 2023, 25, None),
    ]
    weekly_df = prices.resample_prices(frame(spark, schema, rows)).filter(
        "grain = 'week'"
    )
    assert_same_rows(
        weekly_df.select("model_year", "period_start", "period_no", "mean_price"),
        [
            (2022, date(2022, 12, 26), 1, 7.0),
            (2023, date(2022, 12, 26), 1, 1.0),
            (2023, date(2023, 1, 2), 2, None),
        ],
    )


def test_price_coupling_is_transitive_over_long_chain(spark):
    # Each region shares one hour with the next. Region 0 is isolated: its price does not match
    # any other region's in at least half of their shared hours.
    chain = [
        ("s", 20 - n, 2030, hour, 5.0) for n in range(12) for hour in (n + 1, n + 2)
    ]
    isolated = [("s", 0, 2030, 1, 6.0), ("s", 0, 2030, 1, 7.0)]
    groups_df = similarity.find_price_coupling_groups(
        frame(spark, f"{HOUR_SCHEMA}, price double", chain + isolated)
    )
    expected = [(region, 9, 12) for region in range(9, 21)] + [(0, 0, 1)]
    assert_same_rows(groups_df.select("region_id", "group_id", "group_size"), expected)


def test_plant_profits(spark):
    price_rows = [(1, 30.0), (3, 10.0), (3, 20.0), (3, None)]
    plants = {
        "half goes to even": [(1, 2.0, 100.0), (2, 2.0, 50.0)],
        "no capacity": [(1, 0.0, 100.0)],
        "never priced": [(2, 2.0, 100.0), (None, 4.0, 100.0)],
        "repeats multiply": [(3, 1.0, 100.0), (2, 5.0, 100.0)],
    }
    dispatch_df = frame(
        spark,
        f"{HOUR_SCHEMA}, capacity_mw double, dispatch_mw double, var_cost double, plant_id string",
        [
            ("s", 1, 2030, *row, -5.0, plant_id)
            for plant_id, rows in plants.items()
            for row in rows
        ],
    )
    prices_df = frame(
        spark,
        f"{HOUR_SCHEMA}, final_price double",
        [("s", 1, 2030, *row) for row in price_rows],
    )
    assert_same_rows(
        profit.plant_profits(dispatch_df, prices_df).drop("scenario", "model_year"),
        [
            ("half goes to even", 2500.0, 2.0, 1.2),
            ("no capacity", 2500.0, 0.0, None),
            ("never priced", 0.0, 3.0, 0.0),
            ("repeats multiply", 2000.0, 2.0, 1.0),
        ],
    )


def test_plant_profits_avoids_join_explosion_when_both_sides_are_skewed(spark):
    keys = {
        "scenario": "s",
        "region_id": 1,
        "model_year": 2030,
        "hour_no": 1,
        "plant_id": 1,
    }
    measures = {
        "capacity_mw": 2.0,
        "dispatch_mw": 1.0,
        "var_cost": -1.0,
        "final_price": 3.0,
    }
    skewed_df = spark.range(2_000_000).withColumns(
        {k: F.lit(v) for k, v in (keys | measures).items()}
    )
    assert (
        profit.plant_profits(skewed_df, skewed_df).first()["margin_sum"]
        == 2 * 2_000_000**2
    )


def test_fleet_mean_rounds_half_to_even(spark):
    rows = [(2032, "pv_2033", 0.1), (2032, "csp_2033", 0.2), (2032, "pv_2033", None)]
    rows += [(2032, "wind_on", 0.2), (2032, "wind_on", 0.3), (2033, "wind_on", None)]
    plants_df = frame(
        spark, "model_year int, technology string, profit_per_kw double", rows
    )
    profits_df = plants_df.withColumns(
        {"scenario": F.lit("s"), "region_name": F.lit("R")}
    )
    assert_same_rows(
        profit.fleet_profits(profits_df).select(
            "fleet", "shape", "n_plants", "profit_per_kw"
        ),
        [
            ("R_pv", None, 3, 0.2),
            ("R_wind_on", "a", 2, 0.2),
            ("R_wind_on", "b", 1, None),
        ],
    )


def test_bootstrap_draws_depend_on_seed_not_row_order_or_partitioning(spark):
    rows = [
        (n % 3, f"s{n % 7}", 2023 + n, n / 10 if n % 5 else None) for n in range(60)
    ]

    def collect_draws(pool_df, seed):
        config = lifetime.SamplingConfig(life_time=2, n_paths=40, seed=seed)
        return set(collect_rows(lifetime.bootstrap_draws(pool_df, "plant_id", config)))

    baseline = collect_draws(frame(spark, POOL_SCHEMA, rows), seed=1)
    assert len(baseline) == 3 * 40 * 3
    assert (
        collect_draws(frame(spark, POOL_SCHEMA, rows[::-1]).repartition(5), seed=1)
        == baseline
    )
    assert collect_draws(frame(spark, POOL_SCHEMA, rows), seed=2) != baseline


def test_sampling_config_rejects_zero_paths():
    with pytest.raises(ValueError, match="at least one path"):
        lifetime.SamplingConfig(n_paths=0)


def test_ecdf_assigns_distinct_probabilities_to_ties(spark):
    ecdf_df = lifetime.ecdf(totals(spark, 4, 1, 3, 1), "key", 4).select(
        "total", "probability"
    )
    assert_same_rows(ecdf_df, [(1.0, 0.25), (1.0, 0.5), (3.0, 0.75), (4.0, 1.0)])


@pytest.mark.parametrize(
    ("values", "first_edge", "counts"),
    [
        ((105, 110, 131), 100, [1, 1, 0, 1, 0]),
        ((120,), 100, [0, 0, 1]),
        ((-75, -70), -100, [0, 0, 1, 1]),
    ],
)
def test_histogram_bin_edges(spark, values, first_edge, counts):
    bins_df = distributions.histogram(totals(spark, *values), "key").select(
        "bin_start", "n_paths"
    )
    assert_same_rows(
        bins_df, [(first_edge + 10 * n, count) for n, count in enumerate(counts)]
    )


@pytest.mark.parametrize(
    ("values", "box"),
    [
        ((1, 2, 3, 4, 100), (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)),
        ((0.1, 0.1, 0.2, 0.3, 0.6), (5, 0.1, 0.2, 0.3, 0.1, 0.6, 0)),
        ((0, 0, 0, 10), (4, 0.0, 0.0, 2.5, 0.0, 2.5, 1)),
    ],
    ids=["outlier", "on the limit", "whisker at the box"],
)
def test_box_plot_statistics(spark, values, box):
    totals_df = totals(spark, *values)
    assert_same_rows(distributions.box_stats(totals_df, "key", "total"), [("k", *box)])
    assert_same_rows(distributions.path_box_stats(totals_df, "key"), [("k", *box)])


def test_exact_percentiles_handle_extreme_outlier(spark):
    pool_df = frame(
        spark, POOL_SCHEMA, [(1, "s", 1, 5.0), (2, "s", 1, -0.1), (2, "t", 1, 1e9)]
    )
    result_df = convolution.exact_lifetime_percentiles(pool_df, "plant_id", 21)
    expected = [(1, percent, 105.0) for percent in range(1, 100)]
    for percent in range(1, 100):
        cdf = (sum(math.comb(21, k) for k in range(n + 1)) / 2**21 for n in range(22))
        n_outliers = next(
            n for n, probability in enumerate(cdf) if probability >= percent / 100
        )
        expected.append((2, percent, n_outliers * 1e9 - (21 - n_outliers) * 0.1))
    assert_same_rows(result_df, expected)


def test_double_swap_restores_ids_and_reconciles_with_original(spark):
    rows = [(1, 0.5), (2, None), (3, 0.1), (3, 0.1)]
    original_df = frame(spark, "plant_id bigint, unavailability double", rows)
    pairs_df = frame(spark, "a_plant_id bigint, b_plant_id bigint", [(1, 2), (8, 9)])
    swapped_df = reconcile.swap_ids(original_df, pairs_df)
    assert_same_rows(reconcile.swap_ids(swapped_df, pairs_df), rows)
    old_df, new_df = (
        df.withColumn("scenario", F.lit("s")) for df in (original_df, swapped_df)
    )
    assert_same_rows(
        reconcile.swap_outcomes(old_df, new_df, pairs_df).drop("scenario"),
        [(1, "Different", "Match"), (2, "Different", "Match"), (3, "Match", "Match")],
    )


def _exact_percentiles(spark, pools: dict, **options):
    rows = [
        (plant_id, "s", 1, value)
        for plant_id, values in pools.items()
        for value in values
    ]
    return convolution.exact_lifetime_percentiles(
        frame(spark, POOL_SCHEMA, rows), "plant_id", 21, **options
    )


def _expected_percentile_rows(
    plant_id: int, pool: list[float], scale: float = 1
) -> list[tuple]:
    distribution = LifetimeDistribution(pool)
    cdf = distribution.at_most(distribution.totals)
    return [
        (plant_id, p, distribution.totals[cdf >= p / 100 - 1e-9][0] * scale)
        for p in range(1, 100)
    ]


def test_exact_percentiles_handle_wide_and_narrow_pools_together(spark):
    result_df = _exact_percentiles(
        spark, {1: [5.0], 2: [1500.0 * n for n in range(230)]}
    )
    expected_wide = _expected_percentile_rows(
        2, [n / 10 for n in range(230)], scale=15_000
    )
    assert_same_rows(result_df, _expected_percentile_rows(1, [5.0]) + expected_wide)


def test_blockwise_percentiles_match_reference_for_pools_exceeding_task_limit(spark):
    pools = {1: [5.0, 5.1], 2: [-20.3, 0.0, 0.0, 0.1, 17.7, 40.0], 3: [1.0, 1.2, 90.0]}
    expected = [
        row
        for plant_id, pool in pools.items()
        for row in _expected_percentile_rows(plant_id, pool)
    ]
    assert_same_rows(_exact_percentiles(spark, pools, outcomes_per_task=2048), expected)
