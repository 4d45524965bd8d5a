"""Test bootstrapped lifetime profits against their exact distribution."""

import shutil
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support.brute_force import LifetimeDistribution
from tests.support.compare import (
    assert_same_rows,
    list_data_files,
    read_report,
    read_stored_table,
    run_job_sql,
)
from tests.support.runs import AWKWARD, parametrize_runs
from windtally.catalog import all_jobs

N_PATHS = 10_000


def _load_profit_pools(run, key="plant_id") -> dict:
    source = "fleet_profitability" if key == "fleet" else "plant_profitability"
    pools = defaultdict(list)
    for row in run_job_sql(source, run.data_dir).to_pylist():
        pools[row[key]].append(row["profit_per_kw"])
    assert set(run.result[key].to_pylist()) == set(pools)
    return pools


@parametrize_runs("plant_lifetime_distribution", "fleet_lifetime_distribution")
def test_sampled_distribution_approximates_exact_distribution(run):
    key = run.result.column_names[0]
    pools = _load_profit_pools(run, key)
    for target, curve in run.frame.sort_values("position").groupby(key):
        dist = LifetimeDistribution(pools[target])
        totals = curve["total"].to_numpy()
        assert curve["position"].tolist() == list(range(1, N_PATHS + 1))
        assert (curve["probability"] == curve["position"] / N_PATHS).all()
        assert (np.diff(totals) >= 0).all() and dist.is_possible(totals)
        empirical_cdf = totals.searchsorted(dist.totals + 1e-6) / N_PATHS
        assert np.abs(empirical_cdf - dist.at_most(dist.totals)).max() < 0.03


@parametrize_runs("plant_lifetime_distribution")
def test_distribution_job_also_writes_discounted_profits(run, spark):
    columns = ["scenario", "model_year", "plant_id", "shape", "discounted_profit"]
    expected = run_job_sql("discounted_profits", run.data_dir).to_pylist()
    assert_same_rows(
        spark.read.parquet(f"{run.out_dir}/discounted_plant_profits").select(columns),
        [
            [row[name] for name in columns]
            for row in expected
            if row["start_year"] == 2025
        ],
    )


@parametrize_runs("bootstrap_paths")
def test_bootstrap_paths_sample_uniformly_from_pool(run):
    pools = _load_profit_pools(run)
    for plant_id, paths in run.frame.groupby("plant_id"):
        draws = np.stack(paths["profits"].tolist())
        assert draws.shape == (N_PATHS, 21) and paths["path_id"].nunique() == N_PATHS
        assert np.allclose(paths["total"], np.nansum(draws, axis=1))
        values, counts = np.unique(draws, return_counts=True)
        sample_freqs = {
            None if np.isnan(v) else v: n / draws.size for v, n in zip(values, counts)
        }
        pool_freqs = {
            v: n / len(pools[plant_id]) for v, n in Counter(pools[plant_id]).items()
        }
        assert sample_freqs == pytest.approx(pool_freqs, abs=0.01)


@parametrize_runs("lifetime_histogram")
def test_histogram_matches_exact_distribution(run):
    pools = _load_profit_pools(run)
    for plant_id, bins in run.frame.sort_values("bin_start").groupby("plant_id"):
        assert bins["bin_start"].iloc[0] % 100 == 0 and bins["n_paths"].sum() == N_PATHS
        assert (np.diff(bins["bin_start"]) == 10).all()
        exact_cdf = LifetimeDistribution(pools[plant_id]).below(bins["bin_end"])
        assert np.abs(bins["n_paths"].cumsum() / N_PATHS - exact_cdf).max() < 0.03


@parametrize_runs("lifetime_box_stats")
def test_box_stats_match_exact_distribution(run):
    pools = _load_profit_pools(run)
    for box in run.frame.itertuples():
        dist = LifetimeDistribution(pools[box.plant_id])
        for level, quartile in ((0.25, box.q1), (0.5, box.median), (0.75, box.q3)):
            assert dist.below(quartile) - 0.03 <= level <= dist.at_most(quartile) + 0.03
        outlier_prob = dist.below(box.whisker_low) + 1 - dist.at_most(box.whisker_high)
        assert (
            box.n_paths == N_PATHS
            and abs(box.n_outliers / N_PATHS - outlier_prob) < 0.03
        )


@parametrize_runs("lifetime_exact_percentiles")
def test_exact_percentiles_match_direct_convolution(run):
    expected = []
    for plant_id, pool in _load_profit_pools(run).items():
        dist = LifetimeDistribution(pool)
        cdf = dist.at_most(dist.totals)
        expected += [
            (plant_id, p, dist.totals[cdf >= p / 100 - 1e-9][0]) for p in range(1, 100)
        ]
    assert_same_rows(run.result, expected)


@parametrize_runs("lifetime_npv_risk")
def test_npv_matches_larger_independent_sample(run):
    pools = _load_profit_pools(run, "fleet")
    discount_factors = 1.08 ** -np.arange(21.0)
    for row in run.frame.itertuples():
        pool = np.array([profit or 0 for profit in pools[row.fleet]])
        assert row.pool_size == len(pool)
        assert row.expected_npv == pytest.approx(pool.mean() * discount_factors.sum())
        npvs = np.random.default_rng(1).choice(pool, (100_000, 21)) @ discount_factors
        for level, quantile in (
            (0.05, row.npv_p05),
            (0.5, row.npv_p50),
            (0.95, row.npv_p95),
        ):
            assert (npvs < quantile - 1e-9).mean() <= level + 0.03
            assert (npvs <= quantile + 1e-9).mean() >= level - 0.03


@parametrize_runs("target_lifetime_report")
def test_report_includes_every_target_in_plant_map(run):
    pools = defaultdict(list)
    for kind, key in (("plant", "plant_id"), ("fleet", "fleet")):
        for row in run_job_sql(f"{kind}_profitability", run.data_dir).to_pylist():
            pools[kind, str(row[key])].append(row["profit_per_kw"])
    plant_map = read_stored_table(run.data_dir, "plant_map.parquet").to_pylist()
    targets = {
        ("plant", str(row["plant_id"]))
        for row in plant_map
        if row["plant_id"] is not None
    }
    region_techs = [(row["region_name"], row["tech"]) for row in plant_map]
    targets |= {("fleet", "_".join(pair)) for pair in region_techs if None not in pair}
    expected = [(*t, "ok" if pools[t] else "no_data", len(pools[t])) for t in targets]
    assert_same_rows(run.result.select(range(4)), expected)
    for row in run.result.to_pylist():
        percentiles = {level: row[f"total_p{level:02d}"] for level in (5, 50, 95)}
        if pool := pools[row["kind"], row["target"]]:
            dist = LifetimeDistribution(pool)
            assert all(
                dist.below(x) - 0.03 <= p / 100 <= dist.at_most(x) + 0.03
                for p, x in percentiles.items()
            )
        else:
            assert set(percentiles.values()) == {None}
    missing = {
        tuple(row.values()) for row in read_report(run.out_dir, "targets_without_data")
    }
    stored = read_stored_table(run.out_dir, "target_lifetime_distribution").to_pandas()
    assert missing == {t for t in targets if not pools[t]}
    assert stored.value_counts(["kind", "target"]).to_dict() == dict.fromkeys(
        targets - missing, N_PATHS
    )


@parametrize_runs(
    "plant_lifetime_distribution", "fleet_lifetime_distribution", on=[AWKWARD]
)
def test_single_target_run_reproduces_full_run_samples(run, spark):
    key = run.result.column_names[0]
    target = max(run.result[key].to_pylist())
    expected = run.frame[run.frame[key] == target].sort_values("position")
    target_filter = {"fleets" if key == "fleet" else "plants": [target]}
    assert_same_rows(
        all_jobs()[run.job](spark, run.data_dir, **target_filter),
        expected.itertuples(index=False),
    )
    (row,) = all_jobs()["target_lifetime_report"](
        spark, run.data_dir, **target_filter
    ).collect()
    assert row[4:] == tuple(expected["total"].iloc[[499, 4999, 9499]])


@parametrize_runs(
    "plant_lifetime_distribution",
    "fleet_lifetime_distribution",
    "discounted_profits",
    on=[AWKWARD],
)
def test_single_target_run_preserves_other_partitions(run, spark, out_dir):
    key, option = (
        ("fleet", "fleets") if run.job.startswith("fleet") else ("plant_id", "plants")
    )
    target = max(run.result[key].to_pylist())
    shutil.copytree(run.out_dir, out_dir)
    before = list_data_files(out_dir)
    options = {"out_dir": out_dir, option: [target], "rate": 0.5}
    if run.job != "discounted_profits":
        options |= {"profits_dir": out_dir, "n_paths": 7}
    rerun_df = all_jobs()[run.job](spark, run.data_dir, **options)
    assert_same_rows(rerun_df.select(key).distinct(), [(target,)])
    assert {path.parent.name for path in before ^ list_data_files(out_dir)} == {
        f"{key}={target}"
    }
    unchanged = {path.parent.name for path in before & list_data_files(out_dir)}
    assert (
        sum(name.startswith(key) for name in unchanged)
        == run.frame[key].nunique() - 1
        > 0
    )


@parametrize_runs("lifetime_results_upsert")
def test_upsert_keeps_latest_run_with_data_per_target(run):
    plant_ids = set(
        read_stored_table(run.data_dir, "plant_map.parquet")["plant_id"]
        .drop_null()
        .to_pylist()
    )
    observed_years = set(map(str, range(1987, 2019)))
    run1_pools = defaultdict(list)
    run2_pools = defaultdict(list)
    for kind, key in (("plant", "plant_id"), ("fleet", "fleet")):
        for row in run_job_sql(f"{kind}_profitability", run.data_dir).to_pylist():
            for year in (2025, 2030):
                run1_pools[kind, str(row[key]), year].append(row["profit_per_kw"])
            if row[key] in plant_ids and row["scenario"] in observed_years:
                run2_pools[kind, str(row[key]), 2030].append(row["profit_per_kw"])
    pools = run1_pools | run2_pools
    expected = [
        (*k, 1 + (k in run2_pools), len(pool), N_PATHS) for k, pool in pools.items()
    ]
    assert_same_rows(run.result.select(range(6)), expected)
    for row in run.frame.itertuples(index=False):
        dist = LifetimeDistribution(pools[row[:3]])
        for level, total in zip((0.05, 0.5, 0.95), row[6:], strict=True):
            assert dist.below(total) - 0.03 <= level <= dist.at_most(total) + 0.03
    missing = {
        int(row["target"]) for row in read_report(run.out_dir, "targets_without_data")
    }
    assert missing == plant_ids - {int(target) for _, target, _ in run2_pools}


@parametrize_runs("lifetime_results_upsert", on=[AWKWARD])
def test_upsert_is_idempotent_and_overwrites_only_affected_partitions(
    run, spark, out_dir
):
    plant_id = run.frame.query("kind == 'plant'")["target"].min()
    shutil.copytree(run.out_dir, out_dir)
    table_path = f"{out_dir}/lifetime_results"
    results = []
    before = list_data_files(table_path)
    options = {
        "plants": [int(plant_id), -1],
        "scenarios": ["007"],
        "life_time": 3,
        "run_no": 3,
    }
    for _ in range(2):
        summary_df = all_jobs()[run.job](
            spark, run.data_dir, out_dir=out_dir, **options
        )
        results.append(summary_df.toArrow())
    assert_same_rows(*results)
    changed = {path.parts[-4:-1] for path in before ^ list_data_files(table_path)}
    assert changed == {("kind=plant", f"target={plant_id}", "start_year=2030")}
    assert results[0]["run_no"].to_pylist().count(3) == 1 and len(results[0]) == len(
        run.result
    )
    assert read_report(out_dir, "targets_without_data") == [
        {"kind": "plant", "target": "-1"}
    ]
