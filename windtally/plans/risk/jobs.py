"""Risk analysis jobs. See ``windtally.operators.lifetime`` for how lifetimes are sampled.

``profits_dir`` is the ``out_dir`` of a job that wrote the profits. Passing it avoids recomputing
them from the hourly results. ``plants`` or ``fleets`` restrict a job to a subset of targets, each
of which gets the same samples as in a full run. Results are partitioned by start year and target,
so a filtered run does not overwrite the results of other targets.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.functions.labels import fleet_key
from windtally.operators import convolution, distributions, lifetime, profit
from windtally.operators.lifetime import SamplingConfig
from windtally.operators.tidy import filter_scenarios, filter_not_null
from windtally.plans.profit.jobs import FLEET_PROFITS, PLANT_PROFITS
from windtally.plans.risk.targets import (
    TARGET_COLUMNS,
    TARGET_KEYS,
    LifetimeStore,
    TargetPools,
)
from windtally.plans.study_data import StudyData
from windtally.runtime.scratch import materialize
from windtally.sinks.output import Output
from windtally.sinks.tables import Spread
from windtally.sources.tables import create_string_df
from windtally.study import (
    DISCOUNT_RATE,
    LIFE_TIME,
    N_PATHS,
    OBSERVED_SCENARIOS,
    START_YEARS,
    Scenarios,
)

Plants = Sequence[int] | None
Fleets = Sequence[str] | None


def discounted_profits(
    spark: SparkSession,
    data_dir: str,
    *,
    profits_dir: str | None = None,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    plants: Plants = None,
    start_years: Sequence[int] = START_YEARS,
    rate: float = DISCOUNT_RATE,
) -> DataFrame:
    """Write the plant profits of all scenarios to one table, discounted to each start year."""
    profits = _load_plant_profits(
        StudyData(spark, data_dir, scenarios), profits_dir, plants
    )
    relabelled = profit.relabel_shape_by_year(profits, "technology")
    discounted = profit.discount_profits(relabelled, start_years, rate).select(
        "start_year",
        "scenario",
        "model_year",
        "plant_id",
        fleet_key(F.col("technology"), F.col("region_name")).alias("tech_region"),
        "shape",
        "profit_per_kw",
        "discounted_profit",
    )
    with Output(spark, out_dir) as out:
        partitions = {"start_year": start_years, "plant_id": plants}
        sort_cols = ["scenario", "model_year"]
        return out.table(
            "discounted_profits",
            discounted,
            list(partitions),
            sort_cols,
            covering=partitions,
        )


def plant_lifetime_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    profits_dir: str | None = None,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    plants: Plants = None,
    start_year: int = START_YEARS[0],
    life_time: int = LIFE_TIME,
    rate: float = DISCOUNT_RATE,
    n_paths: int = N_PATHS,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap the distribution of each plant's lifetime earnings from its yearly profits.

    The totals are undiscounted; ``rate`` applies to the yearly table written alongside them.
    """
    sampling = SamplingConfig(start_year, life_time, n_paths, seed)
    with Output(spark, out_dir) as out:
        pool = PLANT_PROFITS.obtain(
            StudyData(spark, data_dir, scenarios), profits_dir, out
        )
        relabelled = profit.relabel_shape_by_year(pool, "technology")
        return _write_distributions(relabelled, "plant", plants, sampling, rate, out)


def fleet_lifetime_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    profits_dir: str | None = None,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    fleets: Fleets = None,
    start_year: int = START_YEARS[0],
    life_time: int = LIFE_TIME,
    rate: float = DISCOUNT_RATE,
    n_paths: int = N_PATHS,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap the distribution of each fleet's lifetime earnings from its yearly profits.

    The totals are undiscounted; ``rate`` applies to the yearly table written alongside them.
    """
    sampling = SamplingConfig(start_year, life_time, n_paths, seed)
    with Output(spark, out_dir) as out:
        pool = FLEET_PROFITS.obtain(
            StudyData(spark, data_dir, scenarios), profits_dir, out
        )
        relabelled = profit.relabel_shape_by_year(pool, "tech")
        return _write_distributions(relabelled, "fleet", fleets, sampling, rate, out)


def target_lifetime_report(
    spark: SparkSession,
    data_dir: str,
    *,
    profits_dir: str | None = None,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    plants: Plants = None,
    fleets: Fleets = None,
    start_year: int = START_YEARS[0],
    life_time: int = LIFE_TIME,
    n_paths: int = N_PATHS,
    seed: int = 0,
) -> DataFrame:
    """Return low, median and high lifetime earnings for the selected plants and fleets.

    If neither list is given, the targets default to the plants and fleets in the plant map. A fleet
    includes all its plants, selected or not. Each target's distribution is written out. Targets
    with no profit rows get the status ``no_data`` and appear in the ``targets_without_data`` report.
    """
    study = StudyData(spark, data_dir, scenarios)
    targets = _resolve_targets(study, plants, fleets)
    pools = TargetPools.of(
        materialize(_load_plant_profits(study, profits_dir, plants=None)), targets
    )
    ecdfs = pools.distributions(SamplingConfig(start_year, life_time, n_paths, seed))

    pool_sizes = targets.join(pools.sizes(), TARGET_COLUMNS, "left").fillna(0)
    has_data = F.col("pool_size") > 0
    with Output(spark, out_dir) as out:
        out.report(
            "targets_without_data", pool_sizes.filter(~has_data).select(*TARGET_COLUMNS)
        )
        table_name = "target_lifetime_distribution"
        partitions = {"start_year": [start_year]}
        stored = out.table(
            table_name,
            ecdfs,
            list(partitions),
            [*TARGET_COLUMNS, "position"],
            covering=partitions,
        )
    status = F.when(has_data, "ok").otherwise("no_data").alias("status")
    percentiles = lifetime.risk_percentiles(stored, TARGET_COLUMNS, "total")
    return pool_sizes.select(*TARGET_COLUMNS, status, "pool_size").join(
        percentiles, TARGET_COLUMNS, "left"
    )


def lifetime_results_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    profits_dir: str | None = None,
    out_dir: str | None = None,
    scenarios: Scenarios = OBSERVED_SCENARIOS,
    plants: Plants = None,
    fleets: Fleets = None,
    start_year: int = START_YEARS[-1],
    life_time: int = LIFE_TIME,
    n_paths: int = N_PATHS,
    seed: int = 0,
    run_no: int = 2,
) -> DataFrame:
    """Resample and upsert the selected targets' lifetime distributions, leaving others unchanged.

    A new store first gets an initial load (run 1) with every plant and fleet, all scenarios and
    both of the study's start years. Run ``run_no`` then overwrites the distributions for its
    targets and start year. If neither list is given, the targets default to the plants in the plant
    map. A target with no profits in the run's scenarios keeps its existing rows and appears in the
    ``targets_without_data`` report.

    Returns, for each stored distribution, the run that wrote it and its low, median and high total.
    """
    study = StudyData(spark, data_dir)
    sampling = SamplingConfig(start_year, life_time, n_paths, seed)
    targets = _resolve_targets(study, plants, fleets)
    if plants is None and fleets is None:
        targets = targets.filter(F.col("kind") == "plant")
    with Output(spark, out_dir) as out:
        store = LifetimeStore(spark, out.path("lifetime_results"))
        if store.is_filled():
            profits = _load_plant_profits(
                replace(study, scenarios=scenarios), profits_dir, plants=None
            )
        else:
            profits = materialize(_load_plant_profits(study, profits_dir, plants=None))
            initial_configs = [
                replace(sampling, start_year=year) for year in START_YEARS
            ]
            store.fill(TargetPools.of(profits), initial_configs)
        pools = TargetPools.of(
            materialize(filter_scenarios(profits, scenarios)), targets
        )
        out.report(
            "targets_without_data", targets.join(pools.sizes(), TARGET_COLUMNS, "anti")
        )
        store.replace(pools, [sampling], run_no)
    return store.summary()


def bootstrap_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    profits_dir: str | None = None,
    scenarios: Scenarios = None,
    plants: Plants = None,
    life_time: int = LIFE_TIME,
    n_paths: int = N_PATHS,
    seed: int = 0,
) -> DataFrame:
    """Sample year-by-year profit paths over each plant's lifetime."""
    sampling = SamplingConfig(life_time=life_time, n_paths=n_paths, seed=seed)
    pool = _materialize_plant_pool(
        StudyData(spark, data_dir, scenarios), profits_dir, plants
    )
    draws = lifetime.bootstrap_draws(pool, "plant_id", sampling)
    return lifetime.lifetime_paths(draws, "plant_id", sampling)


def lifetime_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    profits_dir: str | None = None,
    scenarios: Scenarios = None,
    plants: Plants = None,
    life_time: int = LIFE_TIME,
    n_paths: int = N_PATHS,
    seed: int = 0,
) -> DataFrame:
    """Return a histogram of each plant's bootstrapped lifetime earnings, in bins of 10 per kW."""
    sampling = SamplingConfig(life_time=life_time, n_paths=n_paths, seed=seed)
    pool = _materialize_plant_pool(
        StudyData(spark, data_dir, scenarios), profits_dir, plants
    )
    return distributions.histogram(
        _bootstrap_lifetime_totals(pool, "plant_id", sampling), "plant_id"
    )


def lifetime_box_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    profits_dir: str | None = None,
    scenarios: Scenarios = None,
    plants: Plants = None,
    life_time: int = LIFE_TIME,
    n_paths: int = N_PATHS,
    seed: int = 0,
) -> DataFrame:
    """Return quartiles, whiskers and outliers of each plant's bootstrapped lifetime earnings."""
    sampling = SamplingConfig(life_time=life_time, n_paths=n_paths, seed=seed)
    pool = _materialize_plant_pool(
        StudyData(spark, data_dir, scenarios), profits_dir, plants
    )
    return distributions.path_box_stats(
        _bootstrap_lifetime_totals(pool, "plant_id", sampling), "plant_id"
    )


def lifetime_exact_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    profits_dir: str | None = None,
    scenarios: Scenarios = None,
    plants: Plants = None,
    life_time: int = LIFE_TIME,
) -> DataFrame:
    """Return lifetime earnings percentiles without sampling noise, to validate the sampled ones."""
    study = StudyData(spark, data_dir, scenarios)
    pool = _load_plant_profits(study, profits_dir, plants, described=False)
    n_draws = len(SamplingConfig(life_time=life_time).years)
    return convolution.exact_lifetime_percentiles(pool, "plant_id", n_draws)


def lifetime_npv_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    profits_dir: str | None = None,
    scenarios: Scenarios = None,
    fleets: Fleets = None,
    life_time: int = LIFE_TIME,
    rate: float = DISCOUNT_RATE,
    n_paths: int = N_PATHS,
    seed: int = 0,
) -> DataFrame:
    """Return the expected, low, median and high NPV of each fleet's lifetime earnings."""
    sampling = SamplingConfig(life_time=life_time, n_paths=n_paths, seed=seed)
    plant_profits = _load_plant_profits(
        StudyData(spark, data_dir, scenarios), profits_dir, plants=None
    )
    pool = materialize(
        _filter_targets(profit.fleet_profits(plant_profits), "fleet", fleets)
    )
    return lifetime.npv_risk(pool, "fleet", sampling, rate)


def annual_profit_box_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    profits_dir: str | None = None,
    scenarios: Scenarios = None,
    plants: Plants = None,
) -> DataFrame:
    """Return quartiles, whiskers and outliers of each plant's yearly profits, without resampling."""
    pool = _materialize_plant_pool(
        StudyData(spark, data_dir, scenarios), profits_dir, plants
    )
    return distributions.box_stats(pool, "plant_id", "profit_per_kw")


def profit_weather_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    profits_dir: str | None = None,
    scenarios: Scenarios = None,
    plants: Plants = None,
) -> DataFrame:
    """Rank the weather scenarios from worst to best for each plant and year."""
    study = StudyData(spark, data_dir, scenarios)
    return profit.rank_weather_scenarios(
        _load_plant_profits(study, profits_dir, plants, described=False)
    )


def scenario_npv(
    spark: SparkSession,
    data_dir: str,
    *,
    profits_dir: str | None = None,
    scenarios: Scenarios = None,
    plants: Plants = None,
    start_years: Sequence[int] = START_YEARS,
    life_time: int = LIFE_TIME,
    rate: float = DISCOUNT_RATE,
) -> DataFrame:
    """Return each plant's NPV, assuming a single weather scenario for its whole lifetime."""
    study = StudyData(spark, data_dir, scenarios)
    profits = _load_plant_profits(study, profits_dir, plants, described=False)
    return profit.scenario_npv(profits, start_years, life_time, rate)


def _write_distributions(
    profits: DataFrame,
    kind: str,
    targets: Plants | Fleets,
    sampling: SamplingConfig,
    rate: float,
    out: Output,
) -> DataFrame:
    """Write the targets' discounted profits and lifetime distributions; return the distributions."""
    key = TARGET_KEYS[kind]
    start_year = sampling.start_year
    pool = _filter_targets(profits, key, targets)
    partitions = {"start_year": [start_year], key: targets}
    write_options = {"partition_by": list(partitions), "covering": partitions}
    discounted = profit.discount_profits(pool, [start_year], rate)
    out.side_table(f"discounted_{kind}_profits", discounted, **write_options)
    ecdfs = lifetime.ecdf(
        _bootstrap_lifetime_totals(pool, key, sampling), key, sampling.n_paths
    )
    output_df = ecdfs.withColumn("start_year", F.lit(start_year))
    table_name = f"{kind}_lifetime_distribution"
    stored = out.table(
        table_name,
        output_df,
        order_by=["position"],
        spread=Spread.ONE_FILE,
        **write_options,
    )
    return stored.drop("start_year")


def _filter_targets(
    profits: DataFrame, key: str, targets: Plants | Fleets
) -> DataFrame:
    return (
        profits if targets is None else profits.filter(F.col(key).isin(list(targets)))
    )


def _resolve_targets(study: StudyData, plants: Plants, fleets: Fleets) -> DataFrame:
    """Return ``kind`` and ``target`` for the given targets, defaulting to all in the plant map."""
    if plants is None and fleets is None:
        fleet = fleet_key(F.col("region_name"), F.col("tech"))
        target_by_kind = F.create_map(
            F.lit("plant"), F.col("plant_id").cast("string"), F.lit("fleet"), fleet
        )
        targets = study.table("plant_map").select(
            F.explode(target_by_kind).alias("kind", "target")
        )
    else:
        rows = [("plant", str(plant_id)) for plant_id in plants or ()] + [
            ("fleet", name) for name in fleets or ()
        ]
        targets = create_string_df(study.spark, ["kind", "target"], rows)
    return filter_not_null(targets, "target").distinct()


def _load_plant_profits(
    study: StudyData, profits_dir: str | None, plants: Plants, described: bool = True
) -> DataFrame:
    if profits_dir:
        return _filter_targets(
            PLANT_PROFITS.read(study, profits_dir), "plant_id", plants
        )
    profits = _filter_targets(study.plant_profits(), "plant_id", plants)
    return study.described(profits) if described else profits


def _materialize_plant_pool(
    study: StudyData, profits_dir: str | None, plants: Plants
) -> DataFrame:
    """Return materialized plant profits, for operators that scan them more than once."""
    profits = _load_plant_profits(study, profits_dir, plants, described=False)
    return profits if profits_dir else materialize(profits)


def _bootstrap_lifetime_totals(
    pool: DataFrame, key: str, sampling: SamplingConfig
) -> DataFrame:
    return lifetime.lifetime_totals(lifetime.bootstrap_draws(pool, key, sampling), key)
