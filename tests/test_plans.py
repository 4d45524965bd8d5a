"""Tests for query plan properties that matter on a large cluster."""

import inspect
import re
from types import SimpleNamespace

import pytest

from tests.support.usage import measured
from windtally.catalog import all_jobs
from windtally.operators import curves, margins, ordering, profit
from windtally.operators.ordering import with_range_bucket
from windtally.plans.model_output.steps import read_archive_dispatch, archive_prices
from windtally.plans.study_data import StudyData
from windtally.runtime import files, scratch
from windtally.sources.folders import study_files
from windtally.sources.tables import filter_partitions, collect_partition_values

JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_cluster(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_main_workflows_stay_in_jvm_and_use_only_equi_joins(
    large_cluster, sample, plan_of
):
    study = StudyData(large_cluster, sample)
    job_names = (
        "price_summary",
        "price_duration_curve",
        "full_load_hours",
        "run_completeness",
    )
    dfs = [study.plant_profiles(2033), study.described(study.plant_profits())]
    for df in [*dfs, *(all_jobs()[name](large_cluster, sample) for name in job_names)]:
        plan = plan_of(df)
        for operator in (
            "Python",
            "Pandas",
            "Arrow",
            "Cartesian",
            "NestedLoop",
            "SinglePartition",
        ):
            assert operator not in plan


def test_profit_queries_prune_columns_and_broadcast_lookups(
    large_cluster, sample, plan_of
):
    study = StudyData(large_cluster, sample, ["2016", "WS1"])
    for df in (study.plant_profits(), margins.price_sums(study.final_prices())):
        formatted_plan = plan_of(df)
        simple_plan = plan_of(df, "simple")
        assert "In(scenario, [2016,WS1])" in formatted_plan
        assert "merit_rank" not in formatted_plan and "written_at" not in formatted_plan
        assert simple_plan.count("BroadcastHashJoin") == 1


def test_hourly_dispatch_is_shuffled_once(large_cluster, sample, plan_of):
    study = StudyData(large_cluster, sample)
    n_join_exchanges = 2
    margins_df = margins.hourly_margins(study.dispatch(), study.final_prices())
    for df, n_agg_exchanges in ((study.plant_profits(), 1), (margins_df, 0)):
        exchanges = re.findall(r"Exchange hashpartitioning\(.*", plan_of(df, "simple"))
        assert sum("hour_no" in exchange for exchange in exchanges) == n_join_exchanges
        assert len(exchanges) == n_join_exchanges + n_agg_exchanges


def test_skewed_dispatch_hour_triggers_skew_join(large_cluster, plan_of):
    large_cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    large_cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    measures = [
        f"double(id) AS {name}"
        for name in (*margins.DISPATCH_FIELDS[3:], "final_price")
    ]
    keys = [
        "'s' AS scenario",
        "id % 1 AS region_id",
        "1 AS model_year",
        "1 AS plant_id",
    ]
    skewed_df = large_cluster.range(60_000).selectExpr(
        *keys, "if(id % 50 = 0, id, 1) AS hour_no", *measures
    )
    profits_df = profit.plant_profits(skewed_df, skewed_df)
    profits_df.collect()
    assert "skew=true" in plan_of(profits_df, "simple")


def compute_curtailment(session, hour_expr: str, is_curtailed_expr: str):
    """Compute curtailment for 60,000 rows across eight plants, with price 0 in hours 1-100."""
    keys = ["'s' AS scenario", "2030 + id % 1 AS model_year"]
    results_df = session.range(60_000, numPartitions=4).selectExpr(
        *keys,
        "id DIV 8000 AS plant_id",
        f"{hour_expr} AS hour_no",
        "sqrt(id) + 1 AS available_mw",
        f"if({is_curtailed_expr}, 0, sqrt(id) + 1) AS dispatch_mw",
    )
    prices_df = session.range(100).selectExpr(
        *keys, "id % 1 AS region_id", "id + 1 AS hour_no", "0D AS price"
    )
    plants_df = session.range(8).selectExpr("id AS plant_id", "id % 1 AS region_id")
    return margins.curtailment(results_df, prices_df, plants_df)


def test_price_join_shuffles_only_curtailed_hours(large_cluster):
    def measure_shuffle_bytes(is_curtailed_expr: str) -> int:
        with measured(large_cluster) as usage:
            assert (
                len(
                    compute_curtailment(
                        large_cluster, "id % 8000 + 1", is_curtailed_expr
                    ).collect()
                )
                == 8
            )
        return usage.shuffled_bytes

    assert measure_shuffle_bytes("id % 100 = 0") < 0.6 * measure_shuffle_bytes("true")


def test_surplus_hours_are_never_broadcast(spark, sample, plan_of):
    plan = plan_of(all_jobs()["curtailed_energy"](spark, sample), "simple")
    joins = re.findall(r"(\w+Join) \[.*hour_no", plan)
    assert joins == ["SortMergeJoin"]


def test_skewed_curtailment_hour_triggers_skew_join(large_cluster, plan_of):
    large_cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    large_cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    large_cluster.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    curtailment_df = compute_curtailment(
        large_cluster, "if(id % 50 = 0, id % 8000 + 1, 1)", "true"
    )
    curtailment_df.collect()
    assert "skew=true" in plan_of(curtailment_df, "simple")


def test_heavily_duplicated_curtailed_hour_is_pre_aggregated(
    large_cluster, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 5000)
    with measured(large_cluster) as usage:
        plants = compute_curtailment(large_cluster, "id % 1 + 1", "true").collect()
    n_unskewed_rows = 60_000 % 8000
    assert len(plants) == 8 and usage.shuffled_rows < 1.1 * n_unskewed_rows
    for plant in plants:
        assert plant["unused_surplus_mwh"] == pytest.approx(plant["available_mwh"])


def test_curve_lookup_uses_broadcast_hash_join(large_cluster, sample, plan_of):
    study = StudyData(large_cluster, sample)
    plan = plan_of(curves.lookup_nearest_knot(study.zone_profiles(2033), study.knots()))
    assert "BroadcastHashJoin LeftOuter" in plan and "EqualTo(target_year,2033)" in plan


def test_partition_filter_does_not_shuffle(large_cluster, sample, plan_of):
    results_df = StudyData(large_cluster, sample).table("region_results")
    partitions = collect_partition_values(
        results_df.where("run_id > 1"), ["scenario", "model_year"]
    )
    plan = plan_of(filter_partitions(results_df, partitions))
    assert "hashpartitioning" not in plan and "In(scenario" in plan


def test_unskewed_duration_curves_shuffle_once_without_staging(
    large_cluster, sample, plan_of
):
    curve_df = all_jobs()["price_duration_curve"](large_cluster, sample)
    assert not any("windtally-stage" in path for path in curve_df.inputFiles())
    assert (
        len(re.findall(r"Exchange \w+partitioning", plan_of(curve_df, "simple"))) == 1
    )


def test_price_summary_stages_only_one_row_per_group(spark, sample):
    summary_df = all_jobs()["price_summary"](spark, sample)
    staged_paths = [
        path for path in summary_df.inputFiles() if "windtally-stage" in path
    ]
    assert spark.read.parquet(*staged_paths).count() == summary_df.count()


def test_model_input_preparation_stays_within_spark_job_limit(spark, sample):
    with measured(spark) as usage:
        all_jobs()["model_input_from_ws_files"](spark, sample)
    assert usage.n_jobs <= 35


def test_hot_key_with_narrow_value_range_is_bucketed_evenly(large_cluster):
    large_cluster.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = large_cluster.range(40_000).selectExpr(
        "'hot' AS key", "50 + id * 1e-12D AS value"
    )
    buckets = (
        with_range_bucket(df, ["key"], [df["value"]]).groupBy("band").count().collect()
    )
    assert len(buckets) == 8 and max(size for _, size in buckets) < 10_000


def test_only_tables_of_known_small_size_are_broadcast(
    spark, sample, plan_of, monkeypatch
):
    def has_broadcast_hint(df) -> bool:
        return "strategy=broadcast" in plan_of(df, "extended")

    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 50_000)
    results_df, plants_df = map(
        StudyData(spark, sample).table, ("plant_results", "plants")
    )
    assert has_broadcast_hint(scratch.broadcast_if_small(plants_df))
    assert not has_broadcast_hint(scratch.broadcast_if_small(results_df))
    assert not has_broadcast_hint(
        scratch.broadcast_if_small(spark.createDataFrame([(1,)], "unsized int"))
    )
    assert has_broadcast_hint(
        scratch.prepare_aggregate_lookup(results_df.select("scenario").distinct())
    )
    assert not has_broadcast_hint(
        scratch.prepare_aggregate_lookup(results_df.distinct())
    )


def test_highly_compressed_large_table_is_not_broadcast(spark, tmp_path, plan_of):
    path = str(tmp_path / "equal rows 100%")
    spark.range(20_000_000).selectExpr("1L AS id").write.parquet(path)
    compressed_df = spark.read.parquet(path)
    hours_df = spark.range(10**9)
    assert "Broadcast" in plan_of(hours_df.join(compressed_df, "id"))
    assert "Broadcast" not in plan_of(
        hours_df.join(scratch.broadcast_if_small(compressed_df), "id")
    )
    assert "Coalesce" not in plan_of(scratch.coalesce_if_small(compressed_df))


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_staging_step_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.staging_step():
        paths = scratch.materialize(outer_df).inputFiles()
    assert paths and not any(files.exists(spark, path) for path in paths)
    assert outer_df.count() == scratch.materialize(outer_df).count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_jobs_have_docstrings_and_keyword_only_options():
    for job in all_jobs().values():
        _, _, *options = inspect.signature(job).parameters.values()
        assert job.__doc__ and all(
            option.kind is option.KEYWORD_ONLY for option in options
        )
