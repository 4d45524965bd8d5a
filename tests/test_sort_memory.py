"""Test that sorts and writes scale by adding tasks while rows per task stay bounded."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, list_data_files, run_job_sql
from tests.support.studies import zone_mapping_entry, write_study
from tests.support.usage import measured
from windtally.catalog import all_jobs
from windtally.operators import ordering, profiles
from windtally.operators.ordering import ranges_for
from windtally.plans.study_data import StudyData
from windtally.sinks import tables
from windtally.sinks.tables import write_table

ROWS_PER_RANGE = 500


@pytest.fixture
def large_study(spark, monkeypatch):
    """Session that treats its tables as large and targets a few hundred rows per range."""
    session = spark.newSession()
    monkeypatch.setattr(
        ordering, "reads_little", lambda df: df.sparkSession is not session
    )
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", ROWS_PER_RANGE)
    return session


def write_wind_study(folder: Path, n_scenarios: int) -> str:
    capacity_factors = [
        (
            zone,
            "Wind_Onshore",
            2033,
            f"WS{scenario}",
            hour,
            str(hour * step % 100 / 100),
        )
        for hour in range(500, 0, -1)
        for scenario in range(n_scenarios)
        for zone, step in (("Z0", 7), ("Z1", 13))
    ]
    return write_study(
        folder,
        capacity_factors=capacity_factors,
        market_regions=[
            (1, "North", [zone_mapping_entry("Wind_Onshore", ["Z0"])]),
            (
                2,
                "South",
                [
                    zone_mapping_entry(
                        "Wind_Onshore", ["Z0", "Z1"], {"Z0": 0.3, "Z1": 0.7}
                    )
                ],
            ),
        ],
        plant_map=[
            {
                "row_no": row_no,
                "region_name": region,
                "tech": "wind_on",
                "shapetype": "a",
            }
            for row_no, region in enumerate(["North", "South"], start=1)
        ],
        transfer_curves=[("wind_on", 1, "0.9", "1"), ("wind_on", 2, "0.1", "0.2")],
    )


@pytest.mark.parametrize(
    "job", ["zone_unavailability", "region_unavailability", "shape_b_profiles"]
)
def test_profiles_are_complete_and_sorted_with_bounded_file_size(
    large_study, tmp_path, out_dir, job
):
    data_dir = write_wind_study(tmp_path, n_scenarios=8)
    stored_df = all_jobs()[job](large_study, data_dir, out_dir=out_dir)
    assert_same_rows(stored_df, run_job_sql(job, data_dir))
    folders = list(Path(out_dir).glob("*/series_name=*"))
    assert len(folders) == 2
    for folder in folders:
        parts = [
            pq.ParquetFile(path).read().to_pylist()
            for path in sorted(list_data_files(folder))
        ]
        sort_keys = [
            (row["scenario"], row["hour_no"]) for part in parts for row in part
        ]
        assert len(sort_keys) == 4000 and sort_keys == sorted(sort_keys)
        assert max(map(len, parts)) < 1.5 * ROWS_PER_RANGE


def test_blend_zones_bounds_rows_per_task(large_study, tmp_path):
    study = StudyData(large_study, write_wind_study(tmp_path, n_scenarios=8))
    blended_df = profiles.blend_zones(study.zone_profiles(), study.zone_weights())
    counts = (
        blended_df.groupBy(F.spark_partition_id())
        .agg(F.count("unavailability"))
        .collect()
    )
    input_rows_per_task = [2 * n_hours for _, n_hours in counts]
    assert (
        sum(input_rows_per_task) == 8000
        and max(input_rows_per_task) < 1.5 * ROWS_PER_RANGE
    )


def test_shape_b_sort_sizing_does_not_recompute_blend(
    large_study, tmp_path, monkeypatch
):
    sizing_dfs = []
    monkeypatch.setattr(
        tables, "ranges_for", lambda df: sizing_dfs.append(df) or ranges_for(df)
    )
    shape_b_df = all_jobs()["shape_b_profiles"](
        large_study, write_wind_study(tmp_path, n_scenarios=2)
    )
    (sizing_df,) = (df for df in sizing_dfs if df.sparkSession is large_study)
    with measured(large_study) as usage:
        n_rows = sizing_df.count()
    n_capacity_factors, n_regions = 2000, 2
    assert usage.scanned_rows == n_capacity_factors + n_regions
    assert n_rows >= shape_b_df.count() == 2000


def test_range_count_is_not_capped_by_shuffle_partitions(spark, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    df = session.range(2_000_000).selectExpr(
        "'hot' AS scenario", "id % 8760 AS hour_no"
    )
    write_table(df, out_dir, ["scenario"], ["hour_no"], covering=True)
    rows_per_file = [
        pq.ParquetFile(path).metadata.num_rows for path in list_data_files(out_dir)
    ]
    assert sum(rows_per_file) == 2_000_000 and max(rows_per_file) < 750_000


def test_small_aggregate_of_large_table_writes_single_file(spark, out_dir):
    df = (
        spark.range(2_000_000)
        .selectExpr("'s' AS scenario", "id % 24 AS hour_no")
        .distinct()
    )
    write_table(df, out_dir, ["scenario"], ["hour_no"], covering=True)
    assert len(list_data_files(out_dir)) == 1


def test_sorting_small_table_triggers_no_count_job(spark):
    with measured(spark) as usage:
        ordering.range_partition_and_sort(spark.range(1000), ["id"])
    assert usage.n_jobs == 0
