"""Tests for shuffle volume and skew handling in the dispatch vs. model input audit."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, run_job_sql
from tests.support.studies import zone_mapping_entry, write_study
from tests.support.usage import measured
from windtally.operators import ordering
from windtally.plans.audit.jobs import dispatch_vs_model_input
from windtally.runtime import scratch
from windtally.runtime.scratch import fits_one_task

HOURS = range(1, 2001)
FIELDS = ("scenario", "plant_id", "model_year", "hour_no", "capacity_mw", "dispatch_mw")


@pytest.fixture
def large_cluster(spark, monkeypatch):
    """Return a session with single-task execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        scratch,
        "fits_one_task",
        lambda df: df.sparkSession is not session and fits_one_task(df),
    )
    return session


def write_solar_study(
    folder: Path, plant_regions: list[tuple], results: list[tuple]
) -> str:
    """Write a solar study with three regions and return its data directory.

    Availability is 0.5 in North and 0.25 in South (1 in its first hour). East has no valid value.
    """
    cells = [("N", hour, "0.5") for hour in HOURS] + [("E", 1, "bad")]
    cells += [("S", hour, "0.25" if hour > 1 else "1") for hour in HOURS]
    return write_study(
        folder,
        capacity_factors=[
            (zone, "LFSolarPV", 2033, "a", *cell) for zone, *cell in cells
        ],
        market_regions=[
            (region_id, name, [zone_mapping_entry("LFSolarPV", [name[0]])])
            for region_id, name in enumerate(["North", "South", "East"])
        ],
        plant_map=[
            {
                "row_no": row_no,
                "plant_id": plant_id,
                "region_name": region,
                "tech": "pv",
            }
            for row_no, (plant_id, region) in enumerate(plant_regions)
        ],
        transfer_curves=[],
        plant_results=[dict(zip(FIELDS, row)) for row in results],
    )


def test_shuffles_limits_once_and_skips_plants_without_limits(large_cluster, tmp_path):
    results = [
        ("a", plant_id, 2030, hour, 8.0, 5.0)
        for plant_id in (1, 2, 9)
        for hour in HOURS
    ]
    data_dir = write_solar_study(tmp_path, [(1, "North"), (2, "East")], results)
    with measured(large_cluster) as usage:
        rows = dispatch_vs_model_input(large_cluster, data_dir).collect()
    assert_same_rows(rows, [("a", 1, 2030, 2000, 8000, 10_000, 2000)])
    assert usage.shuffled_rows < 2.1 * len(HOURS)


def test_skewed_hour_triggers_skew_join(large_cluster, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 10_000)
    large_cluster.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    large_cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    large_cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    results = [
        ("a", plant_id, 2030, hour, 8.0, 5.0) for plant_id in (1, 2) for hour in HOURS
    ]
    results += [("a", 1, 2030 + n % 3, 7, 8.0, n**0.5) for n in range(30_000)]
    data_dir = write_solar_study(
        tmp_path, [(1, "North"), (1, "South"), (2, "South")], results
    )
    path = f"{data_dir}/plant_results.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=4000)
    audit_df = dispatch_vs_model_input(large_cluster, data_dir)
    assert_same_rows(
        audit_df.collect(), run_job_sql("dispatch_vs_model_input", data_dir)
    )
    audit_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("max_group_rows", [2, 1000])
def test_counts_duplicates_and_skips_null_or_unmatched_keys(
    large_cluster, tmp_path, monkeypatch, max_group_rows
):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", max_group_rows)
    plant_regions = [
        (1, "North"),
        (1, "North"),
        (1, "South"),
        (1, "East"),
        (2, "South"),
    ]
    valid_keys = [
        ("a", 1, 2030, 1),
        ("a", 1, 2030, 2),
        ("a", 1, 2030, 2),
        ("a", 2, 2030, 2),
    ]
    invalid_keys = [
        (None, 1, 2030, 1),
        ("a", None, 2030, 1),
        ("a", 1, None, 1),
        ("a", 1, 2030, None),
    ]
    invalid_keys += [("b", 1, 2030, 1), ("a", 3, 2030, 1), ("a", 1, 2030, 9999)]
    results = [(*keys, 8.0, 5.0) for keys in valid_keys + invalid_keys * 3]
    data_dir = write_solar_study(
        tmp_path, [*plant_regions, (None, "North"), (3, None)], results
    )
    assert_same_rows(
        dispatch_vs_model_input(large_cluster, data_dir),
        [("a", 1, 2030, 3, 16, 15, 2), ("a", 2, 2030, 1, 2, 5, 3)],
    )
    assert dispatch_vs_model_input(large_cluster, data_dir, scenarios=["b"]).isEmpty()
