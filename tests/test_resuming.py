"""Tests that jobs stopped and resumed with new data match an uninterrupted run."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    list_data_files,
    read_report,
    read_stored_table,
    run_job_sql,
)
from tests.support.files import write_files
from tests.support.runs import AWKWARD, JobRun, parametrize_runs
from tests.support.studies import START, write_study
from windtally.catalog import all_jobs
from windtally.plans.model_output import evaluation
from windtally.plans.prices.jobs import hourly_prices
from windtally.plans.profit.jobs import fleet_profitability
from windtally.plans.revisions.input_jobs import model_input_merge
from windtally.plans.revisions.rerun_jobs import plant_profit_refresh
from windtally.sources.tables import read_table

LOOKUP_TABLES = ("low_cut_factors", "plants", "market_regions")
STREAMING_JOBS = [name for name in all_jobs() if name.startswith("stream_")]


def _read_table_rows(data_dir: str, *table_names: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }


@pytest.fixture(scope="module")
def resumed_streams(spark, awkward, tmp_path_factory):
    """Run each stream on two batches of randomly ordered rows, then force a replay of the last."""
    root = tmp_path_factory.mktemp("streams")

    def stop_and_resume(job_name: str) -> JobRun:
        folder = root / job_name
        out_dir = f"{root}/{job_name}/out"
        data_dir = write_study(folder, **_read_table_rows(awkward, *LOOKUP_TABLES))
        for batch_id in (0, 1):
            for source in ("plant_results", "region_results", "study_files"):
                table = pq.read_table(f"{awkward}/{source}.parquet")
                indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
                pq.write_to_dataset(
                    table.take(indices[batch_id::2]), folder / f"{source}.parquet"
                )
            all_jobs()[job_name](spark, data_dir, out_dir=out_dir)
        # Delete the commit file so Spark replays the last batch, whose rows are already written.
        (commit_file,) = Path(out_dir).glob("checkpoints/*/commits/1")
        for path in commit_file.parent.glob("*1*"):
            path.unlink()
        result = all_jobs()[job_name](spark, data_dir, out_dir=out_dir).toArrow()
        assert commit_file.exists()
        return JobRun(job_name, data_dir, out_dir, result)

    with ThreadPoolExecutor(len(STREAMING_JOBS)) as pool:
        return {name: pool.submit(stop_and_resume, name) for name in STREAMING_JOBS}


@parametrize_runs(*STREAMING_JOBS, on=[AWKWARD])
def test_resumed_stream_does_not_lose_or_duplicate_rows(run, resumed_streams):
    resumed = resumed_streams[run.job].result()
    assert_same_table(resumed.result, run.result)
    for name in ("rejected_dispatch", "quarantined_archives"):
        if Path(run.out_dir, name).exists():
            assert_same_rows(
                read_stored_table(resumed.out_dir, name),
                read_stored_table(run.out_dir, name),
            )


def test_polling_stream_ingests_new_files_until_stopped(spark, tmp_path, out_dir):
    session = spark.newSession()
    rows = [{"scenario": "s", "written_at": START}]

    def add_input_file() -> None:
        write_study(tmp_path / "upload", plant_results=rows)
        (tmp_path / "plant_results.parquet").mkdir(exist_ok=True)
        target_path = tmp_path / "plant_results.parquet" / f"{time.time_ns()}.parquet"
        (tmp_path / "upload" / "plant_results.parquet").rename(target_path)

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 300
        while not Path(
            out_dir, f"checkpoints/run_progress/commits/{batch_id}"
        ).exists():
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    add_input_file()
    with ThreadPoolExecutor(1) as pool:
        job = all_jobs()["stream_run_progress"]
        future = pool.submit(
            job, session, str(tmp_path), out_dir=out_dir, poll_seconds=1
        )
        try:
            wait_for_batch(0)
            add_input_file()
            wait_for_batch(1)
        finally:
            for query in session.streams.active:
                query.stop()
    assert_same_rows(
        future.result().select("scenario", "n_rows", "n_bad"), [("s", 2, 2)]
    )


def test_regenerated_vintage_overwrites_stored_values(spark, tmp_path, out_dir):
    for rows in (
        [("old", 2, 0.9), ("new", 1, 0.8)],
        [("new", 1, 0.1), ("old", 1, 0.5)],
    ):
        inputs = [
            (vintage, "s", 1003, 7, hour, value, None) for vintage, hour, value in rows
        ]
        data_dir = write_study(tmp_path, model_inputs=inputs)
        merged_df = model_input_merge(spark, data_dir, out_dir=out_dir)
    assert_same_rows(
        merged_df.select("hour_no", "unavailability"), [(1, 0.1), (2, 0.9)]
    )


def test_evaluation_skips_completed_work_and_recomputes_the_rest(
    spark, awkward, out_dir
):
    def read_outcomes(stage: str) -> dict[str, str]:
        status_rows = read_report(out_dir, "stage_status")
        return {
            row["scenario"]: row["outcome"]
            for row in status_rows
            if row["stage"] == stage
        }

    # Simulate an interruption in the second stage: completed prices and a partially written file.
    first_stage_options = {
        "out_dir": out_dir,
        "stages": ["prices"],
        "scenarios": ["007", "1982"],
    }
    evaluation.study_evaluation_run(
        spark, awkward, **first_stage_options, scenarios_per_step=1
    )
    write_files(
        Path(out_dir), {"plant_profits/scenario=007/part-00000.parquet": b"PAR1"}
    )
    completed_price_files = list_data_files(f"{out_dir}/evaluated_prices")

    fleets_df = evaluation.study_evaluation_run(
        spark, awkward, out_dir=out_dir, stages=["fleets"]
    )
    assert fleets_df.isEmpty() and set(read_outcomes("fleets").values()) == {
        "missing_input"
    }

    expected = run_job_sql(
        "fleet_profitability", awkward, **brute_force.read_archived_results(awkward)
    )
    assert_same_table(
        evaluation.study_evaluation_run(spark, awkward, out_dir=out_dir), expected
    )
    assert completed_price_files < list_data_files(f"{out_dir}/evaluated_prices")
    assert (read_outcomes("prices")["007"], read_outcomes("plants")["007"]) == (
        "kept",
        "computed",
    )
    assert read_outcomes("prices")["loose only"] == "missing_input"

    assert_same_table(
        evaluation.study_evaluation_run(spark, awkward, out_dir=out_dir), expected
    )
    assert set(read_outcomes("fleets").values()) == {"kept", "missing_input"}

    single_year_df = evaluation.study_evaluation_run(
        spark, awkward, out_dir=out_dir, years=(2024, 2024)
    )
    assert_same_rows(single_year_df, expected.filter(pc.field("model_year") == 2024))


def test_refresh_rewrites_only_partitions_with_new_rows(
    spark, awkward, tmp_path, out_dir
):
    tables = _read_table_rows(
        awkward, *LOOKUP_TABLES, "plant_results", "region_results"
    )
    data_dir = write_study(tmp_path, **tables)
    table_path = f"{out_dir}/current_plant_profits"
    plant_profit_refresh(spark, data_dir, out_dir=out_dir, first_run_id=3)
    files_before = list_data_files(table_path)

    rerun_rows = [
        {**row, "run_id": 9, "price": 900.0}
        for row in tables["region_results"]
        if (row["scenario"], row["model_year"]) in (("007", 2023), ("1982", 2033))
    ]
    write_study(tmp_path, region_results=tables["region_results"] + rerun_rows)
    refreshed_df = plant_profit_refresh(spark, data_dir, out_dir=out_dir)
    assert_same_table(refreshed_df, run_job_sql("plant_profit_refresh", data_dir))
    files_after = list_data_files(table_path)
    assert {
        path.parent.relative_to(table_path).as_posix()
        for path in files_after - files_before
    } == {
        "scenario=007/model_year=2023",
        "scenario=1982/model_year=2033",
    }

    plant_profit_refresh(spark, data_dir, out_dir=out_dir)
    assert list_data_files(table_path) == files_after


def test_price_rerun_overwrites_only_selected_partitions(spark, awkward, out_dir):
    hourly_prices(spark, awkward, out_dir=out_dir)
    files_before = list_data_files(out_dir)
    rerun_df = hourly_prices(
        spark, awkward, out_dir=out_dir, scenarios=["007"], years=(2024, 2030)
    )
    stored_df = read_table(
        spark, f"{out_dir}/hourly_prices", rerun_df.schema, ["scenario"]
    )
    assert_same_table(stored_df, run_job_sql("hourly_prices", awkward))
    assert_same_table(
        rerun_df, stored_df.filter("scenario = '007' AND model_year = 2024").toArrow()
    )
    assert {path.parts[-3:-1] for path in files_before ^ list_data_files(out_dir)} == {
        ("scenario=007", "model_year=2024")
    }


@parametrize_runs("plant_profitability", on=[AWKWARD])
def test_fleets_are_built_from_stored_profits_despite_missing_scenario(
    run, spark, out_dir
):
    options = {
        "profits_dir": run.out_dir,
        "out_dir": out_dir,
        "scenarios": ["007", "1999"],
    }
    expected = run.sql("fleet_profitability").query("scenario == '007'")
    assert (
        fleet_profitability(spark, "no data needed", **options).count()
        == len(expected)
        > 0
    )
    assert read_report(out_dir, "missing_plant_profits") == [{"scenario": "1999"}]


def test_fleet_profitability_raises_without_stored_profits(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="run plant_profitability first"):
        fleet_profitability(spark, "no data needed", profits_dir=str(tmp_path))
