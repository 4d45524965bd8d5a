"""Tests that a rerun into an existing folder produces the same rows and files as a fresh run."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows
from tests.support.studies import START, write_study
from windtally.catalog import all_jobs


def _apply_correction(table_name: str, row: dict) -> dict | None:
    """Drop or invalidate scenario 007, onshore wind and the first setup, and update a price."""
    if row.get("file_path", "").startswith(("007/", "first/")):
        return row | {"file_bytes": b"made-up damage: ["}
    if "Wind_Onshore" in row.get("file_path", ""):
        return None
    if table_name == "profile_lines":
        return row | {"line_text": row["line_text"].replace("1982", "1882")}
    if table_name == "capacity_factors" and row["technology"] == "Wind_Onshore":
        return None
    if row.get("scenario") == "007":
        return (
            row | {"hour_no": None, "plant_id": None}
            if table_name.endswith("_results")
            else None
        )
    return (
        row | {"price": 99.0}
        if table_name == "region_results" and row["hour_no"] == 2
        else row
    )


def _list_current_files(out_dir: Path) -> list[Path]:
    paths = [
        path.relative_to(out_dir) for path in out_dir.rglob("[!._]*") if path.is_file()
    ]
    return [path for path in paths if not {"reports", "_superseded"} & set(path.parts)]


def _list_non_empty_folders(out_dir: Path) -> set[Path]:
    return {path.parent for path in _list_current_files(out_dir)}


def _read_named_files(out_dir: Path) -> dict[Path, list[str]]:
    paths = [
        path
        for path in _list_current_files(out_dir)
        if not path.name.startswith("part-")
    ]
    return {path: sorted((out_dir / path).read_text().splitlines()) for path in paths}


def test_partial_rerun_preserves_files_of_other_scenarios(spark, tmp_path, out_dir):
    def run_round_trip(input_scenarios, **options):
        inputs = [
            ("new", scenario, 1003, 1, 1, 0.5, None) for scenario in input_scenarios
        ]
        data_dir = write_study(tmp_path, model_inputs=inputs)
        return all_jobs()["model_input_csv_round_trip"](
            spark, data_dir, out_dir=out_dir, **options
        )

    run_round_trip("abc")
    assert run_round_trip("a", scenarios=["a", "b"]).count() == 1
    assert {path.stem for path in _read_named_files(Path(out_dir))} == {
        "WeatherYear_a",
        "WeatherYear_c",
    }
    assert len(list(Path(out_dir).glob("*/_superseded/**/WeatherYear_b.csv"))) == 1


def test_refresh_detects_value_moved_to_null_column(spark, tmp_path, out_dir):
    base_row = {
        "scenario": "s",
        "variant_id": 1,
        "model_year": 2030,
        "hour_no": 1,
        "written_at": START,
    }
    for measure, expected_capacity in (("dispatch_mw", None), ("capacity_mw", 5.0)):
        data_dir = write_study(
            tmp_path,
            plant_results=[base_row | {"plant_id": 1, measure: 5.0}],
            region_results=[],
            plants=[(1, "pv", 1, True)],
            low_cut_factors=[],
        )
        profits_df = all_jobs()["plant_profit_refresh"](
            spark, data_dir, out_dir=out_dir
        )
        assert_same_rows(profits_df.select("mean_capacity_mw"), [(expected_capacity,)])
