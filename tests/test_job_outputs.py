"""Tests for the files and reports that jobs write in addition to the DataFrame they return."""

from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import (
    assert_same_rows,
    read_csv,
    read_report,
    read_stored_table,
    collect_rows,
)
from tests.support.runs import AWKWARD, SAMPLE, parametrize_runs
from tests.support.studies import zone_mapping_entry, write_study
from windtally.catalog import all_jobs


def _partition_value(folder: Path) -> str:
    return unquote(folder.name.partition("=")[2])


@parametrize_runs(
    "plant_model_input",
    *(f"model_input_from_{scheme}_files" for scheme in ("year", "ws", "region")),
)
def test_model_input_writes_one_sorted_file_per_scenario(run):
    written_rows = []
    for folder in Path(run.out_dir).glob("*model_input/**/scenario=*"):
        assert (folder / f"WeatherYear_{_partition_value(folder)}.csv").exists()
        header, *lines = read_csv(folder)
        keys = [(int(plant_id), int(hour)) for _, plant_id, hour, _, _ in lines]
        assert (
            header == ["VARID", "KWID", "PKTNR", "REVNV", "RID"]
            and keys == sorted(keys) != []
        )
        assert not any("E" in value for *_, value, _ in lines)
        written_rows += [
            (
                _partition_value(folder),
                int(variant),
                *key,
                float(value) if value else None,
                rid,
            )
            for key, (variant, _, _, value, rid) in zip(keys, lines)
        ]
    assert_same_rows(written_rows, [row[-6:] for row in collect_rows(run.result)])


@parametrize_runs("model_input_from_year_files", on=[AWKWARD])
def test_preparation_reports_skipped_and_missing_inputs(run):
    status_by_key = {
        (row["delivery"], row["scenario"]): row["status"]
        for row in read_report(run.out_dir, "scenario_files")
    }
    assert len(status_by_key) == 2 * 38
    written_keys = {key for key, status in status_by_key.items() if status == "written"}
    assert written_keys == set(
        collect_rows(run.result.select(["delivery", "scenario"]))
    )

    unusable = {
        r["file_path"]: r["problem"] for r in read_report(run.out_dir, "unusable_files")
    }
    assert unusable.pop("d1/CF_CSP_noStorage_2033_ZX_edition 1.csv") == "no_header"
    assert set(unusable.values()) == {"no_data_lines"}
    missing = run.sql("missing_profile_files").query("scheme == 'year'").astype(str)
    reported = read_report(run.out_dir, "missing_files")
    assert_same_rows([row.values() for row in reported], missing.values)

    gaps = read_report(run.out_dir, "coverage_gaps")
    assert {row["gap"] for row in gaps if row["plant_id"] == "8"} == {"no_series"}
    assert "no_scenario" in {row["gap"] for row in gaps if row["scenario"] == "2000"}
    for step in ("zone", "region", "shape_b"):
        assert read_stored_table(run.out_dir, f"delivered_{step}_profiles").num_rows > 0


@parametrize_runs("wide_profile_export")
def test_wide_files_match_returned_lines(run):
    lines = [
        (
            _partition_value(path.parent.parent),
            _partition_value(path.parent),
            line_no,
            line,
        )
        for path in Path(run.out_dir).rglob("*.csv")
        if path.stem == _partition_value(path.parent).replace("/", "_")
        for line_no, line in enumerate(
            path.read_text(encoding="utf-8").splitlines(), start=1
        )
    ]
    assert_same_rows(lines, run.result.drop(["region_name", "target_year"]))


@pytest.mark.parametrize(
    ("level", "name", "values"),
    [("zone", "Z0_shape_a", "1,0.7500,"), ("shape_b", "North_shape_b", "1,0.12345,")],
)
def test_exports_zone_and_shape_b_profiles(
    spark, tmp_path, out_dir, level, name, values
):
    cells = [("a", 1, ".25"), ("b", 1, "bad")]
    data_dir = write_study(
        tmp_path,
        capacity_factors=[("Z0", "Wind_Onshore", 2033, *cell) for cell in cells],
        market_regions=[(1, "North", [zone_mapping_entry("Wind_Onshore", ["Z0"])])],
        plant_map=[
            {"row_no": 1, "region_name": "North", "tech": "wind_on", "shapetype": "a"}
        ],
        transfer_curves=[("wind_on", 1, "0.12345", "1")],
    )
    all_jobs()["wide_profile_export"](spark, data_dir, out_dir=out_dir, level=level)
    (path,) = Path(out_dir).rglob(f"wind_on_2033_{name}.csv")
    assert path.read_text().split() == ["Hour,a,b", values]


@parametrize_runs("comparison_matrix", "scenario_comparison_matrix")
def test_matrix_files_match_returned_cells(run):
    cells = []
    for folder in Path(run.out_dir).glob("*_matrices/scenario=*/tech=*"):
        (_, *columns), *lines = read_csv(folder)
        for metric_no, (metric, *raw_values) in enumerate(lines, start=1):
            row_key = (
                _partition_value(folder.parent),
                _partition_value(folder),
                metric_no,
                metric,
            )
            values = [float(value) if value else None for value in raw_values]
            cells += [
                (*row_key, n, *cell)
                for n, cell in enumerate(zip(columns, values), start=1)
            ]
    assert_same_rows(cells, run.result.drop(["code"]))


@parametrize_runs("region_unavailability", "shape_b_profiles", on=[SAMPLE])
def test_reports_regions_with_missing_zones(run):
    status = run.sql("region_build_status").astype(str)
    if run.job == "region_unavailability":
        incomplete = status[status["missing_zones"] != ""].drop(columns="status_count")
        reported = read_report(run.out_dir, "incomplete_regions")
        assert_same_rows([row.values() for row in reported], incomplete.values)
    else:
        key_cols = ["target_year", "region_name", "tech"]
        rows = read_report(run.out_dir, "missing_shape_a")
        reported = {tuple(row[name] for name in key_cols) for row in rows}
        assert reported and not reported & set(
            collect_rows(run.frame[key_cols].astype(str).values)
        )


@parametrize_runs("model_input_swap_report", on=[SAMPLE])
def test_exports_swap_reports(run):
    report = run.frame.sort_values(["scenario", "position"]).astype(str)
    assert read_report(run.out_dir, "swap_report") == report.to_dict("records")
    assert len(read_report(run.out_dir, "exchanged_pairs")) == len(
        run.sql("shape_pairs")
    )
    for name, category in (
        ("only_in_old", "Only in OLD"),
        ("only_in_new", "Only in NEW"),
    ):
        plant_names = report.loc[report["category_before"] == category, "name_before"]
        assert [
            row["plant_name"] for row in read_report(run.out_dir, name)
        ] == plant_names.tolist()
    counts = {
        (row["scenario"], row["category"]): int(row["n_plants"])
        for row in read_report(run.out_dir, "swap_categories")
        if row["comparison"] == "before"
    }
    assert (
        counts
        == run.sql("model_input_diff").value_counts(["scenario", "category"]).to_dict()
    )


@parametrize_runs("actuals_vs_scenario", "actuals_vs_ensemble", on=[SAMPLE])
def test_summaries_are_partitioned_by_technology(run):
    summary_dirs = list(Path(run.out_dir).glob("*_summary"))
    assert len(summary_dirs) == (2 if run.job == "actuals_vs_scenario" else 1)
    for summary_dir in summary_dirs:
        row_counts = {
            _partition_value(folder): len(read_csv(folder)) - 1
            for folder in summary_dir.glob("tech=*")
        }
        assert row_counts == run.frame["tech"].value_counts().to_dict()


@parametrize_runs("plant_result_validation")
def test_validation_writes_each_row_exactly_once(run):
    counts = run.frame.groupby("verdict")["n_rows"].sum().to_dict()
    assert read_stored_table(
        run.out_dir, "usable_plant_results"
    ).num_rows == counts.pop("ok")
    quarantined = read_stored_table(
        run.out_dir, "quarantined_plant_results"
    ).to_pandas()
    assert quarantined["verdict"].value_counts().to_dict() == counts


@parametrize_runs(
    "region_results_upsert", "stream_latest_dispatch", "model_input_merge", on=[SAMPLE]
)
def test_quarantines_rows_with_invalid_keys(run):
    source_table, quarantine_table, key_col = {
        "region_results_upsert": (
            "region_results",
            "rejected_region_results",
            "region_id",
        ),
        "stream_latest_dispatch": ("plant_results", "rejected_dispatch", "plant_id"),
        "model_input_merge": ("model_inputs", "rejected_model_inputs", "plant_id"),
    }[run.job]
    rows = read_stored_table(run.data_dir, f"{source_table}.parquet").to_pandas()
    valid_rows = rows.dropna(subset=[key_col, "hour_no"])
    if "run_id" in rows:
        valid_rows = valid_rows.dropna(subset=["variant_id", "model_year"])
        valid_rows = valid_rows[valid_rows["hour_no"].between(1, 8760)]
    assert (
        read_stored_table(run.out_dir, quarantine_table).num_rows
        == len(rows) - len(valid_rows)
        > 0
    )


@parametrize_runs("unpriced_hours", on=[SAMPLE])
def test_writes_unpriced_hours_report(run):
    assert len(read_report(run.out_dir, "unpriced_hours")) == run.result.num_rows


def test_report_is_empty_for_years_without_result_files(spark, awkward):
    report_df = all_jobs()["yearly_price_report_from_files"](
        spark, awkward, years=(2040, 2041)
    )
    year_cols = [f"y{year}" for year in range(2023, 2051)]
    assert (
        report_df.columns == ["scenario", "region_name", *year_cols]
        and report_df.isEmpty()
    )


def test_reports_scenario_with_missing_folder(spark, awkward, out_dir):
    round_trip = all_jobs()["model_input_csv_round_trip"]
    result_df = round_trip(spark, awkward, out_dir=out_dir, scenarios=["007", "1999"])
    assert_same_rows(result_df.select("scenario").distinct(), [("007",)])
    assert read_report(out_dir, "missing_scenarios") == [{"scenario": "1999"}]


@pytest.mark.parametrize(
    ("job", "options", "message"),
    [
        ("model_input_from_ws_files", {"scenarios": []}, "no weather scenarios"),
        (
            "model_input_from_year_files",
            {"end_weather_year": 1982},
            "no weather scenarios",
        ),
        (
            "model_input_from_year_files",
            {},
            "plant_map lacks required columns: region_name, ",
        ),
        (
            "plant_result_validation",
            {},
            "plant_results lacks required columns: scenario, ",
        ),
        ("actuals_vs_ensemble", {"tech": "csp"}, "unknown technology 'csp'"),
        ("study_evaluation_run", {"stages": ["plots"]}, "unknown stages"),
    ],
)
def test_rejects_invalid_options_and_schemas(spark, tmp_path, job, options, message):
    data_dir = write_study(tmp_path, profile_lines=[])
    for table in ("plant_map", "plant_results"):
        pq.write_table(pa.table({"plant_id": [1]}), tmp_path / f"{table}.parquet")
    with pytest.raises(ValueError, match=message):
        all_jobs()[job](spark, data_dir, **options)
