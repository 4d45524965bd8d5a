"""Tests for raw folder input, the import jobs and the CLI."""

import random
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support import brute_force, files
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    read_csv,
    read_stored_table,
    run_job_sql,
)
from tests.support.runs import AWKWARD, parametrize_runs
from tests.support.studies import build_arrow_table, generate_study_files
from windtally import cli
from windtally.catalog import all_jobs
from windtally.plans.imports import jobs as imports
from windtally.plans.model_output.jobs import archive_inventory
from windtally.sources import folders
from windtally.sources.listing import with_content
from windtally.sources.model_input import read_model_input
from windtally.sources.tables import load_table

MAPPING_YAML = """
target_year: 2035
region_zone_mapping:
  North:
    Wind_Onshore:
      kwid_shape_a: 1
      kwid_shape_b: 2
      source_zones: [Z0, Z1]
      zones:
        Z0: {capacity: 100, weight: 0.25}
        Z1: {capacity: 300, weight: 0.75}
    Wind_Offshore: {kwid_shape_a: null, source_zones: [Z0]}
    LFSolarPV: {kwid: 3, source_zones: [Z0]}
"""


@pytest.fixture(scope="module")
def raw_folders(awkward, tmp_path_factory) -> dict[str, str]:
    """Write the edge-case study's result and profile files to disk and return their folders."""
    profile_contents = defaultdict(str)
    for line in pq.read_table(f"{awkward}/profile_lines.parquet").to_pylist():
        profile_contents[line["file_path"]] += line["line_text"] + "\n"
    root = tmp_path_factory.mktemp("raw") / "ä 100% +"
    return {
        "results": files.write_files(
            root / "results", brute_force.study_files(awkward)
        ),
        "profiles": files.write_files(root / "profiles", profile_contents),
    }


@parametrize_runs(
    "profile_file_cells",
    "archive_inventory",
    "region_result_scan",
    "actuals_from_workbooks",
    "stream_archive_ingest",
    on=[AWKWARD],
)
def test_folder_input_matches_table_input(run, spark, raw_folders):
    folder = raw_folders["profiles" if run.job == "profile_file_cells" else "results"]
    assert_same_table(
        all_jobs()[run.job](spark, run.data_dir, files_dir=folder), run.result
    )


def test_files_of_other_scenarios_are_never_opened(spark, tmp_path):
    folder = files.write_files(tmp_path, {"wanted/a.dat": "a", "other/b.dat": "b"})
    files_df = folders.study_files(spark, "", folder).filter("scenario = 'wanted'")
    (tmp_path / "other/b.dat").unlink()
    contents_df = with_content(files_df).select("file_path", "file_bytes")
    assert_same_rows(contents_df, [("wanted/a.dat", b"a")])


def test_archive_with_corrupt_member_is_rejected_entirely(spark, tmp_path):
    members = {
        files.archive_member_name("s", "a", "KWResults", 2023): files.build_result_file(
            ["1;2"]
        ),
        files.archive_member_name(
            "s", "a", "RegResults", 2023
        ): files.build_result_file(["intact"]),
    }
    # Deliberately corrupt the second member so that its checksum no longer matches.
    corrupt_archive = files.build_archive(members, zipfile.ZIP_STORED).replace(
        b"intact", b"broken"
    )
    folder = files.write_files(tmp_path, {"s/run_a_s.zip": corrupt_archive})
    inventory_df = archive_inventory(spark, "", files_dir=folder)
    assert_same_rows(
        inventory_df, [("s/run_a_s.zip", "", "s", "unreadable", None, None, None)]
    )


def test_stream_quarantines_empty_archive(spark, tmp_path, out_dir):
    folder = files.write_files(tmp_path / "in", {"t/run_a_t.zip": b""})
    all_jobs()["stream_archive_ingest"](spark, "", files_dir=folder, out_dir=out_dir)
    quarantined = read_stored_table(out_dir, "quarantined_archives")
    assert_same_rows(quarantined, [("t", "t/run_a_t.zip", "unreadable")])


def test_cli_builds_model_input_from_raw_files(spark, tmp_path):
    def build_profile_csv(*factors) -> str:
        lines = [f"01.01.,{hour},{factor}" for hour, factor in enumerate(factors)]
        return "\n".join([*files.PREAMBLE, "Date,Hour,WS1", *lines])

    plant_map = [
        ["KWID", "Region", "REGID", "Technology", "Tech_Abb", "ShapeType"],
        [1, "North", 7, "Wind_Onshore", "wind_on", "shape_a"],
        [2, "North", 7, "Wind_Onshore", "wind_on", "shape_b"],
        [3, "North", 7, "LFSolarPV", "pv"],
    ]
    raw_dir = files.write_files(
        tmp_path / "raw",
        {
            "regions.csv": " REGID ,Region_Name\n7.0,North\n8,South\n",
            "m.yaml": MAPPING_YAML,
            "map.xlsx": files.build_workbook({"Plants": plant_map}),
            "curve.xlsx": files.build_workbook(
                {"Curve": [["B", "A"], [0.9, 1], ["0,4", "0,5"]]}
            ),
            "d/Z0_CapacityFactors_Wind_Onshore_2035.csv": build_profile_csv(0.6, 0.1),
            "d/Z1_CapacityFactors_Wind_Onshore_2035.csv": build_profile_csv(0.2, 0.1),
            "d/Z0_CapacityFactors_LFSolarPV_2035.csv": build_profile_csv("bad", 0.9999),
        },
    )

    def run_cli(job: str, *options: str) -> None:
        cli.main([job, f"{tmp_path}/data", "--show", "0", *options], spark)

    run_cli(
        "import_regions",
        f"--names-file={raw_dir}/regions.csv",
        f"--mapping-file={raw_dir}/m.yaml",
    )
    run_cli("import_plant_map", "--file", f"{raw_dir}/map.xlsx")
    run_cli(
        "import_transfer_curve", "--file", f"{raw_dir}/curve.xlsx", "--tech", "wind_on"
    )
    run_cli("import_capacity_factors", "--files-dir", f"{raw_dir}/d")
    run_cli(
        "plant_model_input",
        f"--out-dir={tmp_path}",
        "--target-year=2035",
        "--scenarios=WS1",
    )
    assert (
        tmp_path / "model_input/scenario=WS1/WeatherYear_WS1.csv"
    ).read_text().split() == [
        "VARID,KWID,PKTNR,REVNV,RID",
        "1003,1,1,0.7,",
        "1003,1,2,0.9,",
        "1003,2,1,0.4,",
        "1003,2,2,0.9,",
        "1003,3,1,,",
        "1003,3,2,0.0001,",
    ]
    run_cli("zone_weights", "--save", f"{tmp_path}/weights", "--format", "csv")
    assert len(read_csv(tmp_path / "weights")) == 4


def test_cli_exposes_every_job_and_parses_options():
    arguments = [
        "hourly_prices",
        "data",
        "--years",
        "2030",
        "2040",
        "--scenarios",
        "007",
        "WS1",
    ]
    parser = cli.build_parser()
    options = parser.parse_args(arguments)
    assert (options.years, options.scenarios) == ([2030, 2040], ["007", "WS1"])
    assert options.out_dir is None
    assert all_jobs().keys() <= set(parser.format_help().split())


def test_profits_from_imported_archives_match_reference_sql(spark, tmp_path):
    factors = [["VARID", "REGID", "JAHR", "PKTNR", "LOW_CUT_TERM"]]
    factors += [[1, 1, 2023, hour, 0.5] for hour in range(1, 9)]
    plants_csv = "kwid,plant_name,regid,selected\n1,wind_on_2033_Z,1,true\n2,pv_2033_Z,2,1\n3,x,1,\n"
    lookup_files = {
        "cut.xlsx": files.build_workbook({"S": factors}),
        "plants.csv": plants_csv,
    }
    raw_dir = files.write_files(tmp_path / "raw", lookup_files)
    data_dir = f"{tmp_path}/data"
    runs_dir = files.write_files(
        tmp_path / "archives", generate_study_files(random.Random(1))
    )

    assert (
        imports.import_low_cut_factors(
            spark, data_dir, file=f"{raw_dir}/cut.xlsx"
        ).count()
        == 8
    )
    plants_df = imports.import_plants(spark, data_dir, file=f"{raw_dir}/plants.csv")
    assert_same_rows(
        plants_df.select("plant_id", "selected"), [(1, True), (2, True), (3, False)]
    )
    counts_df = imports.import_results(
        spark, data_dir, files_dir=runs_dir, scenarios=["007"]
    )
    assert_same_rows(
        counts_df, [("007", 4 * 72, "KWResults"), ("007", 4 * 41, "RegResults")]
    )

    table_names = ("plant_results", "region_results")
    tables = {name: load_table(spark, data_dir, name).toArrow() for name in table_names}
    tables["market_regions"] = build_arrow_table("market_regions", [])
    expected = run_job_sql("stream_plant_profit", data_dir, **tables)
    assert max(expected["margin_sum"].to_pylist()) > 0
    assert_same_table(all_jobs()["stream_plant_profit"](spark, data_dir), expected)


def test_imports_actuals_and_previous_model_input(spark, tmp_path):
    header = "VARID,KWID,PKTNR,REVNV,RID\n"
    contents = {
        "old/1982/WeatherYear_1982.csv": header + "1003,1,1,0.5,\n1003,1,2,nan,\n",
        "beta/1982/WeatherYear_1982.csv": header + "1003,1,1,0.5,\n",
        "beta/WS 1/WeatherYear_WS 1.csv": header + "1003,2,1,1e-04,\n",
        "actuals.xlsx": files.build_workbook(
            {"PV_Vektor": [["01_DE"], [55], [0.25], ["?"]]}
        ),
    }
    raw_dir = files.write_files(tmp_path / "raw", contents)
    data_dir = f"{tmp_path}/data"
    version_dirs = [f"{raw_dir}/old", f"{raw_dir}/beta"]
    inputs_df = imports.import_model_input(
        spark, data_dir, folders=version_dirs, vintage="old"
    )
    assert_same_rows(
        inputs_df.drop("vintage", "variant_id", "rid"),
        [("1982", 1, 1, 0.5), ("1982", 1, 2, None), ("WS 1", 2, 1, 0.0001)],
    )
    imports.import_actuals(
        spark, data_dir, file=f"{raw_dir}/actuals.xlsx", scenario="2016"
    )
    assert_same_rows(
        all_jobs()["clean_actuals"](spark, data_dir),
        [
            ("2016", "pv", "01_DE", "DE", 1, 0.25),
            ("2016", "pv", "01_DE", "DE", 2, None),
        ],
    )


def test_model_input_with_reordered_columns_is_rejected(spark, tmp_path):
    folder = files.write_files(
        tmp_path, {"1982/a.csv": "VARID,PKTNR,KWID,REVNV,RID\n1,2,3,4,\n"}
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_model_input(spark, folder).collect()


def test_invalid_lookup_files_are_rejected(spark, tmp_path):
    contents = {
        "plants.csv": "plant_id,plant_name,region_id,selected\n1,a,1,true\n1,b,1,true\n",
        "map.xlsx": files.build_workbook(
            {"Plants": [["kwid", "region", "regid", "technology"]]}
        ),
    }
    raw_dir = files.write_files(tmp_path, contents)
    with pytest.raises(ValueError, match="its own plant_id, but 2 have 1"):
        imports.import_plants(spark, raw_dir, file=f"{raw_dir}/plants.csv")
    with pytest.raises(
        ValueError, match="map.xlsx: lacks columns: tech_abb, shapetype"
    ):
        imports.import_plant_map(spark, raw_dir, file=f"{raw_dir}/map.xlsx")
