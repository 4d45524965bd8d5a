"""Tests that every unusable profile file, including zero-byte files, is reported with a reason."""

import pytest

from tests.support.compare import assert_same_rows, read_report
from tests.support.files import PREAMBLE, write_files
from windtally.plans.deliveries import jobs


def zone_file_path(zone_name: str) -> str:
    return f"d/{zone_name}_CapacityFactors_LFSolarPV_2035.csv"


def build_delivery_file(*lines: str) -> str:
    return "\r\n".join([*PREAMBLE, *lines])


# Synthetic test files: path -> (content, verdict, scenario count, hour count, bad cell count).
ZONE_FILES = {
    zone_file_path("Z0"): ("", "empty", 0, 0, 0),
    zone_file_path("Z1"): (" \t\r\n\n", "empty", 0, 0, 0),
    zone_file_path("Z2"): (build_delivery_file(), "no_header", 0, 0, 0),
    zone_file_path("Z3"): (
        build_delivery_file("Date,Hour, ,", "d,1,0.5"),
        "no_scenarios",
        0,
        1,
        0,
    ),
    zone_file_path("Z4"): (
        build_delivery_file("Date,Hour,WS1,WS2"),
        "no_data",
        2,
        0,
        0,
    ),
    zone_file_path("Z5"): (
        build_delivery_file("Date,Hour,WS1", "d,1,NaN", "d,2"),
        "no_values",
        1,
        2,
        2,
    ),
    zone_file_path("Z6"): (
        build_delivery_file("a,b,1982,1982.0,WS1", "d,1,x,1,.5", "", "d,1,1"),
        "ok",
        2,
        2,
        2,
    ),
    "d/notes.CSV": (build_delivery_file("Date,Hour,WS1", "d,1,1"), "bad_name", 0, 0, 0),
}
REGION_FILES = {
    "p/shape_b_files/any name.CSV": ("Date,Hour,WS1\nd,1,0.25\n", "ok", 1, 1, 0),
    "p/unavailability_files_plus_special/pv_2033_North.csv": ("", "empty", 0, 0, 0),
}
OTHER_FILES = {"d/readme.txt": "", "p/shape_b_files/old/a.csv.bak": "x"}


def build_file_contents(file_specs: dict) -> dict[str, str]:
    return {path: text for path, (text, *_) in file_specs.items()} | OTHER_FILES


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> str:
    return write_files(
        tmp_path_factory.mktemp("deliveries"), build_file_contents(ZONE_FILES)
    )


def test_validation_reports_verdict_for_each_file(spark, deliveries, tmp_path, out_dir):
    setups_dir = write_files(
        tmp_path / "in",
        build_file_contents(REGION_FILES) | {"p/shape_b_files/a/b.csv": ""},
    )
    options = {"files_dir": deliveries, "setups_dir": setups_dir, "out_dir": out_dir}
    expected = [
        (kind, path, *expected_values)
        for kind, file_specs in (("region", REGION_FILES), ("zone", ZONE_FILES))
        for path, (_, *expected_values) in sorted(file_specs.items())
    ]
    assert_same_rows(
        jobs.profile_file_validation(spark, "no data needed", **options), expected
    )
    reported = [
        tuple(row.values())[:3] for row in read_report(out_dir, "unusable_files")
    ]
    assert reported == [row[:3] for row in expected if row[2] != "ok"]
    counts = [tuple(row.values()) for row in read_report(out_dir, "file_verdicts")]
    assert {("region", "ok", "1"), ("zone", "ok", "1"), ("zone", "empty", "2")} <= set(
        counts
    )


def test_zero_byte_file_appears_in_catalog_and_report(
    spark, awkward, deliveries, out_dir
):
    catalog_df = jobs.profile_file_catalog(spark, awkward, files_dir=deliveries)
    assert_same_rows(
        catalog_df.select("file_path"), zip(build_file_contents(ZONE_FILES))
    )
    jobs.profile_file_cells(spark, awkward, files_dir=deliveries, out_dir=out_dir)
    unusable_files = read_report(out_dir, "unusable_files")
    assert {"file_path": zone_file_path("Z0"), "problem": "no_header"} in unusable_files
