"""Test workbook jobs against a pure-Python reference reader and on XLSX edge cases."""

import pytest

from tests.support import brute_force, files
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    read_report,
    run_job_sql,
)
from tests.support.runs import AWKWARD, parametrize_runs
from tests.support.studies import build_arrow_table
from windtally.plans.workbooks.jobs import workbook_cells


def _iter_workbooks(run, suffix):
    for path, content in brute_force.study_files(run.data_dir).items():
        if path.lower().endswith(suffix):
            yield path, brute_force.read_workbook_sheets(content)


def _text(value):
    return value if isinstance(value, str) else None


def _parse_number(value):
    return brute_force.number(value) if isinstance(value, str) else value


@parametrize_runs("workbook_cells")
def test_reads_all_stored_cells(run):
    expected = [
        (
            path,
            name,
            sheet_no,
            *coords,
            _text(value),
            value if isinstance(value, float) else None,
        )
        for path, sheets in _iter_workbooks(run, ".xlsx")
        for sheet_no, (name, cells) in enumerate(sheets.items(), start=1)
        for coords, value in cells.items()
    ]
    assert_same_rows(run.result, expected)


@parametrize_runs("plant_map_from_workbooks")
def test_plant_maps_are_normalized_to_common_schema(run):
    required = ("kwid", "region", "regid", "technology", "tech_abb", "shapetype")
    expected = []
    for path, sheets in _iter_workbooks(run, "/plant map.xlsx"):
        cells = next(iter(sheets.values()), {})
        columns = brute_force.find_header_columns(
            cells, lambda header: header.strip().lower()
        )
        for row_no in {
            row for row, _ in cells if row > 1 and set(required) <= columns.keys()
        }:
            plant_id, region, region_id, *texts = (
                cells.get((row_no, columns[c])) for c in required
            )
            technology, tech, shape = map(_text, texts)
            shape = (shape or "").strip().lower()
            ids = [
                brute_force.to_int_or_none(_parse_number(value))
                for value in (plant_id, region_id)
            ]
            row = (path, row_no, ids[0], _text(region), ids[1], technology, tech)
            expected.append((*row, None if shape in ("", "nan") else shape))
    assert_same_rows(run.result, expected)


@parametrize_runs("plant_map_from_workbooks", on=[AWKWARD])
def test_rejected_plant_maps_are_reported_with_reason(run):
    rejected = read_report(run.out_dir, "rejected_workbooks")
    assert {row["file_path"]: row["problem"] for row in rejected} == {
        "1982/plant map.xlsx": "lacks columns: kwid, shapetype",
        "WS 1+2%/plant map.xlsx": "unreadable: File is not a zip file",
    }


@parametrize_runs("actuals_from_workbooks")
def test_actuals_from_workbooks_match_clean_actuals(run):
    vectors = []
    for path, sheets in _iter_workbooks(run, "/actuals.xlsx"):
        for name, cells in sheets.items():
            for series, column in brute_force.find_header_columns(cells).items():
                for row_no in {row for row, _ in cells}:
                    cell = str(cells.get((row_no, column)))
                    vectors.append((path.split("/")[0], name, series, row_no - 2, cell))
    table = build_arrow_table("actual_vectors", vectors)
    assert_same_table(
        run.result, run_job_sql("clean_actuals", run.data_dir, actual_vectors=table)
    )


def test_parses_cell_types_and_reports_corrupt_workbook(spark, tmp_path, out_dir):
    shared_strings = "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows_xml = (
        '<row r="2"><c r="AB2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AE2" s="1"/></row>'
        '<row><c><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v>result</v></c><c><f>A1</f></c>'
        '<c t="b"><v>1</v></c><c t="e"><v>#REF!</v></c></row><row><c r="B9"><v>7</v></c></row>'
    )
    # The second workbook is deliberately corrupt: a valid sheet followed by a malformed one.
    workbooks = {
        "good.xlsx": files.build_workbook({"S": rows_xml}, shared_strings),
        "bad.xlsx": files.build_workbook({"Fine": [[1]], "Broken": "<row><c>"}),
    }
    cells_df = workbook_cells(
        spark,
        "",
        files_dir=files.write_files(tmp_path / "in", workbooks),
        out_dir=out_dir,
    )
    assert_same_rows(
        cells_df.drop("file_path", "sheet", "sheet_no"),
        [
            (2, 28, "rich text", None),
            (2, 29, "", None),
            (3, 1, None, 2.0),
            (3, 2, "result", None),
            (3, 4, None, None),
            (3, 5, None, None),
            (9, 2, None, 7.0),
        ],
    )
    assert [r["file_path"] for r in read_report(out_dir, "unreadable_workbooks")] == [
        "bad.xlsx"
    ]


@pytest.mark.parametrize(
    ("choice", "expected"),
    [({"first_sheet": True}, ("B", 1)), ({"sheet": "A"}, ("A", 2))],
)
def test_selects_first_or_named_sheet(spark, tmp_path, choice, expected):
    folder = files.write_files(
        tmp_path, {"w.xlsx": files.build_workbook({"B": [[1]], "A": [[2]]})}
    )
    cells_df = workbook_cells(spark, "", files_dir=folder, **choice)
    assert_same_rows(cells_df.select("sheet", "sheet_no"), [expected])
