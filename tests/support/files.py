"""Builders for raw study files. All content is synthetic test data."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

PREAMBLE = [f"preamble {number}" for number in range(10)]


def build_result_file(lines: Sequence[str], newline: str = "\n") -> bytes:
    """Build a result file with a blank line inside its preamble."""
    return newline.join([*PREAMBLE[:4], " \t", *PREAMBLE[4:], *lines, ""]).encode()


def format_region_line(region, year, hour, price, markup=0, start_cost=0) -> str:
    fields = [1003, region, 1, year, hour, price, 0, markup, *[0] * 45, start_cost]
    return ";".join(map(str, fields))


def format_plant_line(plant, year, hour, capacity, dispatch, var_cost=0) -> str:
    fields = [
        1003,
        plant,
        1,
        year,
        hour,
        *range(5),
        var_cost,
        7,
        capacity,
        dispatch,
        *range(9),
    ]
    return ";".join(map(str, fields))


def archive_member_name(
    scenario: str, half: str, kind: str, year: int, file_no: int = 1
) -> str:
    return f"run_{half}_{scenario}/SQLLoader/SQLLoader_{kind}_{year}_0_{file_no}.dat"


def build_archive(
    members: Mapping[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], shared_strings: str = ""
) -> bytes:
    """Build an XLSX workbook from rows of values (``None`` omits the cell) or from raw row XML."""
    parts, sheets_xml, rels_xml = {}, "", ""
    for sheet_id, (name, rows) in enumerate(sheets.items(), start=1):
        part = f"worksheets/sheet{len(sheets) + 1 - sheet_id}.xml"
        data = rows if isinstance(rows, str) else _rows_xml(rows)
        parts[f"xl/{part}"] = (
            f'<worksheet xmlns="urn:m"><sheetData>{data}</sheetData></worksheet>'
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        )
        rels_xml += (
            f'<Relationship Id="r{sheet_id}" Type="urn:x/worksheet" Target="{part}"/>'
        )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns:r="urn:r"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="urn:m">{shared_strings}</sst>'
    return build_archive(parts)


def write_files(root: Path, contents: Mapping[str, bytes | str]) -> str:
    for name, content in contents.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


def _rows_xml(rows: Sequence[Sequence]) -> str:
    def format_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            format_cell(f"{chr(ord('A') + i)}{row_no}", value)
            for i, value in enumerate(row)
        )
        + "</row>"
        for row_no, row in enumerate(rows, start=1)
    )
