"""Brute-force reference implementations of jobs that cannot be expressed in SQL."""

import io
import math
import re
import zipfile
from collections.abc import Iterator
from xml.dom import minidom

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.studies import START, build_arrow_table
from windtally.sources.schemas import PLANT_MEASURES

_NUMBER = re.compile(
    r"[ \t\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r]*"
)


def number(text: str | None) -> float | None:
    is_number = (
        text is not None and _NUMBER.fullmatch(text) and math.isfinite(float(text))
    )
    return float(text) if is_number else None


def to_int_or_none(value: float | None) -> int | None:
    return int(value) if value is not None and value.is_integer() else None


def study_files(data_dir: str) -> dict[str, bytes]:
    table = pq.read_table(f"{data_dir}/study_files.parquet")
    return dict(zip(table["file_path"].to_pylist(), table["file_bytes"].to_pylist()))


def iter_archive_members(data_dir: str) -> Iterator[dict]:
    """Yield a record for each result file, with its data ``lines``, and for each unusable archive."""
    for path, content in study_files(data_dir).items():
        path_match = re.fullmatch(r"([^/]+)/(run_[ab]_\1)\.zip", path)
        if not path_match:
            continue
        row = {
            "file_path": path,
            "member": "",
            "scenario": path_match[1],
            "status": "unreadable",
        }
        row |= {"kind": None, "file_year": None, "lines": None}
        if not zipfile.is_zipfile(io.BytesIO(content)):
            yield row
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        pattern = r"/SQLLoader/SQLLoader_((?:Reg|KW)Results)_(\d{4})_0_\d+\.dat"
        matches = [
            re.fullmatch(re.escape(path_match[2]) + pattern, name)
            for name in archive.namelist()
        ]
        if not any(matches):
            yield row | {"status": "no_match"}
        for match in filter(None, matches):
            lines = [
                line
                for line in archive.read(match[0]).decode().split("\n")
                if line.strip()
            ]
            metadata = {
                "member": match[0],
                "kind": match[1],
                "file_year": int(match[2]),
            }
            yield row | metadata | {"status": "read", "lines": lines[10:]}


def read_archive_rows(data_dir: str, kind: str) -> list[dict]:
    """Parse all archived result files of the given kind into typed rows."""
    id_column, measure_indices = {
        "KWResults": ("plant_id", dict(zip(PLANT_MEASURES, range(5, 23)))),
        "RegResults": ("region_id", {"price": 5, "markup": 7, "start_cost": 53}),
    }[kind]
    rows = []
    for member in iter_archive_members(data_dir):
        for row_no, line in enumerate(
            member["lines"] if member["kind"] == kind else (), start=1
        ):
            values = [*map(number, line.split(";")), *[None] * 54]
            ids = zip(
                ("variant_id", id_column, "run_id", "model_year", "hour_no"), values
            )
            row = {**member, "row_no": row_no, "written_at": START}
            row |= {name: to_int_or_none(value) for name, value in ids}
            rows.append(
                row | {name: values[index] for name, index in measure_indices.items()}
            )
    return rows


def read_archived_results(data_dir: str) -> dict[str, pa.Table]:
    """Build the plant and region result tables from the archives, as input for other jobs' SQL."""
    return {
        "plant_results": build_arrow_table(
            "plant_results", read_archive_rows(data_dir, "KWResults")
        ),
        "region_results": build_arrow_table(
            "region_results", read_archive_rows(data_dir, "RegResults")
        ),
    }


def read_workbook_sheets(
    content: bytes,
) -> dict[str, dict[tuple[int, int], str | float | None]]:
    """Return each sheet's cell values keyed by (row, column), or ``{}`` for an unreadable workbook."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(parent, name: str) -> list:
        if isinstance(parent, str):
            is_present = f"xl/{parent}" in package.namelist()
            parent = minidom.parseString(
                package.read(f"xl/{parent}") if is_present else "<none/>"
            )
        return parent.getElementsByTagNameNS("*", name)

    def get_text(parent, name: str) -> str:
        return "".join(
            node.data
            for element in find_elements(parent, name)
            for node in element.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    parsers = {
        "s": lambda cell: shared_strings[int(get_text(cell, "v"))],
        "inlineStr": lambda cell: get_text(cell, "t"),
        "str": lambda cell: get_text(cell, "v"),
        "n": lambda cell: float(get_text(cell, "v")),
    }
    sheets = {}
    for sheet in find_elements("workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(
            targets[sheet.getAttribute("r:id")].removeprefix("/xl/"), "c"
        ):
            column_letter, row_no = re.fullmatch(
                r"([A-Z])(\d+)", cell.getAttribute("r")
            ).groups()
            if find_elements(cell, "v") or find_elements(cell, "is"):
                parse = parsers.get(cell.getAttribute("t") or "n", lambda cell: None)
                cells[int(row_no), ord(column_letter) - ord("A") + 1] = parse(cell)
    return sheets


def find_header_columns(cells: dict, normalize=str) -> dict[str, int]:
    headers = [
        (column, value) for (row, column), value in sorted(cells.items()) if row == 1
    ]
    return {
        normalize(value): column
        for column, value in reversed(headers)
        if isinstance(value, str)
    }


class LifetimeDistribution:
    """Exact distribution of the sum of profits sampled with replacement.

    Profits are assumed to have one decimal place.
    """

    def __init__(self, profits: list[float | None], n_draws: int = 21):
        tenths = np.array([round((profit or 0) * 10) for profit in profits])
        single_draw_pmf = np.bincount(tenths - tenths.min()) / len(tenths)
        self.probabilities = np.ones(1)
        for _ in range(n_draws):
            self.probabilities = np.convolve(self.probabilities, single_draw_pmf)
        self.totals = (tenths.min() * n_draws + np.arange(len(self.probabilities))) / 10
        self._cumulative = np.concatenate([[0], self.probabilities.cumsum()])

    def below(self, total):
        return self._cumulative[self.totals.searchsorted(np.asarray(total) - 1e-6)]

    def at_most(self, total):
        return self._cumulative[self.totals.searchsorted(np.asarray(total) + 1e-6)]

    def is_possible(self, totals) -> bool:
        return bool(np.isin(totals, self.totals[self.probabilities > 0]).all())
