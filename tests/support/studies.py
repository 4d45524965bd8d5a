"""Builders for small test studies. All data, including the malformed parts, is synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import files
from windtally.sources.schemas import TABLE_SCHEMAS, to_ddl

START = datetime(2024, 3, 30, 22, tzinfo=UTC)

# Labels that look like numbers or need escaping in paths.
SCENARIOS = ("007", "1982", "WS 1+2%", "Ölberg")
YEARS = (2023, 2024, 2033, 2051)
HOURS = (*range(1, 50), *range(97, 121), 1417, 8760)
EDGE_CASE_CELLS = (
    None,
    "",
    " 0.25 ",
    "1d",
    "NaN",
    "0,5",
    "2.5E-3",
    ".5",
    "1.2",
    "-0.003",
    "1e999",
)


def build_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Requires an active Spark session."""
    records = [
        row if isinstance(row, dict) else dict(zip(TABLE_SCHEMAS[name], row))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name])))
    )


def write_study(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(build_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def zone_mapping_entry(
    technology: str, source_zones, weights: dict | None = None, plant: int | None = 1
) -> dict:
    """Build the entry for one technology in a region's zone mapping."""
    zones = weights and [
        {"zone": zone, "weight": weight} for zone, weight in weights.items()
    ]
    plant_field = "kwid_shape_a" if technology.startswith("Wind") else "kwid"
    return {
        "technology": technology,
        plant_field: plant,
        "source_zones": source_zones,
        "zones": zones,
    }


def write_edge_case_study(data_dir: Path) -> str:
    """Write all input tables with nulls, NaNs, duplicates, unusual labels and one heavily skewed hour."""
    rng = random.Random(5)
    return write_study(
        data_dir,
        **_generate_lookup_tables(rng),
        region_results=_results(rng, "region_id", (1, 2, 3, 99), _generate_prices),
        plant_results=_results(
            rng, "plant_id", (1, 2, 3, 4, 5, 6, 7, 2**40, 99), _generate_dispatch
        ),
        capacity_factors=_generate_capacity_factors(rng),
        actual_vectors=_generate_actual_vectors(rng),
        model_inputs=_generate_model_inputs(rng),
        profile_lines=_generate_profile_lines(rng),
        study_files=[
            (path, START, content)
            for path, content in generate_study_files(rng).items()
        ],
        setup_files=[
            (path, START, content) for path, content in _generate_setup_files().items()
        ],
    )


def generate_study_files(rng: random.Random) -> dict[str, bytes]:
    """Generate archives, standalone result files and workbooks for several scenarios."""

    def maybe_corrupt(value):
        return (
            rng.choice(("****", "12,5", "", f" {value} "))
            if rng.random() < 0.04
            else value
        )

    def build_price_file(year):
        lines = [
            files.format_region_line(
                maybe_corrupt(r),
                maybe_corrupt(f"{year}.0"),
                h,
                maybe_corrupt(rng.randint(-5, 90)),
                1.5,
                2,
            )
            for r in (1, 2, 99)
            for h in (0, *HOURS[:12])
        ]
        return files.build_result_file(
            [*lines, lines[3], "", "1003;1;1"], rng.choice(("\n", "\r\n"))
        )

    def build_dispatch_file(year):
        lines = [
            files.format_plant_line(
                maybe_corrupt(p),
                maybe_corrupt(year),
                h,
                maybe_corrupt(0.5),
                maybe_corrupt(rng.randint(0, 900)),
                -3,
            )
            for p in (1, 2, 3, 6, 99)
            for h in HOURS[:14]
        ]
        return files.build_result_file(
            [*lines, lines[0] + ";surplus", "1003;1;1;2023;5.5"]
        )

    def build_result_archive(scenario, half, *years):
        members = {
            "notes.txt": "foreign",
            files.archive_member_name("other", half, "KWResults", 2023): "",
        }
        for year in years:
            members[files.archive_member_name(scenario, half, "RegResults", year)] = (
                build_price_file(year)
            )
            members[files.archive_member_name(scenario, half, "KWResults", year)] = (
                build_dispatch_file(year)
            )
            members[files.archive_member_name(scenario, half, "KWResults", year, 2)] = (
                "short"
            )
        return files.build_archive(members)

    header = [
        " KWID",
        "Region",
        "regid ",
        "technology",
        "TECH_ABB",
        "shapetype",
        "region",
    ]
    plant_rows = [
        [1, "North", "1.0", "x", "pv", " NaN"],
        [],
        ["2.5", 7, None, None, "", "Shape_A"],
    ]
    labels = ["01_Z_ShpB", 5, "SE03", "01_Z_ShpB", ""]
    vectors = [labels, [9, 9], [0.5, 1, "x"], [], [None, 1], [".2"]]
    first, second, third, fourth = SCENARIOS
    return {
        f"{first}/run_a_{first}.zip": build_result_archive(first, "a", 2023, 2024),
        f"{first}/run_b_{first}.zip": build_result_archive(first, "b", 2033, 2051),
        f"{second}/run_a_{second}.zip": build_result_archive(second, "a", 2023)[:-40],
        f"{second}/run_b_{second}.zip": build_result_archive(second, "b"),
        f"{third}/run_b_{third}.zip": build_result_archive(third, "b", 2033),
        f"{fourth}/run_a_{fourth}.zip": build_result_archive(fourth, "a", 2024),
        f"{fourth}/run_a_{first}.zip": build_result_archive(first, "a", 2023),
        **{
            f"{scenario}/regresults/x_RegResults_{year}_0_1.dat": build_price_file(year)
            for scenario in (first, third, "loose only")
            for year in YEARS
        },
        f"{first}/regresults/RegResults_2023_empty.dat": b"",
        f"{first}/regresults/RegResults_2023_0_1.dat.tmp": build_price_file(2023),
        f"{first}/plant map.xlsx": files.build_workbook(
            {"Plants": [header, *plant_rows], "B": [[1]]}
        ),
        f"{second}/plant map.xlsx": files.build_workbook(
            {"Plants": [header[1:5], *plant_rows]}
        ),
        f"{third}/plant map.xlsx": b"not a workbook",
        f"{first}/actuals.xlsx": files.build_workbook(
            {"Notes": vectors, "Onshore_Vektor": vectors, "PV_Vektor": vectors}
        ),
        f"{second}/actuals.xlsx": files.build_workbook({"PV_Vektor": vectors})[:200],
        f"{third}/other.XLSX": files.build_workbook({"A & B": [[" padded ", -1.5]]}),
        "stray.txt": b"not in a scenario folder",
    }


def _inject_missing(rng: random.Random, value):
    """Replace about 3% of values with null, or with either null or NaN for floats."""
    if rng.random() > 0.03:
        return value
    return rng.choice((None, math.nan)) if isinstance(value, float) else None


def _generate_cell(rng: random.Random, value: float) -> str | None:
    return rng.choice(EDGE_CASE_CELLS) if rng.random() < 0.02 else f"{value:.5f}"


def _generate_lookup_tables(rng: random.Random) -> dict:
    north_mapping = [
        zone_mapping_entry(
            "Wind_Onshore", ["Z0", "Z0", None], {"Z0": 0.25, "ZX": 0.1, "Z1": 0.75}
        ),
        zone_mapping_entry("Wind_Offshore", ["Z0"], plant=None),
        zone_mapping_entry("LFSolarPV", ["Z0"]),
        zone_mapping_entry("Solar PV farm", ["Z1"], {"Z0": 0.5}),
        zone_mapping_entry("Hydro", ["Z0"], plant=None),
    ]
    south_mapping = [
        zone_mapping_entry(
            "Wind_Onshore",
            ["Z1", "SI00"],
            {"ZX": 0.3, "Z1": 0.333, "SI00": 0.0, "Z0": 0.333},
        ),
        zone_mapping_entry("Wind_Offshore", ["Z1"]),
        zone_mapping_entry("LFSolarPV", None, {"Z0": math.nan, "Z1": 1.0}, plant=None),
        zone_mapping_entry("CSP_noStorage", ["ZX"], {"ZX": 0.5, "ZY": 0.5}),
    ]
    invalid_mapping = [
        zone_mapping_entry("Wind_Onshore", ["Z0", "Z1"]),
        zone_mapping_entry("LFSolarPV", [None]),
    ]
    plant_map_rows = [
        (1, "North", "wind_on", " Shape_A\t"),
        (2, "North", "wind_on", "shape_b"),
        (3, "North", "pv", "NaN"),
        (3, "North", "pv", None),
        (4, "Süd/Ost", "wind_off", "SHAPE_B"),
        (5, "Süd/Ost", "wind_on", "b"),
        (1, "Süd/Ost", "pv", ""),
        (6, "North", "Hydro", None),
        (7, "north", "wind_on", "a"),
        (None, "North", "pv", None),
        (8, None, None, None),
    ]
    knots = [
        ("B", "A"),
        ("0,9", None),
        ("0,9", "1"),
        (".4", "0.5"),
        ("0.3", "0.5"),
        ("1", "0.75"),
    ]
    knots += [("x", "0.375"), ("0.12345", "0,25")]
    factors = [
        (1, 1, y, h, _inject_missing(rng, rng.choice((0.5, 1.0))))
        for y in YEARS
        for h in HOURS
    ]
    return {
        "market_regions": [
            (1, "North", north_mapping),
            (2, "Süd/Ost", south_mapping),
            (3, "Empty", None),
            (4, "Unusable", invalid_mapping),
        ],
        "plants": [
            (1, "wind_on_2033_Z0_shape_a", 1, True),
            (2, " WIND_ON_2033_Z0_Shape_B\t", 1, True),
            (0, "wind_on_2033_Z0_shape_b", 1, True),
            (3, "csp_2033_Z0", 1, True),
            (2**40, "pv_2033_Z0", 1, True),
            (4, "wind_off_2033_Z1_shape_b", 2, False),
            (8, "wind_off_2033_Z1_shape_a", 2, True),
            (5, None, 2, True),
            (6, "Biomass", 99, True),
            (7, "pv_2033_unsited", None, True),
        ],
        "plant_map": [
            (
                row_no,
                plant,
                region,
                1,
                "any",
                tech,
                shape,
                rng.choice((" Z0", None, "Z1")),
            )
            for row_no, (plant, region, tech, shape) in enumerate(plant_map_rows)
        ],
        "transfer_curves": [
            ("wind_on", row_no, b, a) for row_no, (b, a) in enumerate(knots)
        ],
        "low_cut_factors": [
            *rng.sample(factors, len(factors) - 15),
            *rng.sample(factors, 15),
            (None, None, 2023, 1, 0.25),
            (1, 1, None, None, 1.0),
        ],
    }


def _generate_prices(rng: random.Random, region: int, hour: int) -> dict:
    price = rng.uniform(-20, 4000) if region == 99 else hour % 7 * 10.5 - 10.5
    return {
        "price": price + region * (rng.random() < 0.3),
        "markup": 1.5,
        "start_cost": 0.25,
    }


def _generate_dispatch(rng: random.Random, plant: int, hour: int) -> dict:
    capacity = 0.0 if plant == 5 else 2.5
    return {
        "capacity_mw": capacity,
        "available_mw": 2.0,
        "dispatch_mw": rng.choice(
            (0.0, -0.5, 3.0, rng.uniform(0, 2.5), rng.uniform(0, 2.5))
        ),
        "var_cost": -float(hour % 3),
    }


def _results(
    rng: random.Random, id_column: str, ids: tuple, generate_measures
) -> list[dict]:
    def build_row(scenario, entity_id, year, hour, run=1, variant=1003) -> dict:
        fields = {"variant_id": variant, id_column: entity_id, "run_id": run}
        fields |= {
            "model_year": year,
            "hour_no": hour,
            **generate_measures(rng, entity_id, hour),
        }
        written_at = START + timedelta(
            days=rng.randint(0, run), minutes=rng.randint(0, 180)
        )
        fields_with_missing = {
            name: _inject_missing(rng, value) for name, value in fields.items()
        }
        return {"scenario": scenario, "written_at": written_at, **fields_with_missing}

    keys = [
        (scenario, entity_id, year, hour)
        for scenario in ("", *SCENARIOS[:3])
        for entity_id in ids
        for year in YEARS
        for hour in (0, *HOURS[::4], 8761)
    ]
    rows = [build_row(*key) for key in keys]
    rows += [
        build_row(*key, run=rng.randint(1, 3)) for key in rng.choices(keys[:150], k=200)
    ]
    rows += [build_row(*key, variant=1017) for key in rng.sample(keys, 50)]
    hot_key_rows = [build_row("007", 1, 2023, 1) for _ in range(20)]
    return rows + rng.sample(rows, 50) + rng.choices(hot_key_rows, k=150)


def _generate_capacity_factors(rng: random.Random) -> Iterable[tuple]:
    technologies = (
        "Wind_Onshore",
        "Wind_Offshore",
        "LFSolarPV",
        "Solar PV farm",
        "Hydro",
    )
    series_keys = [
        (zone, technology) for zone in ("Z0", "Z1") for technology in technologies
    ]
    for zone, technology in [
        *series_keys,
        ("SI00", "Wind_Onshore"),
        ("ITSI", "Wind_Onshore"),
    ]:
        for year in (2025, 2033):
            for scenario in SCENARIOS[: 3 if zone == "Z1" else 4]:
                phase = rng.uniform(0, 6)
                for hour in (-3, *HOURS, 8761):
                    factor = max(
                        0.0,
                        0.3 + 0.45 * math.sin(phase + hour / 9) + rng.gauss(0, 0.01),
                    )
                    cell = (
                        "0.3" if technology == "Hydro" else _generate_cell(rng, factor)
                    )
                    if rng.random() > 0.01:
                        yield zone, technology, year, scenario, hour, cell
    yield "ZB", "CSP_noStorage", 2033, "only bad", 1, "n/a"


def _generate_actual_vectors(rng: random.Random) -> Iterable[tuple]:
    columns_by_sheet = {
        "PV_Vektor": ("01_Z_PV", "19_ES_PV", 'Z, "east"', "123", ""),
        "Onshore_Vektor": ("SI ShpB", "16_IT_SI_ShpB", "Z_shpb", "Area S01 ShpB"),
        "Offshore_Vektor": ("Z", "xSE03", "ÖZ"),
        "Notes": ("Z",),
    }
    for scenario in (*SCENARIOS[1:], "never modelled"):
        for sheet, columns in columns_by_sheet.items():
            for series in columns:
                for row_no in (0, *HOURS, 8761):
                    cell = (
                        "no data"
                        if series == "ÖZ"
                        else _generate_cell(rng, rng.uniform(0.3, 1))
                    )
                    yield scenario, sheet, series, row_no, cell


def _generate_model_inputs(rng: random.Random) -> Iterable[tuple]:
    def build_series(plant: int | None) -> list[tuple]:
        return [
            (hour, (plant or 0) % 7 * 1e-5 + hour * 1e-7, None) for hour in HOURS[:20]
        ]

    edge_case_rows = [
        (None, 0.5, ""),
        (3, math.nan, ' a,"b"\n'),
        (3, -1.5e-12, "\\"),
        (4, 1.25e22, "null"),
    ]
    for scenario in ("", *SCENARIOS):
        vintages = {
            "old": {
                plant: build_series(plant)[:12]
                for plant in (1, 2, 3, 5, 6, 8, 99, None)
            },
            "old_beta": {
                plant: build_series(plant)[8:] for plant in (1, 2, 3, 5, 6, 8, 99)
            },
            "new": {
                1: build_series(2),
                2: build_series(1),
                3: build_series(3) * 2,
                4: build_series(8),
                7: build_series(7),
            },
            "draft": {3: edge_case_rows},
        }
        vintages["new"] |= {
            5: rng.sample(build_series(5), 15) + edge_case_rows,
            6: [(*r[:2], "") for r in build_series(6)],
        }
        for vintage, rows_by_plant in vintages.items():
            for plant, rows in rows_by_plant.items():
                yield from ((vintage, scenario, 1003, plant, *row) for row in rows)
    yield "new", "007", None, None, None, None, None


def _generate_profile_lines(rng: random.Random) -> Iterable[tuple]:
    def build_lines(header: str, n_hours: int) -> list[str]:
        lines = [
            *files.PREAMBLE[:3],
            "\r",
            *files.PREAMBLE[3:],
            f"Date,Hour,{header}\r",
        ]
        for hour in range(n_hours):
            cells = [
                _generate_cell(rng, rng.random()) or ""
                for _ in range(rng.choice((1, 5, 5, 5, 7)))
            ]
            lines += [",".join([" 01.01.", str(hour), *cells])] + [""] * (hour == 4)
        return lines + ["lonely"] * (n_hours == 9)

    lines_by_path = {
        "readme.txt": ["foreign"],
        "d1/Z0_CapacityFactors_Tidal_2035.csv": build_lines("a", 3),
    }
    for delivery in ("d1", "late/d 2"):
        for zone in ("Z0", "Z1", "SI00"):
            for technology in (
                "Wind_Onshore",
                "Wind_Offshore",
                "LFSolarPV",
                "Solar PV farm",
            ):
                n_hours = 0 if zone == "SI00" else rng.choice((9, 12, 12))
                headers_by_stem = {
                    f"CF_{technology}_2033_{zone}_edition 7.1": " 1982.0,1990,,1982,2020",
                    f"{zone}_CapacityFactors_{technology}_2035": "WS2, WS1 ,WS37,Hour",
                }
                for stem, header in headers_by_stem.items():
                    if rng.random() > 0.1:
                        lines_by_path[f"{delivery}/{stem}.csv"] = build_lines(
                            header, n_hours
                        )
    lines_by_path["d1/CF_LFSolarPV_2033_Z0_edition 7.2.CSV"] = build_lines(
        "1990,2019", 5
    )
    lines_by_path["d1/CF_LFSolarPV_2028_Z0_edition 9.csv"] = build_lines("1990", 5)
    lines_by_path["d1/CF_CSP_noStorage_2033_ZX_edition 1.csv"] = ["too short"]
    for path, lines in lines_by_path.items():
        yield from ((path, 1 + 1000 * index, line) for index, line in enumerate(lines))


def _generate_setup_files() -> dict[str, bytes]:
    mapping_yaml = """
region_zone_mapping:
  Empty:
  North:
    LFSolarPV: {kwid: 1}
    LFSolarPV: {kwid: '3', source_zones: &own [Z0, Z0]}
    CSP_noStorage:
    Wind_Onshore:
      kwid_shape_a: 6000000000
      source_zones: *own
      zones: {Z1: {capacity: 5, weight: '0.5'}, Z0: {weight: open}, Z2: }
"""
    headers = ["LOW_CUT_TERM", "VARID", "REGID", "JAHR", "PKTNR"]
    factors_workbook = files.build_workbook(
        {"S": [headers, [0.5, 1, "2", 2030.5, 1], [], ["0,5", *[None] * 4, "x"]]}
    )
    curve_workbook = files.build_workbook(
        {"S": [[1, 2], [None, 1], [0.7, 1], ["0,4", "0,5"], [0.2, "?"], [0, 0.6]]}
    )
    contents = {
        "first/config.yaml": "target_year: 2033\nweather_years: {start: 1982, end: 1984}"
        + mapping_yaml,
        "2nd/config.yaml": "target_year: 2033\nweather_years: {count: 1, list: [x]}"
        + mapping_yaml,
        "idle/config.yaml": "target_year: 2033",
        "idle/helping_files/lowcut.xlsx": files.build_workbook(
            {"S": [[*map(str.lower, headers)], [1]]}
        ),
        "broken/config.yaml": "target_year: [2033",
        "broken/helping_files/lowcut.xlsx": factors_workbook[:50],
        "broken/Weather_Year_Files/1/WeatherYear_1.csv": "VARID,KWID\n1,2\n",
        "2nd/shape_b_files/wind_on_2033_North_shape_a.csv": "",
    }
    for setup in ("first", "2nd"):
        input_prefix = f"{setup}/Weather_Year_Files/007/WeatherYear_007"
        contents |= {
            f"{setup}/helping_files/lowcut.xlsx": factors_workbook,
            f"{setup}/helping_files/shpab_offshore.xlsx": curve_workbook,
            f"{input_prefix}.csv": "\ufeffKWID,VARID,PKTNR,REVNV,RID,KWID\r\n7.0,1,1,.5,,8\r\n\n7,1,2\n",
            f"{input_prefix}_beta.csv": "\nVARID, KWID ,PKTNR,REVNV,RID\n1,7,1,0.5,\nx,7,2.5,nan, r ,9\n",
            f"{setup}/shape_b_files/wind_on_2033_North_shape_b.csv": "d,h,WS1,1982\n1,1,0.3,0.4",
            f"{setup}/unavailability_files_plus_special/wind_on_2033_North_shape_a.csv": (
                "\nd,h, 1982.0 ,WS1,1982\r\n1,1,0.12345,bad,9\r\n \n1,2\n"
            ),
        }
    return {
        path: data.encode() if isinstance(data, str) else data
        for path, data in contents.items()
    }
