"""Parse market model result files: a preamble followed by rows of semicolon-separated numbers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.functions.text import non_blank_lines, to_number, to_exact_integer
from windtally.sources.folders import with_scenario
from windtally.sources.listing import PART_BYTES, is_file_listing, with_content
from windtally.sources.schemas import PLANT_MEASURES, TABLE_SCHEMAS
from windtally.sources.text_files import read_text_files
from windtally.study import STUDY_YEARS, YearRange

PREAMBLE_LINES = 10
LINES_PER_BLOCK = 2000

# One expression per field is faster than F.transform over the fields, until the generated method
# becomes too large for the JVM to compile.
_MAX_COMPILED_FIELDS = 7


@dataclass(frozen=True)
class ResultLayout:
    """Layout of a result file type: file name token, target table and 0-based field positions."""

    kind: str
    table: str
    positions: dict[str, int]


REGION_RESULTS = ResultLayout(
    "RegResults",
    "region_results",
    {
        "variant_id": 0,
        "region_id": 1,
        "run_id": 2,
        "model_year": 3,
        "hour_no": 4,
        "price": 5,
        "markup": 7,
        "start_cost": 53,
    },
)

_PLANT_FIELDS = (
    "variant_id",
    "plant_id",
    "run_id",
    "model_year",
    "hour_no",
    *PLANT_MEASURES,
)
PLANT_RESULTS = ResultLayout(
    "KWResults",
    "plant_results",
    {name: index for index, name in enumerate(_PLANT_FIELDS)},
)


def parse_blocks(
    blocks: DataFrame, layout: ResultLayout, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse blocks of data lines (``first_row``, ``lines``) into numbered, typed rows.

    Other columns of ``blocks`` are passed through. Missing or non-numeric fields become null, and
    no rows are dropped. Pass only the required ``fields`` to avoid converting the others.
    """
    fields = list(fields or layout.positions)
    passthrough_cols = [
        name for name in blocks.columns if name not in ("first_row", "lines")
    ]
    last_position = max(layout.positions[name] for name in fields)
    # With an inner explode, Spark would infer a non-empty filter that splits the text again.
    exploded_lines = F.posexplode_outer("lines").alias("offset", "line")
    lines = blocks.select(*passthrough_cols, "first_row", exploded_lines).filter(
        F.isnotnull("line")
    )
    split_rows = lines.select(
        *passthrough_cols,
        (F.col("first_row") + F.col("offset")).cast("int").alias("row_no"),
        F.split("line", ";", last_position + 2).alias("parts"),
    )
    raw_values = F.array(*(F.get("parts", layout.positions[name]) for name in fields))
    raw_rows = split_rows.select(*passthrough_cols, "row_no", raw_values.alias("texts"))
    if len(fields) <= _MAX_COMPILED_FIELDS:
        numeric_values = F.array(
            *(to_number(F.get("texts", index)) for index in range(len(fields)))
        )
    else:
        numeric_values = F.transform("texts", lambda text: to_number(text))
    # The generator blocks predicate pushdown, so downstream filters on these columns do not parse
    # each line again.
    parsed_rows = raw_rows.withColumn("numbers", F.explode(F.array(numeric_values)))

    typed_cols = []
    for index, name in enumerate(fields):
        value = F.get("numbers", index)
        data_type = TABLE_SCHEMAS[layout.table][name]
        if data_type != "double":
            value = to_exact_integer(value, F.get("texts", index), data_type)
        typed_cols.append(value.alias(name))
    return parsed_rows.select(*passthrough_cols, "row_no", *typed_cols)


def filter_region_result_files(
    input_files: DataFrame, years: YearRange = STUDY_YEARS
) -> DataFrame:
    """Return files matching ``<scenario>/regresults/*RegResults_<year>_*.dat`` for ``years``."""
    year_pattern = "|".join(f"{year:04d}" for year in range(years[0], years[1] + 1))
    pattern = (
        rf"^[^/]+/regresults/[^/]*{REGION_RESULTS.kind}_({year_pattern})_[^/]*\.dat\z"
    )
    return input_files.filter(F.col("file_path").rlike(pattern))


def read_region_results(
    input_files: DataFrame,
    years: YearRange = STUDY_YEARS,
    fields: Sequence[str] | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Parse the unarchived region result files in ``input_files``; ``row_no`` restarts per file.

    Files are split into blocks of lines and distributed across the cluster before parsing, so one
    large file does not cause a straggler task. Files from a listing are read in parts of
    ``part_bytes``, and their text is not shuffled.
    """
    region_files = filter_region_result_files(input_files, years)
    blocks = (
        _read_blocks_from_listing(region_files, part_bytes)
        if is_file_listing(region_files)
        else _read_blocks_from_content(region_files)
    )
    return parse_blocks(blocks, REGION_RESULTS, fields)


def _read_blocks_from_listing(listing: DataFrame, part_bytes: int) -> DataFrame:
    # These files have no header, so treat the last preamble line as the header.
    text_files = read_text_files(listing, PREAMBLE_LINES - 1, part_bytes=part_bytes)
    return with_scenario(text_files.data_blocks(text_files.summaries()))


def _read_blocks_from_content(input_files: DataFrame) -> DataFrame:
    contents = with_content(input_files).select(
        "file_path", "scenario", non_blank_lines(F.col("file_bytes")).alias("lines")
    )
    n_rows = F.greatest(F.size("lines") - PREAMBLE_LINES, F.lit(1))
    block_array = F.transform(
        F.sequence(F.lit(1), n_rows, F.lit(LINES_PER_BLOCK)),
        lambda first_row: F.struct(
            first_row.alias("first_row"),
            F.slice("lines", first_row + PREAMBLE_LINES, F.lit(LINES_PER_BLOCK)).alias(
                "lines"
            ),
        ),
    )
    blocks = contents.select("file_path", "scenario", F.inline(block_array))
    return blocks.repartition("file_path", "first_row")
