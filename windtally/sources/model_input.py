"""Read the market model's input files back into DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.functions.numbers import nan_to_null
from windtally.functions.text import to_number, to_exact_integer, trim, uri_to_path
from windtally.operators.tidy import filter_scenarios
from windtally.runtime import files
from windtally.runtime.scratch import materialize
from windtally.sources.listing import is_file_listing, with_content
from windtally.sources.schemas import TABLE_SCHEMAS, to_ddl
from windtally.sources.sheets import SheetTable
from windtally.sources.tables import (
    CSV_READ_OPTIONS,
    read_partitions_in_scope,
    read_partitions,
)
from windtally.sources.text_files import read_text_files
from windtally.study import Scenarios

# Maps each CSV header that the market model expects to its DataFrame column.
FILE_COLUMNS = {
    "VARID": "variant_id",
    "KWID": "plant_id",
    "PKTNR": "hour_no",
    "REVNV": "unavailability",
    "RID": "rid",
}
_FIELD_TYPES = {
    header: TABLE_SCHEMAS["model_inputs"][name] for header, name in FILE_COLUMNS.items()
}


def read_model_input(
    spark: SparkSession,
    root: str,
    scenarios: Scenarios = None,
    partition_by: Sequence[str] = ("scenario",),
) -> DataFrame:
    """Read CSV files stored with one folder level per column in ``partition_by``.

    Folder names may be Hive-style, as this package writes them (``scenario=1982``), or bare values
    (``1982``). Partition values are always strings. A requested scenario without a folder adds no
    rows, but a file with an unexpected header raises an error.
    """
    names = [
        name for name in files.children(spark, root) if not name.startswith(("_", "."))
    ]
    if all(name.startswith(f"{partition_by[0]}=") for name in names):
        df = read_partitions_in_scope(
            spark,
            root,
            _build_schema(partition_by),
            partition_by,
            {"scenario": scenarios},
            "csv",
        )
    else:
        reader = spark.read.schema(to_ddl(_FIELD_TYPES)).options(**CSV_READ_OPTIONS)
        raw_df = reader.options(recursiveFileLookup=True, pathGlobFilter="*.csv").csv(
            root
        )
        path = uri_to_path(F.col("_metadata.file_path"))
        partition_columns = [
            F.split_part(path, F.lit("/"), F.lit(level - len(partition_by) - 1)).alias(
                name
            )
            for level, name in enumerate(partition_by)
        ]
        df = raw_df.select(*partition_columns, *_FIELD_TYPES)
    renamed_df = filter_scenarios(df, scenarios).withColumnsRenamed(FILE_COLUMNS)
    return renamed_df.withColumn("unavailability", nan_to_null(F.col("unavailability")))


def read_written_input(root: str, written_files_df: DataFrame) -> DataFrame:
    """Read the files reported by ``write_model_input``, filling null ``rid`` with an empty string."""
    partition_values = written_files_df.drop("n_rows")
    df = read_partitions(
        root, _build_schema(partition_values.columns), partition_values, "csv"
    )
    return df.withColumnsRenamed(FILE_COLUMNS).fillna("", ["rid"])


def parse_model_input(files_df: DataFrame) -> SheetTable:
    """Parse manually edited files, whose columns may be in any order, into typed rows.

    Missing fields and invalid numbers become null. A file that lacks a column is rejected entirely.
    """
    text_files = read_text_files(
        files_df if is_file_listing(files_df) else with_content(files_df), skip_bom=True
    )
    headers = F.transform(
        F.split(F.coalesce("header", F.lit("")), ","), lambda name: trim(name)
    )
    required_headers = F.lit(list(FILE_COLUMNS))
    positions = F.transform(
        required_headers,
        lambda header: F.array_position(headers, header).cast("int") - 1,
    )
    summaries_df = text_files.summaries().withColumns(
        {"places": positions, "lacking": F.array_except(required_headers, headers)}
    )
    summaries_df = materialize(summaries_df)
    has_all_columns = F.size("lacking") == 0

    def parse_field(index: int, name: str) -> Column:
        text = trim(F.get("fields", F.col("places")[index]))
        value = to_number(text)
        data_type = TABLE_SCHEMAS["model_inputs"][name]
        if data_type == "string":
            return F.nullif(text, F.lit(""))
        return (
            value if data_type == "double" else to_exact_integer(value, text, data_type)
        )

    lines_df = text_files.data_lines(summaries_df.filter(has_all_columns)).withColumn(
        "fields", F.split("line_text", ",")
    )
    columns = [
        parse_field(*column).alias(column[1])
        for column in enumerate(FILE_COLUMNS.values())
    ]
    problem = F.concat(F.lit("lacks columns: "), F.array_join("lacking", ", ")).alias(
        "problem"
    )
    return SheetTable(
        lines_df.select("file_path", *columns),
        summaries_df.filter(~has_all_columns).select("file_path", problem),
    )


def _build_schema(partition_by: Sequence[str]) -> str:
    return to_ddl(dict.fromkeys(partition_by, "string") | _FIELD_TYPES)
