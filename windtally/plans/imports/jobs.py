"""Import jobs that each write one input table to the data directory and return it.

A lookup table must not already exist. The other tables are loaded incrementally: an import writes
only the partitions (scenario, target year, technology or vintage) that its files belong to.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.functions.text import plain_number
from windtally.operators.profiles import ZONE_SERIES_KEYS
from windtally.operators.tidy import (
    status_counts,
    union_all,
    union_distinct,
    filter_not_null,
)
from windtally.plans.model_output.steps import get_expected_scenarios
from windtally.runtime.scratch import materialize, prepare_aggregate_lookup
from windtally.sinks.output import Output
from windtally.sinks.tables import requested, write_table
from windtally.sources import profile_files, sheets
from windtally.sources.archives import ARCHIVE_PREFIX, read_archives
from windtally.sources.folders import study_files
from windtally.sources.listing import list_files
from windtally.sources.lookup_files import read_lookup_csv, read_zone_mapping
from windtally.sources.model_input import read_model_input
from windtally.sources.result_files import PLANT_RESULTS, REGION_RESULTS
from windtally.sources.schemas import TABLE_SCHEMAS
from windtally.sources.tables import PartitionScope, load_table
from windtally.sources.workbooks import FIRST_SHEET, read_workbooks
from windtally.study import MEASURED_SHEETS, WIND_TECHS, Scenarios


def import_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    names_file: str,
    mapping_file: str | None = None,
) -> DataFrame:
    """Import a CSV file of ``region_id`` and ``region_name``, and an optional YAML zone mapping."""
    regions = read_lookup_csv(
        spark, names_file, {"region_id": "bigint", "region_name": "string"}
    )
    if mapping_file:
        regions = regions.join(
            read_zone_mapping(spark, mapping_file), "region_name", "full"
        )
    for key in ("region_id", "region_name"):
        _validate_unique_key(regions, key)
    return _store(regions, data_dir, "market_regions")


def import_plants(spark: SparkSession, data_dir: str, *, file: str) -> DataFrame:
    """Import a CSV file of ``plant_id``, ``plant_name``, ``region_id`` and ``selected``."""
    plants = read_lookup_csv(spark, file, TABLE_SCHEMAS["plants"]).fillna(False)
    _validate_unique_key(plants, "plant_id")
    return _store(plants, data_dir, "plants")


def import_plant_map(spark: SparkSession, data_dir: str, *, file: str) -> DataFrame:
    """Import the workbook that maps each plant to its profile."""
    files = list_files(spark, file)
    table = sheets.read_sheet_table(
        files, sheets.PLANT_MAP_SHEET, sheets.PLANT_MAP_EXTRAS
    )
    _raise_on_file_errors(table.rejected)
    return _store(table.rows, data_dir, "plant_map")


def import_low_cut_factors(
    spark: SparkSession, data_dir: str, *, file: str
) -> DataFrame:
    """Import the workbook of hourly price multipliers."""
    table = sheets.read_sheet_table(list_files(spark, file), sheets.LOW_CUT_SHEET)
    _raise_on_file_errors(table.rejected)
    return _store(table.rows, data_dir, "low_cut_factors")


def import_transfer_curve(
    spark: SparkSession, data_dir: str, *, file: str, tech: str
) -> DataFrame:
    """Import the workbook with the shape A to shape B transfer curve for one wind technology."""
    if tech not in WIND_TECHS:
        raise ValueError(
            f"unknown technology {tech!r}; choose from {', '.join(WIND_TECHS)}"
        )
    workbooks = read_workbooks(list_files(spark, file), FIRST_SHEET)
    _raise_on_file_errors(workbooks.unreadable)
    curve = sheets.transfer_curve_rows(workbooks.cells, F.lit(tech))
    return _store(
        curve, data_dir, "transfer_curves", ["tech"], covering={"tech": [tech]}
    )


def import_capacity_factors(
    spark: SparkSession, data_dir: str, *, files_dir: str
) -> DataFrame:
    """Import all recognised profile files from one delivery."""
    files = list_files(spark, files_dir)
    catalog = profile_files.build_file_catalog(files)
    by_series = filter_not_null(catalog, "scheme").groupBy(*ZONE_SERIES_KEYS)
    latest = materialize(by_series.agg(F.max("file_path").alias("file_path")))
    cells = profile_files.read_profiles(files, latest)
    return _store(cells, data_dir, "capacity_factors", ["target_year"], covering=latest)


def import_results(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str,
    scenarios: Scenarios = None,
    archive_prefix: str = ARCHIVE_PREFIX,
) -> DataFrame:
    """Import result archives as plant and region results, and return row counts per scenario.

    Each row's ``written_at`` is the modification time of its archive.
    """
    files = study_files(spark, data_dir, files_dir, scenarios)
    archives = read_archives(files, prefix=archive_prefix)
    timestamps = prepare_aggregate_lookup(
        files.select("file_path", F.col("modified_at").alias("written_at"))
    )
    counts = []
    expected = get_expected_scenarios(files, scenarios)
    with Output(spark, data_dir) as out:
        out.report("archive_problems", archives.problems(expected))
        for layout in (PLANT_RESULTS, REGION_RESULTS):
            results = archives.results(layout).join(timestamps, "file_path")
            sort_keys = ["model_year", "hour_no"]
            stored = _store(
                results, data_dir, layout.table, ["scenario"], sort_keys, expected
            )
            counts.append(
                status_counts(stored, "scenario").withColumn("kind", F.lit(layout.kind))
            )
    return union_all(*counts)


def import_actuals(
    spark: SparkSession, data_dir: str, *, file: str, scenario: str
) -> DataFrame:
    """Import the workbook of measurements for one weather year."""
    workbooks = read_workbooks(list_files(spark, file), list(MEASURED_SHEETS))
    _raise_on_file_errors(workbooks.unreadable)
    vectors = sheets.sheet_series(workbooks.cells).withColumns(
        {
            "scenario": F.lit(scenario),
            "row_no": F.col("row_no") - sheets.ROWS_BEFORE_HOURS,
            "cell": plain_number(F.col("value")),
        }
    )
    return _store(
        vectors,
        data_dir,
        "actual_vectors",
        ["scenario"],
        covering=requested([scenario]),
    )


def import_model_input(
    spark: SparkSession, data_dir: str, *, folders: Sequence[str], vintage: str
) -> DataFrame:
    """Import model input files (one subdirectory per scenario) as a single deduplicated vintage."""
    deduplicated = union_distinct(
        *(read_model_input(spark, folder) for folder in folders)
    )
    versioned = deduplicated.withColumn("vintage", F.lit(vintage))
    partition_scope = {"vintage": [vintage]}
    return _store(
        versioned,
        data_dir,
        "model_inputs",
        ["vintage", "scenario"],
        covering=partition_scope,
    )


def _store(
    df: DataFrame,
    data_dir: str,
    name: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
    covering: PartitionScope = False,
) -> DataFrame:
    """Write ``df`` with an input table's declared schema, filling missing columns with null."""
    table = df.select(
        *(
            (F.col(column) if column in df.columns else F.lit(None))
            .cast(dtype)
            .alias(column)
            for column, dtype in TABLE_SCHEMAS[name].items()
        )
    )
    path = f"{data_dir}/{name}.parquet"
    if partition_by:
        write_table(table, path, partition_by, order_by, covering=covering)
    else:
        table.hint("rebalance").write.parquet(path)
    return load_table(df.sparkSession, data_dir, name)


def _validate_unique_key(df: DataFrame, key: str) -> None:
    """Reject null or duplicate lookup keys; duplicates would fan out joins with hourly rows."""
    violation = (
        status_counts(df, key).filter((F.col("n_rows") > 1) | F.isnull(key)).first()
    )
    if violation:
        raise ValueError(
            f"every row needs its own {key}, but {violation.n_rows} have {violation[key]}"
        )


def _raise_on_file_errors(errors: DataFrame) -> None:
    if error := errors.first():
        raise ValueError(f"{error.file_path}: {error.problem}")
