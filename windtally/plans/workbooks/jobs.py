"""Workbook ingestion jobs.

The jobs read the files under ``files_dir`` (one folder per scenario), defaulting to the
``study_files`` table in the data folder. Invalid workbooks are skipped and listed in a report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.functions.labels import shape_label
from windtally.operators.actuals import clean_actuals
from windtally.plans.model_output.steps import get_expected_scenarios
from windtally.sinks.output import Output
from windtally.sources import sheets
from windtally.sources.folders import study_files, with_scenario
from windtally.sources.workbooks import FIRST_SHEET, read_workbooks
from windtally.study import MEASURED_SHEETS, Scenarios


def workbook_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    out_dir: str | None = None,
    sheet: str | None = None,
    first_sheet: bool = False,
) -> DataFrame:
    """Load all workbooks into one table of cells, from all sheets, the first or a named one."""
    if sheet and first_sheet:
        raise ValueError("choose either a named sheet or the first one")
    sheet_names = [sheet] if sheet else None
    found = study_files(spark, data_dir, files_dir)
    workbooks = read_workbooks(found, FIRST_SHEET if first_sheet else sheet_names)
    with Output(spark, out_dir) as out:
        out.report("unreadable_workbooks", workbooks.unreadable)
    return workbooks.cells


def plant_map_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    out_dir: str | None = None,
    file_name: str = "plant map.xlsx",
) -> DataFrame:
    """Normalize hand-maintained plant maps to one schema, rejecting any missing a required column."""
    found = _filter_by_file_name(study_files(spark, data_dir, files_dir), file_name)
    table = sheets.read_sheet_table(found, sheets.PLANT_MAP_SHEET)
    with Output(spark, out_dir) as out:
        out.report("rejected_workbooks", table.rejected)
    return table.rows.withColumn("shape", shape_label(F.col("shapetype"))).drop(
        "shapetype"
    )


def actuals_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    file_name: str = "actuals.xlsx",
) -> DataFrame:
    """Ingest measured wind and solar series into an hourly table partitioned by tech and scenario."""
    found = study_files(spark, data_dir, files_dir, scenarios)
    workbooks = read_workbooks(
        _filter_by_file_name(found, file_name), list(MEASURED_SHEETS)
    )
    cells = with_scenario(sheets.sheet_series(workbooks.cells))
    actuals = clean_actuals(
        cells, F.col("row_no") - sheets.ROWS_BEFORE_HOURS, F.col("value")
    )
    with Output(spark, out_dir) as out:
        out.report("unreadable_workbooks", workbooks.unreadable)
        sort_cols = ["series", "hour_no"]
        expected_scenarios = get_expected_scenarios(found, scenarios)
        return out.table(
            "actuals",
            actuals,
            ["tech", "scenario"],
            sort_cols,
            covering=expected_scenarios,
        )


def _filter_by_file_name(found: DataFrame, file_name: str) -> DataFrame:
    return found.filter(
        F.col("file_path") == F.concat("scenario", F.lit(f"/{file_name}"))
    )
