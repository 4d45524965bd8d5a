"""Jobs on the market model's raw output.

They read the files below ``files_dir``, a folder per scenario, or else the ``study_files`` table of
the data folder. Archives that are missing, unreadable or without results are skipped and listed in
the report ``archive_problems``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from windtally.operators import margins, prices, profit
from windtally.operators.tidy import explode_years
from windtally.plans.model_output.steps import (
    read_archive_dispatch,
    archive_prices,
    get_expected_scenarios,
)
from windtally.plans.study_data import StudyData
from windtally.runtime.scratch import materialize
from windtally.sinks.output import Output
from windtally.sources.archives import (
    ARCHIVE_HALVES,
    ARCHIVE_PREFIX,
    read_archives,
    result_archives,
)
from windtally.sources.folders import study_files
from windtally.sources.result_files import (
    PLANT_RESULTS,
    REGION_RESULTS,
    read_region_results,
)
from windtally.study import STUDY_YEARS, Scenarios, YearRange


def archive_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    scenarios: Scenarios = None,
    archive_prefix: str = ARCHIVE_PREFIX,
) -> DataFrame:
    """List the result files in every archive with their sizes, and the archives of no use."""
    found = study_files(spark, data_dir, files_dir, scenarios)
    return read_archives(found, layouts=(), prefix=archive_prefix).inventory()


def region_result_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Parse the loose region result files into one typed table, stored per scenario."""
    found = study_files(spark, data_dir, files_dir, scenarios)
    expected = get_expected_scenarios(found, scenarios)
    origin = ["file_path", "row_no"]
    rows = read_region_results(found, years).select(
        *origin, "scenario", *REGION_RESULTS.positions
    )
    with Output(spark, out_dir) as out:
        return out.table(
            "region_result_rows", rows, ["scenario"], origin, covering=expected
        )


def plant_result_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    archive_prefix: str = ARCHIVE_PREFIX,
) -> DataFrame:
    """Parse all fields of the archived plant result files into one table, stored per scenario."""
    found = study_files(spark, data_dir, files_dir, scenarios)
    expected = get_expected_scenarios(found, scenarios)
    archives = read_archives(found, [PLANT_RESULTS], prefix=archive_prefix)
    origin = ["file_path", "member", "row_no"]
    rows = archives.results(PLANT_RESULTS).select(
        *origin, "scenario", *PLANT_RESULTS.positions
    )
    with Output(spark, out_dir) as out:
        out.report("archive_problems", archives.problems(expected))
        return out.table(
            "plant_result_rows", rows, ["scenario"], origin, covering=expected
        )


def hourly_prices_from_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    years: YearRange = STUDY_YEARS,
    archive_prefix: str = ARCHIVE_PREFIX,
) -> DataFrame:
    """Compute final hourly prices straight from the archives, stored per scenario and year.

    A row is stored under the year in its file's name, so a rerun for some years cannot replace
    another year with a stray line.
    """
    found = study_files(spark, data_dir, files_dir, scenarios)
    expected = get_expected_scenarios(found, scenarios)
    archives = read_archives(found, [REGION_RESULTS], years, archive_prefix)
    with Output(spark, out_dir) as out:
        out.report("archive_problems", archives.problems(expected))
        stored = out.table(
            "archive_prices",
            archive_prices(archives, StudyData(spark, data_dir), years),
            ["scenario", "file_year"],
            prices.PRICE_ORDER,
            covering=explode_years(expected, "file_year", years),
        )
    return stored.drop("file_year", "variant_id")


def plant_profit_from_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    years: YearRange | None = None,
    archive_prefix: str = ARCHIVE_PREFIX,
    dispatch_halves: Sequence[str] = ARCHIVE_HALVES,
) -> DataFrame:
    """From the archives to each plant's yearly profit per kW, stored per scenario.

    Without ``years`` all dispatch counts, priced within the study's years. ``dispatch_halves`` can
    limit it to the early (``a``) or late (``b``) archive. Dispatch without a price is listed in the
    CSV table ``unpriced_hours``.
    """
    study = StudyData(spark, data_dir)
    found = study_files(spark, data_dir, files_dir, scenarios)
    expected = get_expected_scenarios(found, scenarios)
    archives = read_archives(found, years=years, prefix=archive_prefix)
    with Output(spark, out_dir) as out:
        out.report("archive_problems", archives.problems(expected))
        parsed = read_archive_dispatch(archives, study, years)
        parsed = result_archives(parsed, archive_prefix, dispatch_halves)
        # Both the profits and the list need the rows, which are parsed only once.
        dispatch = materialize(
            parsed.select("scenario", "region_id", *margins.DISPATCH_FIELDS)
        )
        priced = materialize(archive_prices(archives, study, years or STUDY_YEARS))
        unpriced = margins.unpriced_hours(dispatch, priced)
        out.side_table(
            "unpriced_hours", unpriced, ["scenario"], fmt="csv", covering=expected
        )
        profits = study.described(profit.plant_profits(dispatch, priced))
        return out.table("plant_profits", profits, ["scenario"], covering=expected)


def yearly_price_report_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """From loose result files to mean final prices with a row per region and a column per year.

    The matrix is written as CSV per scenario, beside the duration curve of each region and year.
    ``years`` chooses the files; the columns of the study's years are always there.
    """
    study = StudyData(spark, data_dir)
    found = study_files(spark, data_dir, files_dir, scenarios)
    expected = get_expected_scenarios(found, scenarios)
    results = read_region_results(found, years, prices.PRICE_FIELDS)
    priced = prices.final_prices(results, study.table("low_cut_factors"), years=None)
    named = prices.filter_known_regions(priced, study.table("market_regions"))
    named = materialize(named.select(*prices.REGION_YEAR_KEYS, "final_price"))
    with Output(spark, out_dir) as out:
        curves = prices.duration_curve(named)
        order = ["region_name", "model_year", "position"]
        per_scenario = {"partition_by": ["scenario"], "covering": expected}
        out.side_table("price_duration_curves", curves, order_by=order, **per_scenario)
        matrix = prices.yearly_price_matrix(named, years)
        out.side_table(
            "yearly_prices", matrix, order_by=["region_name"], fmt="csv", **per_scenario
        )
    return matrix


def price_analysis_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """From loose result files to summary statistics of the raw price per region.

    Daily, weekly and monthly means are stored beside the summary, both per scenario.
    """
    found = study_files(spark, data_dir, files_dir, scenarios)
    expected = get_expected_scenarios(found, scenarios)
    results = read_region_results(
        found, years, ["region_id", "model_year", "hour_no", "price"]
    )
    raw = prices.raw_prices(results, StudyData(spark, data_dir).table("market_regions"))
    raw = materialize(raw.select(*prices.REGION_YEAR_KEYS, "hour_no", "price"))
    with Output(spark, out_dir) as out:
        order = ["region_name", "model_year", "grain", "period_no"]
        per_scenario = {"partition_by": ["scenario"], "covering": expected}
        out.side_table(
            "period_prices", prices.resample_prices(raw), order_by=order, **per_scenario
        )
        summary = prices.price_summary(raw)
        return out.table(
            "price_summary", summary, order_by=["region_name"], **per_scenario
        )
