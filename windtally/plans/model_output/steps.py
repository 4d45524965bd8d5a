"""Steps shared by the standalone archive jobs and the end-to-end evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.operators import margins, prices
from windtally.plans.study_data import StudyData
from windtally.sources.archives import UnpackedArchives
from windtally.sources.result_files import PLANT_RESULTS, REGION_RESULTS
from windtally.sources.tables import create_scenario_df
from windtally.study import Scenarios, YearRange

ARCHIVE_PRICE_COLUMNS = {
    "scenario": "string",
    "file_year": "int",
    "variant_id": "bigint",
    "region_id": "bigint",
    "model_year": "int",
    "hour_no": "int",
    "final_price": "double",
}


def archive_prices(
    archives: UnpackedArchives, study: StudyData, years: YearRange
) -> DataFrame:
    """Compute final prices from the region result files whose file name year is in ``years``."""
    results = archives.results(
        REGION_RESULTS, ["variant_id", *prices.PRICE_FIELDS], years
    )
    final_prices = prices.final_prices(
        results, study.table("low_cut_factors"), years=None
    )
    return final_prices.select(*ARCHIVE_PRICE_COLUMNS)


def read_archive_dispatch(
    archives: UnpackedArchives, study: StudyData, years: YearRange | None
) -> DataFrame:
    """Read the dispatch of the selected plants for ``years``, or for all years if ``None``."""
    results = archives.results(PLANT_RESULTS, margins.DISPATCH_FIELDS, years)
    year = F.col("model_year")
    filtered = results.filter(year.between(*years) if years else year.isNotNull())
    return margins.select_plants(filtered, study.table("plants"))


def get_expected_scenarios(study_files: DataFrame, scenarios: Scenarios) -> DataFrame:
    """Return the requested scenarios, defaulting to every scenario that has a folder."""
    if scenarios is not None:
        return create_scenario_df(study_files.sparkSession, scenarios)
    return (
        study_files.filter(F.col("file_path").contains("/"))
        .select("scenario")
        .distinct()
    )
