"""Price jobs on the ``region_results`` table, including all variants, runs and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession

from windtally.operators import prices, similarity
from windtally.operators.tidy import explode_years
from windtally.plans.study_data import StudyData
from windtally.sinks.output import Output
from windtally.study import STUDY_YEARS, Scenarios, YearRange


def hourly_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Compute every region's final hourly price and write it partitioned by scenario and year."""
    study = StudyData(spark, data_dir, scenarios)
    prices_df = prices.price_sheet(
        study.final_prices(years), study.table("market_regions")
    )
    scope = explode_years(study.requested("region_results"), "model_year", years)
    with Output(spark, out_dir) as out:
        partition_cols = ["scenario", "model_year"]
        return out.table(
            "hourly_prices",
            prices_df,
            partition_cols,
            prices.PRICE_ORDER,
            covering=scope,
        )


def hourly_price_preview(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None, rows: int = 100
) -> DataFrame:
    """Return the first hourly prices by variant, year, region and hour, to spot-check a new run."""
    study = StudyData(spark, data_dir, scenarios)
    prices_df = prices.price_sheet(study.final_prices(), study.table("market_regions"))
    return prices.order_prices(prices_df, rows)


def yearly_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    scenarios: Scenarios = None,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Average the final price per scenario, region and year."""
    return prices.yearly_prices(
        StudyData(spark, data_dir, scenarios).named_prices(years)
    )


def yearly_price_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    scenarios: Scenarios = None,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Pivot the mean final price to one row per region and one column per year."""
    region_prices = StudyData(spark, data_dir, scenarios).named_prices(years)
    return prices.yearly_price_matrix(region_prices, years)


def period_prices(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None
) -> DataFrame:
    """Average the raw price by day, week and month within each region and year."""
    return prices.resample_prices(StudyData(spark, data_dir, scenarios).raw_prices())


def price_summary(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None
) -> DataFrame:
    """Summarize each region's raw price over all years: mean, variance, median and range."""
    return prices.price_summary(StudyData(spark, data_dir, scenarios).raw_prices())


def price_duration_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    scenarios: Scenarios = None,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Rank the final prices of each scenario, region and year from highest to lowest."""
    return prices.duration_curve(
        StudyData(spark, data_dir, scenarios).named_prices(years)
    )


def approx_price_duration(
    spark: SparkSession,
    data_dir: str,
    *,
    scenarios: Scenarios = None,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Approximate a 99-point duration curve per region and year, pooled across scenarios."""
    return prices.sketched_duration_curve(
        StudyData(spark, data_dir, scenarios).named_prices(years)
    )


def peak_price_hours(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None, top: int = 10
) -> DataFrame:
    """Find the highest-priced hours of each region and year across weather scenarios."""
    return prices.peak_hours(StudyData(spark, data_dir, scenarios).named_prices(), top)


def hourly_price_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    scenarios: Scenarios = None,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Compute price percentiles across weather scenarios for each region, year and hour."""
    return prices.hourly_scenario_percentiles(
        StudyData(spark, data_dir, scenarios).named_prices(years)
    )


def price_coupling_groups(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None
) -> DataFrame:
    """Group the regions that act as one market because they mostly clear at the same price."""
    return similarity.find_price_coupling_groups(
        StudyData(spark, data_dir, scenarios).table("region_results")
    )
