"""Final hourly price calculation and price statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.calendar import day_of_hour, hour_date, hour_timestamp
from windtally.operators.ordering import number_rows_descending
from windtally.operators.selection import SKETCH_ACCURACY, describe_groups
from windtally.operators.tidy import label, filter_valid_hours, filter_not_null
from windtally.runtime.scratch import broadcast_if_small
from windtally.study import CALENDAR_YEARS, STUDY_YEARS, YearRange

PRICE_FIELDS = ("region_id", "model_year", "hour_no", "price", "markup", "start_cost")
PRICE_ORDER = ("variant_id", "model_year", "region_id", "hour_no")
REGION_YEAR_KEYS = ("scenario", "region_name", "model_year")


def final_price() -> Column:
    """Return the sum of price, regional markup and start cost, scaled by the low-cut factor."""
    return (F.col("price") + F.col("markup") + F.col("start_cost")) * F.col("low_cut")


def attach_low_cut(results: DataFrame, low_cut: DataFrame) -> DataFrame:
    """Inner join results to all low-cut factors on year and hour, dropping unmatched hours."""
    factors = low_cut.select("model_year", "hour_no", "low_cut")
    return results.join(broadcast_if_small(factors), ["model_year", "hour_no"])


def final_prices(
    results: DataFrame, low_cut: DataFrame, years: YearRange | None = STUDY_YEARS
) -> DataFrame:
    """Filter region results to valid hours and add ``low_cut`` and ``final_price``."""
    with_factors = attach_low_cut(filter_valid_hours(results, years), low_cut)
    return with_factors.withColumn("final_price", final_price())


def filter_known_regions(prices: DataFrame, regions: DataFrame) -> DataFrame:
    """Keep rows whose region is in ``regions`` and add ``region_name``."""
    return prices.join(
        broadcast_if_small(regions.select("region_id", "region_name")), "region_id"
    )


def raw_prices(results: DataFrame, regions: DataFrame) -> DataFrame:
    """Filter results to known regions and valid calendar hours, without applying any factor."""
    return filter_known_regions(filter_valid_hours(results, CALENDAR_YEARS), regions)


def price_sheet(prices: DataFrame, regions: DataFrame) -> DataFrame:
    """Select final prices with their components, region name and hour start timestamp."""
    return label(prices, regions, "region_id", "region_name").select(
        "scenario",
        "variant_id",
        "region_id",
        "region_name",
        "run_id",
        "model_year",
        "hour_no",
        hour_timestamp(F.col("model_year"), F.col("hour_no")).alias("hour_start"),
        "price",
        "markup",
        "start_cost",
        "low_cut",
        "final_price",
    )


def order_prices(prices: DataFrame, limit: int | None = None) -> DataFrame:
    """Sort by variant, year, region and hour, nulls last, with an optional row limit."""
    tie_breakers = [name for name in prices.columns if name not in PRICE_ORDER]
    ordered = prices.orderBy(*map(F.asc_nulls_last, [*PRICE_ORDER, *tie_breakers]))
    return ordered if limit is None else ordered.limit(limit)


def yearly_prices(prices: DataFrame) -> DataFrame:
    """Compute the count and mean of final prices per scenario, region and year."""
    return prices.groupBy(*REGION_YEAR_KEYS).agg(
        F.count("final_price").alias("n_prices"),
        F.avg("final_price").alias("mean_price"),
    )


def yearly_price_matrix(prices: DataFrame, years: YearRange = STUDY_YEARS) -> DataFrame:
    """Pivot mean final prices to one row per scenario and region and a ``y<year>`` column per year.

    Study years always get a column, so reports for different ``years`` have compatible schemas.
    """
    pivot_years = sorted(
        {year for start, end in (years, STUDY_YEARS) for year in range(start, end + 1)}
    )
    pivoted = prices.groupBy("scenario", "region_name").pivot("model_year", pivot_years)
    return pivoted.avg("final_price").toDF(
        "scenario", "region_name", *(f"y{y}" for y in pivot_years)
    )


def resample_prices(prices: DataFrame, column: str = "price") -> DataFrame:
    """Compute daily, weekly and monthly means, numbering periods from 1 per region and year.

    Weeks start on Monday and are split at year boundaries, so ``period_no`` is not the calendar
    week. Weeks and months are rolled up from the daily sums.
    """
    daily_totals = prices.groupBy(*REGION_YEAR_KEYS, day_of_hour(F.col("hour_no"))).agg(
        hour_date(F.col("model_year"), F.min("hour_no")).alias("day"),
        F.count(column).alias("n_prices"),
        F.sum(column).alias("price_sum"),
    )
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    period_window = Window.partitionBy(*REGION_YEAR_KEYS, "grain").orderBy(
        "period_start"
    )
    return (
        daily_totals.repartition(*REGION_YEAR_KEYS)
        .select("*", F.inline(F.array(*periods)))
        .groupBy(*REGION_YEAR_KEYS, "grain", "period_start")
        .agg(F.sum("n_prices").alias("n_prices"), F.sum("price_sum").alias("price_sum"))
        .select(
            *REGION_YEAR_KEYS,
            "grain",
            "period_start",
            F.row_number().over(period_window).alias("period_no"),
            "n_prices",
            F.try_divide("price_sum", "n_prices").alias("mean_price"),
        )
    )


def price_summary(prices: DataFrame, column: str = "price") -> DataFrame:
    """Compute count, mean, sample variance, exact median, min and max per scenario and region.

    The first scan computes the moments and bounds the median; a second finds its exact value.
    """
    keys = ["scenario", "region_name"]
    moments = [
        F.avg(column).alias("mean_price"),
        F.var_samp(column).alias("variance_price"),
    ]
    extremes = [F.max(column).alias("max_price"), F.min(column).alias("min_price")]
    stats = describe_groups(
        prices, keys, column, {"median_price": 0.5}, [*moments, *extremes]
    )
    return stats.select(
        *keys,
        F.col("n_values").alias("n_prices"),
        *(f"{stat}_price" for stat in ("mean", "variance", "median", "max", "min")),
    )


def daily_price_stats(prices: DataFrame) -> DataFrame:
    """Compute count, mean, min and max of non-null final prices per scenario, region and day."""
    price_date = hour_date(F.col("model_year"), F.col("hour_no")).alias("price_date")
    return (
        filter_not_null(prices, "final_price")
        .groupBy(*REGION_YEAR_KEYS, price_date)
        .agg(
            F.count("*").alias("n_prices"),
            F.avg("final_price").alias("mean_price"),
            F.min("final_price").alias("min_price"),
            F.max("final_price").alias("max_price"),
        )
    )


def duration_curve(prices: DataFrame) -> DataFrame:
    """Number rows by descending final price per scenario, region and year, nulls last."""
    return number_rows_descending(prices, REGION_YEAR_KEYS, "final_price")


def sketched_duration_curve(prices: DataFrame) -> DataFrame:
    """Approximate the price exceeded in 1-99% of hours per region and year, across scenarios."""
    probabilities = [1 - percent / 100 for percent in range(1, 100)]
    curves = (
        filter_not_null(prices, "final_price")
        .groupBy("region_name", "model_year")
        .agg(
            F.count("*").alias("n_prices"),
            F.percentile_approx("final_price", probabilities, SKETCH_ACCURACY).alias(
                "curve"
            ),
        )
    )
    points = curves.select("*", F.posexplode("curve").alias("place", "final_price"))
    percent = (F.col("place") + 1).alias("percent")
    return points.select(
        "region_name", "model_year", percent, "n_prices", "final_price"
    )


def peak_hours(prices: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest-priced hours per region and year, across scenarios."""
    hourly_max = (
        filter_not_null(prices, "final_price")
        .groupBy(*REGION_YEAR_KEYS, "hour_no")
        .agg(F.max("final_price").alias("final_price"))
    )
    # Spark applies the limit in each task before the shuffle, so window partitions stay small.
    rank_window = Window.partitionBy("region_name", "model_year").orderBy(
        F.desc("final_price"), "scenario", "hour_no"
    )
    return hourly_max.select(
        "region_name",
        "model_year",
        F.row_number().over(rank_window).alias("position"),
        "scenario",
        "hour_no",
        hour_timestamp(F.col("model_year"), F.col("hour_no")).alias("hour_start"),
        "final_price",
    ).filter(F.col("position") <= top_n)


def hourly_scenario_percentiles(prices: DataFrame) -> DataFrame:
    """Compute the mean and exact 10th, 50th and 90th percentiles of hourly prices across scenarios.

    Rows are averaged per scenario first, so each scenario counts once. This yields many evenly
    sized groups with one value per scenario, regardless of duplicates in the input.
    """
    hour_keys = ["region_name", "model_year", "hour_no"]
    scenario_means = (
        filter_not_null(prices, "final_price")
        .groupBy(*hour_keys, "scenario")
        .agg(F.avg("final_price").alias("price"))
    )
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    percentiles = F.percentile("price", list(probabilities.values()))
    return scenario_means.groupBy(*hour_keys).agg(
        F.count("*").alias("n_scenarios"),
        F.avg("price").alias("mean_price"),
        *(percentiles[i].alias(name) for i, name in enumerate(probabilities)),
    )
