"""Yearly profit per installed kW by plant, by fleet and across weather scenarios."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.labels import (
    fleet_key,
    harmonize_tech,
    plant_shape,
    plant_technology,
    wind_shape_of_year,
)
from windtally.functions.numbers import divide_if_positive, present_value, round_total
from windtally.operators.margins import (
    PLANT_YEAR_KEYS,
    dispatch_terms,
    price_sums,
    yearly_margins,
)
from windtally.operators.tidy import label, filter_not_null
from windtally.runtime.scratch import broadcast_if_small, materialize
from windtally.study import KW_PER_MW, STUDY_YEARS, YearRange

YEARLY_PROFIT_SCHEMA = (
    "scenario string, model_year int, plant_id bigint, margin_sum double, "
    "mean_capacity_mw double, profit_per_kw double"
)
PLANT_PROFIT_SCHEMA = (
    "scenario string, model_year int, plant_id bigint, plant_name string, region_id bigint, "
    "region_name string, technology string, shape string, margin_sum double, "
    "mean_capacity_mw double, profit_per_kw double"
)
FLEET_PROFIT_SCHEMA = (
    "scenario string, model_year int, region_name string, tech string, shape string, "
    "fleet string, n_plants bigint, profit_per_kw double"
)


def to_tenths(profit: Column) -> Column:
    """Convert a profit to whole tenths, so floating-point sums and comparisons are exact."""
    return F.rint(profit * 10)


def with_profit_per_kw(margins: DataFrame) -> DataFrame:
    """Add the yearly margin per installed kW, to one decimal; null unless capacity is positive."""
    profit = divide_if_positive(
        F.col("margin_sum"), F.col("mean_capacity_mw") * KW_PER_MW
    )
    return margins.withColumn("profit_per_kw", round_total(profit, 1))


def plant_profits(dispatch: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute margin, mean capacity and profit per kW for each plant, year and scenario."""
    return with_profit_per_kw(
        yearly_margins(dispatch_terms(dispatch), materialize(price_sums(prices)))
    )


def with_plant_attributes(
    profits: DataFrame, plants: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add each plant's name and region, and the technology and shape parsed from its name."""
    plant_lookup = broadcast_if_small(
        plants.select("plant_id", "plant_name", "region_id")
    )
    enriched = label(
        profits.join(plant_lookup, "plant_id", "left"),
        regions,
        "region_id",
        "region_name",
    )
    return enriched.select(
        *PLANT_YEAR_KEYS,
        "plant_name",
        "region_id",
        "region_name",
        plant_technology(F.col("plant_name")).alias("technology"),
        plant_shape(F.col("plant_name")).alias("shape"),
        "margin_sum",
        "mean_capacity_mw",
        "profit_per_kw",
    )


def fleet_profits(profits: DataFrame) -> DataFrame:
    """Compute the unweighted mean plant profit per region and technology, to one decimal.

    Shape A and B plants are aggregated together; the fleet's ``shape`` is only a year-based label.
    """
    mean_profit = F.rint(F.avg(to_tenths(F.col("profit_per_kw")))) / 10 + 0.0
    return (
        _fleet_members(profits)
        .groupBy("scenario", "model_year", "region_name", "tech")
        .agg(
            wind_shape_of_year(F.col("tech"), F.col("model_year")).alias("shape"),
            fleet_key(F.col("region_name"), F.col("tech")).alias("fleet"),
            F.count("*").alias("n_plants"),
            mean_profit.alias("profit_per_kw"),
        )
    )


def weighted_rollup(profits: DataFrame) -> DataFrame:
    """Roll up capacity-weighted profit by region and technology.

    Subtotals and the grand total are labelled ``ALL``.
    """
    year_keys = ["scenario", "model_year"]
    grouping_sets = [
        [*year_keys, "region_name", "tech"],
        [*year_keys, "region_name"],
        [*year_keys, "tech"],
        year_keys,
    ]
    totals = (
        _fleet_members(profits.filter(F.col("mean_capacity_mw") > 0))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.count("*").alias("n_plants"),
            F.sum("mean_capacity_mw").alias("capacity_mw"),
            F.sum("margin_sum").alias("margin_sum"),
        )
    )
    has_region = F.col("region_name").isNotNull()
    has_tech = F.col("tech").isNotNull()
    grain = F.concat_ws("_", F.when(has_region, "region"), F.when(has_tech, "tech"))
    return totals.select(
        *year_keys,
        F.when(has_region | has_tech, grain).otherwise("total").alias("grain"),
        F.coalesce("region_name", F.lit("ALL")).alias("region_name"),
        F.coalesce("tech", F.lit("ALL")).alias("tech"),
        "n_plants",
        "capacity_mw",
        "margin_sum",
        (F.col("margin_sum") / (F.col("capacity_mw") * KW_PER_MW)).alias(
            "profit_per_kw"
        ),
    )


def discount_profits(
    profits: DataFrame, start_years: Sequence[int], rate: float
) -> DataFrame:
    """Explode profits by ``start_year`` and add ``discounted_profit``, discounted to that year."""
    discounted_profit = present_value(
        F.col("profit_per_kw"), F.col("model_year"), F.col("start_year"), rate
    )
    return _explode_start_years(profits, start_years).withColumn(
        "discounted_profit", discounted_profit
    )


def relabel_shape_by_year(
    profits: DataFrame, tech_column: str, years: YearRange = STUDY_YEARS
) -> DataFrame:
    """Set the ``shape`` of wind rows to ``a`` or ``b`` by year; other rows keep their label."""
    year = F.col("model_year")
    new_shape = F.when(
        year.between(*years), wind_shape_of_year(F.col(tech_column), year)
    )
    return profits.withColumn("shape", F.coalesce(new_shape, "shape"))


def rank_weather_scenarios(profits: DataFrame) -> DataFrame:
    """Rank scenarios by ascending profit per plant and year, with their cumulative probability."""
    plant_year_window = Window.partitionBy("plant_id", "model_year")
    position = F.row_number().over(
        plant_year_window.orderBy("profit_per_kw", "scenario")
    )
    return filter_not_null(profits, "profit_per_kw").select(
        "plant_id",
        "model_year",
        "scenario",
        "profit_per_kw",
        position.alias("position"),
        (position / F.count("*").over(plant_year_window)).alias("probability"),
        (F.max("profit_per_kw").over(plant_year_window) - F.col("profit_per_kw")).alias(
            "shortfall"
        ),
    )


def scenario_npv(
    profits: DataFrame, start_years: Sequence[int], lifetime_years: int, rate: float
) -> DataFrame:
    """Compute each plant's net present value, assuming one scenario for its entire lifetime.

    Not every year is modelled, so each profit is forward-filled until the next modelled year with
    a non-null profit.
    """
    profit = F.col("profit_per_kw")
    start_year = F.col("start_year")
    later_years_window = (
        Window.partitionBy("scenario", "plant_id")
        .orderBy(F.desc("model_year"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_year = F.min(F.when(profit.isNotNull(), F.col("model_year"))).over(
        later_years_window
    )
    covered_years = F.filter(
        F.sequence(start_year, start_year + lifetime_years),
        lambda year: profit.isNotNull()
        & (year >= F.col("model_year"))
        & (F.col("next_year").isNull() | (year < F.col("next_year"))),
    )
    discounted_sum = F.aggregate(
        "held",
        F.lit(0.0),
        lambda acc, year: acc + present_value(profit, year, start_year, rate),
    )
    return (
        _explode_start_years(profits.withColumn("next_year", next_year), start_years)
        .withColumn("held", covered_years)
        .groupBy("scenario", "plant_id", "start_year")
        .agg(
            F.sum(F.size("held")).cast("int").alias("years_covered"),
            F.sum(discounted_sum).alias("npv"),
        )
    )


def shape_uplift(profits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the profit uplift of each shape B plant over its paired shape A plant.

    Only scenarios where both plants have a non-null profit are included.
    """
    pair_keys = ["a_plant_id", "b_plant_id"]
    pair_members = pairs.select(
        *pair_keys, F.explode(F.array(*pair_keys)).alias("plant_id")
    )

    def get_shape_profit(shape: str) -> Column:
        matches_shape = F.col("plant_id") == F.col(f"{shape}_plant_id")
        return F.max(F.when(matches_shape, F.col("profit_per_kw"))).alias(shape)

    pair_profits = (
        profits.join(broadcast_if_small(pair_members), "plant_id")
        .groupBy(*pair_keys, "model_year", "scenario")
        .agg(get_shape_profit("a"), get_shape_profit("b"))
    )
    uplift = F.col("b") - F.col("a")
    return (
        filter_not_null(pair_profits, "a", "b")
        .groupBy(*pair_keys, "model_year")
        .agg(
            F.count("*").alias("n_scenarios"),
            F.count_if(uplift > 0).alias("n_b_ahead"),
            F.avg("a").alias("mean_profit_a"),
            F.avg("b").alias("mean_profit_b"),
            F.min(uplift).alias("min_uplift"),
            F.max(uplift).alias("max_uplift"),
        )
    )


def _fleet_members(profits: DataFrame) -> DataFrame:
    valid_profits = filter_not_null(profits, "region_name", "technology")
    return valid_profits.withColumn("tech", harmonize_tech(F.col("technology")))


def _explode_start_years(profits: DataFrame, start_years: Sequence[int]) -> DataFrame:
    return profits.select(
        F.explode(F.lit(sorted(set(start_years)))).alias("start_year"), "*"
    )
