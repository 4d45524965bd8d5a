"""Join dispatch to prices to compute hourly contribution margins and report aggregates.

A dispatch row matches every price row with the same scenario, region, year and hour, regardless of
variant and run, so duplicate keys on either side fan out. Only the hourly outputs need this
many-to-many join. Totals join dispatch to prices pre-aggregated per hour, which avoids the fan-out.

The price side is materialized before the join. Dispatch is then shuffled at most once, and Spark
can split its skewed partitions, which it cannot do when joining directly to an aggregate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.functions.numbers import divide_if_positive
from windtally.operators.ordering import (
    COPIES_PER_CHUNK,
    apply_by_group_size,
    count_values,
    rank_values,
    repeat_rows,
)
from windtally.operators.tidy import union_all, filter_valid_hours, filter_not_null
from windtally.runtime.scratch import broadcast_if_small, materialize

MARKET_HOUR_KEYS = ["scenario", "region_id", "model_year", "hour_no"]
PLANT_YEAR_KEYS = ["scenario", "model_year", "plant_id"]

DISPATCH_FIELDS = (
    "plant_id",
    "model_year",
    "hour_no",
    "capacity_mw",
    "dispatch_mw",
    "var_cost",
)
DISPATCH_TERMS = ("n_capacities", "capacity_sum", "energy_sum", "cost_sum")
PRICE_TERMS = ("n_price_rows", "n_prices", "price_sum")
_DISPATCH_OUTPUT_COLUMNS = ("scenario", "plant_id", "region_id", *DISPATCH_FIELDS[1:])


def hourly_margin() -> Column:
    """Return the hourly contribution margin. Cost is added because the model reports it as negative."""
    return (F.col("final_price") + F.col("var_cost")) * F.col("dispatch_mw")


def attach_region(results: DataFrame, plants: DataFrame) -> DataFrame:
    """Add each plant's ``region_id``, dropping results for plants not in ``plants``."""
    return results.join(
        broadcast_if_small(plants.select("plant_id", "region_id")), "plant_id"
    )


def select_plants(results: DataFrame, plants: DataFrame) -> DataFrame:
    """Filter results to the plants under evaluation: those that are selected and have a region."""
    return attach_region(
        results, filter_not_null(plants.filter("selected"), "region_id")
    )


def attach_prices(dispatch: DataFrame, prices: DataFrame) -> DataFrame:
    """Join dispatch to each distinct price of its hour, with the occurrence count in ``n_pairs``.

    An unmatched row is kept once, with ``has_price_row`` false. Prices are deduplicated before the
    shuffle, and skewed dispatch hours are handled by Spark's skew join optimization.
    """
    return _join_price_counts(dispatch, _count_distinct_prices(prices), "left")


def hourly_margins(dispatch: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per dispatch-price pair, with its ``margin``."""
    return _pairs(dispatch, prices).select(
        *_DISPATCH_OUTPUT_COLUMNS, "final_price", hourly_margin().alias("margin")
    )


def unpriced_hours(dispatch: DataFrame, prices: DataFrame) -> DataFrame:
    """Return unpriced dispatch rows, with a ``reason`` of ``no_price_row`` or ``null_price``."""
    reason = F.when(F.col("has_price_row"), "null_price").otherwise("no_price_row")
    unpriced = _pairs(dispatch, prices).filter(F.col("final_price").isNull())
    return unpriced.select(*_DISPATCH_OUTPUT_COLUMNS, reason.alias("reason"))


def dispatch_terms(dispatch: DataFrame) -> DataFrame:
    """Compute each row's ``DISPATCH_TERMS`` for profit calculation. They are additive within an hour."""
    terms = (
        F.isnotnull("capacity_mw").cast("bigint"),
        F.col("capacity_mw"),
        F.when(F.isnotnull("var_cost"), F.col("dispatch_mw")),
        F.col("var_cost") * F.col("dispatch_mw"),
    )
    term_cols = (term.alias(name) for name, term in zip(DISPATCH_TERMS, terms))
    return filter_not_null(dispatch, "model_year").select(
        *MARKET_HOUR_KEYS, "plant_id", *term_cols
    )


def price_sums(prices: DataFrame) -> DataFrame:
    """Aggregate ``PRICE_TERMS`` per region and hour for profit. They are additive across batches."""
    return prices.groupBy(*MARKET_HOUR_KEYS).agg(
        F.count("*").alias("n_price_rows"),
        F.count("final_price").alias("n_prices"),
        F.sum("final_price").alias("price_sum"),
    )


def yearly_margins(dispatch_hours: DataFrame, price_hours: DataFrame) -> DataFrame:
    """Compute ``margin_sum`` and ``mean_capacity_mw`` per plant and year over all dispatch-price pairs.

    Takes the outputs of ``dispatch_terms`` and ``price_sums``. Unpriced hours add no margin but
    count toward mean capacity.
    """
    margin = F.col("price_sum") * F.col("energy_sum") + F.col("n_prices") * F.col(
        "cost_sum"
    )
    n_pairs = F.coalesce("n_price_rows", F.lit(1)).cast("double")
    mean_capacity = F.try_divide(
        F.sum(F.col("capacity_sum") * n_pairs), F.sum(F.col("n_capacities") * n_pairs)
    )
    return (
        dispatch_hours.join(price_hours, MARKET_HOUR_KEYS, "left")
        .groupBy(*PLANT_YEAR_KEYS)
        .agg(
            F.coalesce(F.sum(margin), F.lit(0.0)).alias("margin_sum"),
            mean_capacity.alias("mean_capacity_mw"),
        )
    )


def capture_prices(dispatch: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each plant's dispatch-weighted mean price with its region's unweighted mean price."""
    price_hours = materialize(price_sums(filter_not_null(prices, "final_price")))
    region_year_keys = ["scenario", "region_id", "model_year"]
    base_prices = price_hours.groupBy(*region_year_keys).agg(
        (F.sum("price_sum") / F.sum("n_prices")).alias("base_price")
    )
    energy = F.sum(F.col("dispatch_mw") * F.col("n_prices"))
    revenue = F.sum(F.col("dispatch_mw") * F.col("price_sum"))
    plant_prices = (
        filter_not_null(dispatch, "dispatch_mw")
        .join(price_hours, MARKET_HOUR_KEYS)
        .groupBy(*region_year_keys, "plant_id")
        .agg(
            energy.alias("energy_mwh"),
            divide_if_positive(revenue, energy).alias("capture_price"),
        )
    )
    value_factor = divide_if_positive(F.col("capture_price"), F.col("base_price"))
    return plant_prices.join(base_prices, region_year_keys).select(
        *PLANT_YEAR_KEYS,
        "energy_mwh",
        "capture_price",
        "base_price",
        value_factor.alias("value_factor"),
    )


def peak_share(dispatch: DataFrame, prices: DataFrame, percent: int = 1) -> DataFrame:
    """Compute each plant's margin share from its top ``percent`` of hours, over all scenarios and years."""
    margins = attach_prices(dispatch, prices).withColumn("margin", hourly_margin())
    counts = count_values(
        filter_not_null(margins, "margin"), ["plant_id"], "margin", "n_pairs"
    )
    n_peak = F.ceil(F.col("group_size") * percent / 100)
    n_in_peak = F.when(
        n_peak > F.col("preceding"), F.least("ties", n_peak - F.col("preceding"))
    )
    total_margin = F.sum(F.col("margin") * F.col("ties"))
    peak_margin = F.sum(F.col("margin") * n_in_peak)
    ranked = rank_values(materialize(counts), ["plant_id"], "margin", descending=True)
    by_plant = ranked.groupBy("plant_id")
    return by_plant.agg(
        F.sum("ties").alias("n_rows"),
        F.sum(n_in_peak).alias("n_peak"),
        total_margin.alias("margin_sum"),
        peak_margin.alias("peak_margin"),
        F.min(F.when(n_in_peak > 0, F.col("margin"))).alias("peak_threshold"),
        divide_if_positive(peak_margin, total_margin).alias("peak_share"),
    )


def curtailment(
    plant_results: DataFrame, region_results: DataFrame, plants: DataFrame
) -> DataFrame:
    """Compute available energy that was not dispatched, and the portion at a price of 0 or less.

    Prices only matter for rows with unused energy, so only those rows are shuffled for the price
    join. Oversized plant-year groups are pre-aggregated by hour.
    """
    valid = filter_not_null(
        filter_valid_hours(plant_results), "model_year", "available_mw", "dispatch_mw"
    )
    with_region = attach_region(valid, plants)
    unused = F.col("available_mw") - F.col("dispatch_mw")
    plant_hour_keys = [*MARKET_HOUR_KEYS, "plant_id"]
    hourly_available = with_region.groupBy(*plant_hour_keys).agg(
        F.sum("available_mw").alias("available")
    )
    curtailed = apply_by_group_size(
        with_region.select(*plant_hour_keys, unused.alias("unused")).filter(
            F.col("unused") > 0
        ),
        PLANT_YEAR_KEYS,
        ordinary=lambda df: df,
        hot=lambda df: df.groupBy(*plant_hour_keys).agg(
            F.sum("unused").alias("unused")
        ),
        sizes=plant_results.groupBy(*PLANT_YEAR_KEYS).count(),
    )
    surplus_hours = materialize(
        region_results.filter(F.col("price") <= 0).select(*MARKET_HOUR_KEYS).distinct()
    )
    # Force a sort-merge join: surplus hours grow with the number of scenarios, but compress so well
    # that Spark would broadcast them.
    surplus_flags = surplus_hours.withColumn("surplus", F.lit(True)).hint("merge")
    unused_mwh = F.coalesce(F.sum("unused"), F.lit(0.0))
    unused_in_surplus = F.when(F.col("surplus"), F.col("unused")).otherwise(0.0)
    return (
        union_all(
            hourly_available, curtailed.join(surplus_flags, MARKET_HOUR_KEYS, "left")
        )
        .groupBy(*PLANT_YEAR_KEYS)
        .agg(
            F.sum("available").alias("available_mwh"),
            unused_mwh.alias("unused_mwh"),
            F.sum(unused_in_surplus).alias("unused_surplus_mwh"),
            divide_if_positive(unused_mwh, F.sum("available")).alias("unused_share"),
        )
    )


def _count_distinct_prices(prices: DataFrame) -> DataFrame:
    return materialize(count_values(prices, MARKET_HOUR_KEYS, "final_price"))


def _join_price_counts(
    dispatch: DataFrame, price_counts: DataFrame, how: str
) -> DataFrame:
    return dispatch.join(price_counts, MARKET_HOUR_KEYS, how).select(
        *_DISPATCH_OUTPUT_COLUMNS,
        "final_price",
        F.coalesce("ties", F.lit(1)).alias("n_pairs"),
        F.col("ties").isNotNull().alias("has_price_row"),
    )


def _pairs(dispatch: DataFrame, prices: DataFrame) -> DataFrame:
    """Like ``attach_prices``, but with one row per pair. Only high-fan-out rows are repartitioned."""
    price_counts = _count_distinct_prices(prices)
    n_pairs = F.col("n_pairs")
    low_fanout = _join_price_counts(dispatch, price_counts, "left").filter(
        n_pairs <= COPIES_PER_CHUNK
    )
    copy_no = F.explode(F.sequence(F.lit(0), n_pairs - 1))
    pairs = low_fanout.withColumn("copy_no", copy_no).drop("n_pairs")
    if (hot_prices := price_counts.filter(F.col("ties") > COPIES_PER_CHUNK)).count():
        pairs = pairs.unionByName(
            repeat_rows(
                _join_price_counts(dispatch, materialize(hot_prices), "inner"),
                "n_pairs",
            )
        )
    return pairs
