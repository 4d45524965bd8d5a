"""Data quality checks on market model results, run before downstream use."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.calendar import is_valid_hour
from windtally.operators.prices import SKETCH_ACCURACY
from windtally.operators.tidy import (
    build_expected_rows,
    label,
    status_counts,
    union_all,
    filter_valid_hours,
    filter_not_null,
)
from windtally.runtime.scratch import prepare_aggregate_lookup
from windtally.study import HOURS_PER_YEAR, STUDY_YEARS, YearRange

STATUS_OK = "ok"
PLANT_HOUR_KEYS = ["hour_no", "plant_id", "scenario"]

_HOURS_PER_MASK = 64


def with_validation_status(
    results: DataFrame, plants: DataFrame, years: YearRange = STUDY_YEARS
) -> DataFrame:
    """Add a ``verdict`` column with the first validation rule each plant result fails, or ``ok``."""
    capacity = F.col("capacity_mw")
    dispatch = F.col("dispatch_mw")
    status = (
        F.when(
            F.isnull("plant_id") | F.isnull("model_year") | F.isnull("hour_no"),
            "missing_key",
        )
        .when(~is_valid_hour(F.col("hour_no")), "bad_hour")
        .when(~F.col("model_year").between(*years), "bad_year")
        .when(F.isnull("is_listed"), "unknown_plant")
        .when(
            capacity.isNull() | dispatch.isNull() | F.isnull("var_cost"),
            "missing_measure",
        )
        .when(capacity <= 0, "no_capacity")
        .when(~dispatch.between(0, capacity), "bad_dispatch")
        .otherwise(STATUS_OK)
    )
    flagged = label(
        results, plants.withColumn("is_listed", F.lit(True)), "plant_id", "is_listed"
    )
    return flagged.select(*results.columns, status.alias("verdict"))


def audit_plant_ids(
    plants: DataFrame, plant_map: DataFrame, model_inputs: DataFrame, results: DataFrame
) -> DataFrame:
    """Report the presence or row count of every plant id in each of the four tables."""
    result_counts = results.groupBy("plant_id", "scenario").agg(
        F.count("*").alias("result_rows")
    )
    source_counts = union_all(
        status_counts(plants, "plant_id", name="name_rows"),
        status_counts(plant_map, "plant_id", name="map_rows"),
        status_counts(model_inputs, "plant_id", name="input_rows"),
        result_counts,
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("map_rows", "input_rows", "result_rows")
    ]
    return (
        filter_not_null(source_counts, "plant_id")
        .groupBy("plant_id")
        .agg(
            (F.count("name_rows") > 0).alias("in_plants"),
            *totals,
            F.count("scenario").alias("result_scenarios"),
        )
    )


def check_completeness(
    results: DataFrame, regions: DataFrame, years: YearRange = STUDY_YEARS
) -> DataFrame:
    """Count present, duplicated and missing hours for every listed region and modelled year."""
    group_keys = ["scenario", "model_year", "region_id"]
    valid_results = filter_valid_hours(results, years)
    hour = F.col("hour_no")
    # After aggregation, each window partition has at most one row per hour of the year.
    gap_before = (
        hour - F.lag(hour, 1, 0).over(Window.partitionBy(*group_keys).orderBy(hour)) - 1
    )
    observed = (
        status_counts(valid_results, *group_keys, "hour_no")
        .withColumn("gap_before", gap_before)
        .groupBy(*group_keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("hours_present"),
            F.count_if(F.col("n_rows") > 1).alias("hours_repeated"),
            (HOURS_PER_YEAR - F.count("*")).alias("hours_missing"),
            F.greatest(F.max("gap_before"), HOURS_PER_YEAR - F.max(hour))
            .cast("bigint")
            .alias("longest_gap"),
        )
    )
    expected = build_expected_rows(
        valid_results.select("scenario", "model_year").distinct(),
        regions.select("region_id"),
    )
    return (
        expected.join(observed, group_keys, "left")
        .fillna(0, ["n_rows", "hours_present", "hours_repeated"])
        .fillna(HOURS_PER_YEAR, ["hours_missing", "longest_gap"])
    )


def result_coverage(results: DataFrame) -> DataFrame:
    """Count rows, distinct plants and distinct plant-hours per scenario and year.

    Hours form a small, dense range, so they are tracked in bitmasks. Like sketches, these are
    partially aggregated before the shuffle, but the counts are exact.
    """
    hour = F.col("hour_no")
    hour_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), hour % _HOURS_PER_MASK
    )
    return (
        filter_not_null(filter_valid_hours(results), "plant_id", "model_year")
        .groupBy("scenario", "model_year", "plant_id", F.floor(hour / _HOURS_PER_MASK))
        .agg(
            F.count("*").alias("n_rows"),
            F.bit_count(F.bit_or(hour_bit)).alias("n_hours"),
        )
        .groupBy("scenario", "model_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("plant_id").alias("approx_plants"),
            F.sum("n_hours").alias("approx_plant_hours"),
        )
    )


def utilisation_quantiles(results: DataFrame) -> DataFrame:
    """Compute approximate quantiles of each plant's hourly dispatch as a fraction of capacity."""
    levels = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    utilisation = F.col("dispatch_mw") / F.col("capacity_mw")
    quantiles = F.percentile_approx(utilisation, list(levels.values()), SKETCH_ACCURACY)
    return (
        _filter_valid_dispatch(filter_valid_hours(results))
        .groupBy("plant_id")
        .agg(
            F.count("*").alias("n_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(levels)),
        )
    )


def filter_by_matching_keys(
    df: DataFrame, other: DataFrame, keys: list[str]
) -> DataFrame:
    """Semi-join ``df`` with ``other`` on ``keys``, which should have low cardinality."""
    return df.join(
        prepare_aggregate_lookup(other.select(*keys).distinct()), keys, "semi"
    )


def hourly_limits(model_input: DataFrame) -> DataFrame:
    """Return the minimum unavailability in the model input per scenario, plant and hour.

    Unlike an aggregate, the window leaves the rows sorted, so a subsequent join on its keys can
    run in the same task without holding a second copy of them in memory.
    """
    non_null = filter_not_null(model_input, "unavailability").select(
        *PLANT_HOUR_KEYS, "unavailability"
    )
    window = Window.partitionBy(*PLANT_HOUR_KEYS).orderBy("unavailability")
    is_min = F.lag("unavailability").over(window).isNull()
    return non_null.withColumn("is_least", is_min).filter("is_least").drop("is_least")


def dispatch_excess(results: DataFrame, limits: DataFrame) -> DataFrame:
    """Sum each plant's allowed, dispatched and excess energy relative to ``hourly_limits``."""
    available_mw = F.col("capacity_mw") * (1 - F.col("unavailability"))
    return (
        _filter_valid_dispatch(filter_not_null(results, "model_year"))
        .join(limits, PLANT_HOUR_KEYS)
        .groupBy("scenario", "plant_id", "model_year")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(available_mw).alias("allowed_mwh"),
            F.sum("dispatch_mw").alias("dispatched_mwh"),
            F.sum(F.greatest(F.col("dispatch_mw") - available_mw, F.lit(0.0))).alias(
                "excess_mwh"
            ),
        )
    )


def _filter_valid_dispatch(results: DataFrame) -> DataFrame:
    return filter_not_null(results, "plant_id", "dispatch_mw").filter(
        F.col("capacity_mw") > 0
    )
