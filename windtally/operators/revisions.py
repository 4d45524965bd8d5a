"""Deduplication of versioned rows and change detection across model reruns."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.functions.calendar import is_valid_hour
from windtally.operators.margins import hourly_margin, select_plants
from windtally.operators.prices import final_prices
from windtally.operators.profit import with_profit_per_kw
from windtally.operators.tidy import (
    max_row_per_key,
    union_all,
    filter_valid_hours,
    filter_not_null,
)
from windtally.study import NEW_VINTAGE, OLD_VINTAGES, STUDY_YEARS, YearRange

VINTAGES = (*OLD_VINTAGES, NEW_VINTAGE)
SCENARIO_YEAR_KEYS = ("scenario", "model_year")


@dataclass(frozen=True)
class LatestRunRule:
    """Deduplication rule that keeps the row from the latest model run for each hour.

    Within a run, the most recently written row is kept. The measure columns break remaining ties,
    so the result does not depend on input order.
    """

    subject: str
    measures: tuple[str, ...]

    @property
    def keys(self) -> list[str]:
        """The key columns that identify an hourly record."""
        return ["scenario", "variant_id", self.subject, "model_year", "hour_no"]

    def accepted(self, results: DataFrame) -> DataFrame:
        """Select the key and precedence columns of rows with non-null keys and a valid hour."""
        return results.filter(self._is_placed()).select(*self.keys, *self._precedence())

    def rejected(self, results: DataFrame) -> DataFrame:
        """Return the rows with a null key or an invalid hour, unchanged."""
        return results.filter(~self._is_placed())

    def winners(self, results: DataFrame) -> DataFrame:
        """Return the latest valid row for each key."""
        return max_row_per_key(self.accepted(results), self.keys, self._precedence())

    def _precedence(self) -> list[str]:
        return ["run_id", "written_at", *self.measures]

    def _is_placed(self) -> Column:
        not_null_checks = [F.col(name).isNotNull() for name in self.keys]
        return reduce(Column.__and__, not_null_checks, is_valid_hour(F.col("hour_no")))


LATEST_PRICES = LatestRunRule("region_id", ("price", "markup", "start_cost"))
LATEST_DISPATCH = LatestRunRule("plant_id", ("dispatch_mw", "capacity_mw", "var_cost"))


def latest_vintage(model_inputs: DataFrame) -> DataFrame:
    """Keep the latest vintage's row per plant and hour, breaking ties by highest unavailability.

    Within a vintage, rows flagged ``is_incoming`` take precedence over previously stored rows.
    """
    vintage_rank = F.array_position(F.lit(list(VINTAGES)), F.col("vintage"))
    keys = ["scenario", "plant_id", "hour_no"]
    precedence = [
        "vintage_no",
        "is_incoming",
        "unavailability",
        "variant_id",
        "vintage",
    ]
    latest_rows = max_row_per_key(
        model_inputs.withColumn("vintage_no", vintage_rank), keys, precedence
    )
    return latest_rows.select(*keys, "vintage", "variant_id", "unavailability")


def current_profits(
    plant_results: DataFrame,
    region_results: DataFrame,
    low_cut: DataFrame,
    plants: DataFrame,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Compute plant profits per variant from the latest rows only, to avoid double counting."""
    factors = low_cut.groupBy("model_year", "hour_no").agg(
        F.avg("low_cut").alias("low_cut")
    )
    prices = final_prices(LATEST_PRICES.winners(region_results), factors, years)
    selected_results = select_plants(filter_valid_hours(plant_results, years), plants)
    dispatch = select_plants(LATEST_DISPATCH.winners(selected_results), plants)
    margins = (
        dispatch.join(
            prices.select(*LATEST_PRICES.keys, "final_price"),
            LATEST_PRICES.keys,
            "left",
        )
        .groupBy("scenario", "variant_id", "model_year", "plant_id")
        .agg(
            F.count("*").alias("n_hours"),
            F.coalesce(F.sum(hourly_margin()), F.lit(0.0)).alias("margin_sum"),
            F.avg("capacity_mw").alias("mean_capacity_mw"),
        )
    )
    return with_profit_per_kw(margins)


def row_digest(*columns: str | Column) -> Column:
    """Return an order-independent aggregate checksum that detects added, deleted or updated rows."""
    return F.sum(F.xxhash64(*columns).cast("decimal(28,0)")).cast("string")


def content_digest(*tables: DataFrame) -> DataFrame:
    """Return a single row with a checksum of the full contents of the given lookup tables."""
    json_rows = union_all(
        *(table.select(F.to_json(F.struct("*")).alias("row")) for table in tables)
    )
    return json_rows.agg(F.coalesce(row_digest("row"), F.lit("")).alias("digest"))


def input_versions(
    plant_results: DataFrame,
    region_results: DataFrame,
    lookups: Sequence[DataFrame],
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Compute an ``input_version`` fingerprint of all profit inputs per scenario and year."""

    def hash_rows(rule: LatestRunRule, results: DataFrame) -> DataFrame:
        valid_rows = rule.accepted(filter_valid_hours(results, years))
        # xxhash64 skips nulls, so add null flags to detect values moving to an adjacent null column.
        row_hash = F.xxhash64(
            F.lit(rule.subject), *valid_rows.columns, *map(F.isnull, valid_rows.columns)
        )
        return valid_rows.select(*SCENARIO_YEAR_KEYS, row_hash.alias("row"))

    row_hashes = union_all(
        hash_rows(LATEST_DISPATCH, plant_results),
        hash_rows(LATEST_PRICES, region_results),
    )
    digests = row_hashes.groupBy(*SCENARIO_YEAR_KEYS).agg(
        row_digest("row").alias("own")
    )
    version = F.concat_ws("/", "own", content_digest(*lookups).scalar())
    return digests.select(*SCENARIO_YEAR_KEYS, version.alias("input_version"))


def rerun_shifts(region_results: DataFrame) -> DataFrame:
    """Summarize the absolute raw price change between the first and last run of each rerun hour."""
    keys = LATEST_PRICES.keys
    valid_rows = filter_not_null(
        LATEST_PRICES.accepted(region_results), "run_id", "price"
    )
    # Use the highest price within a run. Negating it lets min() select it for the first run.
    first_and_last_runs = valid_rows.groupBy(*keys).agg(
        F.min(F.struct("run_id", (-F.col("price")).alias("negated_price"))).alias(
            "first"
        ),
        F.max(F.struct("run_id", "price")).alias("last"),
    )
    abs_shift = F.abs(F.col("last.price") + F.col("first.negated_price"))
    return (
        first_and_last_runs.filter(F.col("first.run_id") != F.col("last.run_id"))
        .groupBy(*keys[:-1])
        .agg(
            F.count("*").alias("hours_rerun"),
            F.count_if(abs_shift != 0).alias("hours_changed"),
            F.avg(abs_shift).alias("mean_abs_shift"),
            F.max(abs_shift).alias("max_abs_shift"),
        )
    )
