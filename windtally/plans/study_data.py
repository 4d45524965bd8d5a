"""Access to a study's input tables and the derived tables shared by several jobs."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.functions.text import to_number
from windtally.operators import (
    actuals,
    curves,
    mapping,
    margins,
    model_input,
    prices,
    profiles,
    profit,
)
from windtally.operators.tidy import filter_scenarios
from windtally.runtime.scratch import coalesce_if_small
from windtally.sources.schemas import TABLE_SCHEMAS
from windtally.sources.tables import load_table, create_scenario_df
from windtally.study import STUDY_YEARS, Scenarios, YearRange


@dataclass(frozen=True)
class StudyData:
    """Views over a data folder, optionally filtered by scenario."""

    spark: SparkSession
    data_dir: str
    scenarios: Scenarios = None
    factor_table: str = "capacity_factors"

    def table(self, name: str) -> DataFrame:
        """Load an input table. Those without a scenario column are lookups that do not grow."""
        if "scenario" in TABLE_SCHEMAS[name]:
            return load_table(self.spark, self.data_dir, name, self.scenarios)
        return coalesce_if_small(load_table(self.spark, self.data_dir, name))

    def requested(self, name: str) -> DataFrame:
        """Return the requested scenarios, defaulting to the distinct scenarios in table ``name``."""
        if self.scenarios is not None:
            return create_scenario_df(self.spark, self.scenarios)
        return self.table(name).select("scenario").distinct()

    def zone_weights(self) -> DataFrame:
        """Return the flattened zone-to-region mapping."""
        return mapping.flatten_mapping(self.table("market_regions"))

    def knots(self) -> DataFrame:
        """Return the knots of the cleaned, monotone transfer curves."""
        return curves.build_monotone_curve(self.table("transfer_curves"))

    def zone_profiles(self, target_year: int | None = None) -> DataFrame:
        """Return zone unavailability profiles, optionally filtered to one target year."""
        factors = self.table(self.factor_table)
        if target_year is not None:
            factors = factors.filter(F.col("target_year") == target_year)
        return profiles.compute_unavailability(factors, to_number(F.col("cell")))

    def region_profiles(self, target_year: int | None = None) -> DataFrame:
        """Return region unavailability. The set of available zones is based on all scenarios."""
        all_zone_profiles = replace(self, scenarios=None).zone_profiles(target_year)
        regions = profiles.region_profiles(all_zone_profiles, self.zone_weights())
        return filter_scenarios(regions, self.scenarios)

    def offered_profiles(self, target_year: int) -> DataFrame:
        """Return region profiles for every shape that a plant can be mapped to."""
        return model_input.build_shape_profiles(
            self.region_profiles(target_year), self.knots()
        )

    def plant_profiles(self, target_year: int) -> DataFrame:
        """Return the hourly profile for each row of the plant map."""
        shape_profiles = self.offered_profiles(target_year)
        return model_input.attach_profiles(self.table("plant_map"), shape_profiles)

    def actuals(self) -> DataFrame:
        """Return the cleaned measurements."""
        vectors = self.table("actual_vectors")
        return actuals.clean_actuals(vectors, F.col("row_no"), to_number(F.col("cell")))

    def final_prices(self, years: YearRange = STUDY_YEARS) -> DataFrame:
        """Return final hourly prices for all regions, including unknown ones."""
        results = self.table("region_results")
        low_cut = self.table("low_cut_factors")
        return prices.final_prices(results, low_cut, years)

    def named_prices(self, years: YearRange = STUDY_YEARS) -> DataFrame:
        """Return final hourly prices for known regions, with region names."""
        return prices.filter_known_regions(
            self.final_prices(years), self.table("market_regions")
        )

    def raw_prices(self) -> DataFrame:
        """Return hourly prices for known regions before markup, start cost and low-cut factor."""
        return prices.raw_prices(
            self.table("region_results"), self.table("market_regions")
        )

    def dispatch(self) -> DataFrame:
        """Return the hourly dispatch results of the plants under evaluation."""
        return margins.select_plants(self.table("plant_results"), self.table("plants"))

    def plant_profits(self) -> DataFrame:
        """Return yearly profits by plant ID, without plant attributes."""
        return profit.plant_profits(self.dispatch(), self.final_prices())

    def described(self, profits: DataFrame) -> DataFrame:
        """Enrich plant profits with each plant's name, region, technology and shape."""
        return profit.with_plant_attributes(
            profits, self.table("plants"), self.table("market_regions")
        )
