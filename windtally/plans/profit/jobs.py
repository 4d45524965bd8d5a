"""Profit jobs on the ``plant_results`` and ``region_results`` tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from windtally.operators import margins, profit, reconcile
from windtally.plans.study_data import StudyData
from windtally.runtime import files
from windtally.runtime.scratch import materialize
from windtally.sinks.output import Output
from windtally.sinks.tables import Spread
from windtally.sources.tables import (
    find_missing_scenarios,
    read_scenarios,
    list_stored_scenarios,
)
from windtally.study import Scenarios


def hourly_margins(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None
) -> DataFrame:
    """Price the hourly dispatch of the selected plants and compute its contribution margin."""
    study = StudyData(spark, data_dir, scenarios)
    return margins.hourly_margins(study.dispatch(), study.final_prices())


def unpriced_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
) -> DataFrame:
    """Find dispatch with no matching price, which earns nothing, and write it as a CSV report."""
    study = StudyData(spark, data_dir, scenarios)
    unpriced = materialize(
        margins.unpriced_hours(study.dispatch(), study.final_prices())
    )
    with Output(spark, out_dir) as out:
        out.report("unpriced_hours", unpriced)
    return unpriced


def plant_profitability(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
) -> DataFrame:
    """Compute each selected plant's yearly profit per installed kW, partitioned by scenario."""
    study = StudyData(spark, data_dir, scenarios)
    profits = study.described(study.plant_profits())
    with Output(spark, out_dir) as out:
        sort_cols = ["model_year", "plant_id"]
        scope = study.requested("plant_results")
        return out.table(
            "plant_profits",
            profits,
            ["scenario"],
            sort_cols,
            covering=scope,
            spread=Spread.ONE_FILE,
        )


def fleet_profitability(
    spark: SparkSession,
    data_dir: str,
    *,
    profits_dir: str | None = None,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
) -> DataFrame:
    """Aggregate stored plant profits by region, technology and year.

    ``profits_dir`` is the ``out_dir`` of a job that wrote plant profits. If it is not set, they are
    computed and written first.
    """
    with Output(spark, out_dir) as out:
        plant_profits = PLANT_PROFITS.obtain(
            StudyData(spark, data_dir, scenarios), profits_dir, out
        )
        fleet_profits = profit.fleet_profits(plant_profits)
        sort_cols = ["model_year", "fleet"]
        if scenarios is None:
            scenarios = list_stored_scenarios(
                spark, f"{profits_dir or out.root}/{PLANT_PROFITS.name}"
            )
        write_options = {"covering": {"scenario": scenarios}, "spread": Spread.ONE_FILE}
        return out.table(
            "fleet_profits", fleet_profits, ["scenario"], sort_cols, **write_options
        )


def profit_rollup(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None
) -> DataFrame:
    """Compute capacity-weighted profit by region and technology, with subtotals and a total."""
    study = StudyData(spark, data_dir, scenarios)
    return profit.weighted_rollup(study.described(study.plant_profits()))


def capture_prices(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None
) -> DataFrame:
    """Compare wind and solar capture prices with their region's mean price."""
    study = StudyData(spark, data_dir, scenarios)
    return margins.capture_prices(study.dispatch(), study.final_prices())


def peak_margin_share(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None, percent: int = 1
) -> DataFrame:
    """Compute the share of each plant's margin earned in its top ``percent`` percent of hours."""
    study = StudyData(spark, data_dir, scenarios)
    return margins.peak_share(study.dispatch(), study.final_prices(), percent)


def curtailed_energy(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None
) -> DataFrame:
    """Sum the energy that plants had available but that was not dispatched."""
    study = StudyData(spark, data_dir, scenarios)
    return margins.curtailment(
        study.table("plant_results"),
        study.table("region_results"),
        study.table("plants"),
    )


def shape_b_uplift(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None
) -> DataFrame:
    """Compare each shape B wind plant with its shape A counterpart in the same weather scenario."""
    study = StudyData(spark, data_dir, scenarios)
    return profit.shape_uplift(
        study.plant_profits(), reconcile.shape_pairs(study.table("plants"))
    )


@dataclass(frozen=True)
class ProfitTable:
    """A profit table partitioned by scenario, written by one job and read by downstream jobs."""

    name: str
    schema: str
    job: Callable[..., DataFrame]

    def read(self, study: StudyData, profits_dir: str) -> DataFrame:
        """Read the study's scenarios, skipping missing partitions. The table itself must exist."""
        path = f"{profits_dir}/{self.name}"
        if not files.exists(study.spark, path):
            raise FileNotFoundError(
                f"{path} does not exist; run {self.job.__name__} first"
            )
        return read_scenarios(study.spark, path, study.scenarios, self.schema)

    def obtain(
        self, study: StudyData, profits_dir: str | None, out: Output
    ) -> DataFrame:
        """Read the table and report missing scenarios. Without ``profits_dir``, run the job first."""
        if profits_dir is None:
            self.job(
                study.spark, study.data_dir, out_dir=out.root, scenarios=study.scenarios
            )
            profits_dir = out.root
        if study.scenarios is not None:
            missing = find_missing_scenarios(
                study.spark, f"{profits_dir}/{self.name}", study.scenarios
            )
            out.report(f"missing_{self.name}", missing)
        return self.read(study, profits_dir)


PLANT_PROFITS = ProfitTable(
    "plant_profits", profit.PLANT_PROFIT_SCHEMA, plant_profitability
)
FLEET_PROFITS = ProfitTable(
    "fleet_profits", profit.FLEET_PROFIT_SCHEMA, fleet_profitability
)
