"""Jobs that incrementally update stored tables when parts of a study are rerun."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.operators import revisions
from windtally.operators.revisions import LATEST_PRICES, SCENARIO_YEAR_KEYS
from windtally.plans.study_data import StudyData
from windtally.runtime import files
from windtally.runtime.scratch import materialize
from windtally.sinks.merge import UpsertTable
from windtally.sinks.output import Output
from windtally.sinks.tables import Spread, requested, write_table
from windtally.sources.tables import (
    filter_partitions,
    collect_partition_values,
    read_table,
)
from windtally.study import Scenarios

_PROFITS_TABLE = "current_plant_profits"


def rerun_price_changes(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None
) -> DataFrame:
    """Measure how much reruns of the market model changed the raw prices."""
    return revisions.rerun_shifts(
        StudyData(spark, data_dir, scenarios).table("region_results")
    )


def region_results_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert region results into a table that holds the latest row for each hour.

    Rows are merged in ``n_batches`` batches covering equal intervals of ``written_at``. Rows with
    an incomplete key or an invalid hour are written to the ``rejected_region_results`` table.
    """
    if n_batches < 1:
        raise ValueError("n_batches must be at least 1")
    results = StudyData(spark, data_dir, scenarios).table("region_results")
    with Output(spark, out_dir) as out:
        rejected = LATEST_PRICES.rejected(results)
        scope = requested(scenarios, results)
        out.side_table(
            "rejected_region_results", rejected, ["scenario"], covering=scope
        )
        path = out.path("current_region_results")
        table = UpsertTable.of(results, path, SCENARIO_YEAR_KEYS, LATEST_PRICES.winners)
        for batch in _split_by_write_time(results, n_batches):
            table.merge(LATEST_PRICES.accepted(batch))
    return table.read()


def plant_profit_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_run_id: int = 1,
) -> DataFrame:
    """Refresh stored plant profits, recomputing only the scenario-year partitions that changed.

    If ``out_dir`` has no profits yet, the table is initialized from the first runs before the
    reruns are applied. Unlike ``plant_profitability``, this uses only the latest row for each hour.
    """
    study = StudyData(spark, data_dir)
    dispatch = study.table("plant_results")
    prices = study.table("region_results")
    with Output(spark, out_dir) as out:
        if not files.exists(spark, out.path(_PROFITS_TABLE)):
            is_first_run = F.col("run_id").isNull() | (F.col("run_id") <= first_run_id)
            _refresh_stale_profits(
                study, dispatch.filter(is_first_run), prices.filter(is_first_run), out
            )
        return _refresh_stale_profits(study, dispatch, prices, out)


def _refresh_stale_profits(
    study: StudyData, dispatch: DataFrame, prices: DataFrame, out: Output
) -> DataFrame:
    """Recompute the scenario-year partitions whose stored input version is out of date.

    The version is stored in the profit rows, so an interrupted run cannot leave the two out of
    sync. Partitions that are no longer in the input are deleted.
    """
    low_cut_factors = study.table("low_cut_factors")
    plants = study.table("plants")
    versions = materialize(
        revisions.input_versions(dispatch, prices, [low_cut_factors, plants])
    )
    path = out.path(_PROFITS_TABLE)
    stored_versions = read_table(study.spark, path, versions.schema, SCENARIO_YEAR_KEYS)
    stale_partitions = collect_partition_values(
        versions.join(stored_versions, versions.columns, "anti"), SCENARIO_YEAR_KEYS
    )
    affected_inputs = [
        filter_partitions(table, stale_partitions) for table in (dispatch, prices)
    ]
    profits = revisions.current_profits(*affected_inputs, low_cut_factors, plants)
    versioned_profits = profits.join(versions, list(SCENARIO_YEAR_KEYS))
    sort_cols = ["variant_id", "plant_id"]
    removed_partitions = stored_versions.join(
        versions, list(SCENARIO_YEAR_KEYS), "anti"
    ).select(*SCENARIO_YEAR_KEYS)
    scope = stale_partitions.union(removed_partitions)
    write_table(
        versioned_profits,
        path,
        SCENARIO_YEAR_KEYS,
        sort_cols,
        covering=scope,
        spread=Spread.TOTALS,
    )
    return read_table(study.spark, path, profits.schema, SCENARIO_YEAR_KEYS)


def _split_by_write_time(results: DataFrame, n_batches: int) -> list[DataFrame]:
    written_at = F.col("written_at")
    min_micros, max_micros = results.agg(
        F.unix_micros(F.min(written_at)), F.unix_micros(F.max(written_at))
    ).first()
    if min_micros is None:
        return []
    interval_micros = (max_micros - min_micros) // n_batches + 1
    boundaries = [
        F.timestamp_micros(F.lit(min_micros + i * interval_micros))
        for i in range(n_batches + 1)
    ]
    return [
        results.filter((written_at >= start) & (written_at < end))
        for start, end in pairwise(boundaries)
    ]
