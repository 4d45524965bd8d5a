"""Jobs that compare, merge and export the input versions in the ``model_inputs`` table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.operators import reconcile, revisions
from windtally.operators.reconcile import ONLY_NEW, ONLY_OLD, PLANT_SERIES_KEYS
from windtally.operators.tidy import status_counts
from windtally.plans.study_data import StudyData
from windtally.runtime.scratch import materialize
from windtally.sinks.exports import write_model_input
from windtally.sinks.merge import UpsertTable
from windtally.sinks.output import Output
from windtally.sinks.tables import requested
from windtally.sources.model_input import read_model_input
from windtally.sources.tables import find_missing_scenarios
from windtally.study import Scenarios

log = logging.getLogger(__name__)


def shape_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match shape A plants to their shape B counterparts by name."""
    return reconcile.shape_pairs(StudyData(spark, data_dir).table("plants"))


def model_input_key_sets(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None
) -> DataFrame:
    """Compare the plant keys of the old and new input without reading their hourly values."""
    study = StudyData(spark, data_dir, scenarios)
    key_presence = reconcile.compare_key_presence(
        *reconcile.split_by_version(study.table("model_inputs")), PLANT_SERIES_KEYS
    )
    return reconcile.with_plant_name(key_presence, study.table("plants"))


def model_input_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
) -> DataFrame:
    """Check whether each plant's regenerated input matches the previous version.

    The ``diff_categories`` report counts the plants in each category.
    """
    study = StudyData(spark, data_dir, scenarios)
    old, new = reconcile.split_by_version(study.table("model_inputs"))
    diff = materialize(reconcile.diff_by_key(old, new, PLANT_SERIES_KEYS))
    with Output(spark, out_dir) as out:
        counts = status_counts(diff, "scenario", "category", name="n_plants")
        out.report("diff_categories", counts)
    diff_with_names = reconcile.with_plant_name(diff, study.table("plants"))
    return diff_with_names.select(
        *PLANT_SERIES_KEYS, "plant_name", "category", "old_rows", "new_rows"
    )


def model_input_changes(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None
) -> DataFrame:
    """List the hours in which the regenerated input differs, with the size of each change."""
    inputs = StudyData(spark, data_dir, scenarios).table("model_inputs")
    return reconcile.hourly_changes(*reconcile.split_by_version(inputs))


def model_input_swap_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    preview_rows: int = 100,
) -> DataFrame:
    """Check whether the old and new input differ only by swapped shape A and shape B plants.

    Writes the report, the counts per category, the swapped pairs, and the plants present in only
    one version. The first rows of the report are logged as a preview.
    """
    study = StudyData(spark, data_dir, scenarios)
    plants = study.table("plants")
    pairs = reconcile.shape_pairs(plants)
    with Output(spark, out_dir) as out:
        out.report("exchanged_pairs", pairs, ["a_plant_id"])
        old, new = reconcile.split_by_version(study.table("model_inputs"))
        outcomes = materialize(reconcile.swap_outcomes(old, new, pairs))
        out.report("swap_categories", reconcile.swap_counts(outcomes))
        for name, category in {
            "only_in_old": ONLY_OLD,
            "only_in_new": ONLY_NEW,
        }.items():
            unmatched_keys = outcomes.where(F.col("before") == category).select(
                *PLANT_SERIES_KEYS
            )
            out.report(
                name,
                reconcile.with_plant_name(unmatched_keys, plants),
                PLANT_SERIES_KEYS,
            )
        report = materialize(reconcile.swap_report(outcomes, pairs, plants))
        out.report("swap_report", report, ["scenario", "position"])
        preview = reconcile.order_report(report, preview_rows).toPandas()
        log.info("first rows of the swap report:\n%s", preview.to_string(index=False))
    return report


def model_input_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
) -> DataFrame:
    """Publish the current input by upserting the supplement and the new version over the old one.

    Rows with a null ``plant_id`` or ``hour_no`` are written to the ``rejected_model_inputs`` table.
    """
    inputs = StudyData(spark, data_dir, scenarios).table("model_inputs")
    inputs = inputs.where(F.col("vintage").isin(*revisions.VINTAGES))
    has_key = F.col("plant_id").isNotNull() & F.col("hour_no").isNotNull()
    with Output(spark, out_dir) as out:
        rejected = inputs.where(~has_key)
        scope = requested(scenarios, inputs)
        out.side_table("rejected_model_inputs", rejected, ["scenario"], covering=scope)
        path = out.path("current_model_input")
        table = UpsertTable.of(inputs, path, ["scenario"], revisions.latest_vintage)
        for vintage in revisions.VINTAGES:
            table.merge(inputs.where(has_key & (F.col("vintage") == vintage)))
    return table.read()


def model_input_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
) -> DataFrame:
    """Write every input version in the model's CSV format and read the files back.

    Requested scenarios that have no folder are listed in the ``missing_scenarios`` report.
    """
    inputs = StudyData(spark, data_dir, scenarios).table("model_inputs")
    partition_cols = ["vintage", "scenario"]
    with Output(spark, out_dir) as out:
        root = out.path("model_input_versions")
        write_model_input(inputs, root, partition_cols, covering=requested(scenarios))
        if scenarios is not None:
            out.report(
                "missing_scenarios",
                find_missing_scenarios(spark, root, scenarios, partition_cols),
            )
        return read_model_input(spark, root, scenarios, partition_cols)
