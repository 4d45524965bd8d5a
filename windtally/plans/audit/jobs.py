"""Audit jobs to run on new model results before they are evaluated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.operators import audit, margins, model_input
from windtally.operators.ordering import apply_by_group_size
from windtally.operators.tidy import status_counts, filter_not_null
from windtally.plans.study_data import StudyData
from windtally.runtime.scratch import coalesce_if_small, materialize
from windtally.sinks.output import Output
from windtally.sources.tables import validate_table_columns
from windtally.study import MODEL_TARGET_YEAR, STUDY_YEARS, Scenarios, YearRange


def plant_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check plant IDs across the plant list, plant map, model input and results."""
    tables = ("plants", "plant_map", "model_inputs", "plant_results")
    return audit.audit_plant_ids(*map(StudyData(spark, data_dir).table, tables))


def plant_result_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Write valid and quarantined plant results separately; count rows by scenario and status."""
    validate_table_columns(
        spark, data_dir, "plant_results", ["scenario", *margins.DISPATCH_FIELDS]
    )
    study = StudyData(spark, data_dir, scenarios)
    validated = audit.with_validation_status(
        study.table("plant_results"), study.table("plants"), years
    )
    is_valid = F.col("verdict") == audit.STATUS_OK
    partition_scope = study.requested("plant_results")
    valid = validated.filter(is_valid).drop("verdict")
    quarantined = validated.filter(~is_valid)
    with Output(spark, out_dir) as out:
        out.side_table(
            "usable_plant_results", valid, ["scenario"], covering=partition_scope
        )
        out.side_table(
            "quarantined_plant_results",
            quarantined,
            ["scenario"],
            covering=partition_scope,
        )
    return status_counts(validated, "scenario", "verdict")


def run_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    scenarios: Scenarios = None,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Find missing and duplicate price hours, which would understate or inflate profits."""
    study = StudyData(spark, data_dir, scenarios)
    return audit.check_completeness(
        study.table("region_results"), study.table("market_regions"), years
    )


def approx_result_coverage(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None
) -> DataFrame:
    """Compute approximate counts of plants and plant-hours per scenario and year."""
    return audit.result_coverage(
        StudyData(spark, data_dir, scenarios).table("plant_results")
    )


def approx_utilisation_quantiles(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None
) -> DataFrame:
    """Compute approximate quantiles of hourly utilisation for each plant."""
    return audit.utilisation_quantiles(
        StudyData(spark, data_dir, scenarios).table("plant_results")
    )


def dispatch_vs_model_input(
    spark: SparkSession,
    data_dir: str,
    *,
    scenarios: Scenarios = None,
    target_year: int = MODEL_TARGET_YEAR,
) -> DataFrame:
    """Check that each plant's dispatch stays within the availability in the model input."""
    study = StudyData(spark, data_dir, scenarios)
    prepared = model_input.to_model_input(study.plant_profiles(target_year))
    inputs = coalesce_if_small(
        materialize(prepared.select(*audit.PLANT_HOUR_KEYS, "unavailability"))
    )
    non_null_inputs = filter_not_null(inputs, "unavailability")
    series_keys = ["scenario", "plant_id"]
    results = audit.filter_by_matching_keys(
        study.table("plant_results"), non_null_inputs, ["plant_id"]
    )

    def check_regular_keys(df: DataFrame) -> DataFrame:
        return audit.dispatch_excess(df, audit.hourly_limits(non_null_inputs))

    def check_hot_keys(df: DataFrame) -> DataFrame:
        # Materialize first: Spark cannot split a skewed join key if the other side is a window.
        limits = materialize(
            audit.hourly_limits(
                audit.filter_by_matching_keys(non_null_inputs, df, series_keys)
            )
        )
        return audit.dispatch_excess(df, limits)

    return apply_by_group_size(results, series_keys, check_regular_keys, check_hot_keys)
