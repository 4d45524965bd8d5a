"""Jobs for each step from the ``capacity_factors`` table to the market model's input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.functions.text import format_decimals, plain_number
from windtally.operators import curves, mapping, model_input, profiles
from windtally.plans.study_data import StudyData
from windtally.runtime.scratch import materialize
from windtally.sinks.exports import write_lines, write_model_input
from windtally.sinks.output import Output
from windtally.sinks.tables import requested
from windtally.sources.model_input import read_written_input
from windtally.sources.tables import PartitionScope
from windtally.study import MODEL_TARGET_YEAR, MODEL_VARIANT, Scenarios


def required_zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zone and technology pairs required for the mapped plants."""
    return mapping.required_pairs(StudyData(spark, data_dir).table("market_regions"))


def zone_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zones mapped to each region, with their order and weight."""
    return StudyData(spark, data_dir).zone_weights()


def transfer_curve_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned knots of the manually maintained shape A to shape B transfer curves."""
    return StudyData(spark, data_dir).knots()


def plant_registry(
    spark: SparkSession, data_dir: str, *, target_year: int = MODEL_TARGET_YEAR
) -> DataFrame:
    """Assign one profile name to each plant in the plant map and count duplicate entries."""
    return model_input.plant_registry(
        StudyData(spark, data_dir).table("plant_map"), target_year
    )


def zone_unavailability(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    target_year: int | None = None,
) -> DataFrame:
    """Convert capacity factors to hourly unavailability and write it partitioned by zone series."""
    zone_profiles = StudyData(spark, data_dir).zone_profiles(target_year)
    with Output(spark, out_dir) as out:
        return _write_series(out, "zone_profiles", zone_profiles, target_year)


def region_unavailability(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    target_year: int | None = None,
) -> DataFrame:
    """Blend zone profiles into market region profiles and write them partitioned by series.

    The ``incomplete_regions`` report lists skipped zones and failed regions.
    """
    study = StudyData(spark, data_dir)
    zone_profiles = study.zone_profiles(target_year)
    weights = study.zone_weights()
    status = profiles.build_status(zone_profiles, weights)
    mapped_rows = profiles.mapped_zone_rows(zone_profiles, weights)
    with Output(spark, out_dir) as out:
        out.report("incomplete_regions", profiles.incomplete_regions(status))
        region_profiles = study.region_profiles(target_year)
        return _write_series(
            out, "region_profiles", region_profiles, target_year, sized_by=mapped_rows
        )


def region_build_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region profile's status (blended, copied or failed) and its missing inputs."""
    study = StudyData(spark, data_dir)
    return profiles.build_status(study.zone_profiles(), study.zone_weights())


def shape_b_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    target_year: int | None = None,
    curves_dir: str | None = None,
) -> DataFrame:
    """Map regional wind profiles to shape B, pass solar through, and write one partition per series.

    ``curves_dir`` overrides the folder the transfer curves are read from, for example with the
    output of ``learned_transfer_curve``. The ``missing_shape_a`` report lists the wind series that
    the plant map references but that have no profile.
    """
    study = StudyData(spark, data_dir)
    plant_map = study.table("plant_map")
    knots = StudyData(spark, curves_dir or data_dir).knots()
    zone_profiles = study.zone_profiles(target_year)
    weights = study.zone_weights()
    status = profiles.build_status(zone_profiles, weights)
    mapped_rows = profiles.mapped_zone_rows(zone_profiles, weights)
    with Output(spark, out_dir) as out:
        out.report("missing_shape_a", curves.missing_shape_a(plant_map, status))
        shape_b_df = curves.shape_b(
            study.region_profiles(target_year), plant_map, knots
        )
        stored = _write_series(
            out, "shape_b_profiles", shape_b_df, target_year, sized_by=mapped_rows
        )
    return stored.drop("series_name")


def plant_model_input(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    target_year: int = MODEL_TARGET_YEAR,
    variant_id: int = MODEL_VARIANT,
) -> DataFrame:
    """Assign hourly unavailability to every plant and write one model input CSV file per scenario.

    Returns the rows read back from the written files.
    """
    plant_profiles = StudyData(spark, data_dir, scenarios).plant_profiles(target_year)
    model_input_df = model_input.to_model_input(plant_profiles, variant_id)
    with Output(spark, out_dir) as out:
        root = out.path("model_input")
        written = write_model_input(model_input_df, root, covering=requested(scenarios))
    return read_written_input(root, written)


def profile_coverage_gaps(
    spark: SparkSession, data_dir: str, *, target_year: int = MODEL_TARGET_YEAR
) -> DataFrame:
    """List the plants and scenarios that would have no profile, as a check before a model run."""
    study = StudyData(spark, data_dir)
    scenarios = study.table("capacity_factors").select("scenario").distinct()
    available_profiles = study.offered_profiles(target_year)
    return model_input.coverage_gaps(
        study.table("plant_map"), available_profiles, scenarios
    )


def ensemble_mean_profiles(
    spark: SparkSession, data_dir: str, *, scenarios: Scenarios = None
) -> DataFrame:
    """Average each zone's hourly unavailability over the weather scenarios."""
    return profiles.ensemble_mean(StudyData(spark, data_dir, scenarios).zone_profiles())


def wide_profile_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    scenarios: Scenarios = None,
    target_year: int | None = None,
    level: str = "region",
) -> DataFrame:
    """Write each profile as ``<series name>.csv`` with one column per scenario.

    ``level`` is ``zone``, ``region`` or ``shape_b``. Values are formatted to four decimals, except
    for shape B, which keeps the full precision of its curve. Returns the lines that were written.
    """
    study = StudyData(spark, data_dir, scenarios)
    value = F.col("unavailability")
    key_cols = profiles.REGION_SERIES_KEYS
    formatted_value = format_decimals(value, profiles.DECIMALS)
    if level == "zone":
        series = study.zone_profiles(target_year)
        key_cols = profiles.ZONE_SERIES_KEYS
    elif level == "region":
        series = study.region_profiles(target_year)
    elif level == "shape_b":
        region_profiles = study.region_profiles(target_year)
        formatted_value = plain_number(value)
        series = curves.shape_b(
            region_profiles, study.table("plant_map"), study.knots()
        )
    else:
        raise ValueError(f"unknown level {level!r}; choose from zone, region, shape_b")
    lines = materialize(
        profiles.to_wide_csv_lines(materialize(series), key_cols, formatted_value)
    )
    with Output(spark, out_dir) as out:
        root = out.path(f"wide_{level}_profiles")
        partition_cols = ["technology", "series_name"]
        write_lines(
            lines,
            root,
            partition_cols,
            "{series_name}",
            covering=_target_year_scope(target_year),
        )
    return lines


def _write_series(
    out: Output,
    name: str,
    df: DataFrame,
    target_year: int | None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    write_options = {"covering": _target_year_scope(target_year), "sized_by": sized_by}
    return out.table(
        name, df, ["series_name"], profiles.SCENARIO_HOUR_KEYS, **write_options
    )


def _target_year_scope(target_year: int | None) -> PartitionScope:
    """Return the overwrite scope: all series whose name has the target year as its first number."""
    if target_year is None:
        return True
    return F.regexp_extract("series_name", r"_(-?[0-9]+)_", 1) == str(target_year)
