"""Jobs that read the ``actual_vectors`` and ``capacity_factors`` tables.

``tech`` limits a job to ``pv``, ``wind_on`` or ``wind_off``. ``target_year`` selects the modelled
profiles to compare against.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.operators import actuals, calibration
from windtally.plans.study_data import StudyData
from windtally.runtime.scratch import materialize
from windtally.sinks.exports import write_lines
from windtally.sinks.output import Output
from windtally.study import MEASURED_SHEETS, MEASURED_TARGET_YEAR, WIND_TECHS

_MEASURED_TECHS = tuple(MEASURED_SHEETS.values())
_SUMMARY_WRITE_OPTIONS = {"order_by": ["scenario", "code", "series"], "fmt": "csv"}


def clean_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly numeric values of the comparable measured series, with their zone codes."""
    return StudyData(spark, data_dir).actuals()


def actuals_series_matches(
    spark: SparkSession, data_dir: str, *, target_year: int = MEASURED_TARGET_YEAR
) -> DataFrame:
    """List the candidate modelled zones for each measured series and flag the selected match."""
    return actuals.match_series(*_load_actuals_and_zones(spark, data_dir, target_year))


def actuals_vs_scenario(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tech: str | None = None,
    target_year: int = MEASURED_TARGET_YEAR,
) -> DataFrame:
    """Compare each measured series with its zone's profile for the same weather year.

    Summaries of unavailability and of full-load hours are written as CSV per technology.
    """
    inputs = _load_actuals_and_zones(spark, data_dir, target_year, _resolve_techs(tech))
    comparison = materialize(actuals.compare_to_scenario(*inputs))
    with Output(spark, out_dir) as out:
        _write_summary(out, "unavailability_summary", comparison, tech)
        _write_summary(
            out, "full_load_hour_summary", actuals.full_load_hours(comparison), tech
        )
    return comparison


def actuals_vs_ensemble(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tech: str | None = None,
    target_year: int = MEASURED_TARGET_YEAR,
) -> DataFrame:
    """Compare each measured series with its zone's mean profile over all weather scenarios.

    The summary is written as CSV per technology.
    """
    inputs = _load_actuals_and_zones(spark, data_dir, target_year, _resolve_techs(tech))
    comparison = materialize(actuals.compare_to_ensemble(*inputs))
    with Output(spark, out_dir) as out:
        _write_summary(out, "ensemble_summary", comparison, tech)
    return comparison


def full_load_hours(
    spark: SparkSession, data_dir: str, *, target_year: int = MEASURED_TARGET_YEAR
) -> DataFrame:
    """Compare modelled and measured full-load hours for each measured series."""
    comparison = actuals.compare_to_scenario(
        *_load_actuals_and_zones(spark, data_dir, target_year)
    )
    return actuals.full_load_hours(comparison)


def comparison_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tech: str | None = None,
    target_year: int = MEASURED_TARGET_YEAR,
) -> DataFrame:
    """Write the ensemble comparison as report sheets: one row per metric, one column per series.

    Returns the cells of the sheets.
    """
    inputs = _load_actuals_and_zones(spark, data_dir, target_year, _resolve_techs(tech))
    cells = actuals.summary_matrix(
        actuals.compare_to_ensemble(*inputs), actuals.ENSEMBLE_METRICS
    )
    return _write_sheets(cells, out_dir, "ensemble_matrices", tech)


def scenario_comparison_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tech: str | None = None,
    target_year: int = MEASURED_TARGET_YEAR,
) -> DataFrame:
    """Write the per-weather-year comparison as report sheets, including full-load hours."""
    inputs = _load_actuals_and_zones(spark, data_dir, target_year, _resolve_techs(tech))
    comparison = actuals.compare_to_scenario(*inputs).withColumns(
        actuals.full_load_columns()
    )
    cells = actuals.summary_matrix(comparison, actuals.SCENARIO_METRICS)
    return _write_sheets(cells, out_dir, "scenario_matrices", tech)


def actuals_hourly_residuals(
    spark: SparkSession, data_dir: str, *, target_year: int = MEASURED_TARGET_YEAR
) -> DataFrame:
    """Join measured and modelled unavailability by hour."""
    return actuals.hourly_residuals(
        *_load_actuals_and_zones(spark, data_dir, target_year)
    )


def profile_bias_correction(
    spark: SparkSession, data_dir: str, *, target_year: int = MEASURED_TARGET_YEAR
) -> DataFrame:
    """Fit a linear bias correction for each modelled profile and evaluate it on every fifth day."""
    residuals = actuals_hourly_residuals(spark, data_dir, target_year=target_year)
    return calibration.fit_bias_correction(residuals)


def profile_scaling_to_actuals(
    spark: SparkSession, data_dir: str, *, target_year: int = MEASURED_TARGET_YEAR
) -> DataFrame:
    """Fit the scale factor that makes each modelled profile match the measured energy."""
    residuals = actuals_hourly_residuals(spark, data_dir, target_year=target_year)
    return calibration.fit_scale_factors(residuals)


def blend_weight_calibration(
    spark: SparkSession, data_dir: str, *, target_year: int = MEASURED_TARGET_YEAR
) -> DataFrame:
    """Fit zone blend weights for each measured series, to validate manual weights and matches."""
    return calibration.fit_blend_weights(
        *_load_actuals_and_zones(spark, data_dir, target_year)
    )


def learned_transfer_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    target_year: int = MEASURED_TARGET_YEAR,
) -> DataFrame:
    """Fit transfer curves from modelled to measured wind, as an alternative to the manual ones.

    To use them, pass ``out_dir`` to ``shape_b_profiles`` as its ``curves_dir``.
    """
    residuals = actuals.hourly_residuals(
        *_load_actuals_and_zones(spark, data_dir, target_year, WIND_TECHS)
    )
    curve = materialize(calibration.fit_transfer_curve(residuals))
    with Output(spark, out_dir) as out:
        sheet = calibration.to_curve_sheet(curve)
        out.side_table("transfer_curves.parquet", sheet, ["tech"], covering=True)
    return curve


def _write_summary(out: Output, name: str, df: DataFrame, tech: str | None) -> None:
    partition_scope = {"tech": _resolve_techs(tech)}
    out.side_table(
        name, df, ["tech"], covering=partition_scope, **_SUMMARY_WRITE_OPTIONS
    )


def _write_sheets(
    cells: DataFrame, out_dir: str | None, name: str, tech: str | None
) -> DataFrame:
    cells = materialize(cells)
    with Output(cells.sparkSession, out_dir) as out:
        lines = actuals.matrix_to_csv_lines(cells)
        partition_scope = {"tech": _resolve_techs(tech)}
        write_lines(
            lines,
            out.path(name),
            ["scenario", "tech"],
            "summary_{tech}",
            covering=partition_scope,
        )
    return cells


def _resolve_techs(tech: str | None) -> Sequence[str]:
    if tech is None:
        return _MEASURED_TECHS
    if tech not in _MEASURED_TECHS:
        raise ValueError(
            f"unknown technology {tech!r}; choose from {', '.join(_MEASURED_TECHS)}"
        )
    return [tech]


def _load_actuals_and_zones(
    spark: SparkSession,
    data_dir: str,
    target_year: int,
    techs: Sequence[str] = _MEASURED_TECHS,
) -> tuple[DataFrame, DataFrame]:
    """Load the measurements and modelled zone profiles for the given technologies."""
    study = StudyData(spark, data_dir)
    tech_filter = F.col("tech").isin(*techs)
    return study.actuals().filter(tech_filter), study.zone_profiles(target_year).filter(
        tech_filter
    )
