"""Clean measured unavailability and compare it with the modelled profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.labels import map_lookup, tech_code, zone_code
from windtally.functions.text import escape_csv_field, plain_number
from windtally.operators.profiles import ensemble_mean
from windtally.operators.tidy import filter_valid_hours, filter_not_null
from windtally.runtime.scratch import prepare_aggregate_lookup
from windtally.study import HOURS_PER_YEAR, MEASURED_SHEETS, ONSHORE_SERIES_MARKER

MEASURED_SERIES_KEYS = ["tech", "series"]
MODELLED_SERIES_KEYS = ["zone_name", "technology"]

ENSEMBLE_METRICS = (
    "actual_sum",
    "model_sum",
    "sum_diff",
    "actual_mean",
    "model_mean",
    "actual_variance",
    "model_variance",
)
SCENARIO_METRICS = (
    "model_sum",
    "actual_sum",
    "sum_diff",
    "model_variance",
    "actual_variance",
    "model_hours",
    "actual_hours",
    "hours_diff",
)

_COMPARISON_COLUMNS = ("scenario", "tech", "series", "code", "zone_name")
_MOMENTS = ("sum", "mean", "variance")


def clean_actuals(cells: DataFrame, hour: Column, value: Column) -> DataFrame:
    """Extract hourly rows of comparable series from sheet cells, with technology and zone code."""
    sheet, series = F.col("sheet"), F.col("series")
    measured = cells.filter(sheet.isin(*MEASURED_SHEETS)).select(
        "scenario",
        map_lookup(sheet, MEASURED_SHEETS).alias("tech"),
        "series",
        zone_code(series).alias("code"),
        hour.alias("hour_no"),
        value.alias("unavailability"),
    )
    is_comparable = (F.col("tech") != "wind_on") | series.contains(
        ONSHORE_SERIES_MARKER
    )
    return filter_valid_hours(measured).filter(is_comparable)


def match_series(actuals: DataFrame, zones: DataFrame) -> DataFrame:
    """Match each measured series to the zones of its technology whose name contains its code.

    If several zones match, the name that sorts last is flagged as ``chosen``. Exploding the short
    zone names into substrings turns the search into an equi-join and avoids a cross join.
    """
    name_end = F.length("zone_name") + 1
    substrings = (
        zones.select(*MODELLED_SERIES_KEYS)
        .distinct()
        .withColumn("start", F.explode(F.sequence(F.lit(1), name_end)))
        .withColumn(
            "length", F.explode(F.sequence(F.lit(0), name_end - F.col("start")))
        )
        .withColumn("code", F.substr("zone_name", "start", "length"))
        .filter(F.position("code", "zone_name") == F.col("start"))
        .withColumn("tech", tech_code(F.col("technology")))
    )
    series = actuals.select(*MEASURED_SERIES_KEYS).distinct()
    series_codes = series.select(
        "*", F.explode(F.array(zone_code(F.col("series")))).alias("code")
    )
    rank_window = Window.partitionBy(*MEASURED_SERIES_KEYS).orderBy(
        *map(F.desc, MODELLED_SERIES_KEYS)
    )
    is_chosen = F.row_number().over(rank_window) == 1
    return series_codes.join(substrings, ["tech", "code"]).select(
        *MEASURED_SERIES_KEYS, "code", *MODELLED_SERIES_KEYS, is_chosen.alias("chosen")
    )


def compare_to_scenario(actuals: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare each series' sum, mean and variance with its zone's in the same weather year."""
    model_moments = _aggregate_moments(
        zones, [*MODELLED_SERIES_KEYS, "scenario"], "unavailability", "model"
    )
    joined = _measured_moments(actuals, zones).join(
        model_moments, [*MODELLED_SERIES_KEYS, "scenario"]
    )
    metrics = [
        metric
        for moment in _MOMENTS
        for metric in (f"model_{moment}", f"actual_{moment}", _moment_diff(moment))
    ]
    return joined.select(*_COMPARISON_COLUMNS, *metrics)


def compare_to_ensemble(actuals: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare each series' sum, mean and variance with those of its zone's ensemble mean.

    The model variance is the variance of the hourly means across all scenarios.
    """
    model_moments = _aggregate_moments(
        ensemble_mean(zones), MODELLED_SERIES_KEYS, "mean_unavailability", "model"
    )
    return (
        _measured_moments(actuals, zones)
        .join(model_moments, MODELLED_SERIES_KEYS)
        .select(
            *_COMPARISON_COLUMNS,
            "model_sum",
            "actual_sum",
            _moment_diff("sum"),
            "model_mean",
            "actual_mean",
            "model_variance",
            "actual_variance",
        )
    )


def full_load_columns() -> dict[str, Column]:
    """Return expressions for full-load hours: hours per year minus total unavailability.

    A missing hour therefore counts as fully available.
    """
    return {
        "model_hours": HOURS_PER_YEAR - F.col("model_sum"),
        "actual_hours": HOURS_PER_YEAR - F.col("actual_sum"),
        "hours_diff": F.col("actual_sum") - F.col("model_sum"),
    }


def full_load_hours(comparison: DataFrame) -> DataFrame:
    """Convert a comparison to full-load hours."""
    hour_columns = full_load_columns()
    return comparison.withColumns(hour_columns).select(
        *_COMPARISON_COLUMNS, *hour_columns
    )


def hourly_residuals(actuals: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the modelled value, measured value and residual for every hour that has both."""
    join_keys = [*MODELLED_SERIES_KEYS, "scenario", "hour_no"]
    measured = actuals.withColumnRenamed("unavailability", "actual").join(
        prepare_aggregate_lookup(_best_matching_zones(actuals, zones).drop("code")),
        MEASURED_SERIES_KEYS,
    )
    modelled = zones.select(*join_keys, F.col("unavailability").alias("modelled"))
    residual = (F.col("modelled") - F.col("actual")).alias("residual")
    return filter_not_null(
        measured.join(modelled, join_keys), "modelled", "actual"
    ).select(
        "scenario",
        *MEASURED_SERIES_KEYS,
        "hour_no",
        "zone_name",
        "modelled",
        "actual",
        residual,
    )


def summary_matrix(comparison: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot a comparison into the cells of a metric-by-series report per scenario and tech."""
    column_window = Window.partitionBy("scenario", "tech").orderBy("code", "series")
    numbered = comparison.withColumn("column_no", F.row_number().over(column_window))
    metric_values = F.map_from_arrays(F.lit(list(metrics)), F.array(*metrics))
    cells = numbered.select(
        "*", F.posexplode(metric_values).alias("place", "metric", "figure")
    )
    metric_no = (F.col("place") + 1).alias("metric_no")
    return cells.select(
        "scenario", "tech", metric_no, "metric", "column_no", "code", "series", "figure"
    )


def matrix_to_csv_lines(matrix: DataFrame) -> DataFrame:
    """Format ``summary_matrix`` cells as numbered CSV lines with a header of series labels."""
    header = matrix.filter(F.col("metric_no") == 1).withColumns(
        {"metric_no": F.lit(0), "metric": F.lit("metric"), "text": F.col("series")}
    )
    fields = header.unionByName(
        matrix.withColumn("text", plain_number(F.col("figure")))
    )
    field = F.struct("column_no", escape_csv_field(F.col("text")).alias("text"))
    line = F.concat_ws(
        ",", F.max("metric"), F.sort_array(F.collect_list(field))["text"]
    )
    by_line = fields.groupBy(
        "scenario", "tech", (F.col("metric_no") + 1).alias("line_no")
    )
    return by_line.agg(line.alias("line_text"))


def _best_matching_zones(actuals: DataFrame, zones: DataFrame) -> DataFrame:
    return match_series(actuals, zones).filter("chosen").drop("chosen")


def _measured_moments(actuals: DataFrame, zones: DataFrame) -> DataFrame:
    moments = _aggregate_moments(
        actuals, ["scenario", *MEASURED_SERIES_KEYS], "unavailability", "actual"
    )
    return moments.join(_best_matching_zones(actuals, zones), MEASURED_SERIES_KEYS)


def _aggregate_moments(
    df: DataFrame, keys: Sequence[str], column: str, prefix: str
) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(column), F.lit(0.0)).alias(f"{prefix}_sum"),
        F.avg(column).alias(f"{prefix}_mean"),
        F.var_samp(column).alias(f"{prefix}_variance"),
    )


def _moment_diff(moment: str) -> Column:
    return (F.col(f"model_{moment}") - F.col(f"actual_{moment}")).alias(
        f"{moment}_diff"
    )
