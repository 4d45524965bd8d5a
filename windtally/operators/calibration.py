"""Calibrate modelled profiles against measurements.

Spark aggregates the hourly rows into sufficient statistics per series or value, and each fit is
solved from those.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from windtally.functions.calendar import is_test_day
from windtally.functions.numbers import clamp, divide_if_positive
from windtally.functions.text import plain_number
from windtally.operators.actuals import MEASURED_SERIES_KEYS, MODELLED_SERIES_KEYS
from windtally.operators.similarity import hour_block, to_hour_matrix
from windtally.runtime.scratch import prepare_aggregate_lookup

_ENERGY_TOLERANCE = 1e-9
_GRADIENT_TOLERANCE = 1e-13

_ERROR_PRODUCTS_SCHEMA = pa.schema(
    {
        "tech": pa.string(),
        "series": pa.string(),
        "n_zones": pa.int32(),
        "n_points": pa.int64(),
        "products": pa.list_(pa.float64()),
    }
)


def fit_bias_correction(residuals: DataFrame) -> DataFrame:
    """Fit a linear regression of measured on modelled values per series, with held-out RMSE.

    The corrected RMSE is derived from the moments of the test set, so a single pass is enough.
    """
    is_test = is_test_day(F.col("hour_no"))
    x, y = (F.when(~is_test, F.col(name)) for name in ("modelled", "actual"))
    test_x, test_y = (F.when(is_test, F.col(name)) for name in ("modelled", "actual"))
    slope = F.when(F.min(x) < F.max(x), F.regr_slope(y, x))
    intercept = F.avg(y) - slope * F.avg(x)
    bias = intercept + slope * F.avg(test_x) - F.avg(test_y)
    error_variance = (
        slope**2 * F.var_pop(test_x)
        - 2 * slope * F.covar_pop(test_x, test_y)
        + F.var_pop(test_y)
    )
    return residuals.groupBy(*MEASURED_SERIES_KEYS).agg(
        F.count(x).alias("n_train"),
        F.count(test_x).alias("n_test"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        F.sqrt(F.avg((test_x - test_y) ** 2)).alias("rmse_before"),
        F.sqrt(bias**2 + F.abs(error_variance)).alias("rmse_after"),
    )


def fit_scale_factors(residuals: DataFrame) -> DataFrame:
    """Find the smallest factor per series that scales modelled output to the measured energy.

    Output is capped at 1, so energy is a concave piecewise-linear function of the factor, with one
    segment per output level. The solution is the largest factor at which any extrapolated segment
    meets the target. Profiles have four decimal places, so a series has at most 10,001 levels.
    """
    modelled, measured = (
        clamp(1 - F.col(name), 0.0, 1.0) for name in ("modelled", "actual")
    )
    output_levels = residuals.groupBy(
        *MEASURED_SERIES_KEYS, modelled.alias("output")
    ).agg(F.count("*").alias("n_hours"), F.sum(measured).alias("energy"))
    output = F.col("output")
    n_hours = F.col("n_hours")
    window = Window.partitionBy(*MEASURED_SERIES_KEYS)
    capped_hours = F.sum(n_hours).over(window) - F.sum(n_hours).over(
        window.orderBy(output)
    )
    uncapped_output = F.sum(n_hours * output).over(window.orderBy(output))
    factor = divide_if_positive(
        F.sum("energy").over(window) - capped_hours, uncapped_output
    )
    is_feasible = (
        F.sum("energy")
        <= F.sum(F.when(output > 0, n_hours).otherwise(0)) + _ENERGY_TOLERANCE
    )
    return (
        output_levels.withColumn("factor", factor)
        .groupBy(*MEASURED_SERIES_KEYS)
        .agg(
            F.sum(n_hours).alias("n_hours"),
            F.sum("energy").alias("target_energy"),
            F.when(is_feasible, F.greatest(F.max("factor"), F.lit(0.0))).alias(
                "scale_factor"
            ),
        )
    )


def fit_transfer_curve(residuals: DataFrame) -> DataFrame:
    """Fit an isotonic regression of measured ``b`` on modelled ``a`` for each technology.

    Hours are pre-aggregated by ``a`` (four decimal places), so a task only loads its curve's knots.
    """

    def fit(knots: pd.DataFrame) -> pd.DataFrame:
        knots = knots.sort_values("a")
        return knots.assign(
            b=_isotonic_regression(knots["b"].to_numpy(), knots["n_points"].to_numpy())
        )

    means = residuals.groupBy("tech", F.col("modelled").alias("a")).agg(
        F.count("*").alias("n_points"), F.avg("actual").alias("b")
    )
    return means.groupBy("tech").applyInPandas(fit, means.schema)


def to_curve_sheet(curve: DataFrame) -> DataFrame:
    """Convert a fitted curve to the schema of the ``transfer_curves`` table."""
    return curve.select(
        "tech",
        F.row_number()
        .over(Window.partitionBy("tech").orderBy(F.desc("a")))
        .alias("row_no"),
        plain_number(F.col("b")).alias("b_text"),
        plain_number(F.col("a")).alias("a_text"),
    )


def fit_blend_weights(actuals: DataFrame, zones: DataFrame) -> DataFrame:
    """Fit each measured series as a least-squares weighted blend of all zones of its technology.

    Weights are non-negative and sum to 1. Only hours where the series and every zone have a value
    are used. Each block of hours contributes a Gram matrix of the zones' errors, and the fit needs
    only the sum of these matrices.
    """
    candidates = zones.select("tech", *MODELLED_SERIES_KEYS).distinct()
    zone_list = F.sort_array(F.collect_list(F.struct(*MODELLED_SERIES_KEYS))).alias(
        "roster"
    )
    zones_by_tech = prepare_aggregate_lookup(candidates.groupBy("tech").agg(zone_list))

    def group_by_block(df: DataFrame, *series_keys: str) -> GroupedData:
        with_block = df.withColumn("block", hour_block())
        keys = ["tech", "scenario", "block"]
        return with_block.select(
            *keys, *series_keys, "hour_no", "unavailability"
        ).groupBy(*keys)

    block_products = (
        group_by_block(actuals, "series")
        .cogroup(group_by_block(zones, *MODELLED_SERIES_KEYS))
        .applyInArrow(_error_products, from_arrow_schema(_ERROR_PRODUCTS_SCHEMA))
    )
    # Drop blocks that are missing a zone entirely, since they have no complete hours.
    expected_zone_counts = zones_by_tech.select(
        "tech", F.size("roster").alias("n_zones")
    )
    weights = (
        block_products.join(expected_zone_counts, ["tech", "n_zones"])
        .select(
            *MEASURED_SERIES_KEYS,
            "n_points",
            F.posexplode("products").alias("cell", "product"),
        )
        .groupBy(*MEASURED_SERIES_KEYS, "cell")
        .agg(F.sum("n_points").alias("n_points"), F.sum("product").alias("product"))
        .groupBy(*MEASURED_SERIES_KEYS)
        .applyInPandas(
            _fit_weights,
            "tech string, series string, place int, n_points bigint, weight double, rmse double",
        )
    )
    zone_weights = weights.join(zones_by_tech, "tech").withColumn(
        "zone", F.get("roster", "place")
    )
    return zone_weights.select(
        *MEASURED_SERIES_KEYS, "zone.*", "n_points", "weight", "rmse"
    )


def _error_products(measured: pa.Table, modelled: pa.Table) -> pa.Table:
    rows = []
    if len(measured) and len(modelled):
        _, zone_matrix = to_hour_matrix(
            modelled, MODELLED_SERIES_KEYS, "unavailability"
        )
        series_keys, actual_matrix = to_hour_matrix(
            measured, MEASURED_SERIES_KEYS, "unavailability"
        )
        for series_key, actual in zip(series_keys.to_pylist(), actual_matrix):
            errors = zone_matrix - actual
            errors = errors[:, ~np.isnan(errors).any(axis=0)]
            if errors.size:
                sizes = dict(zip(("n_zones", "n_points"), errors.shape))
                rows.append(
                    {**series_key, **sizes, "products": (errors @ errors.T).ravel()}
                )
    return pa.Table.from_pylist(rows, _ERROR_PRODUCTS_SCHEMA)


def _fit_weights(cells: pd.DataFrame) -> pd.DataFrame:
    n_zones = math.isqrt(len(cells))
    cells = cells.sort_values("cell")
    gram_matrix = (
        (cells["product"] / cells["n_points"]).to_numpy().reshape(n_zones, n_zones)
    )
    weights = _solve_simplex_weights(gram_matrix)
    rmse = abs(weights @ gram_matrix @ weights) ** 0.5
    zone_rows = cells[[*MEASURED_SERIES_KEYS, "n_points"]].head(n_zones)
    return zone_rows.assign(place=range(n_zones), weight=weights, rmse=rmse)


def _solve_simplex_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Minimise ``w' P w`` for Gram matrix ``P`` over non-negative weights that sum to 1.

    Up to scaling, this is equivalent to minimising ``u' P u + (sum(u) - 1)^2`` over non-negative
    ``u``, which is solved with the Lawson-Hanson active-set method.
    """
    system = gram_matrix / (gram_matrix.diagonal().min() or 1.0) + 1.0
    weights = np.zeros(len(system))
    best_objective = math.inf
    # Each iteration lowers the objective until it converges to within double precision.
    while (
        objective := weights @ system @ weights - 2 * weights.sum()
    ) < best_objective:
        best_objective = objective
        neg_gradient = np.where(weights > 0, 0.0, 1.0 - system @ weights)
        if neg_gradient.max() <= _GRADIENT_TOLERANCE:
            break
        is_free = weights > 0
        is_free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(system))
            submatrix = system[np.ix_(is_free, is_free)]
            candidate[is_free] = np.linalg.lstsq(
                submatrix, np.ones(len(submatrix)), rcond=None
            )[0]
            blocking = np.flatnonzero(candidate < 0)
            if not len(blocking):
                break
            step_sizes = weights[blocking] / (weights[blocking] - candidate[blocking])
            weights += step_sizes.min() * (candidate - weights)
            is_free[blocking[step_sizes.argmin()]] = False
        weights = candidate
    return weights / weights.sum()


def _isotonic_regression(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a weighted non-decreasing sequence using the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(means, weights):
        total, length = mean * weight, 1
        while pools and pools[-1][0] / pools[-1][1] > total / weight:
            previous = pools.pop()
            total, weight, length = (
                total + previous[0],
                weight + previous[1],
                length + previous[2],
            )
        pools.append((total, weight, length))
    return np.repeat(
        [total / weight for total, weight, _ in pools], [n for _, _, n in pools]
    )
