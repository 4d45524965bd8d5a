"""Similarity measures for the hourly series of zones, regions and weather scenarios.

A pairwise self-join would multiply the hourly rows. Instead, Spark partitions the data into
matrices of bounded size, and NumPy compares the series of each matrix within a single task.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.calendar import day_of_hour
from windtally.functions.numbers import clamp, divide_if_positive
from windtally.operators.actuals import MODELLED_SERIES_KEYS
from windtally.operators.profiles import DECIMALS
from windtally.operators.tidy import filter_valid_hours, filter_not_null
from windtally.runtime.scratch import broadcast_if_small, materialize
from windtally.study import HOURS_PER_YEAR

_HOURS_PER_BLOCK = 2200
_SCENARIOS_PER_TILE = 2048
_VALUES_PER_TILE = 8 << 20
_TIE_TOLERANCE = 1e-9

_ZONE_PAIR_KEYS = ["zone_a", "technology_a", "zone_b", "technology_b"]
_PAIR_SUM_COLUMNS = ["n", "sum_a", "sum_b", "squares_a", "squares_b", "products"]


def hour_block() -> Column:
    """Return the index of the block (roughly a quarter of a year) that contains ``hour_no``."""
    return F.floor(F.col("hour_no") / _HOURS_PER_BLOCK)


def to_hour_matrix(
    table: pa.Table,
    series_keys: Sequence[str],
    value_col: str,
    n_hours: int = _HOURS_PER_BLOCK,
) -> tuple[pa.Table, np.ndarray]:
    """Pivot a block of hours into sorted keys and a series-by-hour matrix, NaN where missing."""
    by_series = table.group_by(series_keys, use_threads=False)
    collected = by_series.aggregate([("hour_no", "list"), (value_col, "list")])
    collected = collected.sort_by([(name, "ascending") for name in series_keys])
    hours, values = (
        collected[f"{name}_list"].combine_chunks() for name in ("hour_no", value_col)
    )
    matrix = np.full((len(collected), n_hours), np.nan)
    indices = (
        hours.value_parent_indices().to_numpy(),
        hours.flatten().to_numpy() % n_hours,
    )
    matrix[indices] = values.flatten().to_numpy(zero_copy_only=False)
    return collected.select(series_keys), matrix


def profile_correlation(zones: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of zone series over shared non-null hours."""
    # Scale to whole numbers so that sums are exact and constant series are detected reliably.
    units = F.rint(F.col("unavailability") * 10**DECIMALS).alias("units")
    schema = ", ".join(
        [f"{c} string" for c in _ZONE_PAIR_KEYS]
        + [f"{c} double" for c in _PAIR_SUM_COLUMNS]
    )
    block_sums = (
        zones.select(
            "scenario",
            hour_block().alias("block"),
            *MODELLED_SERIES_KEYS,
            "hour_no",
            units,
        )
        .groupBy("scenario", "block")
        .applyInArrow(_pair_sums, schema)
    )

    def has_variance(side: str) -> Column:
        mean = F.col(f"sum_{side}") / F.col("n")
        squared_deviations = F.col(f"squares_{side}") - F.col(f"sum_{side}") * mean
        return (F.max(squared_deviations) > 0.25) | (F.min(mean) < F.max(mean))

    def centred_sum(product_col: str, left: str, right: str) -> Column:
        return F.sum(product_col) - F.sum(f"sum_{left}") * F.sum(
            f"sum_{right}"
        ) / F.sum("n")

    denominator = F.sqrt(
        F.abs(centred_sum("squares_a", "a", "a") * centred_sum("squares_b", "b", "b"))
    )
    coefficient = clamp(
        divide_if_positive(centred_sum("products", "a", "b"), denominator), -1.0, 1.0
    )
    pairs = block_sums.groupBy(*_ZONE_PAIR_KEYS).agg(
        F.sum("n").cast("bigint").alias("n_points"),
        F.when(has_variance("a") & has_variance("b"), coefficient).alias("correlation"),
    )
    return pairs.where(F.col("n_points") >= 2)


def find_price_coupling_groups(region_results: DataFrame) -> DataFrame:
    """Find the connected components of price-coupled regions per scenario and year.

    Two regions are linked if their minimum prices are equal in at least half of their shared hours.
    Duplicates are aggregated first, so a task gets one price per region and hour of a single year.
    """
    year_keys = ["scenario", "model_year"]
    valid = filter_not_null(
        filter_valid_hours(region_results), "region_id", "model_year", "price"
    )
    prices = valid.groupBy(*year_keys, "region_id", "hour_no").agg(
        F.min("price").alias("price")
    )
    schema = "scenario string, model_year int, region_id bigint, group_id bigint, group_size bigint"
    return prices.groupBy(*year_keys).applyInArrow(_connected_components, schema)


def select_representative_scenarios(
    zones: DataFrame, n_medoids: int, tile_size: int = _SCENARIOS_PER_TILE
) -> DataFrame:
    """Greedily select medoid scenarios to minimise the total distance to the nearest medoid.

    Distance is the root mean square difference of the daily means of all zone series. Totals and
    distances within 1e-9 of the minimum count as ties, which are broken by the smallest label.
    """
    distances = _pairwise_distances(zones, tile_size)
    medoids: list[str] = []
    while (
        len(medoids) < n_medoids
        and (medoid := _select_next_medoid(distances, medoids)) is not None
    ):
        medoids.append(medoid)

    pairs = F.inline(F.arrays_zip("scenarios", "distances")).alias(
        "scenario", "distance"
    )
    medoid_distances = distances.where(F.col("candidate").isin(medoids)).select(
        "candidate", pairs
    )
    options = F.sort_array(F.collect_list(F.struct("candidate", "distance")))
    scenario = F.col("scenario")
    nearest = F.filter(
        "options",
        lambda option: F.when(
            scenario.isin(medoids), option["candidate"] == scenario
        ).otherwise(
            option["distance"] <= F.array_min("options.distance") + _TIE_TOLERANCE
        ),
    )[0]
    pick_no = F.array_position(F.lit(medoids).cast("array<string>"), scenario).cast(
        "int"
    )
    return (
        medoid_distances.groupBy("scenario")
        .agg(options.alias("options"))
        .select(
            "scenario",
            F.nullifzero(pick_no).alias("pick_no"),
            nearest["candidate"].alias("representative"),
            nearest["distance"].alias("distance"),
        )
    )


def _pair_sums(block: pa.Table) -> pa.Table:
    zones, matrix = to_hour_matrix(block, MODELLED_SERIES_KEYS, "units")
    mask = 1.0 - np.isnan(matrix)
    values = np.nan_to_num(matrix)
    counts = mask @ mask.T
    sums = values @ mask.T
    squares = values**2 @ mask.T
    a, b = np.nonzero(np.triu(counts, 1))
    key_columns = zones.take(a).columns + zones.take(b).columns
    sum_columns = [
        m[a, b] for m in (counts, sums, sums.T, squares, squares.T, values @ values.T)
    ]
    return pa.table(key_columns + sum_columns, _ZONE_PAIR_KEYS + _PAIR_SUM_COLUMNS)


def _connected_components(year: pa.Table) -> pa.Table:
    series_keys = ["scenario", "model_year", "region_id"]
    regions, prices = to_hour_matrix(year, series_keys, "price", HOURS_PER_YEAR)
    roots = np.full(len(regions), -1)
    for root in range(len(regions)):
        if roots[root] >= 0:
            continue
        roots[root], frontier = root, [root]
        while frontier:
            unvisited = np.flatnonzero(roots < 0)
            diffs = prices[unvisited] - prices[frontier.pop()]
            n_equal = (diffs == 0).sum(axis=1)
            n_shared = (~np.isnan(diffs)).sum(axis=1)
            neighbours = unvisited[(n_shared > 0) & (2 * n_equal >= n_shared)]
            roots[neighbours] = root
            frontier.extend(neighbours)
    grouped = regions.append_column("group_id", regions["region_id"].take(roots))
    return grouped.append_column("group_size", pa.array(np.bincount(roots)[roots]))


def _pairwise_distances(zones: DataFrame, tile_size: int) -> DataFrame:
    """Compute the ``distances`` from each ``candidate`` to the ``scenarios`` of each ``tile``.

    Exact selection needs all pairwise distances. Tiling keeps the work per task independent of the
    number of scenarios, and the result is materialized once for reuse in every iteration.
    """
    day_keys = [*MODELLED_SERIES_KEYS, day_of_hour(F.col("hour_no")).alias("day_no")]
    daily = zones.groupBy("scenario", *day_keys).agg(
        F.avg("unavailability").alias("mean")
    )
    daily = materialize(filter_not_null(daily, "mean"))
    # Zone and day counts do not grow with the study, so a single-partition window is safe.
    feature_keys = [*MODELLED_SERIES_KEYS, "day_no"]
    position = F.row_number().over(Window.orderBy(*feature_keys)) - 1
    feature_index = materialize(
        daily.select(*feature_keys).distinct().withColumn("place", position)
    )
    n_features = feature_index.count()

    def to_dense_vector(pdf: pd.DataFrame) -> pd.DataFrame:
        vector = np.full(n_features, np.nan)
        vector[pdf["place"]] = pdf["mean"]
        return pdf[["scenario"]].head(1).assign(vector=[vector.tobytes()])

    by_scenario = (
        daily.join(broadcast_if_small(feature_index), feature_keys)
        .drop(*feature_keys)
        .groupBy("scenario")
    )
    vectors = materialize(
        by_scenario.applyInPandas(to_dense_vector, "scenario string, vector binary")
    )
    tile_size = min(tile_size, _VALUES_PER_TILE // (n_features + 1) + 1)
    n_tiles = max(1, math.ceil(vectors.count() / tile_size))
    tile_id = F.pmod(F.hash("scenario"), n_tiles)
    all_tile_ids = F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))
    candidates = vectors.select(
        "*", tile_id.alias("candidate_tile"), all_tile_ids.alias("tile")
    )
    members = vectors.select(
        "*", all_tile_ids.alias("candidate_tile"), tile_id.alias("tile")
    )
    tile_keys = ["candidate_tile", "tile"]
    tiles = candidates.groupBy(*tile_keys).cogroup(members.groupBy(*tile_keys))
    schema = (
        "candidate string, tile int, scenarios array<string>, distances array<double>"
    )
    return materialize(tiles.applyInPandas(_tile_distances, schema))


def _tile_distances(candidates: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    rows = []
    if len(candidates) and len(members):
        left, right = (
            np.stack(list(map(np.frombuffer, pdf["vector"])))
            for pdf in (candidates, members)
        )
        tile = members["tile"].iloc[0]
        labels = members["scenario"].tolist()
        distances = zip(candidates["scenario"], _pairwise_rms_distances(left, right))
        rows = [(candidate, tile, labels, row) for candidate, row in distances]
    return pd.DataFrame(rows, columns=["candidate", "tile", "scenarios", "distances"])


def _pairwise_rms_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the RMS distance of each left/right row pair over shared values, or 1 if none."""
    left_mask = 1.0 - np.isnan(left)
    right_mask = 1.0 - np.isnan(right)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    n_shared = left_mask @ right_mask.T
    squared_norms = x**2 @ right_mask.T + left_mask @ (y**2).T
    squared_distances = squared_norms - 2 * x @ y.T
    # Nearly equal rows suffer catastrophic cancellation, so recompute those few pairs directly.
    for a, b in zip(*np.nonzero(squared_distances < 1e-4 * squared_norms)):
        squared_distances[a, b] = np.nansum((left[a] - right[b]) ** 2)
    return np.where(
        n_shared > 0, np.sqrt(squared_distances / np.maximum(n_shared, 1)), 1.0
    )


def _select_next_medoid(distances: DataFrame, medoids: list[str]) -> str | None:
    """Return the unselected scenario that minimises the total distance to the nearest medoid."""

    def elementwise_min(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda x, y: F.least(x, y))

    candidates = distances.where(~F.col("candidate").isin(medoids))
    if medoids:
        current_min = F.aggregate(
            F.collect_list("distances"),
            F.array().cast("array<double>"),
            elementwise_min,
        )
        selected = distances.where(F.col("candidate").isin(medoids))
        candidates = candidates.join(
            selected.groupBy("tile").agg(current_min.alias("so_far")), "tile"
        )
        candidates = candidates.withColumn(
            "distances", elementwise_min(F.col("distances"), F.col("so_far"))
        )
    tile_cost = F.aggregate(
        "distances", F.lit(0.0), lambda acc, distance: acc + distance
    )
    costs = candidates.groupBy("candidate").agg(F.sum(tile_cost).alias("cost"))
    best = costs.where(
        F.col("cost") <= costs.agg(F.min("cost")).scalar() + _TIE_TOLERANCE
    )
    return best.agg(F.min("candidate")).first()[0]
