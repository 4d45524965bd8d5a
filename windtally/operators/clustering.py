"""Find typical days in each zone's profile by running k-means over the days of all scenarios."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.functions.calendar import day_of_hour, hour_of_day
from windtally.operators.actuals import MODELLED_SERIES_KEYS
from windtally.operators.ordering import with_range_bucket, number_rows_by_block
from windtally.runtime.scratch import materialize, prepare_aggregate_lookup
from windtally.study import HOURS_PER_DAY

_MICRO_CLUSTERS_PER_SERIES = 1024
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TypicalDays:
    """Cluster assignments of complete days, and each cluster's ``mean_day`` and ``n_days``."""

    days: DataFrame
    clusters: DataFrame


def cluster_typical_days(
    zones: DataFrame,
    n_clusters: int,
    max_reassigned_fraction: float = 0.03,
    n_bundles: int = _MICRO_CLUSTERS_PER_SERIES,
) -> TypicalDays:
    """Cluster the complete days of all series at once.

    Clusters are initialised as equal-sized groups ordered by daily mean, and iterating can only
    improve on them. Iteration stops when at most ``max_reassigned_fraction`` of the days are closer
    to another centroid. To reduce passes over the data, k-means first runs on about ``n_bundles``
    micro-clusters of similar days per series.
    """
    days = materialize(_complete_days(zones))
    clusters = _fit_on_micro_clusters(days, n_clusters, n_bundles)
    nearest_cluster = F.array_min("options")["cluster_no"].alias("cluster_no")
    current_cluster = F.filter(
        "options", lambda candidate: candidate["cluster_no"] == F.col("cluster_no")
    )[0]
    needs_reassignment = (
        F.col("distance") > F.array_min("options.distance") + _TIE_TOLERANCE
    )
    # The loop terminates because every reassignment lowers the sum of squared distances.
    while True:
        assigned = materialize(
            _with_centroid_distances(days, clusters).select(
                *days.columns, nearest_cluster
            )
        )
        clusters = materialize(_compute_centroids(assigned, "cluster_no"))
        scored = _with_centroid_distances(assigned, clusters).withColumn(
            "distance", current_cluster["distance"]
        )
        if (
            scored.agg(F.avg(needs_reassignment.cast("int"))).first()[0] or 0
        ) <= max_reassigned_fraction:
            break
    return TypicalDays(scored.drop("hours", "options"), clusters)


def _complete_days(zones: DataFrame) -> DataFrame:
    value = F.col("unavailability")
    hourly_values = [
        F.max(F.when(F.col("clock_hour") == hour, value))
        for hour in range(HOURS_PER_DAY)
    ]
    return (
        zones.withColumn("clock_hour", hour_of_day(F.col("hour_no")))
        .groupBy(
            *MODELLED_SERIES_KEYS,
            "scenario",
            day_of_hour(F.col("hour_no")).alias("day_no")
        )
        .agg(F.array(*hourly_values).alias("hours"), F.count(value).alias("n_values"))
        .where(F.col("n_values") == HOURS_PER_DAY)
        .drop("n_values")
    )


def _compute_centroids(days: DataFrame, *group_keys: str) -> DataFrame:
    means = [F.avg(F.col("hours")[hour]) for hour in range(HOURS_PER_DAY)]
    return days.groupBy(*MODELLED_SERIES_KEYS, *group_keys).agg(
        F.count("*").alias("n_days"), F.array(*means).alias("mean_day")
    )


def _with_centroid_distances(days: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add an ``options`` array with the day's ``distance`` to each ``cluster_no`` of its series."""

    def distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "hours", centroid["mean_day"], lambda x, y: (x - y) * (x - y)
        )
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return F.struct(
            distance.alias("distance"), centroid["cluster_no"].alias("cluster_no")
        )

    centroids = clusters.groupBy(*MODELLED_SERIES_KEYS).agg(
        F.collect_list(F.struct("cluster_no", "mean_day")).alias("centres")
    )
    joined = days.join(prepare_aggregate_lookup(centroids), MODELLED_SERIES_KEYS)
    return joined.select(
        *days.columns, F.transform("centres", distance_to).alias("options")
    )


def _fit_on_micro_clusters(
    days: DataFrame, n_clusters: int, n_bundles: int
) -> DataFrame:
    daily_total = F.aggregate("hours", F.lit(0.0), lambda acc, x: acc + x)
    sort_keys = [F.col("total"), F.col("scenario"), F.col("day_no")]
    bucketed = with_range_bucket(
        days.withColumn("total", daily_total), MODELLED_SERIES_KEYS, sort_keys
    )
    ranked = number_rows_by_block(
        bucketed, MODELLED_SERIES_KEYS, sort_keys, F.col("band")
    )
    row_index = F.col("position") - 1
    n_days = F.col("group_size")
    # Split into equal-sized groups, with the remainder going to the first groups (as in ntile).
    base_size = F.floor(n_days / n_clusters)
    remainder = n_days % n_clusters
    cluster_index = F.greatest(
        row_index / (base_size + 1), F.try_divide(row_index - remainder, base_size)
    )
    assigned = ranked.withColumns(
        {
            "cluster_no": cluster_index.cast("int") + 1,
            "bundle": F.floor(row_index * n_bundles / n_days),
        }
    )
    schema = (
        "zone_name string, technology string, cluster_no int, mean_day array<double>"
    )
    micro_clusters = _compute_centroids(assigned, "cluster_no", "bundle")
    return micro_clusters.groupBy(*MODELLED_SERIES_KEYS).applyInPandas(
        _weighted_k_means, schema
    )


def _weighted_k_means(bundles: pd.DataFrame) -> pd.DataFrame:
    bundles = bundles.sort_values(["cluster_no", "bundle"])
    points = np.stack(bundles["mean_day"].tolist())
    weights = bundles["n_days"].to_numpy()
    assignments = bundles["cluster_no"].to_numpy()
    while True:
        cluster_ids = np.unique(assignments)
        membership = (assignments == cluster_ids[:, None]) * weights
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        needs_reassignment = sq_distances[membership.T > 0] > sq_distances.min(
            axis=1
        ) + _TIE_TOLERANCE * (1 + sq_distances.max())
        if not needs_reassignment.any():
            break
        assignments = np.where(
            needs_reassignment, cluster_ids[sq_distances.argmin(axis=1)], assignments
        )
    series_keys = bundles[MODELLED_SERIES_KEYS].head(len(cluster_ids))
    return series_keys.assign(cluster_no=cluster_ids, mean_day=list(centroids))
