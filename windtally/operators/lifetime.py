"""Lifetime earnings under weather uncertainty, estimated by bootstrapping yearly profits.

The sampling pool of a plant or fleet is its yearly profits across all scenarios and years. A path
consists of one independent draw from that pool for the start year and for each of the following
``life_time`` years. Null profits stay in the pool and count as zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.numbers import present_value
from windtally.operators.ordering import number_rows_by_block
from windtally.operators.profit import to_tenths
from windtally.runtime.scratch import broadcast_if_small
from windtally.study import LIFE_TIME, N_PATHS, START_YEARS

_POOL_BLOCKS = 256


@dataclass(frozen=True)
class SamplingConfig:
    """Bootstrap settings. The same settings and pool always produce the same draws."""

    start_year: int = START_YEARS[0]
    life_time: int = LIFE_TIME
    n_paths: int = N_PATHS
    seed: int = 0

    def __post_init__(self):
        if self.n_paths < 1 or self.life_time < 0:
            raise ValueError(
                "sampling needs at least one path and a life time of 0 or more"
            )

    @property
    def years(self) -> range:
        """The calendar years of a lifetime."""
        return range(self.start_year, self.start_year + self.life_time + 1)


def bootstrap_draws(pool: DataFrame, key: str, sampling: SamplingConfig) -> DataFrame:
    """Sample one ``profit_per_kw`` per ``key``, ``path_id`` and ``year``, with replacement.

    Each draw hashes the seed, key, path and year to a row number in the pool, so the result is
    independent of partitioning and task retries. The pool is scanned more than once, so it should
    be materialized.
    """
    scenario_year_cols = [F.col("scenario"), F.col("model_year")]
    block = F.pmod(F.xxhash64(*scenario_year_cols), _POOL_BLOCKS)
    pool_rows = pool.select(key, *scenario_year_cols, "profit_per_kw")
    numbered = number_rows_by_block(
        pool_rows, [key], [*scenario_year_cols, F.col("profit_per_kw")], block
    )

    # Repartition explicitly: a few rows explode into millions, which Spark cannot infer from input size.
    n_partitions = pool.sparkSession.sparkContext.defaultParallelism
    years = F.sequence(F.lit(sampling.years[0]), F.lit(sampling.years[-1]))
    draw_hash = F.xxhash64(F.lit(sampling.seed), key, "path_id", "year")
    draws = (
        pool_rows.groupBy(key)
        .agg(F.count("*").alias("pool_size"))
        .withColumn("path_id", F.explode(F.sequence(F.lit(1), F.lit(sampling.n_paths))))
        .repartition(n_partitions, key, "path_id")
        .withColumn("year", F.explode(years))
        .withColumn("position", F.pmod(draw_hash, "pool_size") + 1)
    )
    profits = broadcast_if_small(numbered.select(key, "position", "profit_per_kw"))
    return draws.join(profits, [key, "position"]).select(
        key, "path_id", "year", "profit_per_kw"
    )


def lifetime_totals(draws: DataFrame, key: str) -> DataFrame:
    """Return the undiscounted ``total`` of each path."""
    return draws.groupBy(key, "path_id").agg(_undiscounted_total())


def lifetime_paths(draws: DataFrame, key: str, sampling: SamplingConfig) -> DataFrame:
    """Return each path's ``profits`` as an array ordered by year, with their ``total``."""
    yearly_profits = [
        F.max(F.when(F.col("year") == y, F.col("profit_per_kw")))
        for y in sampling.years
    ]
    return draws.groupBy(key, "path_id").agg(
        F.array(*yearly_profits).alias("profits"), _undiscounted_total()
    )


def discounted_lifetime_totals(
    draws: DataFrame, key: str, start_year: int, rate: float
) -> DataFrame:
    """Return the ``total`` of each path with every year discounted to the start year."""
    discounted = present_value(F.col("profit_per_kw"), F.col("year"), start_year, rate)
    return draws.groupBy(key, "path_id").agg(
        F.coalesce(F.sum(discounted), F.lit(0.0)).alias("total")
    )


def ecdf(totals: DataFrame, key: str, n_paths: int) -> DataFrame:
    """Rank each key's ``n_paths`` totals in ascending order and add their cumulative probability."""
    position = F.row_number().over(Window.partitionBy(key).orderBy("total"))
    ranked = totals.select(key, position.alias("position"), "total")
    return ranked.withColumn("probability", F.col("position") / n_paths)


def npv_risk(
    pool: DataFrame, key: str, sampling: SamplingConfig, rate: float
) -> DataFrame:
    """Compute the exact expected lifetime NPV and its sampled 5th, 50th and 95th percentiles."""
    annuity_factor = sum((1 + rate) ** -age for age in range(sampling.life_time + 1))
    expected = pool.groupBy(key).agg(
        F.count("*").alias("pool_size"),
        (F.avg(F.coalesce("profit_per_kw", F.lit(0.0))) * annuity_factor).alias(
            "expected_npv"
        ),
    )
    npvs = discounted_lifetime_totals(
        bootstrap_draws(pool, key, sampling), key, sampling.start_year, rate
    )
    return expected.join(
        risk_percentiles(ecdf(npvs, key, sampling.n_paths), [key], "npv"), key
    )


def risk_percentiles(
    ecdf_df: DataFrame, keys: Sequence[str], prefix: str, *extra_aggs: Column
) -> DataFrame:
    """Return ``extra_aggs`` and the smallest totals at which each ``ecdf`` reaches 5%, 50% and 95%."""
    percentiles = [
        F.min(F.when(F.col("probability") >= percent / 100, F.col("total"))).alias(
            f"{prefix}_p{percent:02d}"
        )
        for percent in (5, 50, 95)
    ]
    return ecdf_df.groupBy(*keys).agg(*extra_aggs, *percentiles)


def _undiscounted_total() -> Column:
    total = F.coalesce(F.sum(to_tenths(F.col("profit_per_kw"))), F.lit(0.0)) / 10
    return total.alias("total")
