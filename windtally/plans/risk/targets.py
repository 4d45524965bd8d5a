"""Sampling pools and lifetime distribution storage for risk targets (plants and fleets)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.operators import lifetime, profit
from windtally.operators.lifetime import SamplingConfig
from windtally.operators.tidy import status_counts, union_all
from windtally.runtime import files
from windtally.runtime.scratch import (
    broadcast_if_small,
    materialize,
    prepare_aggregate_lookup,
)
from windtally.sinks.tables import Spread, write_table
from windtally.sources.tables import read_table

TARGET_COLUMNS = ["kind", "target"]
TARGET_KEYS = {"plant": "plant_id", "fleet": "fleet"}

_DISTRIBUTION_KEY = [*TARGET_COLUMNS, "start_year"]
_DISTRIBUTION_SCHEMA = """
    kind string, target string, start_year int, run_no int, pool_size bigint,
    position int, total double, probability double
"""


@dataclass(frozen=True)
class TargetPools:
    """Yearly profits that lifetimes are sampled from, keyed by target kind."""

    pools: Mapping[str, DataFrame]

    @classmethod
    def of(cls, plant_profits: DataFrame, targets: DataFrame | None = None) -> Self:
        """Build the sampling pools for the given targets, or for all targets by default.

        A fleet includes all its plants, selected or not. ``plant_profits`` is scanned more than
        once, so it should be materialized.
        """
        pools = {
            "plant": plant_profits,
            "fleet": materialize(profit.fleet_profits(plant_profits)),
        }
        pools = {
            kind: pool.withColumns(_build_target_columns(kind))
            for kind, pool in pools.items()
        }
        if targets is None:
            return cls(pools)
        target_lookup = broadcast_if_small(targets)
        return cls(
            {
                kind: pool.join(target_lookup, TARGET_COLUMNS, "semi")
                for kind, pool in pools.items()
            }
        )

    def sizes(self) -> DataFrame:
        """Return the ``pool_size`` of each target with at least one profit row."""
        target_rows = union_all(
            *(pool.select(*TARGET_COLUMNS) for pool in self.pools.values())
        )
        return status_counts(target_rows, *TARGET_COLUMNS, name="pool_size")

    def distributions(self, sampling: SamplingConfig) -> DataFrame:
        """Return the empirical CDF of each target's lifetime totals, with a ``start_year`` column."""
        ecdfs = []
        for kind, pool in self.pools.items():
            key = TARGET_KEYS[kind]
            totals = lifetime.lifetime_totals(
                lifetime.bootstrap_draws(pool, key, sampling), key
            )
            ecdf = lifetime.ecdf(totals, key, sampling.n_paths)
            ecdfs.append(ecdf.withColumns(_build_target_columns(kind)).drop(key))
        return union_all(*ecdfs).withColumn("start_year", F.lit(sampling.start_year))


@dataclass(frozen=True)
class LifetimeStore:
    """A table of lifetime distributions, with one partition per target and start year.

    A run overwrites only the partitions it has a distribution for, without listing or reading any
    others. The run number is stored in the rows, so an interrupted run cannot leave it out of sync
    with the data.
    """

    spark: SparkSession
    path: str

    def is_filled(self) -> bool:
        """Return whether the initial load (``fill``) has completed."""
        return files.exists(self.spark, f"{self.path}/_FILLED")

    def fill(
        self, pools: TargetPools, sampling_configs: Sequence[SamplingConfig]
    ) -> None:
        """Write the initial load as run 1, then create the completion marker."""
        self.replace(pools, sampling_configs, run_no=1)
        files.touch(self.spark, f"{self.path}/_FILLED")

    def replace(
        self,
        pools: TargetPools,
        sampling_configs: Sequence[SamplingConfig],
        run_no: int,
    ) -> None:
        """Sample and upsert a distribution for each target and each config's start year."""
        ecdfs = union_all(*map(pools.distributions, sampling_configs)).withColumn(
            "run_no", F.lit(run_no)
        )
        output_df = ecdfs.join(prepare_aggregate_lookup(pools.sizes()), TARGET_COLUMNS)
        write_table(
            output_df,
            self.path,
            _DISTRIBUTION_KEY,
            ["position"],
            covering=False,
            spread=Spread.ONE_FILE,
        )

    def read(self) -> DataFrame:
        """Read all stored distributions."""
        return read_table(
            self.spark, self.path, _DISTRIBUTION_SCHEMA, _DISTRIBUTION_KEY
        )

    def summary(self) -> DataFrame:
        """Return each distribution's run number, pool size, path count and risk percentiles."""
        keys = [*_DISTRIBUTION_KEY, "run_no", "pool_size"]
        n_paths = F.count("total").alias("n_paths")
        return lifetime.risk_percentiles(self.read(), keys, "total", n_paths)


def _build_target_columns(kind: str) -> dict[str, Column]:
    return {"kind": F.lit(kind), "target": F.col(TARGET_KEYS[kind]).cast("string")}
