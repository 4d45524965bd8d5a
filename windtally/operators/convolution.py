"""Compute the exact distribution of lifetime earnings by convolving a profit pool with itself.

Profits are expressed as integer offsets from their minimum, in units of the offsets' greatest
common divisor. If the support of the total fits in memory, one task convolves the pool, skipping
the gaps left by outliers. Otherwise the support is split into blocks and the Fourier transform is
distributed with one task per block.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windtally.operators.ordering import count_values
from windtally.operators.profit import to_tenths
from windtally.runtime.scratch import materialize

OUTCOMES_PER_TASK = 1 << 21

_PERCENTS = np.arange(1, 100)
_QUANTILE_LEVELS = _PERCENTS / 100 - 1e-9
_SEGMENT_GAP = 1 << 14

# A sparse integer distribution, stored as (start value, consecutive probabilities) segments.
_Distribution = list[tuple[int, np.ndarray]]


class _SupportTooLargeError(Exception):
    """Raised when the support of a pool's total is too large for a single task."""


def exact_lifetime_percentiles(
    pool: DataFrame, key: str, n_draws: int, outcomes_per_task: int = OUTCOMES_PER_TASK
) -> DataFrame:
    """Compute percentiles 1 to 99 of the sum of ``n_draws`` draws per pool, without sampling."""

    def convolve_in_memory(counts: pd.DataFrame) -> pd.DataFrame:
        values = counts["value"].to_numpy(np.int64)
        min_value = int(values.min())
        step = int(np.gcd.reduce(values - min_value)) or 1
        values = (values - min_value) // step
        probs = counts["ties"].to_numpy() / counts["ties"].sum()
        row = {key: counts[key].iloc[0], "least": min_value, "step": step}
        try:
            row["reached"] = _percentiles(values, probs, n_draws, 4 * outcomes_per_task)
        except _SupportTooLargeError:
            row |= {"values": values, "shares": probs}
        return pd.DataFrame([dict.fromkeys(("reached", "values", "shares")) | row])

    values = pool.withColumn(
        "value", F.coalesce(to_tenths(F.col("profit_per_kw")), F.lit(0.0))
    )
    n_partitions = pool.sparkSession.sparkContext.defaultParallelism
    base_schema = f"{key} {dict(pool.dtypes)[key]}, least bigint, step bigint"
    counts = (
        count_values(values, [key], "value").repartition(n_partitions, key).groupBy(key)
    )
    schema = f"{base_schema}, reached array<bigint>, values array<bigint>, shares array<double>"
    pools = materialize(counts.applyInPandas(convolve_in_memory, schema))
    percentiles = pools.select(
        key, "least", "step", F.posexplode("reached").alias("level", "steps")
    )
    if not (oversized := pools.where(F.isnull("reached")).drop("reached")).isEmpty():
        block_percentiles = _percentiles_in_blocks(
            oversized, key, n_draws, outcomes_per_task
        )
        percentiles = percentiles.unionByName(
            block_percentiles.join(oversized.select(key, "least", "step"), key)
        )
    total = (F.col("least") * n_draws + F.col("steps") * F.col("step")) / 10
    return percentiles.select(
        key, (F.col("level") + 1).alias("percent"), total.alias("total")
    )


def _percentiles_in_blocks(
    pools: DataFrame, key: str, n_draws: int, block_size: int
) -> DataFrame:
    """Compute the quantile, in ``steps``, for each ``level`` using a distributed four-step FFT.

    With ``n`` blocks, each task raises every ``n``-th Fourier coefficient to the power ``n_draws``.
    A length-``n`` inverse FFT across the task outputs then gives the probabilities in each block.
    """
    slice_schema = (
        f"{key} {dict(pools.dtypes)[key]}, block bigint, slice bigint, data binary"
    )

    def convolve_partial_spectrum(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key_value, values, probs, n_blocks, residue in batch.itertuples(
                index=False
            ):
                twiddle_exponent = -2j * np.pi * residue / (n_blocks * block_size)
                aliased = np.zeros(block_size, complex)
                np.add.at(
                    aliased,
                    values % block_size,
                    probs * np.exp(twiddle_exponent * values),
                )
                convolved = np.fft.ifft(np.fft.fft(aliased) ** n_draws)
                convolved *= np.exp(-twiddle_exponent * np.arange(block_size))
                data = [
                    chunk.tobytes()
                    for chunk in np.array_split(convolved, min(n_blocks, block_size))
                ]
                yield pd.DataFrame(
                    {
                        key: key_value,
                        "block": residue,
                        "slice": range(len(data)),
                        "data": data,
                    }
                )

    def ifft_across_blocks(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("block")
        convolved = np.stack([np.frombuffer(data, complex) for data in chunks["data"]])
        probs = np.fft.ifft(convolved, axis=0).real
        return chunks.assign(
            data=[row.tobytes() for row in probs], mass=probs.sum(axis=1)
        )

    def find_block_quantiles(chunks: pd.DataFrame) -> pd.DataFrame:
        probs = np.frombuffer(b"".join(chunks.sort_values("slice")["data"]))
        key_value, block, preceding_mass = (
            chunks[name].iloc[0] for name in (key, "block", "before")
        )
        positions = np.maximum.accumulate(preceding_mass + probs.cumsum()).searchsorted(
            _QUANTILE_LEVELS
        )
        levels = np.flatnonzero(positions < block_size)
        return pd.DataFrame(
            {
                key: key_value,
                "level": levels,
                "steps": block * block_size + positions[levels],
            }
        )

    n_blocks = F.floor(F.array_max("values") * n_draws / block_size) + 1
    residues = F.explode(F.sequence(F.lit(0).cast("bigint"), n_blocks - 1))
    work_items = pools.select(
        key, "values", "shares", n_blocks.alias("n_blocks"), residues
    )
    slices = work_items.repartition(work_items.count()).mapInPandas(
        convolve_partial_spectrum, slice_schema
    )
    pmf_slices = materialize(
        slices.groupBy(key, "slice").applyInPandas(
            ifft_across_blocks, f"{slice_schema}, mass double"
        )
    )
    block_masses = pmf_slices.groupBy(key, "block").agg(F.sum("mass").alias("mass"))
    preceding_mass = F.sum("mass").over(
        Window.partitionBy(key).orderBy("block")
    ) - F.col("mass")
    return (
        pmf_slices.join(
            block_masses.select(key, "block", preceding_mass.alias("before")),
            [key, "block"],
        )
        .groupBy(key, "block")
        .applyInPandas(
            find_block_quantiles,
            f"{key} {dict(pools.dtypes)[key]}, level int, steps bigint",
        )
        .groupBy(key, "level")
        .agg(F.min("steps").alias("steps"))
    )


def _percentiles(
    values: np.ndarray, probs: np.ndarray, n_draws: int, max_support: int
) -> np.ndarray:
    pmf = _merge_segments(
        [(int(v), np.array([p])) for v, p in zip(values, probs)], max_support
    )
    segments = _convolution_power(pmf, n_draws, max_support)
    support = np.concatenate([start + np.arange(len(p)) for start, p in segments])
    return support[
        np.concatenate([p for _, p in segments]).cumsum().searchsorted(_QUANTILE_LEVELS)
    ]


def _convolution_power(
    pmf: _Distribution, n_draws: int, max_support: int
) -> _Distribution:
    if n_draws == 1:
        return pmf
    half_power = _convolution_power(pmf, n_draws // 2, max_support)
    squared = _convolve_distributions(half_power, half_power, max_support)
    return (
        _convolve_distributions(squared, pmf, max_support) if n_draws % 2 else squared
    )


def _convolve_distributions(
    left: _Distribution, right: _Distribution, max_support: int
) -> _Distribution:
    result: _Distribution = []
    for right_start, p in right:
        result = _merge_segments(
            result
            + [
                (right_start + left_start, _fft_convolve(p, q))
                for left_start, q in left
            ],
            max_support,
        )
    return result


def _fft_convolve(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    length = len(p) + len(q) - 1
    if min(len(p), len(q)) == 1:
        return p * q
    fft_size = 1 << length.bit_length()
    return np.fft.irfft(np.fft.rfft(p, fft_size) * np.fft.rfft(q, fft_size))[
        :length
    ].clip(min=0)


def _merge_segments(segments: _Distribution, max_support: int) -> _Distribution:
    """Sum overlapping or nearby segments, keeping distant outliers separate to save memory."""
    spans: list[list] = []
    for offset, p in sorted(segments, key=lambda segment: segment[0]):
        if not spans or offset > spans[-1][1] + _SEGMENT_GAP:
            spans.append([offset, offset, []])
        spans[-1][1] = max(spans[-1][1], offset + len(p))
        spans[-1][2].append((offset, p))
    if sum(end - start for start, end, _ in spans) > max_support:
        raise _SupportTooLargeError
    merged = []
    for start, end, span_segments in spans:
        merged.append((start, np.zeros(end - start)))
        for offset, p in span_segments:
            merged[-1][1][offset - start : offset - start + len(p)] += p
    return merged
