"""A distributed counting Bloom filter for finding fingerprints that may be duplicated.

Each occurrence increments a few counters, which saturate at two. A fingerprint with any counter
below two is guaranteed to be unique. The filter grows with the corpus, so it is never held on one
machine: it is partitioned into fixed-size slices, with all counters of a fingerprint in the same
slice. Each task's incremented counters are shuffled by slice, then merged and probed.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    splitmix64,
    run_starts,
)

ROWS_PER_SLICE = 1 << 20

# These settings give a false positive rate of about 1 in 400 unique fingerprints.
COUNTERS_PER_ROW, _PROBES = 16, 4

_ROWS_PER_SKETCH = 1 << 20


@dataclass(frozen=True)
class CountingBloom:
    """The layout of a filter: ``n_slices`` slices with ``n_counters`` counters each."""

    n_slices: int
    n_counters: int

    @classmethod
    def sized_for(
        cls,
        n_rows: int,
        rows_per_slice: int = ROWS_PER_SLICE,
        counters_per_row: int = COUNTERS_PER_ROW,
    ) -> Self:
        """Size a filter so that its false positive rate is independent of ``n_rows``."""
        n_slices = math.ceil(max(n_rows, 1) / rows_per_slice)
        return cls(n_slices, math.ceil(max(n_rows, 1) / n_slices) * counters_per_row)

    def count(self, df: DataFrame) -> DataFrame:
        """Count every ``fingerprint`` and return a bitmap of saturated counters per ``slice``."""

        def merge_sketches(sketches: pa.Table) -> pa.Table:
            cells = np.sort(
                to_bytes_and_offsets(sketches["cells"].combine_chunks())[0].view("<u4")
            )
            counters = cells >> 1
            saturated = np.zeros(self.n_counters, bool)
            saturated[counters[cells & 1 == 1]] = True
            saturated[counters[1:][counters[1:] == counters[:-1]]] = True
            return pa.table(
                {
                    "slice": sketches["slice"][:1],
                    "full": [np.packbits(saturated).tobytes()],
                }
            )

        sketches = df.select("fingerprint").mapInArrow(
            self._sketch, "slice long, cells binary"
        )
        return sketches.groupBy("slice").applyInArrow(
            merge_sketches, "slice long, full binary"
        )

    def possible_repeats(self, bitmaps: DataFrame, probes: DataFrame) -> DataFrame:
        """Return the distinct ``probes`` whose ``fingerprint`` may occur more than once.

        ``bitmaps`` is the output of ``count``.
        """
        columns = probes.columns

        def probe_slice(slice_probes: pa.Table, sketch: pa.Table) -> pa.Table:
            if not slice_probes.num_rows or not sketch.num_rows:
                return slice_probes.select(columns).slice(0, 0)
            saturated = np.unpackbits(
                np.frombuffer(sketch["full"][0].as_py(), np.uint8)
            )
            counters = self._counters(slice_probes["fingerprint"].to_numpy())
            return slice_probes.select(columns).filter(saturated[counters].all(axis=0))

        sliced = probes.distinct().withColumn(
            "slice", F.pmod("fingerprint", self.n_slices)
        )
        cogrouped = sliced.groupBy("slice").cogroup(bitmaps.groupBy("slice"))
        return cogrouped.applyInArrow(probe_slice, probes.schema.toNullable())

    def _counters(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's counter indices within its slice, one row per hash function."""
        salts = splitmix64(np.arange(1, _PROBES + 1, dtype=np.uint64))[:, None]
        return (
            splitmix64(fingerprints.view(np.uint64) ^ salts) % self.n_counters
        ).view(np.int64)

    def _sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the incremented counter indices per slice, with a low bit flagging saturation."""
        for fingerprints in _buffer_fingerprints(batches):
            indices = fingerprints % self.n_slices * self.n_counters + self._counters(
                fingerprints
            )
            indices, counts = np.unique(indices, return_counts=True)
            slices, counters = np.divmod(indices, self.n_counters)
            starts = run_starts(slices)
            cells = (counters << 1 | (counts > 1)).astype("<u4")
            cells_by_slice = to_binary_array(cells, np.append(starts, len(cells)))
            yield pa.record_batch({"slice": slices[starts], "cells": cells_by_slice})


def _buffer_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield fingerprints in bounded chunks that are much larger than a single batch."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        n_buffered += len(batch)
        if n_buffered >= _ROWS_PER_SKETCH:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)
