"""Log-frequency Bloom filters (Talbot and Osborne, 2007).

Each count is quantised to a level on a logarithmic scale, and the key is inserted once per level up
to that level. A lookup probes successive levels until one misses. False positives can only
overestimate the level, and their probability decays geometrically with each extra level.

The filter is blocked (Putze et al., 2007): all bits of an insertion fall in one 64-bit block, so a
probe takes a single memory access.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from windtally.llm.arrays import splitmix64

_N_PATTERNS = 1 << 14


@dataclass(frozen=True)
class LogFrequencyBloomFilter:
    """Filter parameters: level thresholds grow by ``base``, and an insertion sets ``n_probes`` bits.

    The defaults give a false positive rate of about 1% per level probed.
    """

    base: float = 1.5
    bits_per_insertion: int = 12
    n_probes: int = 5

    @cached_property
    def _least_counts(self) -> np.ndarray:
        """The minimum count for each level, from level 1 up to the 64-bit limit."""
        return np.unique(np.ceil(self.base ** np.arange(math.log(2**64, self.base))))

    @cached_property
    def _patterns(self) -> np.ndarray:
        """Precomputed bit masks for a 64-bit block."""
        bit_indices = (
            splitmix64(np.arange(1, self.n_probes * _N_PATTERNS + 1, dtype=np.uint64))
            >> 58
        )
        return np.bitwise_or.reduce(
            np.uint64(1) << bit_indices.reshape(self.n_probes, -1)
        )

    def levels_of(self, counts: np.ndarray) -> np.ndarray:
        """Quantise counts to levels. A count of 0 maps to level 0."""
        return np.searchsorted(self._least_counts, counts, "right")

    def counts_of(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        min_counts = self._least_counts
        return np.concatenate(
            [[0], (min_counts[:-1] + min_counts[1:] - 1) / 2, min_counts[-1:]]
        )[levels]

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter sized for the given keys and counts, and return its blocks."""
        levels = self.levels_of(counts)
        blocks = np.zeros(
            int(levels.sum()) * self.bits_per_insertion // 64 + 8, np.uint64
        )
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(blocks, *self._bits(keys, level, np.uint64(len(blocks))))
        return blocks

    def probe(
        self,
        filters: np.ndarray,
        keys: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Look up each key's level in its filter: ``sizes`` blocks at ``offsets`` in ``filters``."""
        levels = np.zeros(len(keys), np.uint16)
        active_rows = np.flatnonzero(sizes)
        sizes = sizes.astype(np.uint64)
        for level in range(1, len(self._least_counts) + 1):
            block_indices, masks = self._bits(
                keys[active_rows], level, sizes[active_rows]
            )
            active_rows = active_rows[
                filters[offsets[active_rows] + block_indices] & masks == masks
            ]
            if not len(active_rows):
                break
            levels[active_rows] = level
        return levels

    def _bits(
        self, keys: np.ndarray, level: int, n_blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block index and bit mask for each key at the given level."""
        hashes = splitmix64(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
        block_indices = ((hashes >> 32) * n_blocks >> 32).view(np.int64)
        return (
            block_indices,
            self._patterns[(hashes & (_N_PATTERNS - 1)).view(np.int64)],
        )
