"""Executor-side near-duplicate detection: shingling, MinHash signatures and posting list merging."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from windtally.llm.arrays import (
    splitmix64,
    offsets_of,
    run_starts,
    concat_ranges,
    hash_words,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least
    ``percent``, where a shingle is ``shingle_words`` consecutive words. Signatures contain
    ``n_hashes`` MinHash values. A pair exactly at the threshold has too few matching values with
    probability at most ``miss_probability``; more similar pairs are missed far less often.
    """

    percent: int = 80
    shingle_words: int = 5
    n_hashes: int = 96
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.min_matches < 1:
            raise ValueError(
                "percent must lie in 1 to 100, and low values need more hashes"
            )

    @cached_property
    def min_matches(self) -> int:
        """The required number of signature matches: the binomial ``miss_probability`` quantile."""
        n, p = self.n_hashes, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= self.miss_probability for prob in cdf)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one but fewer than ``shingle_words`` words produces a single shingle.
        """
        word_hashes, offsets = hash_words(texts)
        n_words = np.diff(offsets)
        padding = self.shingle_words - 1
        starts = offsets[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(len(word_hashes) + padding * len(texts), np.uint64)
        padded[concat_ranges(starts, n_words)] = word_hashes
        window_hashes = sum(
            padded[i : len(padded) - padding + i] * multiplier
            for i, multiplier in enumerate(_odd_multipliers(self.shingle_words))
        )
        counts = np.maximum(n_words - padding, n_words > 0)
        shingles = np.split(
            splitmix64(window_hashes[concat_ranges(starts, counts)]),
            np.cumsum(counts)[:-1],
        )
        return [
            sorted_hashes[run_starts(sorted_hashes)]
            for sorted_hashes in map(np.sort, shingles)
        ]

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signature row per set. Each token encodes a (position, MinHash value) pair."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        all_shingles = np.concatenate(shingle_sets)
        starts = offsets_of(sizes)[:-1][sizes > 0]
        min_hashes = np.zeros((self.n_hashes, len(shingle_sets)), np.uint64)
        permuted = np.empty_like(all_shingles)
        for row, multiplier in zip(min_hashes, _odd_multipliers(self.n_hashes)):
            row[sizes > 0] = np.minimum.reduceat(
                np.multiply(all_shingles, multiplier, out=permuted), starts
            )
        tokens = splitmix64(
            splitmix64(min_hashes.T) + np.arange(self.n_hashes, dtype=np.uint64)
        )
        return np.ascontiguousarray(tokens).view(np.int64)


class IndexEntry(NamedTuple):
    """A shingle set with its signature, prefix (rarest tokens) and connected component label."""

    label: int
    prefix: np.ndarray
    signature: np.ndarray
    shingles: np.ndarray


class PostingLists:
    """An inverted index from signature tokens to a bounded number of shingle sets."""

    def __init__(self, entries: Sequence[IndexEntry], config: SimilarityConfig):
        self._entries, self._similarity = entries, config
        labels, prefixes, signatures, shingle_sets = zip(*entries)
        self._labels = np.array(labels)
        self._signatures = np.stack(signatures)
        tokens = np.concatenate(prefixes)
        order = np.argsort(tokens)
        self._pairs = tokens[order]
        self._posted = np.repeat(np.arange(len(entries)), list(map(len, prefixes)))[
            order
        ]
        self._sizes = np.array(list(map(len, shingle_sets)))
        self._offsets = offsets_of(self._sizes)
        self._shingles, self._members = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )

    def inner_links(self) -> Iterator[tuple[int, int]]:
        """Yield edges between component labels that connect all similar sets within the index."""
        for row, entry in enumerate(self._entries[1:], 1):
            yield from self.links_to(
                entry._replace(label=self._labels[row]), among_first=row
            )

    def links_to(
        self, probe: IndexEntry, among_first: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield edges between component labels that connect ``probe`` to every similar indexed set.

        The most likely candidates are verified first, and candidates already in the merged
        component are skipped, so a duplicate cluster costs about one full comparison per member.
        """
        label, batch_size = probe.label, 1
        pending = self._candidates(probe, among_first)
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 16
            for other_label in set(self._labels[batch[self._confirmed(probe, batch)]]):
                label, merged_label = sorted((label, other_label))
                self._labels[self._labels == merged_label] = label
                yield merged_label, label
            pending = pending[self._labels[pending] != label]

    def _candidates(self, probe: IndexEntry, among_first: int | None) -> np.ndarray:
        """Return the rows with enough signature collisions with the probe, most collisions first.

        Uses prefix filtering: only the short posting lists of the prefix tokens are merged. Tokens
        with long posting lists are checked only for the resulting candidates.
        """
        starts = np.searchsorted(self._pairs, probe.prefix, "left")
        ends = np.searchsorted(self._pairs, probe.prefix, "right")
        is_candidate = np.zeros(len(self._labels), bool)
        is_candidate[self._posted[concat_ranges(starts, ends - starts)]] = True
        size = len(probe.shingles)
        percent = self._similarity.percent
        is_candidate &= 100 * np.minimum(self._sizes, size) >= percent * np.maximum(
            self._sizes, size
        )
        rows = np.flatnonzero(
            (is_candidate & (self._labels != probe.label))[:among_first]
        )
        collisions = (self._signatures[rows] == probe.signature).sum(axis=1)
        has_min_matches = collisions >= self._similarity.min_matches
        return rows[has_min_matches][
            np.argsort(-collisions[has_min_matches], kind="stable")
        ]

    def _confirmed(self, probe: IndexEntry, rows: np.ndarray) -> np.ndarray:
        """Return a mask of the rows whose exact Jaccard similarity to the probe meets the threshold."""
        positions = np.searchsorted(self._shingles, probe.shingles).clip(
            max=len(self._shingles) - 1
        )
        in_probe = np.zeros(len(self._shingles), np.int32)
        in_probe[positions[self._shingles[positions] == probe.shingles]] = 1
        sizes = self._sizes[rows]
        hits = in_probe[self._members[concat_ranges(self._offsets[rows], sizes)]]
        n_shared = np.add.reduceat(hits, offsets_of(sizes)[:-1]).astype(np.int64)
        return 100 * n_shared >= self._similarity.percent * (
            sizes + len(probe.shingles) - n_shared
        )


def _odd_multipliers(count: int) -> np.ndarray:
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
