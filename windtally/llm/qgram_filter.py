"""Executor-side decontamination: q-gram filtering followed by banded alignment.

By the q-gram lemma, a passage of ``m`` characters that occurs with at most ``k`` edits shares at
least ``m + 1 - q * (k + 1)`` q-grams with the text, all on ``k + 1`` adjacent diagonals of the
text-by-passage alignment matrix. Bands of twice that width, overlapping by half, therefore find
every occurrence (Rasmussen, Stoye and Myers, 2006).
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np

from windtally.llm.arrays import offsets_of, concat_ranges

QGRAM_SIZE = 8

# Below this threshold, chance matches are too frequent for the filter to be selective.
_MIN_SHARED_QGRAMS = 12
_SPACE, _FENCE = ord(" "), "\uffff"
_CHARS_PER_STEP = 1 << 16
_HITS_PER_STEP = 1 << 20
_REGIONS_PER_STEP = 1 << 14

# Scripts that precede Thai in Unicode separate words with spaces.
_FIRST_UNSPACED_CODE_POINT = 0x0E00


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a benchmark item against a text.

    Items are split into passages of ``passage_chars`` characters, ``stride`` apart; a shorter item
    is a single passage. A passage may differ from the text by ``error_rate`` edits per character.
    Short passages are allowed fewer edits, so that the lemma still guarantees 12 shared q-grams.
    Items under 19 characters have fewer q-grams than that and must match exactly, as whole words.
    """

    passage_chars: int = 80
    stride: int = 8
    error_rate: float = 0.09

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edits per passage length; negative if too short for the filter."""
        requested_edits = np.floor(lengths * self.error_rate).astype(np.int64)
        return np.minimum(
            requested_edits, (lengths + 1 - _MIN_SHARED_QGRAMS) // QGRAM_SIZE - 1
        )


class PassageIndex:
    """Inverted q-gram index over a bounded number of benchmark items."""

    def __init__(self, items: Sequence[str], tolerance: MatchTolerance):
        self._folded = np.zeros(0x110000, np.uint32)
        self._folded[ord(_FENCE)] = ord(_FENCE)
        texts = [
            _strip_trailing_space(self._normalise(item.replace(_FENCE, " "))[0])
            for item in items
        ]
        sizes = np.array(list(map(len, texts)))
        self._chars = np.concatenate(texts)

        lengths = np.minimum(sizes, tolerance.passage_chars)
        counts = -((lengths - sizes) // tolerance.stride) + 1
        is_short = tolerance.edit_budget(lengths) < 0
        self.n_passages = np.where(is_short, 1, counts)
        counts = np.where(is_short, 0, counts)
        self._items = np.repeat(np.arange(len(items)), counts)
        offsets = concat_ranges(np.zeros_like(counts), counts) * tolerance.stride
        offsets = np.minimum(offsets, (sizes - lengths)[self._items])
        self._starts = offsets_of(sizes)[self._items] + offsets
        self._lengths = lengths[self._items]
        self._last_grams = self._starts + self._lengths - QGRAM_SIZE
        self._budgets = tolerance.edit_budget(self._lengths)
        self._needed = self._lengths + 1 - QGRAM_SIZE * (self._budgets + 1)
        self._least_needed = int(self._needed.min(initial=tolerance.passage_chars))
        self._step = int(self._budgets.max(initial=0)) + 1
        self._reach = tolerance.passage_chars + self._step

        self._bits = min(len(self._chars).bit_length() + 4, 23)
        buckets = self._slots(self._chars)
        self._postings = np.argsort(buckets, kind="stable")
        self._sizes = np.bincount(buckets, minlength=1 << self._bits).astype(np.int32)
        self._firsts = offsets_of(self._sizes).astype(np.int32)

        short_items = np.flatnonzero(is_short & (sizes > 0))
        self._verbatim = ahocorasick.Automaton()
        for passage, item in enumerate(short_items, start=len(self._items)):
            pattern = _decode_code_points(texts[item])
            existing = self._verbatim.get(pattern, [])
            self._verbatim.add_word(pattern, [*existing, (passage, len(pattern))])
        self._verbatim.make_automaton()
        self._items = np.append(self._items, short_items)

    def search(self, texts: Sequence[str]) -> dict[str, np.ndarray]:
        """Find all matches: ``row``, ``item``, ``passage``, ``edits``, ``start`` and ``end``."""
        # A match spanning the separator between two texts would exceed every edit budget.
        separator = _FENCE * self._step
        chars, source_positions = self._normalise(separator.join(["", *texts, ""]))
        matches = [self._short_matches(chars)]
        regions = np.concatenate(list(self._regions(chars, 0, len(chars))), axis=1)
        for offset in range(0, regions.shape[1], _REGIONS_PER_STEP):
            matches.append(
                self._align(chars, *regions[:, offset : offset + _REGIONS_PER_STEP])
            )
        passages, edits, starts, ends = np.concatenate(matches, axis=1)

        sizes = np.array(list(map(len, texts)))
        text_starts = offsets_of(sizes + len(separator)) + len(separator)
        rows = (
            np.searchsorted(
                text_starts, source_positions[(starts + ends) // 2], "right"
            )
            - 1
        )
        starts = source_positions.take(starts, mode="clip")
        ends = source_positions.take(ends - 1, mode="clip") + 1
        return {
            "row": rows,
            "item": self._items[passages],
            "passage": passages,
            "edits": edits,
            "start": np.maximum(starts - text_starts[rows], 0),
            "end": np.minimum(ends - text_starts[rows], sizes[rows]),
        }

    def _normalise(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return single-spaced, lowercase letters and digits, and their positions in ``text``."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        chars = self._folded.take(code_points)
        if not chars.all():
            for code_point in np.unique(code_points[chars == 0]):
                is_word_char = unicodedata.category(chr(code_point))[0] in "LMN"
                self._folded[code_point] = (
                    ord(chr(code_point).lower()[0]) if is_word_char else _SPACE
                )
            chars = self._folded.take(code_points)
        keep_mask = chars != _SPACE
        keep_mask[1:] |= chars[:-1] != _SPACE
        positions = np.flatnonzero(keep_mask)
        return chars.take(positions), positions

    def _short_matches(self, chars: np.ndarray) -> np.ndarray:
        """Return passage, edits, start and end for exact whole-word matches of short items."""
        hits = (
            self._verbatim.iter(_decode_code_points(chars))
            if len(self._verbatim)
            else ()
        )
        rows = [
            (passage, 0, last + 1 - size, last + 1)
            for last, entries in hits
            for passage, size in entries
        ]
        matches = np.array(rows, np.int64).reshape(-1, 4).T
        boundary_chars = chars[[matches[2:] - 1, matches[2:]]]
        in_word = (boundary_chars != _SPACE) & (
            boundary_chars < _FIRST_UNSPACED_CODE_POINT
        )
        return matches[:, ~in_word.all(axis=0).any(axis=0)]

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a bucket. Collisions only add false hits, which alignment rejects."""
        char_bytes = (chars ^ (chars >> 8)).astype(np.uint8)
        qgrams = np.ndarray(
            max(len(chars) - QGRAM_SIZE + 1, 0), np.uint64, char_bytes, strides=1
        )
        return ((qgrams * np.uint64(0x9E3779B97F4A7C15)) >> (64 - self._bits)).view(
            np.int64
        )

    def _regions(self, chars: np.ndarray, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield the passage and lowest diagonal of each band with enough shared q-grams."""
        if end - start <= max(_CHARS_PER_STEP, 4 * self._reach):
            buckets = self._slots(chars[start:end])
            hit_counts = self._sizes.take(buckets)
            if hit_counts.sum() <= _HITS_PER_STEP or end - start <= 4 * self._reach:
                positions = np.flatnonzero(hit_counts)
                hit_counts = hit_counts[positions]
                item_positions = self._postings.take(
                    concat_ranges(self._firsts.take(buckets[positions]), hit_counts)
                )
                diagonals = np.repeat(positions + start, hit_counts) - item_positions
                for shift in (0, self._step):
                    yield self._dense_bands(diagonals, item_positions, shift)
                return
        middle = (start + end) // 2
        yield from self._regions(chars, start, middle + self._reach)
        yield from self._regions(chars, middle, end)

    def _dense_bands(
        self, diagonals: np.ndarray, item_positions: np.ndarray, shift: int
    ) -> np.ndarray:
        """Sort hits by band and position, and return the passage-band pairs with enough hits."""
        width = 2 * self._step
        row_length = len(self._chars) + self._reach
        hits = (diagonals + shift) // width * row_length + item_positions
        hits.sort()
        gap = self._least_needed - 1
        dense_hits = hits[:-gap][hits[gap:] - hits[:-gap] < self._reach]
        bands, positions = np.divmod(dense_hits, row_length)
        first_passages = np.searchsorted(self._last_grams, positions)
        counts = np.maximum(
            np.searchsorted(self._starts, positions, "right") - first_passages, 0
        )
        n_passages = len(self._starts) + 1
        pairs = np.unique(
            np.repeat(bands, counts) * n_passages
            + concat_ranges(first_passages, counts)
        )
        bands, passages = np.divmod(pairs, n_passages)
        n_shared = np.searchsorted(
            hits, bands * row_length + self._last_grams[passages], "right"
        )
        n_shared -= np.searchsorted(hits, bands * row_length + self._starts[passages])
        return np.stack([passages, bands * width - shift])[
            :, n_shared >= self._needed[passages]
        ]

    def _align(
        self, chars: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Align each passage within its band and return passage, edits, start and end per match.

        Each dynamic programming cell encodes ``edits * width`` plus its path's starting diagonal.
        """
        width = 2 * self._step
        band_offsets = np.arange(width)[:, None]
        starts = self._starts[passages]
        lengths = self._lengths[passages]
        band_starts = starts + diagonals
        cells = np.repeat(band_offsets, len(passages), axis=1)
        for row in range(lengths.max()):
            text_chars = chars.take(band_starts + row + band_offsets, mode="clip")
            next_cells = cells + width * (
                text_chars != self._chars.take(starts + row, mode="clip")
            )
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            next_cells = (
                np.minimum.accumulate(next_cells - width * band_offsets)
                + width * band_offsets
            )
            cells = np.where(row < lengths, next_cells, cells)
        edits, start_offsets = np.divmod(cells.min(axis=0), width)
        ends = band_starts + lengths + cells.argmin(axis=0)
        results = np.stack([passages, edits, band_starts + start_offsets, ends])
        return results[:, edits <= self._budgets[passages]]


def _decode_code_points(chars: np.ndarray) -> str:
    return chars.astype("<u4").tobytes().decode("utf-32-le")


def _strip_trailing_space(chars: np.ndarray) -> np.ndarray:
    return chars[:-1] if len(chars) and chars[-1] == _SPACE else chars
