"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from windtally.llm.arrays import to_bytes_and_offsets, offsets_of, concat_ranges

TOKEN_DTYPE = np.dtype("<u4")
TEXT_BYTES_PER_CALL = 3 << 20

_MAX_CACHE_BYTES = 64 << 20
_FRAGMENTS_PER_CALL = 2000

# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\xc2\x9a\xa0\x80\x81"

_PROBE_TEXT = "It's a.b,c!\nD.\n\n e\u00a0 f  12 34 g\t \th(i) \u00e9 \u0301j?'s k \n"

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def make_text_encoder(spark: SparkSession, tokenizer_file: str, end_id: int) -> Encoder:
    """Build an executor-side function that encodes texts as token ids and offsets.

    The vocabulary file is read on the driver and broadcast; its size does not depend on the
    corpus. ``end_id`` is appended to each text. No other special tokens are added, and
    special-token strings in the input are encoded as ordinary text.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Python workers reuse broadcast values across tasks, so the encoder's cache persists too.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["definition"])
        return state["encoder"].encode(texts, end_id)

    return encode


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    Word-level caching requires that tokens never span a word boundary. For other tokenizers, it
    falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._respects_word_ends()
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        fragments, fragment_offsets = _split_into_fragments(texts, self._by_word)
        dict_encoded = fragments.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        starts = self._offsets[cache_indices]
        ends = self._offsets[cache_indices + 1]
        indices = dict_encoded.indices.to_numpy()
        lengths = (ends - starts)[indices]
        ids = self._ids[concat_ranges(starts[indices], lengths)]
        offsets = offsets_of(lengths)[fragment_offsets]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids = np.empty(0, TOKEN_DTYPE)
        self._offsets = np.zeros(1, np.int64)

    def _remember(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct fragment, tokenizing and caching any misses."""
        if self._known.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        matches = pc.index_in(self._known, value_set=fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))

        ids, offsets = [self._ids], [self._offsets]
        for start in range(0, len(misses), _FRAGMENTS_PER_CALL):
            words = misses.slice(start, _FRAGMENTS_PER_CALL).to_pylist()
            result = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(result.word_ids, np.int64), minlength=len(words)
            )
            ids.append(np.array(result.ids, TOKEN_DTYPE))
            offsets.append(offsets[-1][-1] + np.cumsum(lengths))
        self._known = pa.concat_arrays([self._known, misses])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)
        return cache_indices

    def _respects_word_ends(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or not all(token.special for token in added_tokens):
            return False

        def split(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]

        fragments, _ = _split_into_fragments(pa.array([_PROBE_TEXT]), by_word=True)
        return split(_PROBE_TEXT) == list(
            chain.from_iterable(map(split, fragments.to_pylist()))
        )


def _split_into_fragments(
    texts: pa.Array, by_word: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word ends if ``by_word``; return the fragments and per-text offsets."""
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    if by_word:
        is_boundary[_find_word_ends(data)] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    fragments = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return fragments, np.searchsorted(boundaries, offsets)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Find byte offsets of whitespace after non-whitespace or punctuation after an ASCII letter."""
    positions = np.flatnonzero(data[2:] < ord("A")) + 2
    current = data[positions]
    previous = data[positions - 1]
    after_word = (previous > ord(" ")) & ~_byte_mask(
        data[positions - 2], _WIDE_SPACE_BYTES
    )
    after_letter = _byte_mask(previous, string.ascii_letters.encode())
    return positions[
        _byte_mask(current, b" \n") & after_word
        | _byte_mask(current, b"!#$%&()*,.:;?") & after_letter
    ]


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    lookup = np.zeros(256, bool)
    lookup[list(byte_values)] = True
    return lookup[data]
