"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

All n-grams in the training texts are counted without pruning, so the filter grows with the corpus.
It is range-partitioned by n-gram hash into slices, each built by a single task. A model within the
broadcast limit is broadcast to all workers, making scoring a map-only scan. A larger model stays
distributed and lookups are shuffled to their slices instead. Both paths give identical scores.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.llm.arrays import (
    split_batches_by_bytes,
    splitmix64,
    offsets_of,
    run_starts,
    hash_words,
)
from windtally.llm.columns import typed_literal, select_id_and_text
from windtally.llm.log_bloom import LogFrequencyBloomFilter
from windtally.llm.packets import PACKET_SCHEMA, PacketRouter, iter_received_records
from windtally.runtime.scratch import materialize

MAX_BROADCAST_BYTES = 256 << 20

# Unigram keys are even; higher-order n-gram keys are odd.
_END_TOKEN = np.uint64(0)
_PSEUDO_COUNT = 0.1
_BLOCK_TEXT_BYTES = 3 << 20
_SCORED_TEXT_BYTES = 1 << 20
_SLICES_SCHEMA = "slice int, n_tokens long, n_words long, n_cells long, content binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

_SliceStore = dict[str, np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Interpolation settings for n-gram orders up to ``order``.

    An order's weight relative to the lower orders approaches ``max_weight`` as the count of its
    context grows, reaching half that value at a count of ``context_count``. Unigrams get a
    pseudo-count of 0.1.
    """

    order: int = 2
    max_weight: float = 0.6
    context_count: float = 30.0


@dataclass(frozen=True)
class NGramLayout:
    """N-gram key format and slice partitioning. A task sends to up to ``fan_out`` destinations."""

    order: int
    n_slices: int
    fan_out: int

    @property
    def key_mask(self) -> np.uint64:
        """Bitmask that keeps 32 bits of a higher-order n-gram key within its slice.

        Key collisions are then far rarer than the filter's false positives.
        """
        return np.uint64(2**64 - 2 ** (32 - self.n_slices.bit_length()))

    def slice_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the slice id of each key. The mapping preserves key order."""
        return ((keys >> 32) * np.uint64(self.n_slices) >> 32).view(np.int64)

    def route(
        self, combine: Callable[[np.ndarray], np.ndarray] | None = None
    ) -> PacketRouter:
        """Return a router that sends records to slices by the key in their first column."""
        return PacketRouter(
            self.n_slices,
            lambda records: self.slice_of(records[0]),
            self.fan_out,
            combine,
        )


@dataclass(frozen=True)
class ModelMetadata:
    """The model settings and totals that workers need in addition to the slices."""

    smoothing: Smoothing
    bloom: LogFrequencyBloomFilter
    layout: NGramLayout
    n_tokens: int
    n_words: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Each slice holds a Bloom filter and the exact counts of its unigrams."""

    slices: DataFrame
    n_bytes: int
    description: ModelMetadata


def train_language_model(
    docs: DataFrame,
    smoothing: Smoothing = Smoothing(),
    bloom: LogFrequencyBloomFilter = LogFrequencyBloomFilter(),
    text_bytes_per_slice: int = 8 << 20,
    fan_out: int = 1024,
) -> LanguageModel:
    """Count the n-grams of all untruncated texts and store them in the shared scratch directory.

    Counts are pre-aggregated before each shuffle and merged as they arrive, so frequent n-grams do
    not become hot keys and a task holds little more than one slice in memory. Each factor of
    ``fan_out`` in the number of slices adds one shuffle, which does not affect the model.

    A null or empty text yields only the end token. Every row is counted, including duplicates and
    rows with a null id. An empty table yields an empty model. Extra columns are ignored.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    texts = select_id_and_text(docs).select("text")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    n_slices = max(math.ceil((text_bytes or 0) / text_bytes_per_slice), 1)
    layout = NGramLayout(smoothing.order, n_slices, fan_out)
    counts = layout.route(_sum_counts_by_key).deliver(
        texts.mapInArrow(partial(_count_ngrams, layout), PACKET_SCHEMA)
    )
    slices = materialize(
        counts.mapInArrow(partial(_build_slices, bloom), _SLICES_SCHEMA)
    )
    totals = slices.agg(*map(F.sum, ("n_tokens", "n_words", "n_cells"))).first()
    n_tokens, n_words, n_cells = (total or 0 for total in totals)
    n_bytes = 8 * n_cells + n_words * (8 + np.min_scalar_type(n_tokens).itemsize)
    return LanguageModel(
        slices, n_bytes, ModelMetadata(smoothing, bloom, layout, n_tokens, n_words)
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full text, estimated from the Bloom filter counts.
    ``base_score`` is the baseline log10 probability under a unigram model with exact counts, and
    ``n_known`` is the number of tokens that were seen in training.

    A null or empty text yields only the end token, and long texts are not truncated. Rows with null
    or duplicate ids are scored normally. An empty model gives a score of 0. An empty table yields
    no rows, and extra columns are ignored.
    """
    texts = select_id_and_text(docs)
    if model.n_bytes > max_broadcast_bytes:
        return _score_with_shuffle(texts, model)
    store = docs.sparkSession.sparkContext.broadcast(_collect_slices(model))
    return texts.mapInArrow(
        partial(_score_with_broadcast, model.description, store), _SCORES_SCHEMA
    )


class _NGrams:
    """Keys of the n-grams ending at each token in a batch of texts, with one row per order."""

    def __init__(self, texts: pa.Array, layout: NGramLayout):
        word_hashes, offsets = hash_words(texts)
        tokens = np.insert(word_hashes & ~np.uint64(1), offsets[1:], _END_TOKEN)
        self.offsets = offsets + np.arange(len(offsets))
        self.keys = np.tile(tokens, (layout.order, 1))
        for n in range(1, layout.order):
            contexts = self.preceding(self.keys[n - 1], _END_TOKEN)
            self.keys[n] = (
                splitmix64(splitmix64(contexts + np.uint64(n)) + tokens)
                & layout.key_mask
                | 1
            )

    def preceding(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each text.

        Each text is treated as if it followed an end token.
        """
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def counted(self) -> np.ndarray:
        """Return two columns: the sorted distinct keys and their counts."""
        keys = np.sort(self.keys.ravel())
        group_starts = run_starts(keys)
        return np.stack(
            [
                keys[group_starts],
                np.diff(group_starts, append=len(keys)).astype(np.uint64),
            ]
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and the index of each original key among them."""
        keys, inverse = np.unique(self.keys.ravel(), return_inverse=True)
        return keys, inverse.reshape(self.keys.shape)


def _count_ngrams(
    layout: NGramLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BLOCK_TEXT_BYTES):
        yield layout.route().send(_NGrams(batch["text"], layout).counted())


def _sum_counts_by_key(records: np.ndarray) -> np.ndarray:
    """Sum counts by key, returning key and count columns in ascending key order."""
    keys, counts = records.take(np.argsort(records[0], kind="stable"), axis=1)
    group_starts = run_starts(keys)
    return np.stack([keys[group_starts], np.add.reduceat(counts, group_starts)])


def _build_slices(
    bloom: LogFrequencyBloomFilter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for slice_id, _, chunks in iter_received_records(batches):
        totals = np.empty((2, 0), np.uint64)
        for chunk in chunks:
            totals = _sum_counts_by_key(np.hstack([totals, chunk]))
        cells = bloom.build(*totals)
        unigram_keys, counts = totals[:, totals[0] & 1 == 0]
        content = np.concatenate(
            [np.uint64([len(unigram_keys)]), unigram_keys, counts, cells]
        )
        yield pa.record_batch(
            {
                "slice": np.int32([slice_id]),
                "n_tokens": [int(counts.sum())],
                "n_words": [len(unigram_keys)],
                "n_cells": [len(cells)],
                "content": [content.astype("<u8").tobytes()],
            }
        )


def _load_slice(content: bytes | None) -> _SliceStore:
    """Deserialize a slice. ``content`` is None if no n-gram hashed to the slice."""
    values = np.frombuffer(content or bytes(8), "<u8")
    unigram_keys, counts, cells = np.split(
        values[1:], [int(values[0]), 2 * int(values[0])]
    )
    return {
        "words": unigram_keys,
        "counts": counts,
        "filters": cells,
        "bounds": np.array([0, len(cells)]),
    }


def _collect_slices(model: LanguageModel) -> _SliceStore:
    """Collect all slices into contiguous arrays on the driver, one partition at a time."""
    sizes = np.zeros((2, model.description.layout.n_slices), np.int64)
    for slice_id, *slice_sizes in model.slices.select(
        "slice", "n_cells", "n_words"
    ).collect():
        sizes[:, slice_id] = slice_sizes
    bounds, word_bounds = map(offsets_of, sizes)
    store = {
        "bounds": bounds,
        "filters": np.empty(bounds[-1], np.uint64),
        "words": np.empty(word_bounds[-1], np.uint64),
        "counts": np.empty(
            word_bounds[-1], np.min_scalar_type(model.description.n_tokens)
        ),
    }
    for i, content in model.slices.select("slice", "content").toLocalIterator():
        slice_store = _load_slice(content)
        store["filters"][bounds[i] : bounds[i + 1]] = slice_store["filters"]
        for name in ("words", "counts"):
            store[name][word_bounds[i] : word_bounds[i + 1]] = slice_store[name]
    return store


def _look_up_keys(
    bloom: LogFrequencyBloomFilter,
    store: _SliceStore,
    keys: np.ndarray,
    slice_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter level and, for unigrams, its exact count."""
    bounds = store["bounds"]
    unigram_keys = store["words"]
    levels = bloom.probe(
        store["filters"], keys, bounds[slice_ids], np.diff(bounds)[slice_ids]
    )
    exact_counts = np.zeros(len(keys), np.uint64)
    if len(unigram_keys):
        unigram_rows = np.flatnonzero(keys & 1 == 0)
        indices = np.searchsorted(unigram_keys, keys[unigram_rows]).clip(
            max=len(unigram_keys) - 1
        )
        exact_counts[unigram_rows] = store["counts"][indices] * (
            unigram_keys[indices] == keys[unigram_rows]
        )
    return levels, exact_counts


def _compute_scores(
    model: ModelMetadata,
    doc_ids: pa.Array,
    ngrams: _NGrams,
    levels: np.ndarray,
    exact_counts: np.ndarray,
) -> pa.RecordBatch:
    """Score texts from their n-gram Bloom filter levels and exact unigram counts."""
    smoothed_total = model.n_tokens + _PSEUDO_COUNT * (model.n_words + 1)
    counts = model.bloom.counts_of(levels)
    n_texts = counts[0, -1]
    probs = np.minimum((counts[0] + _PSEUDO_COUNT) / smoothed_total, 1)
    for lower_order, higher_order in pairwise(counts):
        context_counts = ngrams.preceding(lower_order, n_texts)
        # An n-gram cannot be more frequent than its prefix or suffix, so capping its count
        # removes many false positives.
        np.minimum(
            higher_order, np.minimum(context_counts, lower_order), out=higher_order
        )
        weights = model.smoothing.max_weight / (
            context_counts + model.smoothing.context_count
        )
        probs = weights * higher_order + (1 - weights * context_counts) * probs

    starts = ngrams.offsets[:-1]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(ngrams.offsets),
            "n_known": np.add.reduceat(exact_counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((exact_counts + _PSEUDO_COUNT) / smoothed_total), starts
            ),
            "score": np.add.reduceat(np.log10(probs), starts),
        }
    )


def _score_with_broadcast(
    model: ModelMetadata, store: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _SCORED_TEXT_BYTES):
        ngrams = _NGrams(batch["text"], model.layout)
        keys, inverse = ngrams.distinct()
        levels, exact_counts = _look_up_keys(
            model.bloom, store.value, keys, model.layout.slice_of(keys)
        )
        yield _compute_scores(
            model, batch["doc_id"], ngrams, levels[inverse], exact_counts[inverse[0]]
        )


def _score_with_shuffle(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Shuffle each text block's distinct keys to the slices and score it from the responses."""
    metadata = model.description
    blocks, n_blocks = _stage_text_blocks(texts)
    response_router = PacketRouter(
        n_blocks, lambda records: records[0], metadata.layout.fan_out
    )
    slices = model.slices.select("slice", "content").toDF("address", "payload")
    requests = blocks.mapInArrow(
        partial(_emit_lookup_requests, metadata.layout), PACKET_SCHEMA
    )
    routed_requests = metadata.layout.route().deliver(requests, slices)
    responses = routed_requests.mapInArrow(
        partial(_serve_lookup_requests, metadata.bloom, response_router), PACKET_SCHEMA
    )
    return response_router.deliver(responses, blocks).mapInArrow(
        partial(_score_from_responses, metadata), _SCORES_SCHEMA
    )


def _stage_text_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Stage rows as compressed blocks with a zero-based ``address``; also return their count."""
    blocks = texts.mapInArrow(_compress_blocks, "place int, payload binary")
    blocks = materialize(blocks.withColumn("task", F.spark_partition_id()))
    block_counts = dict(blocks.groupBy("task").count().collect())
    partition_offsets = offsets_of(
        [
            block_counts.get(partition_id, 0)
            for partition_id in range(max(block_counts, default=0) + 1)
        ]
    ).tolist()
    address = typed_literal(partition_offsets, "array<int>")[F.col("task")] + F.col(
        "place"
    )
    return blocks.select(address.alias("address"), "payload"), partition_offsets[-1]


def _compress_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block_index, block in enumerate(
        split_batches_by_bytes(batches, _BLOCK_TEXT_BYTES)
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as stream:
            stream.write_batch(block)
        yield pa.record_batch(
            {"place": np.int32([block_index]), "payload": [bytes(sink.getvalue())]}
        )


def _load_block(payload: bytes) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload, options=options).read_next_batch()


def _emit_lookup_requests(
    layout: NGramLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for address, payload in zip(batch["address"].to_pylist(), batch["payload"]):
            keys, _ = _NGrams(_load_block(payload.as_py())["text"], layout).counted()
            yield layout.route().send(np.stack([keys, np.full_like(keys, address)]))


def _serve_lookup_requests(
    bloom: LogFrequencyBloomFilter,
    way_back: PacketRouter,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for slice_id, content, requests in iter_received_records(batches):
        store = _load_slice(content)
        for keys, block_addresses in requests:
            results = _look_up_keys(bloom, store, keys, np.zeros(len(keys), np.int64))
            yield way_back.send(
                np.stack([block_addresses, np.full_like(keys, slice_id), *results])
            )


def _score_from_responses(
    model: ModelMetadata, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, payload, responses in iter_received_records(batches):
        slice_ids, levels, exact_counts = np.hstack([chunk[1:] for chunk in responses])
        block = _load_block(payload)
        ngrams = _NGrams(block["text"], model.layout)
        # Each slice responds in key order, so a stable sort by slice id restores global key order.
        indices = np.argsort(slice_ids, kind="stable")[ngrams.distinct()[1]]
        yield _compute_scores(
            model, block["doc_id"], ngrams, levels[indices], exact_counts[indices[0]]
        )
