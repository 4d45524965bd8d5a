"""Pack documents into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are finalized. Underfull bins from sibling groups are merged into their
parent group, where each becomes a single item in the next best-fit pass, and so on up the tree.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    offsets_of,
    concat_ranges,
)
from windtally.llm.columns import unused_column_name, select_id_and_text
from windtally.llm.tokenizing import TEXT_BYTES_PER_CALL, make_text_encoder
from windtally.runtime.scratch import materialize


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (binary, little-endian uint32). Every piece of a document except the last is full.
    A null or empty text yields only ``end_id``. Rows with null or duplicate ids are processed like
    any other, empty input returns no pieces, and other columns are ignored.
    """
    encode = make_text_encoder(docs.sparkSession, tokenizer_file, end_id)

    def split_into_pieces(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, TEXT_BYTES_PER_CALL):
            token_ids, offsets = encode(batch["text"])
            doc_lengths = np.diff(offsets)
            piece_counts = (doc_lengths + capacity - 1) // capacity
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": to_binary_array(token_ids, offsets_of(piece_lengths)),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(split_into_pieces, schema)


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int,
    nearly_full: float = 0.99,
    group_size: int = 8192,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    Pieces in a sequence are contiguous from offset 0. A bin is finalized once its fill ratio
    reaches ``nearly_full``, and a task packs about ``group_size`` items at a time. Packing uses
    only the lengths; the other columns are materialized once and joined back.

    Every row is assigned, including duplicates, and a null length is treated as 0. Ties in length
    are broken by row order. A length that cannot fit raises an error. Empty input returns no rows.
    Existing ``sequence_id`` and ``offset`` columns are replaced and all others are preserved.
    """
    pieces = pieces.drop("sequence_id", "offset")
    item_column = unused_column_name(pieces, "item")
    pieces = materialize(
        pieces.withColumn(item_column, F.monotonically_increasing_id())
    )
    items = pieces.select(
        F.col(item_column).alias("item"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
        F.xxhash64(item_column).alias("group"),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        return _best_fit_decreasing(group, capacity)

    # Power-of-two group counts form a tree: a group's parent is its id modulo the next count.
    levels = []
    n_groups = _num_groups(items.count(), group_size)
    while True:
        grouped = items.withColumn("group", F.pmod("group", F.lit(n_groups))).groupBy(
            "group"
        )
        schema = "item long, group long, bin long, offset long, fill long"
        levels.append(materialize(grouped.applyInArrow(pack_group, schema)))
        is_underfull = (F.col("item") == F.col("bin")) & (
            F.col("fill") < nearly_full * capacity
        )
        items = (
            levels[-1]
            .filter(is_underfull)
            .select("item", F.col("fill").alias("length"), "group")
        )
        # No two bins of a group fit together, so another pass helps only if groups merge.
        if (
            n_groups == 1
            or (n_parent_groups := _num_groups(items.count(), group_size)) == n_groups
        ):
            break
        n_groups = n_parent_groups

    assignments = _resolve_nested_bins(levels).toDF(
        item_column, "sequence_id", "offset"
    )
    return pieces.join(assignments, item_column).drop(item_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length``, ``doc_ids`` and their ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    empty_bytes = F.lit(b"")
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
        F.aggregate(
            sorted_pieces["ids"], empty_bytes, lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def _num_groups(n_items: int, group_size: int) -> int:
    return 1 << (max(math.ceil(n_items / group_size), 1) - 1).bit_length()


def _best_fit_decreasing(items: pa.Table, capacity: int) -> pa.Table:
    """Put each item, longest first, in the fullest bin that fits. A bin takes its first item's id."""
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    bins_by_free_space: list[tuple[int, int]] = []
    bins = []
    offsets = []
    fills = np.zeros(len(items), np.int64)
    for row, length in enumerate(items["length"].to_pylist()):
        if not 0 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a capacity of {capacity}"
            )
        best_fit = bisect_left(bins_by_free_space, (length, 0))
        free_space, bin_index = (
            bins_by_free_space.pop(best_fit)
            if best_fit < len(bins_by_free_space)
            else (capacity, row)
        )
        insort(bins_by_free_space, (free_space - length, bin_index))
        bins.append(bin_index)
        offsets.append(capacity - free_space)
        fills[bin_index] += length
    return pa.table(
        {
            "item": items["item"],
            "group": items["group"],
            "bin": items["item"].take(bins),
            "offset": offsets,
            "fill": fills[bins],
        }
    )


def _resolve_nested_bins(levels: list[DataFrame]) -> DataFrame:
    """Return the outermost bin of each first-level item and the item's offset within it."""
    assignments = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        assignments = level.join(
            assignments.toDF("bin", "outer_bin", "shift"), "bin", "left"
        ).select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    return assignments
