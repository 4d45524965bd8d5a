"""Tests that sequence packing preserves all tokens, leaves no gaps and uses few sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException

from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD_BPE,
    create_documents_df,
    encode_token_bytes,
    stored_rows,
)
from windtally.llm.jobs import packed_sequences
from windtally.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from windtally.llm.tokenizing import resolve_vocabulary_path


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        token_bytes = encode_token_bytes(WORD_BPE, text, 1)
        for piece_index, start in enumerate(range(0, len(token_bytes) // 4, capacity)):
            piece_bytes = token_bytes[4 * start : 4 * (start + capacity)]
            yield doc_id, piece_index, start, len(piece_bytes) // 4, piece_bytes


def validate_sequence_lengths(rows, capacity) -> list[int]:
    """Assert that each sequence is contiguous and within capacity; return the sorted lengths."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length or 0
    assert all(end <= capacity for end in end_offsets.values())
    return sorted(end_offsets.values())


def run_packing(spark, lengths, capacity, **options):
    pieces_df = spark.createDataFrame([(length,) for length in lengths], "length long")
    rows = pack_pieces(pieces_df, capacity=capacity, **options).collect()
    assert Counter(row.length for row in rows) == Counter(lengths)
    return validate_sequence_lengths(rows, capacity)


def test_job_packs_all_tokens_near_optimally(spark, sample):
    rows = packed_sequences(spark, sample).collect()
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(stored_rows(sample), 4096)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    lengths = validate_sequence_lengths(rows, 4096)
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1


def test_assigns_item_to_best_fit_bin(spark):
    assert run_packing(spark, [7, 5, 4, 1], 10) == [7, 10]


def test_single_group_matches_best_fit_decreasing_and_multiple_groups_approximate_it(
    spark,
):
    lengths = random.Random(2).choices(range(1, 700), k=3000)
    bins = []
    for length in sorted(lengths, reverse=True):
        best_fit = max((load for load in bins if load + length <= 1000), default=0)
        if best_fit:
            bins.remove(best_fit)
        bins.append(best_fit + length)
    assert run_packing(spark, lengths, 1000) == sorted(bins)
    assert len(run_packing(spark, lengths, 1000, group_size=200)) <= 1.02 * len(bins)


def test_merging_underfull_bins_reduces_sequence_count(spark):
    lengths = random.Random(1).choices(range(1, 12), k=600)
    unmerged = run_packing(spark, lengths, 400, group_size=20, nearly_full=0)
    merged = run_packing(spark, lengths, 400, group_size=20)
    assert len(unmerged) == 32
    assert len(merged) <= math.ceil(sum(lengths) / 400) * 1.8


def test_merging_terminates_when_no_pieces_fit_together(spark):
    assert run_packing(spark, [6] * 100 + [None], 10, group_size=8)[-100:] == [6] * 100


def test_oversized_piece_raises(spark):
    with pytest.raises(PySparkException, match="does not fit"):
        run_packing(spark, [11], 10)


def test_edge_case_rows_round_trip_through_sequences(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    pieces_df = tokenize_and_split(
        docs, resolve_vocabulary_path(WORD_BPE), capacity=256, end_id=1
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "7 AS item", "8 AS offset"),
        capacity=256,
        group_size=64,
    )
    rows = packed_df.collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in rows) == Counter(
        reference_pieces(EDGE_CASE_ROWS, 256)
    )
    assert {row["item"] for row in rows} == {7}
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(
        row.length for row in sequences.values()
    ) == validate_sequence_lengths(rows, 256)
    for row in rows:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)


def test_empty_table_returns_no_sequences(spark):
    pieces_df = tokenize_and_split(
        create_documents_df(spark, []),
        resolve_vocabulary_path(WORD_BPE),
        capacity=8,
        end_id=1,
    )
    assert pack_pieces(pieces_df, capacity=8).count() == 0
