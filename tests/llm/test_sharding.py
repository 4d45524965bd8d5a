"""Tests for weighted shard assignment and minimal data movement when the shard tree changes."""

import math
import struct
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    create_documents_df,
    stored_rows,
)
from windtally.llm.jobs import shard_placement
from windtally.llm.sharding import (
    Branch,
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
)

N_KEYS = 60_000


def count_shard_moves(spark, old_tree, new_tree) -> Counter:
    """Count keys per (old shard, new shard) pair, including keys that do not move."""
    grouped = spark.range(N_KEYS).groupBy(
        *(shard_for_key(F.col("id"), tree) for tree in (old_tree, new_tree))
    )
    return Counter({(old, new): n for old, new, n in grouped.count().collect()})


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_job_assigns_each_document_exactly_once(spark, sample):
    result = shard_placement(spark, sample)
    assert_native_plan(result)
    rows = result.collect()
    encoded_rows = [(doc_id, text.encode()) for doc_id, text in stored_rows(sample)]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in encoded_rows
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
    assert_contiguous_slots(rows)


@pytest.mark.parametrize("n_shards", [1, 2, 3, 40])
def test_adding_shard_moves_keys_only_to_new_shard(spark, n_shards):
    moves = count_shard_moves(
        spark, build_uniform_tree(n_shards), build_uniform_tree(n_shards + 1)
    )
    assert {new for old, new in moves if old != new} == {n_shards}
    if n_shards == 40:
        assert {old % 4 for old, new in moves if old != new} == {0}
        sizes = [
            sum(n for (old, _), n in moves.items() if old == shard)
            for shard in range(40)
        ]
        assert sizes == pytest.approx([N_KEYS / 40] * 40, rel=0.1)


def test_distribution_follows_weights_and_skips_zero_weight_shards(spark):
    tree = [
        Branch(
            "east",
            [
                Branch("a", [Shard(0, 3), Shard(1), Shard(9, 0)]),
                Branch("b", [Shard(2)]),
            ],
            4,
        ),
        Branch("west", [Branch("a", [Shard(7)])]),
    ]
    fractions = {
        shard: n / N_KEYS
        for (shard, _), n in count_shard_moves(
            spark, tree, build_uniform_tree(1)
        ).items()
    }
    assert fractions == pytest.approx({0: 0.3, 1: 0.1, 2: 0.4, 7: 0.2}, abs=0.01)


def test_shard_selection_matches_reference(spark):
    def rendezvous_score(key: int, depth: int, child: Branch | Shard) -> float:
        hash_value = 42
        for part in (
            struct.pack("<q", key),
            struct.pack("<i", depth),
            child.name.encode(),
        ):
            hash_value = xxhash.xxh64_intdigest(part, hash_value)
        return math.log(((hash_value >> 11) + 1) / 2**53) / child.weight

    def select_shard(key: int, children, depth: int = 0) -> int:
        selected = max(children, key=lambda child: rendezvous_score(key, depth, child))
        return (
            selected.number
            if depth == 2
            else select_shard(key, selected.children, depth + 1)
        )

    first_region, second_region = build_uniform_tree(14)
    tree = [first_region, replace(second_region, weight=2.5)]
    assigned_df = spark.range(-1000, 1000).select(
        "id", shard_for_key(F.col("id"), tree)
    )
    assert dict(assigned_df.collect()) == {
        key: select_shard(key, tree) for key in range(-1000, 1000)
    }


def test_job_handles_edge_case_rows_and_empty_table(spark, tmp_path):
    for name, rows in (("odd", EDGE_CASE_ROWS), ("empty", [])):
        create_documents_df(spark, rows, clashing=True).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        assignments = shard_placement(spark, f"{tmp_path}/{name}").collect()
        expected_sizes = Counter(
            (doc_id, len((text or "").encode()) + 16) for doc_id, text in rows
        )
        assert Counter(row[:2] for row in assignments) == expected_sizes
        assert_contiguous_slots(assignments)


def test_increasing_rack_weight_moves_keys_only_within_region(spark):
    first_region, second_region = old_tree = build_uniform_tree(8)
    rack, sibling_rack = first_region.children
    new_tree = [
        replace(first_region, children=[replace(rack, weight=2), sibling_rack]),
        second_region,
    ]
    moves = [
        pair
        for pair in count_shard_moves(spark, old_tree, new_tree)
        if pair[0] != pair[1]
    ]
    assert {old for old, _ in moves} == {
        shard.number for shard in sibling_rack.children
    }
    assert {new for _, new in moves} == {shard.number for shard in rack.children}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    def collect_assignments(n_partitions):
        return sorted(
            assign_shards(
                spark.range(0, N_KEYS, 1, n_partitions), build_uniform_tree(4), "id"
            ).collect()
        )

    rows = collect_assignments(1)
    assert_contiguous_slots(rows)
    assert rows == collect_assignments(7)


def test_preserves_columns_of_edge_case_rows(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    assigned_df = assign_shards(
        docs.withColumn("slot", F.lit("old")), build_uniform_tree(4), ties=["text"]
    )
    rows = assigned_df.collect()
    assert Counter(assigned_df.drop("shard", "slot").collect()) == Counter(
        docs.collect()
    )
    assert len({row.shard for row in rows if row.doc_id == 5}) == 1
    assert_contiguous_slots(rows)
    assert (
        assign_shards(create_documents_df(spark, []), build_uniform_tree(4)).count()
        == 0
    )


@pytest.mark.parametrize(
    "tree",
    [
        [],
        [Branch("a", [])],
        [Branch("a", [Shard(1), Shard(1)])],
        [Branch("a", [Shard(1)]), Shard(2)],
    ],
)
def test_rejects_malformed_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), tree)
