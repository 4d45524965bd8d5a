"""Tests for Merkle tree manifests against a sort-based, single-machine reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import plain_manifest as plain
from tests.llm.support import EDGE_CASE_ROWS
from tests.support.compare import frame
from windtally.llm.bitmap_rank import build_id_bitmaps, rank_rows
from windtally.llm.manifest import (
    Manifest,
    build_manifest,
    compare_documents,
    verify_documents,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"

# Cover sizes around the run length and source names that sort differently in UTF-8 and UTF-16.
SOURCE_SIZES = {
    None: 2,
    "": 1,
    "top": 16,
    "a": 17,
    "hot": 257,
    "\uffee": 3,
    "\U0001f600": 33,
}
SOURCE_SIZES |= {f"small {number}": 1 for number in range(9)}


def generate_corpus_rows() -> list[tuple]:
    ids = iter(random.Random(1).sample(range(-9000, 0), 400))
    rows = [
        (
            next(ids),
            source,
            None if number % 5 == 0 else "de",
            number,
            f"Text {number} ä",
        )
        for source, size in SOURCE_SIZES.items()
        for number in range(size)
    ]
    return rows + [(doc_id, "odd", "", None, text) for doc_id, text in EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory) -> Manifest:
    conflicting_columns = dict.fromkeys(
        ("tree", "digest", "position", "block", "a.b"), F.lit("theirs")
    )
    manifest_dir = str(tmp_path_factory.mktemp("manifest"))
    build_manifest(
        frame(spark, SCHEMA, generate_corpus_rows())
        .withColumns(conflicting_columns)
        .repartition(3)
    ).save(manifest_dir)
    return Manifest.load(spark, manifest_dir)


def test_proofs_match_reference_and_detect_all_changes(spark, manifest):
    rows = generate_corpus_rows()
    altered = rows[0]
    moved = rows[40]
    removed = rows[100]
    changes = {
        altered: (*altered[:4], None),
        moved: (moved[0], "a", *moved[2:]),
        removed: None,
    }
    added = (10**9, "a", "de", 0, "")
    modified_df = frame(
        spark, SCHEMA, [added, *filter(None, (changes.get(row, row) for row in rows))]
    )

    expected = Counter()
    for row, subroot, root, proof in plain.build_manifest_entries(rows):
        current_row = changes.get(row, row)
        computed_root = current_row and plain.compute_root_from_proof(
            plain.leaf(current_row), proof
        )
        expected[
            *row[:2],
            plain.leaf(row),
            subroot,
            root,
            *proof,
            computed_root,
            row not in changes,
        ] += 1
    results = verify_documents(manifest, modified_df).collect()
    assert (
        Counter((*row[:5], *map(tuple, row.proof), *row[6:]) for row in results)
        == expected
    )

    differences = compare_documents(manifest, modified_df).drop("digest").collect()
    missing = [(row[0], 1, 0) for row in (altered, moved, removed)]
    assert sorted(differences) == sorted(
        missing + [(row[0], 0, 1) for row in (altered, moved, added)]
    )


def test_single_leaf_hash_equals_root(spark):
    row = (7, "s", "en", 2, "hi")
    docs = frame(spark, SCHEMA, [row])
    (result,) = verify_documents(build_manifest(docs), docs).collect()
    assert result.root == result.subroot == plain.sha256("1:71:s2:en1:22:hi")
    assert result.proof == [] and result.verified


def test_empty_table_has_no_root(spark):
    docs = frame(spark, SCHEMA, [])
    empty_manifest = build_manifest(docs)
    assert (
        empty_manifest.root is None
        and verify_documents(empty_manifest, docs).count() == 0
    )


def test_ranks_match_sort_order_for_dense_sparse_and_extreme_ids(spark):
    rng = random.Random(2)
    groups = {
        "dense": list(range(-4200, 4200)),
        "sparse": sorted({rng.getrandbits(n + 1) - 2**n for n in [*range(64)] * 9}),
        "extreme": [
            -(2**63),
            -(2**63) + 63,
            -1,
            0,
            63,
            64,
            4095,
            4096,
            2**63 - 64,
            2**63 - 1,
        ],
    }
    rows = [(name, key) for name, keys in groups.items() for key in keys]
    ids_df = frame(spark, "name string, key long", rng.sample(rows, len(rows)))
    assert sorted(rank_rows(ids_df, "name", "key", tie="key").collect()) == sorted(
        (name, key, rank, len(keys))
        for name, keys in groups.items()
        for rank, key in enumerate(keys)
    )
    sizes_df = build_id_bitmaps(ids_df.filter("name = 'dense'"), "name", "key").select(
        F.size("words")
    )
    assert sorted(size for (size,) in sizes_df.collect()) == [2, 2, 64, 64]
