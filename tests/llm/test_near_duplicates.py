"""Tests that near-duplicate groups match a brute-force comparison regardless of partitioning."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    shingles,
    brute_force_duplicate_groups,
    stored_rows,
)
from windtally.llm.components import connected_components
from windtally.llm.jobs import near_duplicates
from windtally.llm.minhash import IndexEntry, PostingLists, SimilarityConfig
from windtally.llm.near_duplicates import (
    _filter_link_candidates,
    _split_into_tiles,
    drop_near_duplicates,
    near_duplicate_groups,
)


def assert_matches_all_pairs(result, rows, threshold_percent):
    groups = brute_force_duplicate_groups(rows, threshold_percent)
    expected = [(n, len(shingles(text)), groups[n], n == groups[n]) for n, text in rows]
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def generate_near_duplicates(n_rows: int) -> list[tuple[int, str]]:
    """Generate chains of slightly mutated copies so that many pairs lie near any threshold."""
    rng = random.Random(5)
    texts = [random_text(n, 120).split() for n in range(3)]
    while len(texts) < n_rows:
        variant = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            variant[rng.randrange(len(variant))] = rng.choice(["red", "green", "blue"])
        texts.append(variant)
    return list(zip(rng.sample(range(10 * n_rows), n_rows), map(" ".join, texts)))


def test_job_matches_brute_force_reference(spark, sample):
    assert_matches_all_pairs(near_duplicates(spark, sample), stored_rows(sample), 85)


@pytest.mark.parametrize("cell_size", [10_000, 2000])
def test_finds_groups_spanning_multiple_cells(spark, cell_size):
    common_prefix = random_text(9, 60)
    rows = generate_near_duplicates(500) + [
        (-n, f"{common_prefix} {random_text(100 + n, n)}") for n in range(1, 60)
    ]
    result = near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(85), cell_size
    )
    assert_matches_all_pairs(result, rows, 85)


@pytest.mark.parametrize("n_visitors", [3000, 6000])
def test_splits_skewed_cell_without_losing_candidate_pairs(spark, n_visitors):
    probe_df = spark.range(n_visitors).selectExpr(
        "id AS node", "1L AS cell", "1 / 128 AS weight"
    )
    build_df = spark.range(-20, 0).selectExpr("id AS node", "pmod(id, 2) AS cell")
    tiles = defaultdict(lambda: ([], []))
    for row in _split_into_tiles(probe_df, build_df).collect():
        tiles[row.cell][row.visits].append(row.node)
    build_nodes, probe_nodes = zip(*tiles.values())
    assert all(sorted(nodes) == list(range(-19, 0, 2)) for nodes in build_nodes)
    assert sorted(node for nodes in probe_nodes for node in nodes) == list(
        range(n_visitors)
    )
    assert max(map(len, probe_nodes)) < 1.5 * 128


def test_candidate_filter_prunes_and_flags_dissimilar_template_variants(spark):
    template = random_text(1, 104)
    rows = [(n, f"{template} {random_text(10 + n, n)}") for n in (1, 8, 9, 17, 18)]
    texts_df = create_documents_df(spark, rows).toDF("node", "text")
    remote_by_node = dict(
        _filter_link_candidates(texts_df, SimilarityConfig(85))
        .select("node", "remote")
        .collect()
    )
    assert remote_by_node == {1: False, 8: False, 9: True, 17: True}


def test_threshold_boundary_and_word_tokenization(spark):
    def make_prefix(n_shingles, seed):
        return " ".join(random_text(seed, 104).split()[: n_shingles + 4])

    rows = [
        (1, make_prefix(100, 1)),
        (2, make_prefix(85, 1)),
        (3, make_prefix(100, 2)),
        (4, make_prefix(84, 2)),
    ]
    rows += [
        (5, "a b"),
        (6, " A\tB\n"),
        (7, "b a"),
        (8, "Ä"),
        (9, "ä"),
        (10, ""),
        (11, ""),
    ]
    result = near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(85)
    )
    assert {
        row.doc_id: row.component_id for row in result.collect() if not row.kept
    } == {2: 1, 6: 5}


def test_handles_edge_case_rows(spark):
    duplicates = [(7, random_text(7, 60)), (8, random_text(5, 81))]
    docs = create_documents_df(spark, EDGE_CASE_ROWS + duplicates, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = set(EDGE_CASE_ROWS) - {(None, random_text(7, 60, 6))} | {duplicates[0]}
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_table_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_duplicate_group_yields_one_edge_per_duplicate():
    config = SimilarityConfig()
    shingle_sets = config.shingle_sets(
        pa.array([f"{random_text(1, 100)} copy{n}" for n in range(400)])
    )
    entries = [
        IndexEntry(n, signature, signature, shingle_sets[n])
        for n, signature in enumerate(config.signatures(shingle_sets))
    ]
    assert list(PostingLists(entries, config).inner_links()) == [
        (n, 0) for n in range(1, 400)
    ]


def test_minhash_collisions_follow_binomial_distribution():
    config = SimilarityConfig(85)
    texts = [random_text(n, 104) for n in range(1500)]
    full_signatures = config.signatures(config.shingle_sets(pa.array(texts)))
    prefixes = pa.array([" ".join(text.split()[:89]) for text in texts])
    collisions = (
        full_signatures == config.signatures(config.shingle_sets(prefixes))
    ).sum(axis=1)
    assert collisions.mean() == pytest.approx(96 * 0.85, abs=0.4)
    assert collisions.std() == pytest.approx(np.sqrt(96 * 0.85 * 0.15), rel=0.1)
    assert collisions.min() >= config.min_matches


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = (
        list(zip(path, path[1:])) + [(5000, n) for n in range(100, 2000)] + [(70, 70)]
    )
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 2000), 5000], 100
    )
