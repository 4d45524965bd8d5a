"""Test that the q-gram filter finds every match that a full alignment finds."""

import random
import re
from collections import Counter

import numpy as np

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_physical_plan,
    random_text,
    stored_rows,
)
from windtally.llm.decontamination import drop_contaminated, find_leaks
from windtally.llm.jobs import benchmark_leaks
from windtally.llm.qgram_filter import PassageIndex, MatchTolerance


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows, clashing=True).withColumnRenamed(
        "doc_id", "item_id"
    )


def min_edit_distance(passage: str, text: str) -> int:
    """Return the passage's minimum edit distance to any substring, using the full DP matrix."""
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (chars != char))
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Deliberately corrupt test text with random insertions, deletions and substitutions."""
    for _ in range(n_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "e", "e" + text[index]]) + text[index + 1 :]
        )
    return text


def test_qgram_filter_and_banded_alignment_match_full_alignment():
    rng = random.Random(3)
    tolerance = MatchTolerance()
    items = [
        "".join(rng.choices("abcé中", k=length)) for length in (19, 40, 64, 80, 80)
    ]
    texts = [
        "".join(rng.choices("abc", k=rng.randrange(40)))
        + apply_random_edits(rng, rng.choice(items), rng.randrange(11))
        + "".join(rng.choices("abc", k=rng.randrange(3)))
        for _ in range(300)
    ]
    budgets = tolerance.edit_budget(np.array(list(map(len, items))))
    expected = {
        (row, item): edits
        for row, text in enumerate(texts)
        for item, passage in enumerate(items)
        if (edits := min_edit_distance(passage, text)) <= budgets[item]
    }
    matches = PassageIndex(items, tolerance).search(texts)
    min_edits = {}
    for edits, row, item in sorted(
        zip(matches["edits"], matches["row"], matches["item"])
    ):
        min_edits.setdefault((row, item), edits)
    assert min_edits == expected
    assert 7 in expected.values() and 100 < len(expected) < 250


def test_finds_every_occurrence_in_long_text():
    item = random_text(1, 10)
    matches = PassageIndex([item], MatchTolerance()).search([f"{item} filler " * 5000])
    assert len(set(matches["start"][matches["edits"] == 0])) == 5000


def test_passage_split_across_texts_does_not_match():
    item = random_text(1, 12)[:78]
    assert not len(
        PassageIndex([item], MatchTolerance()).search([item[:39], item[39:]])["row"]
    )


def test_search_handles_single_repeated_character():
    assert set(
        PassageIndex(["a" * 300], MatchTolerance()).search(["b", "a" * 5000])["row"]
    ) == {1}


def test_finds_obfuscated_and_partial_leaks_regardless_of_block_size(spark):
    items = [(n, random_text(100 + n, 40)) for n in range(5)]
    item_texts = dict(items)
    rows = [
        (0, f"\U0001f600 intro. {item_texts[0]} outro"),
        (1, item_texts[1].upper().replace(" ", "!!\n")),
        (2, apply_random_edits(random.Random(1), item_texts[2], 8)),
        (3, f"{random_text(1, 50)} {item_texts[3][60:160]}"),
        (4, f"{random_text(2, 50)} {item_texts[4][60:110]}"),
    ]
    docs = create_documents_df(spark, rows)
    leaks = sorted(find_leaks(docs, create_benchmark_df(spark, items)).collect())
    assert [row[:2] for row in leaks] == [(0, 0), (1, 1), (2, 2), (3, 3)]
    assert rows[0][1][leaks[0].start : leaks[0].end] == item_texts[0]
    assert leaks[0].item_share == 1 and leaks[3].item_share < 0.5
    blockwise_df = find_leaks(docs, create_benchmark_df(spark, items), block_chars=300)
    assert (
        get_physical_plan(blockwise_df).count("MapInArrow") == 1
        and sorted(blockwise_df.collect()) == leaks
    )


def test_short_items_require_exact_whole_word_match():
    items = [
        "What is 17 times 3?",
        "十七乘以三等于多少",
        "red planet",
        "x",
        "Red  planet!",
        "?!",
    ]
    matching_texts = [
        "So, what is 17 times 3? 51.",
        "请问十七乘以三等于多少呢",
        "A red planet",
        "X",
    ]
    non_matching_texts = [
        "what is 17 times 30",
        "bored planets",
        "red",
        "planet",
        "xx",
        "?!",
    ]
    matches = PassageIndex(items, MatchTolerance()).search(
        matching_texts + non_matching_texts
    )
    spans = sorted(zip(*(matches[name] for name in ("row", "item", "start", "end"))))
    assert spans == [
        (0, 0, 4, 22),
        (1, 1, 2, 11),
        (2, 2, 2, 12),
        (2, 4, 2, 12),
        (3, 3, 0, 1),
    ]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    suffix = EDGE_CASE_ROWS[-1][1][-100:]
    null_id_text = random_text(7, 60)
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "one"),
            (4, suffix),
            (4, suffix),
            (None, null_id_text),
        ],
    )
    assert Counter(row[:2] for row in find_leaks(docs, benchmark_df).collect()) == {
        (4, 3): 1,
        (2**63 - 1, 3): 1,
        (2**63 - 1, 4): 1,
        (None, None): 1,
    }
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (
        clean_df.columns == docs.columns and clean_df.count() == len(EDGE_CASE_ROWS) - 3
    )
    assert find_leaks(docs, create_benchmark_df(spark, [])).count() == 0
    assert drop_contaminated(create_documents_df(spark, []), benchmark_df).count() == 0


def test_job_matches_substring_search_on_sample(spark, sample):
    def normalize_rows(rows):
        return [
            (key, " ".join(re.findall(r"[^\W_]+", text.lower()))) for key, text in rows
        ]

    items = normalize_rows(stored_rows(sample, "benchmark", ("item_id", "text")))
    texts = normalize_rows(stored_rows(sample))
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    assert (
        expected
        and {row[:2] for row in benchmark_leaks(spark, sample).collect()} == expected
    )
