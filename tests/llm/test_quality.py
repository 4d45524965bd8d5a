"""Tests for text statistics, quality rules and rule cascade ordering."""

from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    create_documents_df,
    random_text,
    stored_rows,
    split_words,
)
from windtally.llm import quality
from windtally.llm.columns import sanitize_text
from windtally.llm.insults import INSULTS
from windtally.llm.jobs import quality_verdicts

GOOD_TEXT = random_text(1, 120, 10)

# Synthetic data: for each rule, one text that violates it.
LOW_QUALITY_TEXTS = {
    "symbol_heavy": GOOD_TEXT.replace(" ", " | "),
    "shouting": GOOD_TEXT.upper(),
    "few_letters": " ".join(str(1000 + n * n) for n in range(100)),
    "repeated_lines": GOOD_TEXT + f"\n{'x' * 60}" * 9,
    "odd_word_length": " ".join(word * 5 for word in GOOD_TEXT.split()),
    "placeholder_text": f"Lorem ipsum {GOOD_TEXT}",
    "abusive": f"You stupid idiot! {GOOD_TEXT}",
}


def reference_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def verdicts(spark, sample):
    result = quality_verdicts(spark, sample)
    assert_native_plan(result)
    return {row.doc_id: row for row in result.collect()}


def test_job_statistics_match_reference(verdicts, sample):
    for doc_id, text in stored_rows(sample):
        stats = reference_text_stats(text)
        failed = stats[0] < 50 or 100 * stats[4] > 50 * stats[0]
        assert verdicts[doc_id][1:7] == (*stats, failed)
        assert not (failed and verdicts[doc_id].kept)


def test_verdicts_match_labels(verdicts, sample):
    for doc_id, quality_label, toxic in stored_rows(
        sample, "labels", ("doc_id", "quality", "toxic")
    ):
        if not toxic and not verdicts[doc_id].base_failed:
            assert verdicts[doc_id].kept == bool(quality_label)


def passes_reference_rules(text: str) -> bool:
    n_words, word_chars, n_symbols, _, n_repeats = reference_text_stats(text)
    if n_words < 50 or 2 * n_repeats > n_words:
        return False
    lines = text.split("\n")
    tokens = regex.split(r"\P{L}+", text.lower())
    insults = [token for token in tokens if token in INSULTS]
    return not (
        n_symbols > 0.04 * len(text)
        or sum(map(str.isupper, text)) > 0.4 * len(text)
        or sum(not char.isalpha() and not char.isspace() for char in text)
        > 0.4 * len(text)
        or sum(map(len, set(lines))) < 0.7 * sum(map(len, lines))
        or not 2 <= word_chars / n_words <= 15
        or "lorem ipsum" in text.lower()
        or (len(set(insults)) > 1 and 500 * len(insults) >= len(tokens))
    )


def test_job_without_labels_matches_reference_rules(spark, sample, tmp_path):
    for name, rows in (("odd", EDGE_CASE_ROWS + stored_rows(sample)), ("empty", [])):
        create_documents_df(spark, rows, clashing=True).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        verdicts_df = quality_verdicts(spark, f"{tmp_path}/{name}").select(
            "doc_id", "kept"
        )
        expected = Counter(
            (doc_id, passes_reference_rules(text or "")) for doc_id, text in rows
        )
        assert Counter(map(tuple, verdicts_df.collect())) == expected


def test_edge_case_statistics_match_reference(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "A b c a b c",
        "x\n\n \n \nx\nx \n#|",
        "ab " * 50_000,
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts))
    results = (
        create_documents_df(spark, rows)
        .select("text", quality.text_statistics(sanitize_text()))
        .collect()
    )
    assert [tuple(stats) for _, stats in results] == [
        reference_text_stats(text) for text, _ in results
    ]


@pytest.mark.parametrize("counted", [False, True])
def test_each_rule_rejects_violation_and_accepts_good_text(spark, counted):
    docs = create_documents_df(
        spark, list(enumerate([GOOD_TEXT, *LOW_QUALITY_TEXTS.values()]))
    )
    stats = quality.text_statistics(sanitize_text()) if counted else None
    results = (
        docs.withColumns(quality.content_rules(counts=stats))
        .orderBy("doc_id")
        .collect()
    )
    assert not any(results[0][name] for name in quality.content_rules())
    assert all(row[name] for row, name in zip(results[1:], LOW_QUALITY_TEXTS))


def test_orders_rules_by_rejection_rate_per_cost(spark):
    docs = create_documents_df(spark, [(n, random_text(n, 100)) for n in range(200)])
    expensive_zero = F.length(F.sha2(F.repeat("text", 1500), 512)) - 128
    rules = {
        "dear": (F.col("doc_id") + expensive_zero) % 2 == 0,
        "dear_and_idle": expensive_zero > 0,
        "cheap": F.col("doc_id") % 2 == 1,
    }
    cascade = quality.plan_cascade(docs, rules)
    assert [step.name for step in cascade] == ["cheap", "dear", "dear_and_idle"]
    assert cascade[0].rejected_share == pytest.approx(0.5)


def test_cascade_short_circuits_after_first_rejection(spark):
    is_odd = F.col("doc_id") % 2 == 1
    raising_rule = F.when(is_odd, F.raise_error("evaluated")).otherwise(
        F.col("doc_id") == 2
    )
    cascade = [
        quality.CascadeStep("odd", is_odd, 0.5, 0),
        quality.CascadeStep("two", raising_rule, 0.1, 0),
    ]
    docs = create_documents_df(spark, [(n, "") for n in range(4)])
    actual = dict(
        docs.select("doc_id", quality.first_rejecting_rule(cascade)).collect()
    )
    assert actual == {0: None, 1: "odd", 2: "two", 3: "odd"}


def test_filter_handles_edge_case_rows_and_preserves_columns(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        5: 3,
        None: 1,
        2**63 - 1: 1,
    }


def test_empty_table_returns_no_rows(spark):
    assert quality.drop_low_quality(create_documents_df(spark, [])).count() == 0
