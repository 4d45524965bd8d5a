"""Test Bloom filter count estimates, and model scores against a dictionary-based reference."""

import math
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    stored_rows,
    split_words,
)
from windtally.llm.arrays import splitmix64
from windtally.llm.jobs import language_model_scores
from windtally.llm.language_model import Smoothing, score_texts, train_language_model
from windtally.llm.log_bloom import LogFrequencyBloomFilter


def tokens(text):
    return [*split_words(text, lower=True), None]


def expected_base_scores(rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(math.log10((count + 0.1) / total) for count in token_counts)
        yield doc_id, len(token_counts), sum(
            count > 0 for count in token_counts
        ), pytest.approx(score)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


@pytest.fixture(scope="module")
def scores(spark, sample):
    return {row.doc_id: row for row in language_model_scores(spark, sample).collect()}


@pytest.fixture(scope="module")
def training(sample):
    return [text for doc_id, text in stored_rows(sample) if not is_held_out(doc_id)]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    bloom = LogFrequencyBloomFilter()
    keys = splitmix64(np.arange(40_000, dtype=np.uint64))
    counts = np.random.default_rng(1).zipf(1.5, len(keys)) * (np.arange(len(keys)) % 2)
    bits = bloom.build(keys[counts > 0], counts[counts > 0])
    levels = bloom.probe(
        bits, keys, np.zeros(len(keys), int), np.full(len(keys), len(bits))
    )
    assert (levels >= bloom.levels_of(counts)).all()
    assert (levels > bloom.levels_of(counts)).mean() < 0.015
    assert bloom.counts_of(bloom.levels_of(counts)) == pytest.approx(counts, rel=0.25)


def test_token_counts_and_base_scores_match_reference(scores, sample, training):
    n_tokens = sum(len(tokens(text)) for text in training)
    for doc_id, *expected in expected_base_scores(stored_rows(sample), training):
        row = scores[doc_id]
        assert [row.n_tokens, row.n_known, row.base_score] == expected
        assert (row.held_out, row.train_tokens) == (is_held_out(doc_id), n_tokens)


def test_scores_approximate_exact_bigram_model(scores, sample, training):
    unigram_counts = Counter(token for text in training for token in tokens(text))
    bigram_counts = Counter(
        bigram for text in training for bigram in pairwise([None, *tokens(text)])
    )
    total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    smoothing = Smoothing()

    def bigram_probability(prev_token, token):
        weight = smoothing.max_weight / (
            unigram_counts[prev_token] + smoothing.context_count
        )
        unigram_probability = (unigram_counts[token] + 0.1) / total
        return (
            weight * bigram_counts[prev_token, token]
            + (1 - weight * unigram_counts[prev_token]) * unigram_probability
        )

    exact_scores = {
        doc_id: sum(
            math.log10(bigram_probability(*bigram))
            for bigram in pairwise([None, *tokens(text)])
        )
        for doc_id, text in stored_rows(sample)
    }
    # Quantizing two counts can shift their ratio by one level. Over a corpus the errors cancel out.
    max_token_error = math.log10(LogFrequencyBloomFilter().base)
    assert all(
        abs(row.score - exact_scores[doc_id]) <= row.n_tokens * max_token_error
        for doc_id, row in scores.items()
    )
    assert sum(row.score for row in scores.values()) == pytest.approx(
        sum(exact_scores.values()), rel=0.01
    )


def test_context_improves_held_out_scores(scores):
    held_out = [row for row in scores.values() if row.held_out]
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )


def test_scores_match_with_and_without_broadcast(spark):
    rows = EDGE_CASE_ROWS + [(10 + n, random_text(n % 5, 40 + n)) for n in range(30)]
    docs = create_documents_df(spark, rows, clashing=True)
    model = train_language_model(
        docs.filter("doc_id < 30"), Smoothing(order=3), text_bytes_per_slice=20
    )
    broadcast_scores = Counter(score_texts(docs, model).collect())
    assert broadcast_scores == Counter(
        score_texts(docs, model, max_broadcast_bytes=0).collect()
    )
    assert broadcast_scores.total() == len(rows)


def test_multi_stage_shuffle_preserves_model_and_scores(spark):
    docs = create_documents_df(
        spark, [(n, random_text(n % 7, 30 + n)) for n in range(60)]
    ).repartition(7)
    single_stage_model, multi_stage_model = (
        train_language_model(docs, text_bytes_per_slice=1000, fan_out=fan_out)
        for fan_out in (1024, 3)
    )
    assert multi_stage_model.description.layout.n_slices > 9
    assert sorted(single_stage_model.slices.collect()) == sorted(
        multi_stage_model.slices.collect()
    )
    non_broadcast_df = score_texts(docs, multi_stage_model, max_broadcast_bytes=0)
    assert sorted(non_broadcast_df.collect()) == sorted(
        score_texts(docs, single_stage_model).collect()
    )
    assert (
        score_texts(
            create_documents_df(spark, []), multi_stage_model, max_broadcast_bytes=0
        ).count()
        == 0
    )


def test_counts_and_scores_edge_case_rows(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    actual = score_texts(docs, train_language_model(docs)).collect()
    expected = expected_base_scores(
        EDGE_CASE_ROWS, [text for _, text in EDGE_CASE_ROWS]
    )
    assert sorted((row[:4] for row in actual), key=_row_sort_key) == sorted(
        expected, key=_row_sort_key
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    model = train_language_model(empty_df)
    assert score_texts(empty_df, model).count() == 0
    assert tuple(
        score_texts(create_documents_df(spark, [(1, "a b")]), model).first()
    ) == (1, 3, 0, 0, 0)


def _row_sort_key(row):
    return repr(tuple(row[:3]))
