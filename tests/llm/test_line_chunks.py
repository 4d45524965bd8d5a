"""Tests for content-defined line chunking and keep-first chunk deduplication."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    create_documents_df,
    get_physical_plan,
    random_text,
)
from windtally.llm.jobs import read_corpus_table, deduplicated_lines
from windtally.llm.line_chunks import (
    chunk_ranges,
    drop_repeated_chunks,
    remove_repeated_chunks,
)


def run_chunk_dedup(spark, rows, **options) -> dict:
    result = remove_repeated_chunks(create_documents_df(spark, rows), **options)
    return dict(result.select("doc_id", "text").collect())


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_chunks(lines, hashes):
    rotated = [
        0,
        *(to_signed_int64(value << 7 | value % 2**64 >> 57) for value in hashes),
    ]
    rolling_hashes = [value ^ previous for value, previous in zip(hashes, rotated)]
    boundaries = [
        i + 1
        for i in range(1, len(lines) - 2)
        if rolling_hashes[i - 1] > rolling_hashes[i] < rolling_hashes[i + 1]
    ]
    ranges = [
        range(start, end)
        for start, end in zip([0, *boundaries], [*boundaries, len(lines)])
    ]
    return {chunk for chunk in ranges if len(chunk) > 1} | {
        range(end - 2, end) for end in boundaries
    }


def reference_expanded_chunks(chunks, n_lines, margin=4):
    covered = {i for chunk in chunks for i in chunk}
    pairs = [
        range(i, i + 2)
        for i in range(n_lines - 1)
        if not {i, i + 1} <= covered
        and any(
            chunk.start - margin <= i and i + 2 <= chunk.stop + margin
            for chunk in chunks
        )
    ]
    return sorted([*chunks, *pairs], key=lambda chunk: chunk.start)


def test_job_matches_sequential_reference(spark, sample):
    lines = F.split("text", "\n")
    hashed_df = read_corpus_table(spark, sample).select(
        "doc_id", lines, F.transform(lines, lambda line: F.xxhash64(line))
    )
    chunked_docs = [
        (
            doc_id,
            doc_lines,
            {
                chunk: tuple(doc_lines[chunk.start : chunk.stop])
                for chunk in reference_chunks(doc_lines, hashes)
            },
        )
        for doc_id, doc_lines, hashes in sorted(hashed_df.collect())
    ]
    counts = Counter(
        content for _, _, chunks in chunked_docs for content in chunks.values()
    )
    seen, expected = set(), []
    for doc_id, doc_lines, chunks in chunked_docs:
        removed = set()
        for chunk in reference_expanded_chunks(
            [span for span in chunks if counts[chunks[span]] > 1], len(doc_lines)
        ):
            content = "\n".join(doc_lines[i] for i in chunk)
            if content in seen:
                removed.update(chunk)
            seen.add(content)
        text = "\n".join(line for i, line in enumerate(doc_lines) if i not in removed)
        expected.append((doc_id, text, len(doc_lines), len(removed)))
    result = deduplicated_lines(spark, sample)
    assert_native_plan(result)
    assert sorted(map(tuple, result.collect())) == expected
    assert any(0 < n_removed < n_lines for _, _, n_lines, n_removed in expected)


def test_reuses_text_shuffle_when_broadcast_is_disabled(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result = deduplicated_lines(session, sample)
    result.collect()
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#", get_physical_plan(result))


def test_inserted_line_changes_only_nearby_boundaries(spark):
    text = random_text(1, 1200, 6)
    docs = create_documents_df(
        spark, [(0, text), (1, f"a new first line\n{text}")]
    ).orderBy("doc_id")
    original, shifted = (
        row[0] for row in docs.select(chunk_ranges(F.split("text", "\n"))).collect()
    )
    assert (
        min(count for _, count in original) >= 2
        and sum(count for _, count in original) == 200
    )
    assert {(start + 1, count) for start, count in original[2:]} <= set(
        map(tuple, shifted)
    )


def test_removes_duplicate_passage_regardless_of_context(spark):
    passage = random_text(0, 360, 6)
    contexts = {
        n: (random_text(n, 6 * n, 6), random_text(-n - 50, 12, 6)) for n in range(1, 8)
    }
    rows = [
        (n, f"{prefix}\n{passage}\n{suffix}")
        for n, (prefix, suffix) in contexts.items()
    ]
    texts = run_chunk_dedup(spark, rows)
    assert texts.pop(1) == rows[0][1]
    for n, text in texts.items():
        assert text.startswith(contexts[n][0]) and text.endswith(contexts[n][1])
        assert len(set(text.split("\n")) & set(passage.split("\n"))) <= 10


def test_removes_duplicate_blocks_and_preserves_adjacent_lines(spark):
    blocks = {
        (length, variant): [f"block {length} {variant} line {i}" for i in range(length)]
        for length in (2, 3, 4, 5, 6, 12, 24)
        for variant in range(40)
    }
    assignments = list(enumerate(block_key for block_key in blocks for _ in range(20)))
    unique_lines = {
        n: [f"document {n} line {i}" for i in range(12)] for n, _ in assignments
    }
    rows = [
        (n, "\n".join(unique_lines[n][:6] + blocks[block_key] + unique_lines[n][6:]))
        for n, block_key in assignments
    ]
    texts = run_chunk_dedup(spark, rows)
    duplicate_counts = Counter()
    missed_counts = Counter()
    for n, (length, _) in assignments:
        assert [
            line for line in texts[n].split("\n") if line.startswith("document")
        ] == unique_lines[n]
        if n % 20 == 0:
            assert texts[n] == rows[n][1]
        else:
            duplicate_counts[length] += length
            missed_counts[length] += texts[n].count("block")
    recall = {
        length: 1 - missed_counts[length] / total
        for length, total in duplicate_counts.items()
    }
    assert all(rate >= 0.9 for length, rate in recall.items() if length >= 5), recall


def test_deduplicates_single_lines_only_above_passage_words(spark):
    short = random_text(1, 50)
    long = random_text(2, 51)
    rows = [(1, short), (2, short), (3, long), (4, f"before\n{long}\nafter")]
    assert run_chunk_dedup(spark, rows) == dict(rows)
    texts = run_chunk_dedup(spark, rows, passage_words=50)
    assert texts == {1: short, 2: short, 3: long, 4: "before\nafter"}


def test_requires_exact_match_and_respects_min_chars(spark):
    chunk = random_text(1, 20, 10)
    rows = [
        (1, chunk),
        (2, chunk.upper()),
        (3, f"{chunk} "),
        (4, "Yes.\nNo."),
        (5, "Yes.\nNo."),
    ]
    assert run_chunk_dedup(spark, [*rows, (6, chunk)]) == dict(rows) | {5: "", 6: ""}
    assert run_chunk_dedup(spark, [*rows, (6, chunk)], min_chars=40) == dict(rows) | {
        6: ""
    }


def test_keeps_first_occurrence_within_document(spark):
    passage = random_text(1, 240, 6)
    text = run_chunk_dedup(spark, [(1, "\n".join([passage] * 50))])[1]
    assert text.startswith(passage) and len(text) < 1.5 * len(passage)


def test_edge_case_rows_are_unchanged(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    result = remove_repeated_chunks(docs)
    assert Counter(result.drop("n_lines", "n_removed_lines").collect()) == Counter(
        docs.drop("n_lines").collect()
    )
    assert Counter(drop_repeated_chunks(docs).collect()) == Counter(docs.collect())
    assert drop_repeated_chunks(create_documents_df(spark, [])).count() == 0


def test_filter_drops_fully_duplicated_documents_and_updates_n_chars(spark):
    text = random_text(1, 60, 6)
    passage = random_text(2, 60)
    rows = [(n, text) for n in range(3000)] + [(-2, passage), (-1, f"mine\n{passage}")]
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", F.lit(-7).cast("long")
    )
    deduplicated_df = drop_repeated_chunks(docs, passage_words=50)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (-2, passage, -7),
        (-1, "mine", 4),
        (0, text, -7),
    ]
