"""Test the filter audit against a single-machine simulation of every filter order."""

import random
import re
from collections import Counter
from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_physical_plan,
    random_text,
    split_words,
)
from tests.support.compare import assert_same_table, frame
from windtally.llm.exact_copies import flag_exact_duplicates, find_duplicate_candidates
from windtally.llm.filter_audit import audit_filters, standard_filters
from windtally.llm.jobs import filter_interactions
from windtally.sql import build_job_sql

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def is_exact_duplicate(doc_id: int | None, text: str | None, rows: list[tuple]) -> bool:
    matching_ids = [
        row[0] for row in rows if (row[1] or "") == (text or "") and row[0] is not None
    ]
    return doc_id is not None and doc_id > min(matching_ids)


def failed_filters(doc_id: int | None, text: str | None, rows: list[tuple]) -> set[str]:
    text, words = text or "", split_words(text)
    failed_by_filter = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": is_exact_duplicate(doc_id, text, rows),
    }
    return {name for name, failed in failed_by_filter.items() if failed}


def simulate_filter_orders(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[field] == 1} - {None} for field in (1, 2)
    )
    filter_results = [
        (lang or "", doc_id, failed_filters(doc_id, text, rows))
        for doc_id, text, lang in rows
    ]
    steps, totals = [], Counter()
    for group in {group for group, _, _ in filter_results}:
        group_docs = [
            (doc_id, failed) for lang, doc_id, failed in filter_results if lang == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = group_docs
            for step, name in enumerate(order, start=1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                n_redundant = sum(name in failed for _, failed in group_docs) - len(
                    removed
                )
                n_unique = sum(failed == {name} for _, failed in group_docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                steps.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *removed_by_label,
                    )
                )
                totals[group, name] += len(removed)
    return [(*row, totals[row[0], row[1][row[2] - 1]]) for row in steps]


def test_job_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = connection.sql(build_job_sql("filter_interactions")).to_arrow_table()
    assert expected.num_rows == 4 * 600
    assert_same_table(filter_interactions(spark, sample), expected)


def test_audit_matches_simulation_on_edge_cases_and_boundary_values(spark):
    rng = random.Random(4)
    distinct_words = [f"w{index}" for index in range(100)]
    boundary_texts = [
        " ".join(distinct_words[:n] + ["w0"] * (100 - n)) for n in (79, 80, 100)
    ]
    boundary_texts += [
        " ".join(distinct_words[:99]),
        "A" + "é" * 9,
        "A" + "é" * 8,
        "\xa0".join(distinct_words),
    ]
    base_texts = [random_text(seed % 9, rng.choice([20, 150])) for seed in range(40)]
    noisy_texts = [
        rng.choice([text, text.upper(), f"{text} {text}"]) + rng.choice(["", " #"])
        for text in base_texts
    ]
    texts = [
        *EDGE_CASE_ROWS,
        (None, boundary_texts[0]),
        *enumerate(boundary_texts + noisy_texts, start=10),
    ]
    rows = [
        (doc_id, text, rng.choice([None, "", "en", "de"])) for doc_id, text in texts
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for doc_id, _ in texts * 2
    ]

    conflicting_columns = dict.fromkeys(
        ("part", "mask", "details", "toxic", "_metadata", "a.b"), F.lit("x")
    )
    docs = frame(spark, DOCUMENTS, rows).withColumns(conflicting_columns)
    report_df = audit_filters(
        docs, frame(spark, LABELS, [*labels, (999, 1, 1)]), standard_filters()
    )
    assert sorted(report_df.collect()) == sorted(simulate_filter_orders(rows, labels))


def test_empty_input_returns_no_rows(spark):
    report_df = audit_filters(
        frame(spark, DOCUMENTS, []), frame(spark, LABELS, []), standard_filters()
    )
    assert report_df.count() == 0


def test_scan_keeps_only_duplicate_candidates(spark, tmp_path):
    text_expr = "if(id % 3 = 0, 'hot', if(id < 600, 'pair ' || id DIV 3, string(id)))"
    source_df = spark.range(9000, numPartitions=5).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    source_df.withColumn("_metadata", F.lit("theirs")).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    _, _, candidates_df = find_duplicate_candidates(docs, F.lit(0), rows_per_slice=2000)
    candidate_ids = {row.doc_id for row in candidates_df.collect()}
    duplicate_ids = {
        doc_id for doc_id in range(9000) if doc_id % 3 == 0 or doc_id < 600
    }
    assert duplicate_ids <= candidate_ids and len(candidate_ids - duplicate_ids) < 50
    assert "Exchange" not in get_physical_plan(candidates_df) and set(
        candidates_df.inputFiles()
    ) == set(docs.inputFiles())


def test_saturated_filter_does_not_change_duplicate_flags(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, f"text {doc_id % 150}") for doc_id in range(10, 210)),
    ]
    flags_df = flag_exact_duplicates(
        create_documents_df(spark, rows),
        F.lit(0),
        rows_per_slice=50,
        counters_per_row=1,
    )
    expected = Counter(
        (doc_id, 0, is_exact_duplicate(doc_id, text, rows)) for doc_id, text in rows
    )
    assert Counter(map(tuple, flags_df.collect())) == expected


@pytest.mark.parametrize("names", [["E"], ["short"], "FGHIJKL"])
def test_rejects_invalid_filter_names(spark, names):
    with pytest.raises(ValueError, match="letter"):
        audit_filters(None, None, dict.fromkeys(names, F.lit(True)))
