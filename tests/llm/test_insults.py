"""Test that learned stems detect abuse in held-out documents without flagging clean ones."""

from pathlib import Path

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    create_documents_df,
    random_text,
)
from windtally.llm.insults import is_abusive, learn_insult_stems
from windtally.llm.jobs import read_corpus_table

# Synthetic data: an insult in an invented language, with a different suffix in each text.
TOXIC_ROWS = [
    (n, f"{random_text(n, 60)} Zörgl{suffix}, zörgl{suffix}!")
    for n, suffix in enumerate("abcdefgh", 100)
]
NON_TOXIC_ROWS = [(200 + n, random_text(n + 200, 60)) for n in range(8)]
LABELS = [(doc_id, 1) for doc_id, _ in TOXIC_ROWS] + [
    (doc_id, 0) for doc_id, _ in NON_TOXIC_ROWS
]


def learn_stems_from_rows(spark, rows, labels, **options):
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int").withColumn(
        "text", F.lit(1)
    )
    return learn_insult_stems(
        create_documents_df(spark, rows, clashing=True), labels_df, **options
    )


def test_classifies_held_out_documents(spark, sample):
    data_dir = str(Path(sample).with_name("sf0.1"))
    docs, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    stems = learn_insult_stems(docs, labels_df.filter(~is_held_out))
    eval_df = docs.join(labels_df.filter(is_held_out), "doc_id").filter(
        F.size(F.split("text", " ")) >= 50
    )
    rates_df = eval_df.groupBy("toxic").agg(
        F.avg(is_abusive(F.col("text"), stems=stems).cast("int"))
    )
    assert_native_plan(rates_df)
    rejection_rates = dict(rates_df.collect())
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.005


def test_learns_common_stem_despite_edge_case_rows_and_labels(spark):
    edge_case_labels = [
        (None, 1),
        (4, None),
        (1, 1),
        (2, 0),
        (5, 0),
        (5, 1),
        (2**63 - 1, 0),
        (999, 1),
    ]
    assert learn_stems_from_rows(
        spark,
        TOXIC_ROWS + NON_TOXIC_ROWS + EDGE_CASE_ROWS,
        LABELS * 2 + edge_case_labels,
    ) == ["zörgl"]


def test_does_not_overfit_to_near_duplicates_of_one_toxic_text(spark):
    near_duplicates = [(n, f"{random_text(0, 200)} {n}") for n in range(40)]
    labels = LABELS + [(doc_id, 1) for doc_id, _ in near_duplicates]
    assert (
        len(
            set(
                learn_stems_from_rows(
                    spark, TOXIC_ROWS + NON_TOXIC_ROWS + near_duplicates, labels
                )
            )
            - {"zörgl"}
        )
        <= 3
    )


def test_learns_weak_stem_among_thousands_of_stronger_candidates(spark):
    near_duplicates = [(n, f"{random_text(0, 1500)} {n}") for n in range(20)]
    labels = LABELS + [(doc_id, 1) for doc_id, _ in near_duplicates]
    assert "zörgl" in learn_stems_from_rows(
        spark, TOXIC_ROWS + NON_TOXIC_ROWS + near_duplicates, labels
    )


def test_learns_no_stems_without_enough_examples_of_both_classes(spark):
    assert (
        learn_stems_from_rows(spark, TOXIC_ROWS, LABELS)
        == learn_stems_from_rows(spark, [], [])
        == []
    )
    assert (
        learn_stems_from_rows(
            spark, TOXIC_ROWS + NON_TOXIC_ROWS, LABELS, max_examples=5
        )
        == []
    )


def test_stems_require_more_matches_than_listed_insults(spark):
    expected_by_text = {
        "stupid idiot": True,
        "Put the trash in the trash can on Trash Day": False,
        "zörglx ZÖRGLY": False,
        "zörglx ZÖRGLY blup": True,
        "zörglx blups idiot": True,
        "zörg azörgl zörgx": False,
        f"zörgl zörgl zörgl {random_text(1, 400)}": False,
    }
    docs = create_documents_df(spark, list(enumerate(expected_by_text)))
    result_df = docs.select("text", is_abusive(F.col("text"), stems=["blup", "zörgl"]))
    assert dict(result_df.collect()) == expected_by_text
