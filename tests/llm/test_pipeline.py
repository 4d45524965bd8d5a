"""Tests that each corpus pipeline stage removes only the content it targets."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD_BPE,
    create_documents_df,
    encode_token_bytes,
    random_text,
)

BENCHMARK_ITEM = random_text(900, 30)


def write_data_dir(docs, data_dir) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        f"{data_dir}/benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_from_previous_output(spark, tmp_path):
    multiline_text = random_text(20, 90, 9)
    passage = random_text(21, 60)
    single_line_text = random_text(22, 200)
    injected_texts = {
        20: multiline_text,
        21: multiline_text,
        22: f"{random_text(23, 70, 7)}\n{passage}",
        23: f"{random_text(24, 70, 7)}\n{passage}",
        24: single_line_text,
        25: f"{single_line_text} again",
        26: f"{random_text(25, 40)} {BENCHMARK_ITEM}",
        27: "buy now " * 60,
    }
    docs = create_documents_df(
        spark, EDGE_CASE_ROWS + list(injected_texts.items()), clashing=True
    )
    data_dir = write_data_dir(docs, tmp_path)
    expected_dtypes = docs.dtypes
    ids = Counter(row.doc_id for row in docs.collect())
    dropped_by_stage = {}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == expected_dtypes
        remaining_ids = Counter(row.doc_id for row in docs.collect())
        dropped_by_stage[name], ids = ids - remaining_ids, remaining_ids
    assert dropped_by_stage == {
        "quality_rules": Counter([1, 2, 3, 4, None, -(2**63), 27]),
        "line_dedup": Counter([21]),
        "near_dedup": Counter([5, 25]),
        "decontamination": Counter([26]),
    }
    pieces = pack_stage(spark, docs, data_dir).collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == ids
    (deduplicated_tokens,) = (bytes(row.ids) for row in pieces if row.doc_id == 23)
    assert deduplicated_tokens == encode_token_bytes(
        WORD_BPE, random_text(24, 70, 7), 1
    )


def test_quality_stage_learns_from_labels_to_drop_unlabelled_toxic_documents(
    spark, tmp_path
):
    # Synthetic data: an invented word stands in for an insult.
    rows = [(n, random_text(n, 60) + " zörgl" * 3 * (n % 2)) for n in range(30)]
    docs = create_documents_df(spark, rows)
    labels = {"doc_id": list(range(20)), "toxic": [0, 1] * 10}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    filtered_df = corpus_pipeline.apply_quality_rules(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(0, 30, 2))


def test_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_data_dir(create_documents_df(spark, []), tmp_path)
    )
    assert packed_df.count() == 0 and {"doc_id", "sequence_id", "offset", "ids"} <= set(
        packed_df.columns
    )


def test_line_dedup_leaves_no_fragments_of_multiline_near_duplicates(spark):
    originals = [(n, random_text(n, 400, 10)) for n in range(20)]
    near_duplicates = [
        (100 + n, text.replace(text.split()[200], "edited", 1)) for n, text in originals
    ]
    docs = corpus_pipeline.deduplicate_lines(
        spark, create_documents_df(spark, originals + near_duplicates), ""
    )
    assert sorted(map(tuple, docs.collect())) == originals
