"""Tests that token ids round-trip losslessly through encoding, compression and storage."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    BYTE_BPE,
    EDGE_CASE_ROWS,
    WORD_BPE,
    create_documents_df,
    encode_token_bytes,
    random_text,
    stored_rows,
    tokenizer,
)
from windtally.llm.jobs import stored_tokens
from windtally.llm.patched_blocks import decode_blocks, encode_blocks
from windtally.llm.token_store import TokenFile, read_token_store, write_token_store
from windtally.llm.tokenizing import CachingEncoder, resolve_vocabulary_path

EDGE_CASE_CHARACTERS = "abS  \n\t\r'.,!$1é́ \u0085 　Σİ\U0001f600\x00\x1f"


def write_and_read_store(docs_df, path, **options):
    write_token_store(
        docs_df, str(path), resolve_vocabulary_path(BYTE_BPE), end_id=0, **options
    )
    return read_token_store(docs_df.sparkSession, str(path)).orderBy("start").collect()


def assert_encoding_matches(
    reference: Tokenizer, encoder: CachingEncoder, texts: list[str]
):
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_caching_encoder_matches_reference_tokenizer(name):
    encoder = CachingEncoder(tokenizer(name).to_str())

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=30), min_size=1, max_size=5))
    def check_encoding(texts):
        assert_encoding_matches(tokenizer(name), encoder, texts)

    check_encoding()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    prefix_tokenizer = Tokenizer.from_str(tokenizer(BYTE_BPE).to_str())
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_encoding_matches(
        prefix_tokenizer,
        CachingEncoder(prefix_tokenizer.to_str()),
        ["one, two.\nthree", ""],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 40), st.integers(0, 2**32 - 1)),
        min_size=1,
        max_size=400,
    ),
    st.sampled_from([0, 50, 90, 100]),
)
def test_blocks_round_trip(values, percentile):
    encoded, offsets = encode_blocks(np.array(values, np.uint32), percentile)
    assert decode_blocks(encoded, offsets[:-1])[: len(values)].tolist() == values


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = np.arange(128, dtype=np.uint32) % 16 + 1_000_000
    values[77] = 2**32 - 1
    header_size, packed_size, exception_size = 1, 8, 1
    assert (
        len(encode_blocks(values, 90)[0]) == header_size + packed_size + exception_size
    )
    assert len(encode_blocks(values, 100)[0]) == header_size + 64


def test_stored_tokens_job_matches_reference_tokenizer(spark, sample):
    expected, start = [], 0
    for doc_id, text in sorted(stored_rows(sample)):
        ids = encode_token_bytes(BYTE_BPE, text, 0)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, stored_tokens(spark, sample).collect())) == expected


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path):
    path = tmp_path / "a store"
    rows = write_and_read_store(
        create_documents_df(spark, EDGE_CASE_ROWS, clashing=True),
        path,
        tokens_per_file=100,
    )
    expected = Counter(
        (doc_id, encode_token_bytes(BYTE_BPE, text, 0))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == expected
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert len(list(path.glob("tokens/*.pfor"))) > 3


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert (
        write_and_read_store(create_documents_df(spark, []), tmp_path / "store") == []
    )


def test_write_raises_if_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_and_read_store(create_documents_df(spark, []), tmp_path)


def test_reads_arbitrary_ranges_and_ignores_files_from_failed_tasks(spark, tmp_path):
    path = tmp_path / "store"
    text = random_text(1, 500)
    write_and_read_store(create_documents_df(spark, [(1, text)]), path)
    (file,) = path.glob("tokens/*.pfor")
    ids = np.frombuffer(encode_token_bytes(BYTE_BPE, text, 0), "<u4")
    with pa.OSFile(str(file)) as source:
        for start, end in [(0, 1), (127, 129), (128, 256), (300, len(ids)), (5, 5)]:
            assert (
                TokenFile(source).tokens(start, end).tolist() == ids[start:end].tolist()
            )

    # Simulate a partially written file left by a failed task attempt.
    partial_file = Path(file.parent, "part-0000000-00000-999.pfor")
    partial_file.write_bytes(file.read_bytes()[:100])
    assert read_token_store(spark, str(path)).count() == 1
    with pytest.raises(ValueError), pa.OSFile(str(partial_file)) as source:
        TokenFile(source)
