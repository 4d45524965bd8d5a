"""Tests for distributed file listing and reading, with task counts that scale with the data."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import files
from tests.support.compare import assert_same_rows, frame
from tests.support.usage import measured
from windtally.sources import listing
from windtally.sources.folders import study_files
from windtally.sources.listing import list_files, with_content
from windtally.sources.text_files import read_text_files


def test_lists_wide_and_deep_tree_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "_FOLDERS_PER_TASK", 2)
    contents = {f"s{n % 12}/ä {n % 2}%/[{n}].csv": "x" * (n % 4) for n in range(60)}
    contents |= {"top.txt": "", "/".join("abcdefghijkl"): "deep"}
    hidden_files = {"_temporary/part": "x", "s1/.lock": "x"}
    root = files.write_files(tmp_path / "a {b}*", contents | hidden_files)
    os.utime(f"{root}/top.txt", ns=(0, 1_700_000_000_123_456_789))
    Path(root, "no files").mkdir()

    files_df = list_files(spark, root)
    expected = [(path, len(text), text.encode()) for path, text in contents.items()]
    assert_same_rows(
        with_content(files_df).select("file_path", "file_size", "file_bytes"), expected
    )
    assert len(files_df.inputFiles()) > 4
    mtime_df = files_df.filter("file_path = 'top.txt'").select(
        F.unix_millis("modified_at")
    )
    assert_same_rows(mtime_df, [(1_700_000_000_123,)])


def test_list_files_handles_single_file_empty_folder_and_missing_path(spark, tmp_path):
    assert with_content(list_files(spark, str(tmp_path))).count() == 0
    files.write_files(tmp_path, {"a.csv": "", "b.csv": "b"})
    assert_same_rows(
        list_files(spark, f"{tmp_path}/a.csv").select("file_path"), [("a.csv",)]
    )
    with pytest.raises(Exception, match="does not exist"):
        list_files(spark, f"{tmp_path}/absent")


def test_listing_prunes_unrequested_scenario_folders(spark, tmp_path):
    folder = files.write_files(tmp_path, {"wanted/a.dat": "a", "other/b.dat": "b"})
    files_df = study_files(spark, "", folder, scenarios=["wanted", "absent"])
    listing_df = spark.read.parquet(*files_df.inputFiles())
    assert_same_rows(listing_df.select("file_path"), [("wanted/a.dat",)])


def test_splits_files_into_blocks_without_shuffling_content(spark, tmp_path):
    lines = [os.urandom(40).hex() if n % 7 else " \r" for n in range(9000)]
    contents = {
        "long.csv": "\n".join(lines),
        "empty.csv": "",
        "short.csv": "1\n2",
        "gone.csv": "x",
    }
    files_df = list_files(spark, files.write_files(tmp_path, contents))
    (tmp_path / "gone.csv").unlink()
    with measured(spark) as usage:
        text_files = read_text_files(
            files_df, preamble=2, wanted=F.col("file_path") != "gone.csv"
        )
    assert usage.shuffled_bytes < 5000

    _, _, header, *data = filter(str.strip, lines)
    summaries_df = text_files.summaries()
    headerless = [
        ("empty.csv", None, 0, 0),
        ("short.csv", None, 2, 0),
        ("gone.csv", None, 0, 0),
    ]
    expected = [("long.csv", header, len(data) + 3, len(data)), *headerless]
    assert_same_rows(summaries_df.drop("part_starts"), expected)
    expected_lines = [("long.csv", *line) for line in enumerate(data, start=1)]
    assert_same_rows(text_files.data_lines(summaries_df), expected_lines)

    rows = [("long.csv", *line) for line in enumerate(lines, start=1)]
    lines_df = frame(spark, "file_path string, line_no int, line_text string", rows)
    files_from_lines = read_text_files(lines_df, preamble=2)
    assert_same_rows(
        files_from_lines.data_lines(files_from_lines.summaries()), expected_lines
    )
