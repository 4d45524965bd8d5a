"""Test sinks under reruns, interrupted writes and skewed partitions."""

from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, list_data_files, frame, read_csv
from tests.support.files import write_files
from tests.support.usage import measured
from windtally.operators.tidy import max_row_per_key
from windtally.runtime import files
from windtally.sinks import exports, merge
from windtally.sinks.exports import write_model_input
from windtally.sinks.output import Output
from windtally.sinks.tables import write_table
from windtally.sources.schemas import TABLE_SCHEMAS, to_ddl
from windtally.sources.tables import (
    find_missing_scenarios,
    build_partition_folder,
    list_partition_folders,
    read_partitions,
    read_scenarios,
)

SCHEMA = "scenario string, key int, value double"


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_rerun_overwrites_only_covered_partitions(spark, out_dir, fmt):
    initial_df = frame(
        spark, SCHEMA, [(name, 1, 1e-7) for name in ("007", "redone", "now empty")]
    )
    write_table(initial_df, out_dir, ["scenario"], fmt=fmt, covering=True)
    rerun_df = frame(spark, SCHEMA, [("redone", 2, None)])
    write_table(
        rerun_df,
        out_dir,
        ["scenario"],
        fmt=fmt,
        covering=initial_df.filter("scenario != '007'"),
    )
    stored_df = read_scenarios(spark, out_dir, None, SCHEMA, fmt)
    assert_same_rows(stored_df, [("007", 1, 1e-7), ("redone", 2, None)])


def test_partition_values_with_special_characters_round_trip(spark, out_dir):
    scenarios = ["", "a/b=c", "50% [x]", "Süd+1", "it's: {so}^"]
    df = frame(spark, SCHEMA, [(name, 1, 1.0) for name in scenarios])
    write_table(df, out_dir, ["scenario"], covering=True)
    assert_same_rows(read_partitions(out_dir, df.schema, df.select("scenario")), df)
    expected = {
        (name,): build_partition_folder(out_dir, "scenario", name) for name in scenarios
    }
    assert list_partition_folders(spark, out_dir, ["scenario"]) == expected
    assert_same_rows(
        find_missing_scenarios(spark, out_dir, [*scenarios, "gone"]), [("gone",)]
    )
    assert read_scenarios(spark, out_dir, ["", "a/b=c", "gone"], SCHEMA).count() == 2


@pytest.mark.parametrize("as_table", [False, True])
def test_single_scenario_rerun_lists_only_its_partitions(
    spark, out_dir, monkeypatch, as_table
):
    out = Output(spark, out_dir)
    partition_cols = ["scenario", "key"]
    initial_df = frame(
        spark, SCHEMA, [(name, key, 1.0) for name in "abc" for key in (1, 2)]
    )
    out.table("t", initial_df, partition_cols, covering=True)
    # Inject an invalid partition folder that would break any full-table listing.
    write_files(Path(out.path("t")), {"scenario=b/other=1/part-0.parquet": "PAR1"})

    listed, list_children = [], files.children
    monkeypatch.setattr(
        files, "children", lambda *args: listed.append(args[1]) or list_children(*args)
    )
    rerun_df = frame(spark, SCHEMA, [("a", 2, 5.0), ("a", 3, 5.0)])
    covered = rerun_df.select("scenario") if as_table else {"scenario": ["a"]}
    assert_same_rows(
        out.table("t", rerun_df, partition_cols, covering=covered), rerun_df
    )
    output_folders = [folder for folder in listed if folder.startswith(out_dir)]
    assert output_folders and all("/scenario=a" in folder for folder in output_folders)
    assert len(list_data_files(out.path("t/scenario=c"))) == 2


def test_covering_dataframe_overwrites_only_matching_partitions(spark, out_dir):
    partition_cols = ["scenario", "key"]
    initial_df = frame(
        spark, SCHEMA, [(name, key, 1.0) for name in "ab" for key in (1, 2)]
    )
    write_table(initial_df, out_dir, partition_cols, covering=True)
    covered = [("b", 2, None), *(("a", key, None) for key in range(1, 200, 2))]
    write_table(
        initial_df.limit(0),
        out_dir,
        partition_cols,
        covering=frame(spark, SCHEMA, covered),
    )
    assert_same_rows(
        read_scenarios(spark, out_dir, None, SCHEMA), [("a", 2, 1.0), ("b", 1, 1.0)]
    )


def test_missing_table_reads_as_empty(spark, out_dir):
    assert read_scenarios(spark, out_dir, ["any"], SCHEMA).collect() == []


def test_each_run_writes_separate_report_with_header_even_when_empty(spark, out_dir):
    for rows in ([("a", 1, None)], []):
        with Output(spark, out_dir) as out:
            out.report("findings", frame(spark, SCHEMA, rows))
    header = ["scenario", "key", "value"]
    assert read_csv(f"{out_dir}/reports/findings/0001") == [header, ["a", "1", ""]]
    assert read_csv(f"{out_dir}/reports/findings/0002") == [header]


def test_write_table_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(
            frame(spark, SCHEMA, []), str(tmp_path), ["scenario"], covering=True
        )
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_report_write_failure_fails_job(spark, out_dir):
    with pytest.raises(Exception, match="made-up failure"), Output(
        spark, out_dir
    ) as out:
        out.report(
            "broken",
            spark.range(1).select(F.raise_error("made-up failure").cast("int")),
        )


@pytest.fixture
def small_tasks(spark):
    """Session without AQE coalescing, so many tasks write each partition, as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_skewed_partition_is_sorted_across_files(small_tasks, out_dir):
    key_expr = "if(id % 50 = 0, NULL, if(id % 2 = 0, 500, id * 7 % 1000)) AS key"
    df = small_tasks.range(4000, numPartitions=4).selectExpr(
        "'hot' AS scenario", key_expr
    )
    write_table(df, out_dir, ["scenario"], ["key"], covering=True)
    parts = [
        pq.ParquetFile(path).read()["key"].to_pylist()
        for path in sorted(list_data_files(out_dir))
    ]
    keys = [key for part in parts for key in part]
    assert len(keys) == 4000 and max(map(len, parts)) < 1500
    assert keys == sorted(keys, key=lambda key: (key is None, key))


def test_scenario_written_by_many_tasks_produces_single_sorted_file(
    small_tasks, out_dir
):
    df = small_tasks.range(900, numPartitions=4).selectExpr(
        "if(id % 10 = 0, 'small', 'hot') AS scenario",
        "1003 AS variant_id",
        "id % 3 AS plant_id",
        "900 - id AS hour_no",
        "0.0001D AS unavailability",
        "'' AS rid",
    )
    write_model_input(df, out_dir, covering=True)
    assert len(read_csv(Path(out_dir, "scenario=small"))) == 91
    assert [path.name for path in Path(out_dir, "scenario=hot").iterdir()] == [
        "WeatherYear_hot.csv"
    ]
    _, *lines = read_csv(Path(out_dir, "scenario=hot"))
    keys = [(int(plant_id), int(hour)) for _, plant_id, hour, *_ in lines]
    assert len(keys) == 810 and keys == sorted(keys)


def test_model_input_is_sorted_in_single_scan_without_materializing(
    small_tasks, out_dir
):
    df = small_tasks.range(60_000, numPartitions=4).selectExpr(
        "if(id % 10 = 0, 'a/ä', 'hot') AS scenario",
        "1003 AS variant_id",
        "element_at(array(NULL, -5, 7, 7, 7, 7, 1099511627776), int(id % 7 + 1)) AS plant_id",
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 101 > 0 THEN id * 37 % 9000 - 50 END AS hour_no",
        "double(id) AS unavailability",
        "'ü' AS rid",
    )
    with measured(small_tasks) as usage:
        row_counts = write_model_input(df, out_dir, covering=True)
    assert (usage.scanned_rows, usage.stored_rows) == (60_000, 0)
    assert_same_rows(row_counts, [("a/ä", 6000), ("hot", 54_000)])
    _, *lines = read_csv(Path(out_dir, "scenario=hot"))
    keys = [[float(field or "inf") for field in line[1:3]] for line in lines]
    assert keys == sorted(keys) and {line[4] for line in lines} == {"ü"}
    assert sorted(float(line[3]) for line in lines) == [
        n for n in range(60_000) if n % 10
    ]


@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-1], lambda data: data.replace(b"3", b"8")],
    ids=["cut", "changed"],
)
def test_corrupt_pack_file_does_not_overwrite_output(tmp_path, damage):
    batches = [
        pa.record_batch({"scenario": ["s", "s"], "hours": hours, "line": lines})
        for hours, lines in [([0, 1], ["ä\n", "1\n"]), ([1, 2], ["2\n", "3\n"])]
    ]
    layout = exports.FileLayout(
        f"{tmp_path}/out", ["scenario"], "{scenario}.csv", "header\n"
    )
    packs_uri = tmp_path.as_uri()
    root_uri = Path(layout.root).as_uri()
    with patch.object(TaskContext, "get", return_value=Mock(taskAttemptId=lambda: 7)):
        extents = list(
            exports._write_pack_file(packs_uri, ["scenario", "hours"], batches)
        )
        list(exports._assemble_files(packs_uri, root_uri, layout, extents))
        # Simulate storage corruption: the bytes read back differ from those written.
        (tmp_path / "7").write_bytes(damage((tmp_path / "7").read_bytes()))
        with pytest.raises(OSError, match="is damaged"):
            list(exports._assemble_files(packs_uri, root_uri, layout, extents))
    assert (
        Path(layout.root, "scenario=s/s.csv").read_bytes()
        == "header\nä\n1\n2\n3\n".encode()
    )


def test_write_model_input_rejects_scenario_folder_with_unrelated_files(spark, out_dir):
    df = frame(
        spark,
        to_ddl(TABLE_SCHEMAS["model_inputs"]),
        [("new", "s", None, 1, 1, None, 'a,"b"')],
    )
    write_model_input(df, out_dir, covering=True)
    Path(out_dir, "scenario=s", "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_model_input(df.limit(0), out_dir, covering=True)
    assert read_csv(Path(out_dir, "scenario=s"))[1:] == [["", "1", "1", "", 'a,"b"']]


@pytest.fixture
def table(spark, out_dir) -> merge.UpsertTable:
    def deduplicate(df):
        return max_row_per_key(df, ["scenario", "key"], ["value"])

    initial_df = frame(spark, SCHEMA, [("a", 1, 5.0), ("a", 2, 5.0), ("b", 1, 5.0)])
    upsert_table = merge.UpsertTable.of(initial_df, out_dir, ["scenario"], deduplicate)
    upsert_table.merge(initial_df)
    return upsert_table


BATCH = [("a", 1, 9.0), ("a", 2, 1.0), ("c", 1, None)]
MERGED = [("a", 1, 9.0), ("a", 2, 5.0), ("b", 1, 5.0), ("c", 1, None)]


def test_merge_is_idempotent_and_preserves_other_partitions(spark, table):
    untouched_files = list_data_files(f"{table.path}/scenario=b")
    for _ in range(2):
        table.merge(frame(spark, SCHEMA, BATCH))
        assert_same_rows(table.read(), MERGED)
    assert list_data_files(f"{table.path}/scenario=b") == untouched_files
    assert not list(Path(table.path, "_merging").rglob("part-*"))


def test_merge_does_not_list_unaffected_partitions(spark, table):
    # Inject an invalid partition folder that would break any full-table listing.
    invalid_partition = Path(table.path, "scenario=b", "other=1")
    invalid_partition.mkdir()
    (invalid_partition / "part-0.parquet").write_bytes(b"PAR1")
    batch_df = frame(spark, SCHEMA, BATCH)
    table.merge(batch_df)
    assert_same_rows(
        table.read_touched_by(batch_df), [row for row in MERGED if row[0] != "b"]
    )


class FailingWriteTable(merge.UpsertTable):
    """Table that crashes after truncating a partition's files, before publishing the new ones."""

    def _publish(self, folder: str) -> None:
        for path in list_data_files(f"{self.path}/scenario=a"):
            path.write_bytes(b"")
        raise KeyboardInterrupt


def test_interrupted_partition_overwrite_loses_no_data(spark, table):
    with pytest.raises(KeyboardInterrupt):
        FailingWriteTable(**vars(table)).merge(frame(spark, SCHEMA, BATCH))
    assert_same_rows(table.read(), MERGED)
    table.merge(frame(spark, SCHEMA, [("a", 1, 10.0)]))
    assert_same_rows(table.read(), [("a", 1, 10.0), *MERGED[1:]])
