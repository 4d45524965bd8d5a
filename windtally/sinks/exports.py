"""Write sorted CSV files with fixed names for the market model, and CSV reports for users.

Each file is split into ranges derived from the row values, such as a block of hours for one plant,
so finding the boundaries needs no sampling or caching. Rows are shuffled once, by range. Each task
sorts its ranges, appends them to one pack file in the scratch folder and emits an extent (offset
and size) for each. Only the extents are shuffled again, so that one task per output file can copy
the byte ranges in order. Spark's checksums do not cover pack files, so each extent has a CRC32.
"""

import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.functions.text import escape_csv_field, plain_number
from windtally.runtime import files
from windtally.runtime.scratch import fits_one_task, make_unique_path
from windtally.runtime.session import get_shuffle_partitions
from windtally.sinks.tables import format_file_name, replacing, create_writer
from windtally.sources.model_input import FILE_COLUMNS
from windtally.sources.tables import PartitionScope, build_partition_path

HOURS_PER_RANGE = 1024
LINES_PER_RANGE = 1024

# Fetch ranges concurrently because object stores have high per-request latency.
_MAX_PARALLEL_READS = 16

_EXTENT_FIELDS = ("pack", "end", "size", "n_rows", "crc32")


@dataclass(frozen=True)
class FileLayout:
    """Output layout with one file per Hive-style partition of the ``folders`` columns.

    ``file_name`` is a format string over those columns. Every file starts with ``header``.
    """

    root: str
    folders: Sequence[str]
    file_name: str
    header: str = ""


def write_report(df: DataFrame, folder: str, order_by: Sequence[str] = ()) -> None:
    """Write a CSV report to a new folder, including a header even if there are no rows.

    A small report is a single file. A large one is split into files named in sort order.
    """
    if order_by:
        output_df = df.orderBy(*map(F.asc_nulls_last, order_by))
    else:
        output_df = df.coalesce(1) if fits_one_task(df) else df.hint("rebalance")
    create_writer(output_df, "csv").save(folder)


def write_model_input(
    model_input: DataFrame,
    root: str,
    folders: Sequence[str] = ("scenario",),
    *,
    covering: PartitionScope,
) -> DataFrame:
    """Write ``WeatherYear_<scenario>.csv`` for each non-empty scenario, sorted by plant and hour.

    Numbers are written without scientific notation, and nulls as empty fields. A scenario in
    ``covering`` that has no rows ends up with no file. Returns the result of ``write_files``.
    """
    fields = {name: F.col(name).cast("string") for name in FILE_COLUMNS.values()} | {
        "unavailability": plain_number(F.col("unavailability")),
        "rid": escape_csv_field(F.col("rid")),
    }
    line = F.concat_ws(
        ",", *(F.coalesce(field, F.lit("")) for field in fields.values())
    )
    layout = FileLayout(
        root, folders, "WeatherYear_{scenario}.csv", ",".join(FILE_COLUMNS) + "\n"
    )
    range_keys = {
        "plant_id": F.col("plant_id"),
        "hours": F.floor(F.col("hour_no") / HOURS_PER_RANGE),
    }
    return write_files(model_input, line, range_keys, "hour_no", layout, covering)


def write_lines(
    lines_df: DataFrame,
    root: str,
    folders: Sequence[str],
    file_name: str,
    *,
    covering: PartitionScope,
) -> DataFrame:
    """Write ``line_text`` sorted by ``line_no``, as one CSV file per partition of ``folders``.

    ``file_name`` is a format string over the partition columns, without the extension.
    """
    layout = FileLayout(root, folders, f"{file_name}.csv")
    range_keys = {"lines": F.floor(F.col("line_no") / LINES_PER_RANGE)}
    return write_files(
        lines_df, F.col("line_text"), range_keys, "line_no", layout, covering
    )


def write_files(
    df: DataFrame,
    line: Column,
    range_keys: Mapping[str, Column],
    order_by: str,
    layout: FileLayout,
    covering: PartitionScope,
) -> DataFrame:
    """Write ``line`` for each row, sorted by ``range_keys`` and then ``order_by``, nulls last.

    ``df`` is evaluated exactly once. Returns the partition values and ``n_rows`` of each written
    file. If a file's scratch data is lost or corrupted, the job fails and the old file is kept.
    """
    spark = df.sparkSession
    keys = [*layout.folders, *range_keys]
    lines_df = df.select(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in layout.folders
        ),
        *(column.alias(name) for name, column in range_keys.items()),
        order_by,
        F.concat_ws("", line, F.lit("\n")).alias("line"),
    )
    extent_template = lines_df.select(
        *keys, *(F.lit(0).cast("long").alias(name) for name in _EXTENT_FIELDS)
    )
    result_template = extent_template.select(*layout.folders, "n_rows")

    root = files.qualify_path(spark, layout.root)
    scratch_dir = files.ManagedFolder(spark, make_unique_path(spark, "packs"))
    pack_dir = files.qualify_path(spark, scratch_dir.path)
    # Extent rows are small but reference a lot of data, so AQE must not coalesce their partitions.
    num_partitions = get_shuffle_partitions(spark)
    assembled_df = (
        lines_df.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys, F.asc_nulls_last(order_by))
        .drop(order_by)
        .mapInArrow(partial(_write_pack_file, pack_dir, keys), extent_template.schema)
        .repartition(num_partitions, *layout.folders)
        .sortWithinPartitions(*map(F.asc_nulls_last, keys), "end")
        .mapInArrow(
            partial(_assemble_files, pack_dir, root, layout), result_template.schema
        )
    )
    try:
        with replacing(
            spark, root, layout.folders, covering, layout.file_name
        ) as written_paths:
            row_counts = assembled_df.toArrow()
            partitions = row_counts.select(layout.folders).to_pylist()
            written_paths.update(
                build_partition_path(root, partition) for partition in partitions
            )
    finally:
        scratch_dir.remove()
    return spark.createDataFrame(row_counts)


def _write_pack_file(
    packs: str, keys: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append sorted lines to a pack file and yield the extent of each range.

    Each task attempt writes its own pack file, so failed or retried tasks cannot affect others.
    """
    file_system, pack_dir = files.in_task(packs)
    attempt_id = TaskContext.get().taskAttemptId()
    with file_system.open_output_stream(f"{pack_dir}/{attempt_id}") as pack_file:
        for batch in batches:
            start, sizes = pack_file.tell(), pc.binary_length(batch["line"]).cast(
                pa.int64()
            )
            offset_columns = {
                "end": pc.cumulative_sum(sizes, start=start),
                "size": sizes,
            }
            all_lines = pa.ListArray.from_arrays([0, len(batch)], batch["line"])
            data = pc.binary_join(all_lines, "")[0].as_buffer()
            pack_file.write(data)
            line_offsets = pa.table(
                {name: batch[name] for name in keys} | offset_columns
            )
            extents = line_offsets.group_by(keys, use_threads=False).aggregate(
                [("end", "max"), ("size", "sum"), ("size", "count")]
            )
            extents = extents.add_column(
                len(keys), "pack", pa.repeat(attempt_id, len(extents))
            )
            spans = zip(extents["end_max"].to_pylist(), extents["size_sum"].to_pylist())
            checksums = [
                zlib.crc32(data.slice(end - size - start, size)) for end, size in spans
            ]
            extents = extents.append_column("crc32", pa.array(checksums, pa.int64()))
            yield from extents.rename_columns([*keys, *_EXTENT_FIELDS]).to_batches()


def _assemble_files(
    packs: str, root: str, layout: FileLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate sorted extents into temporary files and rename each one once it is complete."""
    (source_fs, packs), (target_fs, root) = map(files.in_task, (packs, root))

    def read_extent(extent: dict) -> bytes:
        path = f"{packs}/{extent['pack']}"
        with source_fs.open_input_file(path) as pack_file:
            data = pack_file.read_at(extent["size"], extent["end"] - extent["size"])
        if len(data) != extent["size"] or zlib.crc32(data) != extent["crc32"]:
            raise OSError(f"{path} is damaged before byte {extent['end']}")
        return data

    extents = (extent for batch in batches for extent in batch.to_pylist())
    with ThreadPoolExecutor(_MAX_PARALLEL_READS) as pool:
        for partition, file_extents in groupby(
            extents, lambda row: {name: row[name] for name in layout.folders}
        ):
            folder, n_rows = build_partition_path(root, partition), 0
            target_fs.create_dir(folder)
            temp_path = f"{folder}/_writing_{TaskContext.get().taskAttemptId()}"
            with target_fs.open_output_stream(temp_path) as output_file:
                output_file.write(layout.header.encode())
                while chunk := list(islice(file_extents, _MAX_PARALLEL_READS)):
                    output_file.writelines(pool.map(read_extent, chunk))
                    n_rows += sum(extent["n_rows"] for extent in chunk)
            target_fs.move(
                temp_path, f"{folder}/{format_file_name(layout.file_name, partition)}"
            )
            yield pa.RecordBatch.from_pylist([partition | {"n_rows": n_rows}])
