"""List and read directory trees on the executors, so the number of files is not limited.

Unlike Spark's file sources, a listing includes empty files and is never collected to the driver.
It contains only metadata: filter it by path first, then load the contents with ``with_content``,
or with ``read_text_parts`` for line-delimited text files.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from windtally.operators.tidy import union_all
from windtally.runtime import files
from windtally.runtime.scratch import estimate_source_bytes, materialize
from windtally.sources.tables import create_string_df

BYTES_PER_TASK = 64 << 20
PART_BYTES = 16 << 20

# Each task starts with this many folders and traverses their subfolders until it has listed four
# times as many. It returns the unvisited folders to be repartitioned for the next round.
_FOLDERS_PER_TASK, _LISTINGS_PER_FOLDER = 64, 4

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 1 << 18
_BATCH_BYTES = 16 << 20
_LINE_END_SCAN_BYTES = 1 << 16

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "file_size": pa.int64(),
        "modified_ms": pa.int64(),
    }
)


def list_files(
    spark: SparkSession, root: str, top_folders: Iterable[str] | None = None
) -> DataFrame:
    """Recursively list ``file_path``, ``modified_at``, ``file_size`` and ``location`` under ``root``.

    ``file_path`` is relative to the root, and ``location`` is fully qualified. The root may also be
    a single file. If ``top_folders`` is given, only those are listed and missing ones are skipped.
    Names starting with a dot or an underscore are ignored, as in Spark's built-in file sources.
    """
    base = files.get_qualified_folder(spark, root).rstrip("/")
    if top_folders is None:
        top_folders = [files.qualify_path(spark, root).removeprefix(base).strip("/")]
    pending_df = create_string_df(spark, ["file_path"], zip(sorted(set(top_folders))))
    walk = partial(_walk, base, _FOLDERS_PER_TASK * _LISTINGS_PER_FOLDER)
    listings = []
    while True:
        listings.append(
            materialize(pending_df.mapInArrow(walk, from_arrow_schema(_ENTRY_SCHEMA)))
        )
        pending_df = listings[-1].where("is_folder").select("file_path")
        if not (n_pending := pending_df.count()):
            break
        pending_df = pending_df.repartition(math.ceil(n_pending / _FOLDERS_PER_TASK))
    return (
        union_all(*listings)
        .where(~F.col("is_folder"))
        .select(
            "file_path",
            F.timestamp_millis("modified_ms").alias("modified_at"),
            "file_size",
            F.concat(F.lit(f"{base}/"), "file_path").alias("location"),
        )
    )


def is_file_listing(found: DataFrame) -> bool:
    """Return whether ``found`` references files in storage rather than holding their contents."""
    return "location" in found.columns


def repartition_by_size(
    df: DataFrame, size: str, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Repartition metadata rows by the total bytes they reference, given in the ``size`` column."""
    n_rows, n_bytes = df.agg(
        F.count("*"), F.sum(F.col(size) + _FILE_OPEN_COST_BYTES)
    ).first()
    if not n_rows:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(max(math.ceil(n_bytes / bytes_per_task), cores), n_rows))


def with_content(found: DataFrame, bytes_per_task: int = BYTES_PER_TASK) -> DataFrame:
    """Return the files with their ``file_bytes``, scaling the partition count with total size.

    For a listing, only metadata is shuffled and each task reads its own files. A table that already
    holds the bytes keeps its partitioning, unless it is so small that cores would be idle.
    """
    if is_file_listing(found):
        repartitioned_df = repartition_by_size(found, "file_size", bytes_per_task)
        return _with_file_bytes(
            repartitioned_df, _read_whole_file, "location", "file_size"
        )
    cores = found.sparkSession.sparkContext.defaultParallelism
    return (
        found.repartition(cores)
        if estimate_source_bytes(found) < cores * bytes_per_task
        else found
    )


def read_text_parts(listing_df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Read text files of any size in splits, each with a zero-based ``part`` and its ``file_bytes``.

    A part contains the complete lines that start within its ``part_bytes`` range, so large files are
    read in parallel without splitting a line or character. Every file has at least one part, which
    may be empty. Lines appended after the listing are ignored, and a truncated file raises an error.
    """
    last_part = F.floor(F.greatest(F.col("file_size") - 1, F.lit(0)) / part_bytes)
    parts_df = listing_df.withColumn("part", F.explode(F.sequence(F.lit(0), last_part)))
    start = F.col("part") * part_bytes
    size = F.least(F.col("file_size") - start, F.lit(part_bytes))
    range_columns = {"part_start": start, "part_size": size}
    repartitioned_df = repartition_by_size(
        parts_df.withColumns(range_columns), "part_size"
    )
    return _with_file_bytes(
        repartitioned_df, read_lines, "location", *range_columns
    ).drop(*range_columns)


def read_lines(location: str, start: int, size: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, start + size)``."""
    if not size:
        return b""
    file_system, path = files.in_task(location)
    with file_system.open_input_file(path) as source:
        if source.size() < start + size:
            raise OSError(f"{location} has shrunk since it was listed")
        if start:
            # Include the preceding byte to detect whether a line begins exactly at the start offset.
            chunks = [source.read_at(size + 1, start - 1).partition(b"\n")[2]]
        else:
            chunks = [source.read_at(size, 0)]
        source.seek(start + size)
        while chunks[-1] and not chunks[-1].endswith(b"\n"):
            remainder, newline, _ = source.read(_LINE_END_SCAN_BYTES).partition(b"\n")
            chunks.append(remainder + newline)
    return b"".join(chunks)


def _walk(
    base: str, max_listings: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Traverse the given paths breadth-first, yielding files and then any unvisited folders."""
    file_system, base_path = files.in_task(base)

    def to_record_batch(infos: Iterable[FileInfo]) -> pa.RecordBatch:
        rows = [
            {
                "file_path": info.path.removeprefix(base_path).lstrip("/"),
                "is_folder": not info.is_file,
                "file_size": info.size,
                "modified_ms": (info.mtime_ns or 0) // 10**6,
            }
            for info in infos
        ]
        return pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    start_paths = [path for batch in batches for path in batch["file_path"].to_pylist()]
    entries = file_system.get_file_info(
        [f"{base_path}/{path}".rstrip("/") for path in start_paths]
    )
    pending_folders, n_listed = deque(), 0
    while True:
        yield to_record_batch(info for info in entries if info.is_file)
        pending_folders.extend(
            info for info in entries if info.type == FileType.Directory
        )
        if not pending_folders or n_listed == max_listings:
            break
        children = file_system.get_file_info(
            FileSelector(pending_folders.popleft().path)
        )
        entries = [
            info for info in children if not info.base_name.startswith((".", "_"))
        ]
        n_listed += 1
    yield to_record_batch(pending_folders)


def _with_file_bytes(
    df: DataFrame, read: Callable[..., bytes], *arguments: str
) -> DataFrame:
    """Add a ``file_bytes`` column by calling ``read`` with each row's ``arguments`` columns."""
    schema = df.withColumn("file_bytes", F.lit(b"")).schema
    return df.mapInArrow(partial(_read_batches, read, arguments), schema)


def _read_batches(
    read: Callable[..., bytes],
    arguments: Iterable[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start, contents, n_bytes = 0, [], 0
        for end, row in enumerate(
            zip(*(batch[name].to_pylist() for name in arguments)), start=1
        ):
            contents.append(read(*row))
            n_bytes += len(contents[-1])
            if n_bytes >= _BATCH_BYTES or end == len(batch):
                yield batch[start:end].append_column(
                    "file_bytes", pa.array(contents, pa.binary())
                )
                start, contents, n_bytes = end, [], 0


def _read_whole_file(location: str, size: int) -> bytes:
    if not size:
        return b""
    file_system, path = files.in_task(location)
    with file_system.open_input_file(path) as source:
        return source.read()
