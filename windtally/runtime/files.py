"""File metadata operations on any Hadoop-compatible file system."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_MAX_PARALLEL_CALLS = 16


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_file_system(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_file_system(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. The path must exist."""
    fs, hadoop_path = _resolve_file_system(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def children(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names inside ``folder``; none if it does not exist."""
    fs, hadoop_path = _resolve_file_system(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_qualified_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of a folder, or of the parent folder if ``path`` is a file."""
    fs, hadoop_path = _resolve_file_system(spark, path)
    status = fs.getFileStatus(hadoop_path)
    folder = status.getPath() if status.isDirectory() else status.getPath().getParent()
    return folder.toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, creating parent folders as needed."""
    fs, hadoop_path = _resolve_file_system(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, creating parent folders as needed. ``target`` must not exist."""
    fs, source_path = _resolve_file_system(spark, source)
    target_path = _hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme. The path need not exist."""
    fs, hadoop_path = _resolve_file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def unpacked_bytes(spark: SparkSession, uri: str) -> int:
    """Estimate a Parquet file's in-memory size from its footer.

    The estimate is the uncompressed page size plus 8 bytes per value.
    """
    hadoop_path = _hadoop_path(spark, getattr(spark._jvm, "java.net.URI")(uri))
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    row_groups = reader.readFooter(
        spark._jsc.hadoopConfiguration(), hadoop_path
    ).getBlocks()
    return sum(
        row_group.getTotalByteSize()
        + 8 * row_group.getRowCount() * row_group.getColumns().size()
        for row_group in map(row_groups.get, range(row_groups.size()))
    )


def parallel_map(func: Callable, items: Iterable) -> list:
    """Map a file system call over ``items`` in a thread pool to hide object store latency."""
    items = list(items)
    if len(items) == 1:
        return [func(items[0])]
    with ThreadPoolExecutor(_MAX_PARALLEL_CALLS) as pool:
        return list(pool.map(func, items))


def in_task(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified path to a PyArrow file system and path.

    Use this inside tasks, since Python workers cannot access the Hadoop file system API.
    """
    # Arrow requires an ASCII URI and uses the s3 scheme where Hadoop uses s3a.
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


class ManagedFolder:
    """A folder that this object creates and owns, and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _resolve_file_system(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the folder now."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Recursively delete the folder when the application exits."""
        self._file_system.deleteOnExit(self._location)
