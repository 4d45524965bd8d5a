"""Read a study's input tables and the output tables written by jobs."""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial
from itertools import compress
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from windtally.operators.tidy import filter_scenarios, require_columns
from windtally.runtime import files
from windtally.runtime.scratch import broadcast_if_small
from windtally.sources.schemas import TABLE_SCHEMAS, to_ddl
from windtally.study import Scenarios

PartitionFilter = Mapping[str, Collection[object] | None]
"""Values to include for each partition column; ``None`` includes all values."""

PartitionScope = PartitionFilter | DataFrame | Column | bool
"""The partitions a run is responsible for, derived from its arguments and never from its output.

Can be a ``PartitionFilter``, a DataFrame with a subset of the partition columns, a predicate on
those columns as strings, ``True`` for all partitions, or ``False`` for only the partitions in which
the run has rows. With a filter or a DataFrame, the folders of other partitions are not listed.
"""

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": True, "enforceSchema": False}

# Spark's partition folder naming: the placeholder for empty values, and the characters it escapes.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# Above this many values, listing the parent folder once is cheaper than checking each path.
_MAX_PROBED_PARTITIONS = 64


def load_table(
    spark: SparkSession, data_dir: str, name: str, scenarios: Scenarios = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, replacing NaN with null."""
    table = spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
    return filter_scenarios(_replace_nan_with_null(table, name), scenarios)


def create_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a file stream reader that picks up every file, regardless of modification time."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the files arriving in a table's folder; the streaming version of ``load_table``."""
    reader = create_stream_reader(spark, files_per_batch).schema(
        to_ddl(TABLE_SCHEMAS[name])
    )
    path = f"{data_dir}/{name}.parquet"
    if not files.is_folder(spark, path):
        # The file stream source only accepts a single file if the path is a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    return _replace_nan_with_null(reader.parquet(path), name)


def validate_table_columns(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str]
) -> None:
    """Raise if the files lack a required column, which a declared schema would read as null."""
    require_columns(spark.read.parquet(f"{data_dir}/{name}.parquet"), required, name)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Read a stored table; one that does not exist has no rows.

    Partition labels keep their declared type, so the scenario ``007`` stays text.
    """
    folders = [path] if files.exists(spark, path) else []
    return _read_folders(spark, path, folders, schema, partition_by, fmt)


def read_partitions_in_scope(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_by: Sequence[str],
    scope: PartitionScope,
    fmt: str = "parquet",
) -> DataFrame:
    """Read the partitions of a stored table that are in ``scope``, skipping missing ones."""
    is_unfiltered = isinstance(scope, Mapping) and all(
        values is None for values in scope.values()
    )
    if scope is True or is_unfiltered:
        return read_table(spark, path, schema, partition_by, fmt)
    folders = list_folders_in_scope(spark, path, partition_by, scope)
    return _read_folders(spark, path, list(folders.values()), schema, partition_by, fmt)


def read_scenarios(
    spark: SparkSession,
    root: str,
    scenarios: Scenarios,
    schema: StructType | str,
    fmt: str = "parquet",
) -> DataFrame:
    """Read the given scenarios from a table partitioned by scenario, skipping missing ones."""
    return read_partitions_in_scope(
        spark, root, schema, ["scenario"], {"scenario": scenarios}, fmt
    )


def find_missing_scenarios(
    spark: SparkSession,
    root: str,
    scenarios: Scenarios,
    partition_by: Sequence[str] = ("scenario",),
) -> DataFrame:
    """Return the requested scenarios that have no partition folder in a stored table."""
    stored = list_stored_scenarios(spark, root, partition_by, scenarios or ())
    return create_scenario_df(spark, set(scenarios or ()) - stored)


def list_stored_scenarios(
    spark: SparkSession,
    root: str,
    partition_by: Sequence[str] = ("scenario",),
    scenarios: Scenarios = None,
) -> set[str]:
    """Return the scenarios that have a partition folder, even if a rerun left it without rows."""
    level = partition_by.index("scenario")
    return {
        key[level]
        for key in list_partition_folders(
            spark, root, partition_by, {"scenario": scenarios}
        )
    }


def create_string_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[str]]
) -> DataFrame:
    """Create a small DataFrame of string columns, e.g. from labels passed as arguments."""
    records = [dict(zip(columns, row)) for row in rows]
    schema = pa.schema(dict.fromkeys(columns, pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def create_scenario_df(spark: SparkSession, scenarios: Iterable[str]) -> DataFrame:
    """Create a single-column DataFrame of distinct scenario labels."""
    return create_string_df(
        spark, ["scenario"], [[label] for label in sorted(set(scenarios))]
    )


def list_partition_folders(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    partition_filter: PartitionFilter | None = None,
) -> dict[tuple[str, ...], str]:
    """Return a stored table's partition folders, keyed by their partition values.

    Folders are traversed level by level, pruning those excluded by ``partition_filter``.
    """
    folders = {(): path}
    for column in partition_by:
        find_values = partial(
            _find_existing_partition_values,
            spark,
            column,
            (partition_filter or {}).get(column),
        )
        values_per_folder = files.parallel_map(find_values, folders.values())
        folders = {
            (*parent_key, value): build_partition_folder(folder, column, value)
            for (parent_key, folder), values in zip(folders.items(), values_per_folder)
            for value in values
        }
    return folders


def list_folders_in_scope(
    spark: SparkSession, path: str, partition_by: Sequence[str], scope: PartitionScope
) -> dict[tuple[str, ...], str]:
    """Return the partition folders in ``scope``, which is not evaluated if the table is missing."""
    if scope is False or not files.exists(spark, path):
        return {}
    if scope is True or isinstance(scope, Mapping):
        return list_partition_folders(
            spark, path, partition_by, None if scope is True else scope
        )
    if isinstance(scope, Column):
        folders = list_partition_folders(spark, path, partition_by)
        matching_rows = (
            create_string_df(spark, partition_by, folders).filter(scope).collect()
        )
        return {key: folders[key] for key in map(tuple, matching_rows)}
    column_mask = [name in scope.columns for name in partition_by]
    scope_cols = list(compress(partition_by, column_mask))
    scope_keys = {
        tuple(map(_to_partition_value, row))
        for row in scope.select(*scope_cols).distinct().collect()
    }
    partition_filter = {
        name: {key[index] for key in scope_keys}
        for index, name in enumerate(scope_cols)
    }
    folders = list_partition_folders(spark, path, partition_by, partition_filter)
    return {
        key: folder
        for key, folder in folders.items()
        if tuple(compress(key, column_mask)) in scope_keys
    }


def build_partition_folder(path: str, column: str, value: str) -> str:
    """Return the Hive-style folder path that Spark uses for one partition value."""
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{path}/{column}={escaped or _HIVE_DEFAULT_PARTITION}"


def build_partition_path(path: str, partition_spec: Mapping[str, object]) -> str:
    """Return the nested partition folder path for a table with multiple partition columns."""
    for column, value in partition_spec.items():
        path = build_partition_folder(path, column, _to_partition_value(value))
    return path


def read_partitions(
    path: str,
    schema: StructType | str,
    partition_values: DataFrame,
    fmt: str = "parquet",
) -> DataFrame:
    """Read the partitions given by ``partition_values`` without listing any other folder."""
    spark = partition_values.sparkSession
    folders = [
        build_partition_path(path, row.asDict()) for row in partition_values.collect()
    ]
    existing_folders = compress(
        folders, files.parallel_map(partial(files.exists, spark), folders)
    )
    return _read_folders(
        spark, path, list(existing_folders), schema, partition_values.columns, fmt
    )


def collect_partition_values(
    df: DataFrame, partition_by: Sequence[str], spark: SparkSession | None = None
) -> DataFrame:
    """Eagerly collect the distinct partition values of ``df``, one small row per partition.

    The result is created in ``spark``, which defaults to the session of ``df``.
    """
    partition_values = df.select(*partition_by).distinct().toArrow()
    return (spark or df.sparkSession).createDataFrame(partition_values)


def filter_partitions(table: DataFrame, partition_values: DataFrame) -> DataFrame:
    """Filter ``table`` to ``partition_values``, using literals to enable partition pruning."""
    partition_rows = partition_values.collect()
    for column in partition_values.columns:
        table = table.filter(
            F.col(column).isin({row[column] for row in partition_rows})
        )
    if len(partition_values.columns) == 1:
        return table
    return table.join(
        broadcast_if_small(partition_values), partition_values.columns, "semi"
    ).select(*table.columns)


def _to_partition_value(value: object) -> str:
    return "" if value is None else str(value)


def _find_existing_partition_values(
    spark: SparkSession, column: str, wanted: Collection[object] | None, folder: str
) -> list[str]:
    """Return the ``wanted`` values of ``column`` with a partition directly under ``folder``."""
    candidates = None if wanted is None else set(map(_to_partition_value, wanted))
    if candidates is not None and len(candidates) <= _MAX_PROBED_PARTITIONS:
        paths = [build_partition_folder(folder, column, value) for value in candidates]
        return sorted(
            compress(
                candidates, files.parallel_map(partial(files.exists, spark), paths)
            )
        )
    names = [
        name for name in files.children(spark, folder) if name.startswith(f"{column}=")
    ]
    stored = [
        unquote(name.removeprefix(f"{column}=")).replace(_HIVE_DEFAULT_PARTITION, "")
        for name in names
    ]
    return [value for value in stored if candidates is None or value in candidates]


def _read_folders(
    spark: SparkSession,
    path: str,
    folders: list[str],
    schema: StructType | str,
    partition_by: Sequence[str],
    fmt: str,
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not folders:
        return spark.range(0).select(
            *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )
    options = CSV_READ_OPTIONS if fmt == "csv" else {}
    table = spark.read.load(folders, fmt, schema, basePath=path, **options).select(
        *schema.names
    )
    return table.fillna("", list(partition_by)) if partition_by else table


def _replace_nan_with_null(table: DataFrame, name: str) -> DataFrame:
    return table.selectExpr(
        *(
            f"nanvl({column}, NULL) AS {column}" if data_type == "double" else column
            for column, data_type in TABLE_SCHEMAS[name].items()
        )
    )
