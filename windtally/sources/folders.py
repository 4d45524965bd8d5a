"""Load raw files as DataFrames, from a directory listing or the study's stored copy of the files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.functions.text import uri_to_path
from windtally.operators.tidy import filter_scenarios
from windtally.runtime import files
from windtally.sources.listing import list_files
from windtally.sources.tables import create_stream_reader, load_table
from windtally.study import Scenarios


def stream_folder(
    spark: SparkSession, root: str, name_pattern: str, files_per_batch: int
) -> DataFrame:
    """Stream newly arrived files with the same columns as ``list_files``, skipping empty files.

    Files must be placed in the folder atomically.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    stream_df = create_stream_reader(spark, files_per_batch).load(
        root,
        "binaryFile",
        schema,
        recursiveFileLookup=True,
        pathGlobFilter=name_pattern,
    )
    location = uri_to_path(F.col("_metadata.file_path"))
    prefix_length = len(files.get_qualified_folder(spark, root).rstrip("/"))
    return stream_df.select(
        F.substr(location, F.lit(prefix_length + 2)).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("file_size"),
        location.alias("location"),
    )


def study_files(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    scenarios: Scenarios = None,
) -> DataFrame:
    """List the files under ``files_dir`` if given, otherwise load the ``study_files`` table.

    Adds ``scenario`` from each file's top-level folder. Only requested scenarios are listed.
    """
    if files_dir:
        files_df = list_files(spark, files_dir, scenarios)
    else:
        files_df = load_table(spark, data_dir, "study_files")
    return filter_scenarios(with_scenario(files_df), scenarios)


def load_setup_files(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """List ``files_dir`` (one folder per setup) if given, otherwise load the ``setup_files`` table."""
    return (
        list_files(spark, files_dir)
        if files_dir
        else load_table(spark, data_dir, "setup_files")
    )


def load_delivered_files(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """List ``files_dir`` if given, otherwise load the ``profile_lines`` table (one row per line)."""
    if files_dir:
        return list_files(spark, files_dir)
    return load_table(spark, data_dir, "profile_lines")


def with_setup(files_df: DataFrame) -> DataFrame:
    """Prepend a ``setup`` column derived from the top-level folder of ``file_path``."""
    return files_df.select(F.substring_index("file_path", "/", 1).alias("setup"), "*")


def with_scenario(files_df: DataFrame) -> DataFrame:
    """Add a ``scenario`` column derived from the top-level folder of ``file_path``."""
    return files_df.withColumn("scenario", F.substring_index("file_path", "/", 1))
