"""Spark session creation and the default configuration for all jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs share many steps, whose generated code exceeds the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly to ``repartition`` prevents AQE from coalescing small partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("windtally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
