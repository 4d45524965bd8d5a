"""Streaming jobs. Each job processes the available input files and returns its output table.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint. With ``poll_seconds`` set, it
runs continuously. ``files_per_batch`` limits the size of each micro-batch.

Model reruns can arrive days late and no rows may be dropped, so there is no watermark. Without one,
hourly state would grow unbounded on the executors. State is stored in tables instead, and each
batch touches only the scenario and year partitions for which it has rows.
"""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.functions.calendar import is_valid_hour
from windtally.operators import margins, prices, profit
from windtally.operators.revisions import LATEST_DISPATCH, SCENARIO_YEAR_KEYS
from windtally.operators.tidy import max_row_per_key, union_all, filter_valid_hours
from windtally.plans.study_data import StudyData
from windtally.runtime.scratch import materialize
from windtally.sinks.merge import UpsertTable
from windtally.sinks.output import Output
from windtally.sinks.tables import Spread, write_batch, write_table
from windtally.sources.archives import ARCHIVE_PREFIX, read_archives, result_archives
from windtally.sources.folders import stream_folder, study_files
from windtally.sources.result_files import PLANT_RESULTS, REGION_RESULTS
from windtally.sources.tables import read_table, stream_table
from windtally.streaming.runner import run_stream
from windtally.study import STUDY_YEARS

_FILES_PER_BATCH = 10_000
_CLEANUP_INTERVAL_SECONDS = 3600


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    out_dir: str | None = None,
    archive_prefix: str = ARCHIVE_PREFIX,
    files_per_batch: int = _FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest incoming result archives into typed plant and region tables, exactly once.

    Unusable archives are recorded in ``quarantined_archives``. Spark's file stream skips empty
    files, so the folder is scanned for them at the end, and hourly while batches keep arriving.
    Returns control totals of the ingested rows per scenario, kind and year.
    """
    out, last_scan_time = Output(spark, out_dir), time.monotonic()
    control_measures = [(PLANT_RESULTS, "dispatch_mw"), (REGION_RESULTS, "price")]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        archives = read_archives(batch, prefix=archive_prefix)
        with out:
            out.start(
                write_batch,
                archives.unusable(),
                out.path("quarantined_archives"),
                batch_id,
            )
            for layout, _ in control_measures:
                path = out.path(f"landed_{layout.table}")
                out.start(
                    write_batch, archives.results(layout), path, batch_id, ["scenario"]
                )
        if files_dir and time.monotonic() - last_scan_time > _CLEANUP_INTERVAL_SECONDS:
            quarantine_empty_archives()

    def quarantine_empty_archives() -> None:
        """Record empty archives under batch -1, since they never appear in a micro-batch."""
        nonlocal last_scan_time
        archive_files = result_archives(
            study_files(spark, data_dir, files_dir), archive_prefix
        )
        empty_archives = archive_files.filter(F.col("file_size") == 0).select(
            "scenario", "file_path"
        )
        rows = empty_archives.withColumns(
            {"status": F.lit("unreadable"), "batch": F.lit(-1)}
        )
        write_table(
            rows, out.path("quarantined_archives"), ["batch"], covering={"batch": [-1]}
        )
        last_scan_time = time.monotonic()

    if files_dir:
        input_stream = stream_folder(spark, files_dir, "*.zip", files_per_batch)
    else:
        input_stream = stream_table(spark, data_dir, "study_files", files_per_batch)
    run_stream(
        input_stream,
        out.path("checkpoints/archive_ingest"),
        process_batch,
        poll_seconds,
    )
    if files_dir:
        quarantine_empty_archives()

    totals = []
    for layout, measure in control_measures:
        schema = f"scenario string, file_year int, hour_no int, {measure} double"
        ingested = read_table(
            spark, out.path(f"landed_{layout.table}"), schema, ["scenario"]
        )
        totals.append(
            ingested.groupBy(
                "scenario", F.lit(layout.kind).alias("kind"), "file_year"
            ).agg(
                F.count("*").alias("n_rows"),
                F.count_if(is_valid_hour(F.col("hour_no"))).alias("n_valid_hours"),
                F.coalesce(F.sum(measure), F.lit(0.0)).alias("measure_sum"),
            )
        )
    return union_all(*totals)


def stream_latest_dispatch(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest dispatch per plant and hour, handling reruns, duplicates and late rows.

    Rows with an incomplete key or an invalid hour are written to the ``rejected_dispatch`` table.
    """
    out = Output(spark, out_dir)
    results = stream_table(spark, data_dir, "plant_results", files_per_batch)
    path = out.path("current_dispatch")
    table = UpsertTable.of(results, path, SCENARIO_YEAR_KEYS, LATEST_DISPATCH.winners)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with out:
            rejected = LATEST_DISPATCH.rejected(batch)
            out.start(write_batch, rejected, out.path("rejected_dispatch"), batch_id)
            table.merge(LATEST_DISPATCH.accepted(batch))

    run_stream(
        results, out.path("checkpoints/latest_dispatch"), process_batch, poll_seconds
    )
    return table.read()


def stream_daily_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update daily statistics of the final price, deduplicating input rows."""
    out = Output(spark, out_dir)
    study = StudyData(spark, data_dir)
    results = stream_table(spark, data_dir, "region_results", files_per_batch)

    def compute_daily_stats(rows: DataFrame) -> DataFrame:
        final_prices = prices.final_prices(rows, study.table("low_cut_factors"))
        known_region_prices = prices.filter_known_regions(
            final_prices, study.table("market_regions")
        )
        return prices.daily_price_stats(known_region_prices)

    def deduplicate(rows: DataFrame) -> DataFrame:
        return rows.drop("is_incoming").distinct()

    state_table = UpsertTable.of(
        results, out.path("daily_price_rows"), SCENARIO_YEAR_KEYS, deduplicate
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        rows = filter_valid_hours(batch, STUDY_YEARS)
        state_table.merge(rows)
        daily_stats = compute_daily_stats(state_table.read_touched_by(rows))
        write_table(
            daily_stats,
            out.path("daily_prices"),
            SCENARIO_YEAR_KEYS,
            ["price_date"],
            covering=False,
        )

    run_stream(
        results, out.path("checkpoints/daily_prices"), process_batch, poll_seconds
    )
    stored = read_table(
        spark,
        out.path("daily_prices"),
        compute_daily_stats(results).schema,
        SCENARIO_YEAR_KEYS,
    )
    return stored.drop("model_year")


def stream_plant_profit(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update plant profits as dispatch and prices arrive separately, in any order."""
    out = Output(spark, out_dir)
    study = StudyData(spark, data_dir)
    plant_results = stream_table(spark, data_dir, "plant_results", files_per_batch)
    region_results = stream_table(spark, data_dir, "region_results", files_per_batch)
    dispatch = margins.select_plants(plant_results, study.table("plants"))
    final_prices = prices.final_prices(region_results, study.table("low_cut_factors"))
    # Union both streams into one query so they share a checkpoint and never write concurrently.
    input_stream = union_all(
        dispatch.select("scenario", "region_id", *margins.DISPATCH_FIELDS),
        final_prices.select(*margins.MARKET_HOUR_KEYS, "final_price"),
    )
    is_dispatch = F.col("plant_id").isNotNull()
    path = out.path("live_plant_profits")

    def compute_margin_terms(batch: DataFrame, batch_id: int) -> DataFrame:
        dispatch_terms = margins.dispatch_terms(batch.filter(is_dispatch))
        price_sums = margins.price_sums(batch.filter(~is_dispatch))
        return union_all(dispatch_terms, price_sums).withColumn(
            "batch", F.lit(batch_id)
        )

    state_table = UpsertTable.of(
        compute_margin_terms(input_stream, 0),
        f"{path}_hours",
        SCENARIO_YEAR_KEYS,
        _update_running_sums,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(compute_margin_terms(batch, batch_id), spark)
        state_table.merge(rows)
        hourly_sums = state_table.read_touched_by(rows)
        yearly_margins = margins.yearly_margins(
            hourly_sums.filter(is_dispatch).drop(*margins.PRICE_TERMS),
            hourly_sums.filter(~is_dispatch).select(
                *margins.MARKET_HOUR_KEYS, *margins.PRICE_TERMS
            ),
        )
        profits = profit.with_profit_per_kw(yearly_margins)
        sort_cols = ["plant_id"]
        write_table(
            profits,
            path,
            SCENARIO_YEAR_KEYS,
            sort_cols,
            covering=False,
            spread=Spread.TOTALS,
        )

    run_stream(
        input_stream, out.path("checkpoints/plant_profit"), process_batch, poll_seconds
    )
    return read_table(spark, path, profit.YEARLY_PROFIT_SCHEMA, SCENARIO_YEAR_KEYS)


def stream_run_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track total and invalid row counts and the highest run and year per scenario and write hour.

    The state is only one small row per scenario and hourly window, so it uses Spark's state store.
    """
    out = Output(spark, out_dir)
    keys = ["scenario", "window_start"]
    is_valid = (
        F.isnotnull("plant_id")
        & F.isnotnull("model_year")
        & is_valid_hour(F.col("hour_no"))
    )
    metrics = {
        "n_rows": F.count("*"),
        "n_bad": F.count("*") - F.count_if(is_valid),
        "max_run_id": F.max("run_id"),
        "max_model_year": F.max("model_year"),
    }
    progress = (
        stream_table(spark, data_dir, "plant_results", files_per_batch)
        .withColumn("window_start", F.window("written_at", "1 hour")["start"])
        .groupBy(*keys)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )

    def get_latest_per_window(window_metrics: DataFrame) -> DataFrame:
        # Counts only increase, so the version of a window with the most rows is the latest.
        return max_row_per_key(window_metrics, keys, list(metrics))

    table = UpsertTable.of(
        progress, out.path("run_progress"), ["scenario"], get_latest_per_window
    )

    def process_batch(updated_windows: DataFrame, _: int) -> None:
        table.merge(materialize(updated_windows, spark))

    run_stream(
        progress,
        out.path("checkpoints/run_progress"),
        process_batch,
        poll_seconds,
        "update",
    )
    return table.read()


def _update_running_sums(rows: DataFrame) -> DataFrame:
    """Add a batch to the stored hourly sums, using the batch ID to keep replays idempotent."""
    is_incoming = F.col("is_incoming")
    batch_id = F.col("batch")
    is_replay = F.max(F.when(~is_incoming, batch_id)) >= F.max(
        F.when(is_incoming, batch_id)
    )

    def build_running_sum(name: str) -> Column:
        stored_sum = F.sum(F.when(~is_incoming, F.col(name)))
        return F.when(is_replay, stored_sum).otherwise(F.sum(name)).alias(name)

    sums = map(build_running_sum, (*margins.DISPATCH_TERMS, *margins.PRICE_TERMS))
    return rows.groupBy(*margins.MARKET_HOUR_KEYS, "plant_id").agg(
        *sums, F.max(batch_id).alias("batch")
    )
