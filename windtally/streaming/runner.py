"""Run streaming queries that write to tables with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from windtally.runtime.scratch import staging_step


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    poll_seconds: int | None = None,
    output_mode: str = "append",
) -> None:
    """Process all available data and return, or run until stopped if ``poll_seconds`` is set.

    When restarted from the same ``checkpoint``, the stream replays any unfinished batch with the
    same rows and batch ID, so ``handle_batch`` must be idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staging_step():
            handle_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    if poll_seconds:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
