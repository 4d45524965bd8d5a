"""Measure the Spark job count and the shuffle and I/O metrics of a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    n_jobs: int = 0
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    stored_rows: int = 0
    scanned_rows: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Yield metrics that are populated when the block exits. Jobs from other tests are excluded."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    usage = ResourceUsage()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield usage
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    usage.n_jobs = len(job_ids)
    # Spark evicts skipped stages from the status store early. They did no work, so ignoring them is safe.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    for stage in map(sc._jsc.sc().statusStore().lastStageAttempt, retained_stage_ids):
        usage.shuffled_bytes += stage.shuffleWriteBytes()
        usage.shuffled_rows += stage.shuffleWriteRecords()
        usage.stored_rows += stage.outputRecords()
        usage.scanned_rows += stage.inputRecords()
