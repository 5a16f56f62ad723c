"""Spark job metrics: total input rows, total shuffled rows and shuffled rows per task."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    """Job row counts. `rows_per_task` is the highest per-stage mean of shuffle rows read."""

    rows_read: int = 0
    shuffled_rows: int = 0
    rows_per_task: float = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Measure all Spark jobs run within the block. The yielded metrics are populated on exit."""
    sc = spark.sparkContext
    usage = ResourceUsage()
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        yield usage
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In a long-running session, skipped stages are soon evicted from the status store.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        usage.rows_read += stage.inputRecords()
        usage.shuffled_rows += stage.shuffleWriteRecords()
        rows_per_task = stage.shuffleReadRecords() / max(1, stage.numTasks())
        usage.rows_per_task = max(usage.rows_per_task, rows_per_task)
