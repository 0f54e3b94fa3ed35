"""Collect stage metrics for a block of code from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated with per-stage metrics when the block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    attempts = map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )
    metrics.extend(
        StageMetrics(attempt.inputRecords(), attempt.shuffleWriteRecords())
        for attempt in attempts
    )
