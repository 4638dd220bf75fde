"""Collects shuffle write metrics for the Spark jobs run within a block."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class Cost:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[Cost]:
    """Yield a ``Cost`` that is populated with shuffle write metrics when the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    cost = Cost()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield cost
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage_metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            cost.shuffled_bytes += stage_metrics.shuffleWriteBytes()
            cost.shuffled_rows += stage_metrics.shuffleWriteRecords()
