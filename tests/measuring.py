"""Helpers for reading Spark listener metrics for the jobs of an action or streaming query."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def run_in_job_group(spark: SparkSession, action: Callable[[], object]) -> str:
    """Run an action in a new job group and return the group ID. Streaming queries already use their ``runId``."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return group_id


def triggers_shuffle(spark: SparkSession, action: Callable[[], object]) -> bool:
    """Run an action and return whether any of its Spark jobs has more than one stage."""
    return any(
        len(job.stageIds) > 1
        for job in _get_jobs(spark, run_in_job_group(spark, action))
    )


def count_rows_scanned(spark: SparkSession, group_id: str) -> int:
    """Return the number of rows a job group read from files."""
    return sum(stage.inputRecords() for stage in _get_stages(spark, group_id))


def count_rows_shuffled(spark: SparkSession, group_id: str) -> int:
    """Return the number of shuffle records written by a job group."""
    return sum(stage.shuffleWriteRecords() for stage in _get_stages(spark, group_id))


def count_bytes_shuffled(spark: SparkSession, group_id: str) -> int:
    return sum(stage.shuffleWriteBytes() for stage in _get_stages(spark, group_id))


def get_max_task_shuffle_read_rows(spark: SparkSession, group_id: str) -> int:
    """Return the maximum number of shuffle records read by a single task in a job group."""
    store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    for stage in _get_stages(spark, group_id):
        tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        for i in range(tasks.size()):
            max_rows = max(
                max_rows,
                tasks.apply(i).taskMetrics().get().shuffleReadMetrics().recordsRead(),
            )
    return max_rows


def _get_jobs(spark: SparkSession, group_id: str) -> list:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(group_id)
    ]
    assert jobs
    return jobs


def _get_stages(spark: SparkSession, group_id: str) -> list:
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job in _get_jobs(spark, group_id)
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
