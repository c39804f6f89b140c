"""Helpers for capturing Spark stages and counting row reads."""

import uuid

from pyspark.sql import functions as F


def capture_stages(spark, action):
    """Call ``action`` and return the stages of all the jobs that it started."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return [tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds]


def with_read_counter(df, accumulator):
    """Return ``df`` instrumented to increment ``accumulator`` each time Spark reads a row."""

    def count_read():
        accumulator.add(1)
        return True

    return df.filter(F.udf(count_read, "boolean").asNondeterministic()())
