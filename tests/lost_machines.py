"""Simulate cluster worker loss in a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[set[int]]:
    """Repeatedly report the only worker as lost, forcing Spark to recompute shuffle output.

    Each job is hit by at most one failure, to stay within Spark's retry limit. After the block
    exits, the yielded set contains the IDs of the retried stages.
    """
    scheduler = spark._jsc.sc().dagScheduler()
    tracker = spark.sparkContext.statusTracker()
    host = spark._jsc.sc().env().blockManager().blockManagerId().host()
    stop_event = Event()
    affected_jobs = set()
    retried_stages = set()

    def inject_worker_failures() -> None:
        while not stop_event.wait(0.01):
            if (active_jobs := tracker.getActiveJobsIds()) and affected_jobs.isdisjoint(
                active_jobs
            ):
                affected_jobs.update(active_jobs)
                scheduler.workerRemoved("worker", host, "lost for a test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_failures)
        try:
            yield retried_stages
        finally:
            stop_event.set()
        future.result()
    for job in filter(None, map(tracker.getJobInfo, affected_jobs)):
        stages = filter(None, map(tracker.getStageInfo, job.stageIds))
        retried_stages.update(
            stage.stageId for stage in stages if stage.currentAttemptId
        )
