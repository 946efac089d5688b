"""Fault injection helpers: fail a job at a chosen point, or simulate lost shuffle output."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from threading import Event

import pytest
from pyspark.sql import SparkSession

from spikewatch.sources import folders

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stop_before_marker(ending: str) -> Iterator[None]:
    """Inject and expect a failure just before writing a marker whose path ends with ``ending``."""
    original_touch = folders.touch

    def touch_or_fail(spark, path: str) -> None:
        if path.endswith(ending):
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "touch", touch_or_fail)
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            yield


@contextmanager
def stop_before_move(earlier_moves: int) -> Iterator[None]:
    """Allow ``earlier_moves`` folder moves, then inject and expect a failure on the next one."""
    original_move = folders.move
    move_counter = count()

    def move_or_fail(spark, path: str, target: str) -> None:
        if next(move_counter) == earlier_moves:
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_move(spark, path, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "move", move_or_fail)
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            yield


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output whenever the block starts a job.

    Asserts that Spark retried at least one stage as a result.
    """
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    job_ids = set()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - job_ids:
                job_ids.update(new_job_ids)
                map_output_tracker.removeOutputsOnExecutor("driver")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    stages = (
        status_tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in status_tracker.getJobInfo(job_id).stageIds
    )
    assert any(
        stage and stage.currentAttemptId for stage in stages
    ), "no stage was run again"
