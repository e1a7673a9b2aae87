"""Tests that job results are unchanged when shuffle output and cached blocks are lost mid-run."""

import threading

import pytest

from doorstep.cli import jobs
from tests.comparing import assert_matches_reference

FIRST_FAILURE_DELAY_SECONDS = 1.0


@pytest.fixture
def losses(spark):
    """Simulate repeated executor loss by dropping shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    stop_event = threading.Event()
    spark_env = java_context.sc().env()

    def inject_failures() -> None:
        # Back off exponentially so that every stage eventually completes, even on a slow machine.
        delay = FIRST_FAILURE_DELAY_SECONDS
        while not stop_event.wait(delay):
            delay *= 1.05
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(java_context.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    yield
    assert thread.is_alive()
    stop_event.set()
    thread.join()


def _count_retried_stages(spark, job_group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    job_infos = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    )
    stages = (
        tracker.getStageInfo(stage_id) for job in job_infos for stage_id in job.stageIds
    )
    return sum(stage.currentAttemptId > 0 for stage in stages if stage)


def test_jobs_recover_from_executor_loss(spark, awkward_dir, losses):
    spark.sparkContext.setJobGroup("lossy", "jobs that keep losing their executor")
    for _ in range(5):
        for name in ("dispatch_gain", "busy_zone_clusters", "refresh_history_means"):
            assert_matches_reference(
                jobs()[name](spark, awkward_dir), awkward_dir, name
            )
        if _count_retried_stages(spark, "lossy"):
            return
    pytest.fail("No loss ever hit a running job, so nothing was tested.")
