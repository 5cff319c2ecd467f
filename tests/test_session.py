"""Tests that concurrent jobs overlap, inherit the job group for cancellation, and finish before an error is raised."""

import time
from threading import Barrier

import pytest

from pantrylake.session import run_concurrently


def test_jobs_run_concurrently_and_inherit_job_group(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_job(num_rows):
        barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, lambda: run_job(3), lambda: run_job(5)) == [
            (3, "nightly"),
            (5, "nightly"),
        ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_error_is_raised_only_after_other_jobs_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
