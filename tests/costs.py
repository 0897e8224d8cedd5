"""Profiling helpers whose measurements do not depend on machine speed."""

import cProfile
import tracemalloc
from uuid import uuid4


def count_function_calls(func) -> int:
    """Count the function calls made by ``func``, including NumPy calls."""
    with cProfile.Profile() as profile:
        func()
    return sum(entry.callcount for entry in profile.getstats())


def measure_peak_memory(func) -> int:
    """Return the peak memory allocated while running ``func``, in bytes."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def count_spark_jobs(spark, func) -> int:
    """Count the Spark jobs triggered by ``func``."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
