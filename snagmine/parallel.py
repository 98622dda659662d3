"""Run independent job steps concurrently, so that small stages of one overlap with large stages of another."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps in threads that share the caller's job group and scratch scope; return their results."""

    def run_step(step: Callable[[], object]) -> object:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return step()

    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_step), step
            )
            for step in steps
        ]
        return [future.result() for future in futures]
