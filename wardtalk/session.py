"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tagging takes about a second per megabyte of posts, so preserve parallelism in small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Capturing the Python call site adds extra JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and parallelism come from the cluster config."""
    builder = SparkSession.builder.appName("wardtalk")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Every step runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
