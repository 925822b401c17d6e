"""SparkSession setup for wardbook jobs. The settings affect performance only, not results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # A shared walk-in patient record can be a hot key in every table. Split skewed join partitions
    # even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hash-aggregate sketches and small sets for up to this many groups before falling back to sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Reports share many stages. A larger codegen cache avoids recompiling them in queued or streaming jobs.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column costs more than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_CALLS = 4

_Result = TypeVar("_Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under spark-submit, which sets it."""
    builder = SparkSession.builder.appName("wardbook").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[..., _Result], call_args: Sequence[tuple]
) -> list[_Result]:
    """Run `action` once per argument tuple in a thread pool and return the results in input order.

    Submitting independent Spark jobs concurrently keeps executors busy while straggler tasks finish.
    All calls run to completion before the first exception, in input order, is re-raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), *args)
            for args in call_args
        ]
    return [future.result() for future in futures]
