"""Spark session setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Joins rely on AQE to split skewed partitions, even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Both sizes are in compressed bytes. IDs expand 10x in aggregations and sorts, causing spills at the defaults.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # The JVM does not JIT-compile larger methods, such as the one generated to cast landing lines to typed rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One build generates more classes than the default cache size of 100, which would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    settings = _STARTUP_SETTINGS | RUNTIME_SETTINGS | (settings or {})
    builder = SparkSession.builder.appName("thermoline").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def tune_session(spark: SparkSession) -> None:
    """Apply `RUNTIME_SETTINGS` without overriding values already set on the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, so small jobs can use capacity that large ones leave idle.

    Returns the results in submission order. If a job fails, its exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Iterable[str], job: Callable[[str], Any]
) -> dict[str, Any]:
    """Run `job` for each name concurrently and return the results by name."""
    names = list(names)
    return dict(
        zip(
            names,
            run_concurrently(spark, *(lambda name=name: job(name) for name in names)),
        )
    )
