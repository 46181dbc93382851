"""Helpers for creating and configuring a Spark session and running independent actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Landed payloads can exceed 100 KB, so the default 4,096 rows per batch could use hundreds of MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Recording a Python call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run compiles several hundred generated classes, which the next day's run can reuse.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # No job adds JARs to its session, and looking them up slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the full plan description after every stage, and simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
}

# Number of active overrides and the original value for each (session, config key) pair.
_CONF_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_ORIGINAL_CONF_VALUES: dict[tuple[SparkSession, str], str | None] = {}
_CONF_LOCK = Lock()


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for chartlens jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("chartlens").config(
        map={**_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value.

    Overlapping contexts, such as in concurrent jobs, should set the same value. The last to exit restores the original.
    """
    override_key = spark, name
    with _CONF_LOCK:
        _ORIGINAL_CONF_VALUES.setdefault(override_key, spark.conf.get(name, None))
        spark.conf.set(name, value)
        _CONF_REF_COUNTS[override_key] += 1
    try:
        yield
    finally:
        with _CONF_LOCK:
            _CONF_REF_COUNTS[override_key] -= 1
            if not _CONF_REF_COUNTS[override_key]:
                del _CONF_REF_COUNTS[override_key]
                if (original_value := _ORIGINAL_CONF_VALUES.pop(override_key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised. They inherit the caller's scratch scope, job group and
    tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
