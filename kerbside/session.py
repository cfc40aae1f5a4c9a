"""SparkSession setup and session-level helpers.

These settings do not affect results; the library works with any session.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
LOCAL_SETTINGS = {
    "spark.driver.memory": "12g",
    "spark.driver.defaultJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
        "-XX:ReservedCodeCacheSize=512m"
    ),
    # Allow small partitions so that even a few megabytes of input use all cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Disable checksum files, which nearly double the cost of writing many files to local disk.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_OVERRIDES_LOCK = threading.Lock()
# Active overrides: (session id, config key) -> (reference count, original value).
_overrides: dict[tuple[int, str], tuple[int, str | None]] = {}


def build_session(
    name: str = "kerbside",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on the spark-submit master, or in local mode if ``local_cores`` is given."""
    conf = dict(SETTINGS)
    if local_cores:
        conf |= LOCAL_SETTINGS
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    return (
        SparkSession.builder.appName(name)
        .config(map=conf | dict(settings or {}))
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override session-scoped settings, restoring them when the last concurrent caller exits."""
    with _OVERRIDES_LOCK:
        for key, value in settings.items():
            ref_count, original_value = _overrides.get((id(spark), key)) or (
                0,
                spark.conf.get(key, None),
            )
            _overrides[id(spark), key] = (ref_count + 1, original_value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            for key in settings:
                ref_count, original_value = _overrides.pop((id(spark), key))
                if ref_count > 1:
                    _overrides[id(spark), key] = (ref_count - 1, original_value)
                elif original_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], description: str | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""

    def run_action(action: Callable[[], Any]) -> Any:
        if description:
            spark.sparkContext.setJobDescription(description)
        return action()

    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
        return [future.result() for future in futures]
