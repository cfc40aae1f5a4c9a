"""Helpers for writing intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import posixpath
import re
import shutil
import tempfile
import threading
import uuid
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

_SETUP_LOCK = threading.Lock()
_OBSERVATION_TIMEOUT_SECONDS = 3


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not root:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            root = tempfile.mkdtemp(prefix="kerbside-")
            atexit.register(shutil.rmtree, root, ignore_errors=True)
        if posixpath.normpath(urlparse(root).path) not in (sc.getCheckpointDir() or ""):
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to avoid recomputation or truncate its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate SQL ``aggregates`` over it in the same pass."""
    observation = Observation()
    agg_exprs = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    checkpointed_df = checkpoint(df.observe(observation, *agg_exprs))
    if (metrics := get_observed_metrics(observation)) is None:
        metrics = checkpointed_df.agg(*agg_exprs).first().asDict()
    return checkpointed_df, {name: metrics.get(name) for name in aggregates}


def get_observed_metrics(observation: Observation) -> dict[str, Any] | None:
    """Return the observed metrics of a completed action, or None on timeout.

    Metrics arrive through Spark's listener queue, which drops events under load, so a plain ``get`` could
    block indefinitely.
    """
    results = []
    fetch_thread = threading.Thread(
        target=lambda: results.append(observation.get), daemon=True
    )
    fetch_thread.start()
    fetch_thread.join(_OBSERVATION_TIMEOUT_SECONDS)
    return results[0] if results else None


def materialise_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Unlike a checkpoint, this gives downstream plans column pruning and accurate size statistics.
    """
    path = make_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
