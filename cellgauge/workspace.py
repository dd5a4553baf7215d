"""Utilities for multi-step jobs: shared scratch storage, caching, checkpointing and concurrent execution."""

import logging
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

_setting_ref_counts = Counter()
_setting_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    A single-machine session without the setting gets a temporary folder. On a cluster such a
    folder would be a different one on each host, so there the setting is required.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="cellgauge-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's output and checkpoints."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the block for reuse across outputs. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily set a Spark config value unless the session already defines it. Thread-safe."""
    with _setting_lock:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            is_managed = True
        else:
            is_managed = (spark, key) in _setting_ref_counts
        if is_managed:
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _setting_lock:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession,
    *steps: Callable[[], object],
    on_failure: Callable[[], None] | None = None,
) -> list:
    """Run independent steps concurrently to improve core utilization, and return their results.

    Failures are logged immediately, and the first error is raised once all steps have finished.
    `on_failure` must stop any steps that run indefinitely, or the error is never raised.
    """
    pool = ThreadPoolExecutor(max(len(steps), 1))
    futures = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    # A blocking shutdown would delay interrupts for as long as a streaming query is running.
    pool.shutdown(wait=False)
    errors = []
    for future in as_completed(futures):
        if future.exception():
            logger.error("A step has failed: %s", future.exception())
            errors.append(future.exception())
            if on_failure:
                on_failure()
    if errors:
        raise errors[0]
    return [future.result() for future in futures]
