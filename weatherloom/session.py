"""Spark session setup and shared storage for intermediate tables."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from weatherloom.sizes import get_conf_bytes

Result = TypeVar("Result")

# Tuning defaults for this dataset. They only affect performance, and never override a value that is already set.
TUNING_CONF = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress to about two bytes per row, so one megabyte is enough input for a task.
    "spark.sql.files.openCostInBytes": "512k",
    # Tables have one partition per month; listing a few hundred on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_PARALLEL_STEPS = 8

# A reading takes about 2 bytes on disk, 20 in a shuffle and 200 in a sort, so default partitions are too big to sort.
_SORTED_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 4 * 2**20,
    "spark.sql.files.openCostInBytes": 2**18,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 24 * 2**20,
}
# With this many concurrent writers, a task writes rows in input order, without sorting by partition column.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 20
# Per session: the reference count of active ``small_tasks`` contexts, and the original settings to restore.
_conf_overrides: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. The library also works with any other session."""
    builder = SparkSession.builder.appName("weatherloom").config(
        map={**_STARTUP_CONF, **(extra_conf or {})}
    )
    return apply_tuning((builder.master(master) if master else builder).getOrCreate())


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply the ``TUNING_CONF`` settings that are not already set on the session."""
    conf = spark.conf
    for key, value in TUNING_CONF.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return spark


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition sizes so that tasks can sort in memory, and enable concurrent output writers.

    Lower size limits and a non-zero writer count are preserved. Settings are restored when the last context exits.
    """
    with _conf_overrides_lock:
        ref_count, original_conf = _conf_overrides.get(spark, (0, {}))
        for key, limit in _SORTED_TASK_BYTES.items():
            if get_conf_bytes(spark, key) > limit:
                original_conf[key] = spark.conf.get(key, None)
                spark.conf.set(key, limit)
        if spark.conf.get(_OPEN_FILES_SETTING) == "0":
            original_conf[_OPEN_FILES_SETTING] = spark.conf.get(
                _OPEN_FILES_SETTING, None
            )
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
        _conf_overrides[spark] = ref_count + 1, original_conf
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, original_conf = _conf_overrides.pop(spark)
            if ref_count > 1:
                _conf_overrides[spark] = ref_count - 1, original_conf
            else:
                for key, value in original_conf.items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weatherloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{shared_folder(spark)}/weatherloom/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back, so that it is computed only once.

    The result survives executor loss, truncates the lineage, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so that straggler tasks don't leave the cluster idle.

    Every step runs to completion even if another fails; the first failure is then raised.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(_MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
