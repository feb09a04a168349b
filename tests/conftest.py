"""Shared fixtures for Spark sessions, input directories and failure injection."""

from __future__ import annotations

import os
from collections.abc import Callable, Container, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import write_inputs
from weatherloom import Warehouse, build_session
from weatherloom.session import apply_tuning
from weatherloom.sources.inputs import SCHEMAS
from weatherloom.sources.manifests import Manifest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Use eight threads and allow two attempts per task.
    session = build_session("local[8,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_without_broadcast(spark) -> SparkSession:
    """Return a session with auto-broadcast disabled to mimic large joins, and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def cluster(spark) -> SparkSession:
    """Return a session with low size thresholds, so small tables are partitioned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    return apply_tuning(session)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to a realistic dataset of about 250,000 readings."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    """Write small tables of malformed records and edge cases, and return their directory."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **awkward.build_input_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Write every input table with no rows, and return their directory."""
    return write_inputs(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run_with_stops(monkeypatch) -> Callable[..., int]:
    """Return a runner that injects one failure per commit and retries the job until it succeeds.

    The failure is raised just before the commit, or just after it if ``after`` is set, and only for
    manifest versions in ``versions``. The runner returns the number of injected failures.
    """
    original_save = Manifest.save

    def run(
        job: Callable[[], object],
        after: bool = False,
        versions: Container[int] = range(1, 4),
    ) -> int:
        interrupted_commits = set()

        def save_with_injected_failure(manifest, folder):
            commit_key = (folder.path, manifest.version)
            should_fail = (
                manifest.version in versions and commit_key not in interrupted_commits
            )
            if after or not should_fail:
                original_save(manifest, folder)
            if should_fail:
                interrupted_commits.add(commit_key)
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)

        with monkeypatch.context() as patch:
            patch.setattr(Manifest, "save", save_with_injected_failure)
            while True:
                try:
                    job()
                    return len(interrupted_commits)
                except Exception as error:
                    if INJECTED_FAILURE_MESSAGE not in str(error):
                        raise

    return run
