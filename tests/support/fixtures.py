"""Pytest fixtures for the Spark session, data directories and a per-test lakehouse."""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starwright.session import build_session
from starwright.sources.lakehouse import Lakehouse
from tests.support.awkward import write_edge_case_tables, write_empty_tables

# The tests run thousands of tiny jobs, for which the optimising JIT compiler only adds overhead.
JAVA_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:+UseParallelGC",
]
if sys.platform == "linux":
    # Without its native library, Hadoop starts a process for every local file that it creates.
    JAVA_OPTIONS.append("-Djdk.lang.Process.launchMechanism=vfork")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = SparkSession.getActiveSession() or build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the sample data directories by scale factor, plus ``awkward`` and ``empty``."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{scale: str(data_root / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(
        spark, str(tmp_path / "lake"), prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def spark_settings(
    spark: SparkSession,
) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides the session config for the duration of one test."""
    original_conf: dict[str, str] = {}

    def override_conf(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
