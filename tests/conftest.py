"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from repo_pulse import build_session
from repo_pulse.sources.storage import Location
from tests.builders import write_input_tables
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    config = {
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler: it is not worth the overhead for many tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # Spark's default checkpoint file manager spawns several processes per write on local disk.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session options, restoring them after the test."""
    original_values = {}

    def set_options(options: dict) -> None:
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=11)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a new data directory from rows keyed by table name."""
    return lambda **tables: write_input_tables(
        tmp_path_factory.mktemp("data"), **tables
    )


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    """Return a job output location that does not exist yet."""
    return Location(spark, tmp_path / "target")
