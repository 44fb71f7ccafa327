"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tellerworks.operators import timelines
from tellerworks.session import build_session
from tellerworks.sources.store import Store
from tests.awkward import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone with daylight saving, to expose any time zone dependence."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory) -> str:
    """An input folder of edge cases: ties, nulls, boundary values and malformed payloads."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and partition coalescing, so small data is planned like large data."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["ordinary", "busy"])
def either_path(request, monkeypatch):
    """Run a test once normally, and once with every odd account ID treated as a skewed key."""
    if request.param == "busy":
        monkeypatch.setattr(
            timelines, "busy_keys", lambda *_: dict.fromkeys(range(1, 100, 2), 10**9)
        )
