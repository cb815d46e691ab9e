"""Shared pytest fixtures for the Spark session and test archives."""

import os
from pathlib import Path

import pytest

from steerline.session import build_session
from tests.awkward_archive import write_edge_case_archive


@pytest.fixture(scope="session")
def spark():
    """Provide a session in a non-UTC time zone with DST, since results must not depend on the session time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_stream_is_left_running(spark):
    yield
    active_queries = spark.streams.active
    for query in active_queries:
        query.stop()
    assert not active_queries


@pytest.fixture(scope="session")
def archives() -> Path:
    """Return the directory containing the sample archives."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_archive(spark, tmp_path_factory) -> str:
    """Write a small archive with ties, duplicates and boundary values for each rule, and return its path."""
    archive_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_archive(archive_dir)
    return str(archive_dir)
