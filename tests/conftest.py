"""Shared fixtures: the Spark session, sample datasets and synthetic portfolios."""

from __future__ import annotations

import logging
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from holdfast.session import build_session
from tests.portfolio import make_edge_case_portfolio, write_portfolio


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session with a large UTC offset to expose time zone dependencies."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset of about 6,000 customers with realistic behaviour."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data sets, such as sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_portfolio(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_portfolio()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_portfolio(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def job_log(caplog):
    caplog.set_level(logging.INFO, logger="holdfast")
    return caplog


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides a Spark config value."""

    @contextmanager
    def override_conf(name: str, value: str):
        original_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, original_value)

    return override_conf


@pytest.fixture
def nothing_is_small(setting):
    """Disable automatic broadcast joins to exercise the join strategies used for large tables."""
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
