"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from tallyline.session import local_session
from tests import feeds


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="what the jobs are compared with their SQL on: awkward, empty, or a folder under TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time to expose any dependence on the session time zone."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = local_session(memory="6g", settings=conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium(data_root) -> Path:
    """Return the path to a dataset large enough for statistical assertions."""
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def awkward(data_root, tmp_path_factory) -> Path:
    """Extend the smallest dataset with handwritten edge cases for every rule and boundary."""
    return feeds.write_tables(
        tmp_path_factory.mktemp("awkward"),
        feeds.EDGE_CASE_ROWS,
        base=data_root / "sf0.001",
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return feeds.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(feeds.EDGE_CASE_ROWS, ())
    )


@pytest.fixture(scope="session")
def tables(request, data_root) -> Path:
    dataset = request.config.getoption("--tables")
    return (
        request.getfixturevalue(dataset)
        if dataset in ("awkward", "empty")
        else data_root / dataset
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
