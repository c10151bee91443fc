"""Shared Spark session and snapshot fixtures."""

import os
from pathlib import Path

import pytest

from meterfold import Quarantine, build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_snapshot


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        # Use a time zone with DST so that every test also checks time zone independence.
        "spark.sql.session.timeZone": "Europe/Brussels",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample snapshots sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshots(samples, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(samples / "sf0.01"),
        "awkward": write_snapshot(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def at(tmp_path):
    """Return a function that resolves a name to a path in the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def quarantine(at) -> Quarantine:
    return Quarantine(at("quarantine"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings, and restore them after the test."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
