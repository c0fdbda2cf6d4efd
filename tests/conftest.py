"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from earshot.session import build_session


def data_dir() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    # Job state of this test session goes to a fresh folder of its own.
    extra = {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="earshot-test-")}
    session = build_session("local[4]", "earshot-tests", shuffle_partitions=4, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    odd = data_dir() / "odd"
    if not odd.exists():
        pytest.skip("no odd tables next to the scale folders")
    return str(odd)


@pytest.fixture
def work(tmp_path) -> str:
    return str(tmp_path)
