"""Shared fixtures: one local Spark session and the test-data folder.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table sets.
"""

from __future__ import annotations

import os

import pytest

from tideload.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the sf* table sets", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_root(), "sf0.001")
