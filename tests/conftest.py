"""Shared fixtures: one local Spark session for the whole run, and the stored test tables.

The folder holding the sf0.001 / sf0.01 / sf0.1 table sets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from stationflow.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_set(name: str) -> str:
    path = Path(data_dir()) / name
    if not path.is_dir():
        pytest.skip(f"table set {name} not present")
    return str(path)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "stationflow-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationflow-tests-"))
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
