"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the table sets (``sf0.001``, ``sf0.01``, ``sf0.1`` and the
small ``odd`` set with nulls, repeated rows and repeated keys) comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tidelog.session import build_local_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(cores=4, shuffle_partitions=8, app="tidelog-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidelog-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_dir(), request.param)


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tidelog-test-")
