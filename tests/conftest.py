"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from solvency.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return tables("sf0.001")
