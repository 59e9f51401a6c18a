"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest

from crmworks.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def small_base() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def base() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def oracle_base(request) -> str:
    """Folders the SQL comparisons run over: regular tables and the odd copy (nulls, repeats)."""
    return os.path.join(data_root(), request.param)
