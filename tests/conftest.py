"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from jobforge.config import local_session

    return local_session(cores=8, shuffle_partitions=8)


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture(scope="session")
def small(root) -> str:
    """Tables at the smallest scale."""
    return os.path.join(root, "sf0.001")


@pytest.fixture(scope="session")
def medium(root) -> str:
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="session")
def odd(root) -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(root, "odd")
