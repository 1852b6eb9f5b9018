"""Shared fixtures: one local session and the folder of generated test tables."""

from __future__ import annotations

import os

import pytest

from farelake.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("farelake-tests", cores="*", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
