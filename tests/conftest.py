"""Fixtures: one local Spark session, the test-data folders and DuckDB views."""

import os

import pytest
from helpers import assert_same_rows, data_root, duck_for, make_session, normalise

__all__ = ["assert_same_rows", "duck_for", "normalise"]


@pytest.fixture(scope="session")
def spark():
    yield make_session()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)
