"""Fixtures shared by all tests."""

from __future__ import annotations

import pytest

from tests import odd_tables, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return support.create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_dir():
    return support.get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})
