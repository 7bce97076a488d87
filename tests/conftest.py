"""Shared fixtures: one local session, the data folder and tiny hand-made tables."""

from __future__ import annotations

import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
for path in (ROOT, os.path.dirname(os.path.abspath(__file__))):
    if path not in sys.path:
        sys.path.insert(0, path)


@pytest.fixture(scope="session")
def spark():
    from loomkit.session import build_session
    session = build_session(master="local[*]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tables(spark, tmp_path):
    """Write small tables as ``<name>.parquet`` under a fresh folder; returns the folder."""

    def make(**named) -> str:
        for name, (rows, schema) in named.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return make
