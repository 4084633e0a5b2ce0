"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(name: str) -> str:
    """A folder of store tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    base = os.environ["TEST_DATA_DIR"]
    if name == "odd":
        return os.path.join(base, "odd")
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    from tessera.session import build_session
    s = build_session("local[4]", shuffle_partitions=8)
    yield s
    s.stop()
