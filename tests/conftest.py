"""Shared fixtures: one local Spark session and the folders of test tables.

The folder that holds the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``
table sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from tillroll.session import build_session  # noqa: E402


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding the test table sets", returncode=2)
    return Path(root)


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="tillroll-tests-"))


@pytest.fixture(scope="session")
def spark(scratch):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
        "spark.driver.memory": "4g",
    }
    session = build_session("tillroll-tests", master="local[4]", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
        session.conf.set("spark.checkpoint.dir", str(scratch / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    return str(data_root() / "odd")
