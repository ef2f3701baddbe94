"""Shared fixtures for the local Spark session and test datasets.

``TEST_DATA_DIR`` points to the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.shops import make_edge_case_tables, write_shop
from tests.support import overridden
from tillwise.operators.stored import BROADCAST_SETTING
from tillwise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work")),
        "spark.driver.memory": "6g",
        # Keep the working directory off the workers' sys.path to simulate executors without the package installed.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.log.level": "ERROR",
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to simulate cluster behaviour.
    session = build_session("local[*, 2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_shop(small_shop, tmp_path_factory) -> str:
    """Return the path to the small sample dataset extended with edge-case rows."""
    return write_shop(
        tmp_path_factory.mktemp("odd_shop"),
        base=small_shop,
        **make_edge_case_tables(small_shop),
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins, as if the smaller side of every join exceeded the broadcast threshold."""
    with overridden(
        spark, {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
