from __future__ import annotations

import os
from pathlib import Path

import pytest

from shopwright.session import build_session
from tests.messy_shop import generate_messy_tables
from tests.support import write_shop


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "shopwright-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            # With the default page size, tiny tasks spend most of their time zeroing memory pages.
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the mid-sized sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return the path to a small shop dataset with many ties, nulls, orphan rows and hot keys."""
    return write_shop(tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a shop dataset whose tables are all empty."""
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path_factory):
    """Return a factory that writes the given rows as a shop dataset and returns its path."""
    return lambda **tables: write_shop(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture
def target(tmp_path) -> Path:
    return tmp_path / "target"
