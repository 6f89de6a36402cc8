from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import write_tables
from tests.tangled import generate_messy_tables
from vaultwright.session import build_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangled(spark, tmp_path_factory) -> str:
    """Write small tables with many nulls, duplicates, ties and cycles, and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
