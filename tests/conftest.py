"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from cardmart.session import build_session
from cardmart.sources.warehouse import Layers
from tests.awkward import generate_edge_case_tables
from tests.support import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory of sample tables for all scale factors, or skip if not configured."""
    return Path(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request, sample_data, awkward_dir) -> str:
    """Parametrize tests over the realistic sample dataset and the edge-case dataset."""
    return str(sample_data / "sf0.01") if request.param == "sample" else awkward_dir


@pytest.fixture
def layers(spark, tmp_path) -> Layers:
    return Layers(spark, str(tmp_path / "mart"))
