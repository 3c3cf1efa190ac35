"""Shared fixtures for the Spark session and the input datasets used in end-to-end job tests."""

import os

import pytest

from crawlframes.session import build_session
from tests import awkward_tables
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="comma-separated job inputs: awkward, empty, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "input_dir" in metafunc.fixturenames:
        default_tables = (
            "awkward,sf0.01"
            if metafunc.definition.get_closest_marker("samples")
            else "awkward"
        )
        tables = metafunc.config.getoption("--tables") or default_tables
        metafunc.parametrize("input_dir", tables.split(","), indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def input_dir(request, spark, tmp_path_factory) -> str:
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    if request.param == "empty":
        return write_tables(
            tmp_path_factory.mktemp("empty"),
            **dict.fromkeys(awkward_tables.build(), [])
        )
    return os.path.join(request.getfixturevalue("data_root"), request.param)
