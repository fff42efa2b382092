from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse import Warehouse, build_session
from tests.support.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.support.frames")


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="awkward,sf0.001",
        help="data to check the queries on: 'awkward' or folders in TEST_DATA_DIR, separated by commas",
    )
    parser.addoption(
        "--no-broadcast",
        action="store_true",
        help="run every join as it runs between large tables",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("data").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(request):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        # Keep small tables in multiple partitions so the tests catch cross-partition bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Use a zone with a UTC offset and DST to verify results are independent of the session time zone.
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.ui.showConsoleProgress": "false",
    }
    if request.config.getoption("no_broadcast"):
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def data_dir(request, awkward_dir) -> str:
    if request.param == "awkward":
        return awkward_dir
    data_root = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "set TEST_DATA_DIR to the folder of test tables"
    )
    return str(Path(data_root, request.param))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
