from __future__ import annotations

import os
import time

import pytest

from domainsieve.operators.joins import BROADCAST_SETTING
from domainsieve.operators.ranking import TASK_ROWS_SETTING
from domainsieve.session import build_session, session_settings
from tests.awkward import make_edge_case_tables
from tests.helpers import write_tables

# Force every operator onto its large-data code path, in a time zone with a fractional-hour UTC offset.
LARGE_DATA_SETTINGS = {
    BROADCAST_SETTING: "-1",
    TASK_ROWS_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark():
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms2g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small", "big"])
def both_routes(request, spark):
    with session_settings(spark, LARGE_DATA_SETTINGS if request.param == "big" else {}):
        yield


@pytest.fixture(scope="session")
def tiny_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("no_rows"))
