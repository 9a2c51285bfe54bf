from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLE_NAMES = [
    "chat_users", "chat_groups", "group_members", "messages", "conn_events", "frames",
    "send_requests", "registrations", "page_requests", "access_log", "member_requests",
    "group_requests",
]


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from chatlens.session import build_session

    # One session runs hundreds of jobs: keep few of their plans, which otherwise fill the heap.
    kept = dict.fromkeys(["spark.sql.ui.retainedExecutions", "spark.ui.retainedJobs", "spark.ui.retainedStages"], "20")
    spark = build_session("local[8]", "chatlens-tests", 8, {"spark.driver.memory": "4g", **kept})
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chatlens-test-ckpt-"))
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
