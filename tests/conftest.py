from __future__ import annotations

import os

import pytest

from tests import samples
from threadmill.operators import skew
from threadmill.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("threadmill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_forum() -> str:
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_forum() -> str:
    return sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_forum(tmp_path_factory) -> str:
    return samples.write_forum(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_forum(tmp_path_factory) -> str:
    return samples.write_forum(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_keys_are_hot(monkeypatch):
    """Lower the hot-key threshold so that small test data exercises the skew-handling paths."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 4)


@pytest.fixture(params=["large_forum", "odd_forum", "empty_forum"])
def any_forum(request) -> str:
    if request.param == "odd_forum":
        request.getfixturevalue("small_keys_are_hot")
    return request.getfixturevalue(request.param)
