"""Shared fixtures: a local Spark session and directories of input tables."""

import math
import os

import pytest

from claimbook.layouts import INPUT_SCHEMAS
from claimbook.operators import crowding
from claimbook.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(tables_dir):
    return f"{tables_dir}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(tables_dir):
    return f"{tables_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(tables_dir):
    return f"{tables_dir}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, [])
    )


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request):
    """Run the test against the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=[math.inf, -math.inf], ids=["ordinary", "crowded"])
def either_crowding(request, monkeypatch):
    """Run the test twice, treating first no keys and then all keys as skewed."""
    monkeypatch.setattr(crowding, "CROWDED_SHARE", request.param)
