"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from presslens.operators import articles, graphs, joins, matching, networks, sampling
from presslens.session import build_session, session_settings
from tests import awkward
from tests.support import sample_data_dir, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def given_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def beyond_limits(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Lower size thresholds to force large-table code paths, and set a time zone far from UTC."""
    monkeypatch.setattr(joins, "TINY_TABLE_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_PIECE", 1)
    monkeypatch.setattr(matching, "MAX_BROADCAST_TERMS", 0)
    monkeypatch.setattr(graphs, "EDGES_PER_RUN", 1)
    monkeypatch.setattr(networks, "SEATS_PER_TASK", 1)
    monkeypatch.setattr(articles, "REPEAT_CELLS", 1)
    monkeypatch.setattr(sampling, "LOT_RANGES", 4)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["given", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample data with default size thresholds, or edge-case data with lowered ones."""
    if request.param == "awkward":
        request.getfixturevalue("beyond_limits")
    return request.getfixturevalue(f"{request.param}_dir")
