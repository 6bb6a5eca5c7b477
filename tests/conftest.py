"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from starcast.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    FORCE_SKEW_CONF,
    record_written_plan,
    sample_data_dir,
    settings,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "starcast-tests",
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # On tiny tables, JIT compilation and memory allocation dominate the run time.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def watched_writes():
    """Patch ``DataFrameWriter`` so that ``written_plans`` can capture the plan of every write."""
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        record_written_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", recording_init)
        yield


@pytest.fixture
def skewed_spark(spark):
    """Spark session that treats even tiny groups as skewed and has broadcast joins disabled."""
    with settings(spark, FORCE_SKEW_CONF):
        yield spark


@pytest.fixture(params=["spark", "skewed_spark"])
def any_spark(request):
    """Run the test with both sessions, since results must not depend on partitioning."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Sample dataset with enough ratings to train a meaningful model."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)
