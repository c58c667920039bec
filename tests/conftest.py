import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starmill.session import build_session
from tests.support.awkward import generate_edge_case_extract, generate_edge_case_files
from tests.support.extracts import write_extract


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session in a time zone with daylight saving; results must not depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator:
    """Provide a function that overrides Spark configuration for the rest of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(settings) -> None:
    """Disable automatic broadcast joins and partition coalescing to mimic query plans for large datasets."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("awkward"),
        files=generate_edge_case_files(seed=1),
        **generate_edge_case_extract(seed=1),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Run the test against the sample, edge-case and empty extract directories."""
    return request.getfixturevalue(f"{request.param}_dir")


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
