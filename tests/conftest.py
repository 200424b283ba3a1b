import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from odograph.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from odograph.session import build_session
from tests.awkward import make_edge_case_tables
from tests.made_up import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny jobs whose runtime is dominated by code generation and small-file I/O.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone. This one starts DST within the synthetic data's time range.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("odograph tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> Callable[[int], SparkSession]:
    """Return a factory for sessions that simulate large inputs by disabling broadcasts and limiting rows per task."""

    def make_session(max_group_rows: int) -> SparkSession:
        session = spark.newSession()
        session.conf.set(MAX_GROUP_ROWS, max_group_rows)
        session.conf.set(MAX_BROADCAST_BYTES, 0)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        # The query plans are large and the data is tiny, so interpreted execution is faster than code generation.
        session.conf.set("spark.sql.codegen.wholeStage", False)
        session.conf.set("spark.sql.codegen.factoryMode", "NO_CODEGEN")
        session.conf.set("spark.sql.shuffle.partitions", 3)
        return session

    return make_session


@pytest.fixture(params=["whole", "split"])
def either_way(
    request: pytest.FixtureRequest, spark: SparkSession, strained
) -> SparkSession:
    """Run a test twice: once without splitting groups, and once splitting every group of more than 24 rows."""
    return spark if request.param == "whole" else strained(24)


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def training_dir() -> str:
    """Return the directory of a dataset with enough trips for model training."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
