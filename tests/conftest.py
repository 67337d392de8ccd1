"""Shared fixtures for the Spark session and sample tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from staywise.models.training import TrainingSet
from staywise.session import build_session
from staywise.sources.storage import Store
from tests import awkward, planted


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a 1,000-customer dataset that covers every type of data quality issue."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables from :mod:`tests.awkward` and return their directory."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.make_tables()
    )


@pytest.fixture(scope="session")
def training(spark: SparkSession) -> TrainingSet:
    """Build a training set from the rows of :mod:`tests.planted` that have no missing values."""
    return TrainingSet.of(planted.make_encoded_df(spark), planted.FEATURES)


@pytest.fixture(scope="session")
def rows(training: TrainingSet) -> planted.TrainingArrays:
    return planted.collect_training_set(training)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
