import os
from types import SimpleNamespace

import pytest

from ledgerhound.jobs.training import train_fraud_model
from ledgerhound.session import build_session
from tests import odd_tables
from tests.support import LARGE_DATA_CONF, SMALL_BUDGET, session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests run many short queries, so the optimising JIT compiler isn't worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("ledgerhound tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in odd_tables.build()}
    )


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def trained(spark, sample_dir, tmp_path_factory):
    """Train once on the sample tables and return the output directory, model bundle directory and account rows."""
    output_dir = tmp_path_factory.mktemp("trained")
    accounts = train_fraud_model(
        spark, sample_dir, output_dir, tree_budget=SMALL_BUDGET
    ).collect()
    return SimpleNamespace(
        folder=output_dir, model_dir=f"{output_dir}/model", accounts=accounts
    )
