import contextlib
import os
from pathlib import Path

import pytest

from rosterflow.session import build_session
from rosterflow.workspace import Workspace
from tests import awkward
from tests.support import create_data_folder


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Start outside the repository so executors cannot import this package, as on a cluster where it is not installed.
    with contextlib.chdir(tmp_dir):
        session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark):
    return Workspace(spark, "test")


@pytest.fixture(scope="session")
def recorded_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return create_data_folder(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return create_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["recorded_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)
