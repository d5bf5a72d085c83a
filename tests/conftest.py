import os
from pathlib import Path

import pytest

from starloom.session import build_session
from tests import awkward
from tests.support import write_tables

# The tests run thousands of tiny jobs, each generating its own code, so enlarge the code cache.
JVM_FLAGS = "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -Xms4g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "starloom-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": f"{JVM_FLAGS} -Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sample_tables(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
