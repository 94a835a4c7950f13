import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[*]")
         .appName("tidemark-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-ckpt-", dir="/tmp"))
    yield s
    s.stop()


def _data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def tables_dir():
    """The smallest scale factor of the shared test tables."""
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    p = os.path.join(_data_root(), "odd")
    if not os.path.isdir(p):
        pytest.skip("no odd tables")
    return p


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="tidemark-test-", dir="/tmp")
