import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from venuetally import session


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="venuetally-tests-")
    s = (SparkSession.builder.master("local[4]").appName("venuetally-tests")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.checkpoint.dir", ck)
         .config("spark.sql.warehouse.dir", f"{ck}/warehouse")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    session.configure(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="run-")
