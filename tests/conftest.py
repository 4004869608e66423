import os
import tempfile
import time

import pytest

# Spark hands timestamps to Python in the process's local zone; compare in UTC.
os.environ["TZ"] = "UTC"
time.tzset()

from armstats.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="armstats-tests", shuffle_partitions=4)
    sc = session.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def frame(spark, rows, schema="arm bigint, x double"):
    return spark.createDataFrame(rows, schema)
