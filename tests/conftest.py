import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("cellmeter-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cellmeter-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def artifacts(spark, rows):
    """Artifacts rows (source, filename, content, uploaded_at) built by a test."""
    import datetime as dt

    t0 = dt.datetime(2017, 3, 1)
    data = [(r[0], r[1], r[2], r[3] if len(r) > 3 else t0) for r in rows]
    return spark.createDataFrame(data, "source string, filename string, content string, uploaded_at timestamp")
