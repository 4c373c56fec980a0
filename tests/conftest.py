import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    shared = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    if not shared:
        shared = tempfile.mkdtemp(prefix="ledgerlake-test-")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(shared)
    yield session


@pytest.fixture()
def workdir(spark):
    from ledgerlake.session import new_run_dir

    return new_run_dir(spark, "test")
