import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from tradeledger.session import local_session

    session = local_session("tradeledger-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def no_partition_setting(spark):
    """The session without a number of shuffle partitions of its own, as a plain cluster session is."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.unset(name)
    yield
    spark.conf.set(name, before)


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]
