import os
from functools import partial

import pytest

from chequered.session import MAX_GROUP_ROWS_KEY, build_session, settings
from tests.odd_tables import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory):
    """Return a directory of the sample tables extended with edge-case series."""
    return write_with_edge_case_rows(sample_dir, tmp_path_factory.mktemp("tables"))


@pytest.fixture
def with_conf(spark):
    """Provide a context manager that temporarily overrides session config."""
    return partial(settings, spark)


@pytest.fixture
def tiny_tasks(with_conf):
    """Lower the group size limit so any series over 10 rows is too large for a single task."""
    with with_conf({MAX_GROUP_ROWS_KEY: 10}):
        yield
