import os

import pyarrow.parquet as pq
import pytest

from kerbflow.session import build_session
from tests import odd_rows
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A half-hour UTC offset with daylight saving time exposes any time zone dependence.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("kerbflow-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample datasets",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory):
    """Return a dataset directory containing the sample tables plus edge-case rows."""
    tables = {
        table: pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist() + rows
        for table, rows in odd_rows.ROWS_BY_TABLE.items()
    }
    return write_dataset(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
