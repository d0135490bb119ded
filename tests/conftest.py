import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from tests import brute_force, small_tables
from topicloom.sources.tables import SCHEMAS, table_path


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="test the queries on this folder under TEST_DATA_DIR, not on the built tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    """Root directory of the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if name := request.config.getoption("--tables", None):
        return f"{request.getfixturevalue('sample_root')}/{name}"
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    small_tables.write_test_tables(tables_dir)
    return tables_dir


@pytest.fixture
def output(tmp_path):
    """Job output path that does not exist yet."""
    return tmp_path / "output"


@pytest.fixture(scope="session")
def local(data_dir):
    """The test tables as plain Python rows and NumPy arrays."""
    return brute_force.LocalTables(data_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        yield connection
