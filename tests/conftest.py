from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from tests import odd_tables
from wattloom.runtime import MAX_GROUP_ROWS_SETTING
from wattloom.session import build_session
from wattloom.sources.tables import SCHEMAS, read_table

# The tests run thousands of tiny jobs, all too short to benefit from the optimising JIT compiler.
_QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with a DST gap (02:00 on 30 March 2025) to expose time zone conversions.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _QUICK_START_JVM,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the twenty-site sample dataset."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the two-site sample dataset."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write the hand-built edge-case tables and return their directory."""
    output_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["odd_dir", "small_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    """Return a function that reads an edge-case table by name."""
    return lambda name: read_table(spark, odd_dir, name)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds an input table from tuples or dictionaries. Missing keys become null."""

    def create_table(name: str, rows: list):
        data = odd_tables.arrow_table(name, rows)
        schema = StructType.fromDDL(SCHEMAS[name])
        return spark.createDataFrame(data, schema[: data.num_columns]).to(schema)

    return create_table


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the module's selected ``QUERIES`` concurrently and yield their futures; one query leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]

    def run_query(name: str):
        return request.module.QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def tiny_groups(spark):
    """Treat keys with more than 20 rows as hot, so that small tables exercise the skew-handling code paths."""
    spark.conf.set(MAX_GROUP_ROWS_SETTING, "20")
    yield
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"
