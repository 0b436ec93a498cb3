import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rarelens.queries import catalogue
from rarelens.session import STARTUP_CONF
from tests import awkward_tables

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "UTC",
    "spark.driver.memory": "4g",
    # The remaining settings reduce the overhead of running thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks once to mimic cluster behaviour.
        SparkSession.builder.master("local[*,2]")
        .config(map=STARTUP_CONF | SPARK_CONF)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for a single test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_slices(settings):
    """Disable AQE partition coalescing so that groups and ties span partitions as on a cluster."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="module")
def start_queries():
    """Run queries concurrently, since a single query leaves most cores idle on small tables.

    The yielded function returns one future per query name, each resolving to an Arrow table.
    """

    def run_query(query, session, folder):
        result_df = query(session, folder)
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(query.schema).simpleString()
        )
        return result_df.toArrow()

    pool, queries = ThreadPoolExecutor(4), catalogue()
    yield lambda session, folder, names: {
        name: pool.submit(run_query, queries[name], session, folder) for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_tables(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(awkward_tables.make_tables(), folder)
    return str(folder)
