import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from adloom.sinks.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import get_data_dir, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with task retries. Results must not depend on its unusual time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    search_path = [str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, search_path))
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "8")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, "test")


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return data directories of ordinary, edge-case and empty tables, keyed by name."""
    base_dir = tmp_path_factory.mktemp("tables")
    return {
        "ordinary": get_data_dir("sf0.01"),
        "odd": write_data_dir(base_dir / "odd", **make_edge_case_tables()),
        "empty": write_data_dir(base_dir / "empty"),
    }


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
