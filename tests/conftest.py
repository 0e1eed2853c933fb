import os

import pytest
from pyspark.sql import SparkSession

from spinledger.sources.inputs import Inputs
from spinledger.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session without the library's recommended settings, as results must not depend on them."""
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.driver.memory": "3g",
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A half-hour offset and DST expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = SparkSession.builder.config(map=spark_conf).getOrCreate()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def inputs(spark, data_dir):
    return Inputs(spark, data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
