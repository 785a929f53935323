from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from feeproof import build_session
from feeproof.plans.dataset import Dataset
from feeproof.sources.catalog import create_scratch_namespace
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, which finish faster without the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={spark_dir}/derby.log"
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(spark: SparkSession, data_root: str) -> Dataset:
    return Dataset(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="session")
def medium(spark: SparkSession, data_root: str) -> Dataset:
    return Dataset(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="session")
def large(spark: SparkSession, data_root: str) -> Dataset:
    return Dataset(spark, f"{data_root}/sf0.1")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return Dataset(spark, str(data_dir))


@pytest.fixture
def raw(spark: SparkSession) -> str:
    return create_scratch_namespace(spark, "raw")


@pytest.fixture
def mart(spark: SparkSession) -> str:
    return create_scratch_namespace(spark, "mart")
