import os

import pytest
from pyspark.sql import SparkSession

from motionlake.schema import READING_SCHEMA
from tests import awkward

CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Without Hadoop's native library, the default manager starts several processes per file.
        .config("spark.sql.streaming.checkpointFileManagerClass", CHECKPOINT_MANAGER)
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        # Use a zone far from UTC to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return awkward.tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables) -> str:
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture
def as_readings(spark, tmp_path_factory):
    """Return a factory that builds a readings DataFrame from dicts with a subset of its columns."""

    def create_readings_df(rows: list[dict]):
        path = tmp_path_factory.mktemp("rows") / "readings.parquet"
        awkward.write_rows(rows, "readings", path)
        return spark.read.schema(READING_SCHEMA).parquet(str(path))

    return create_readings_df
