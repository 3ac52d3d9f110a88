"""Scratch storage in a directory shared by all executors."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from motionlake.storage.location import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, where all tasks share a disk and can use a temp directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="motionlake-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/motionlake/{prefix}-{uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> Location:
    """Create a shared temporary directory that is deleted on application exit."""
    temp_dir = Location(spark, make_unique_path(spark, prefix)).make_folder()
    temp_dir.remove_at_exit()
    return temp_dir


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back.

    Downstream steps read the files, which survive executor loss, allow column pruning and give
    the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    temp_dir = Location(spark, make_unique_path(spark, prefix))
    df.write.parquet(temp_dir.path)
    temp_dir.remove_at_exit()
    return spark.read.schema(df.schema).parquet(temp_dir.path)
