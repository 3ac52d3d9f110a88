"""Streaming reader for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from motionlake.sources.landing import UNLIMITED_FILE_AGE
from motionlake.storage.location import Location


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or a folder recursively, reading each file exactly once."""
    location = Location(spark, path)
    if location.is_file():
        # Spark streams only folders and globs, so wrap the name in a single-alternative glob.
        path = (location.parent / f"{{{location.name}}}").path
    # Recursive lookup also stops a glob character in one name from duplicating other files' rows.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    reader = reader.option("maxFileAge", UNLIMITED_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
