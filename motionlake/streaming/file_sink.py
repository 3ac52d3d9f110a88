"""Append-only tables backed by Spark's file sink, which requires no directory renames.

Tasks write files in place, and one entry in the sink's metadata log commits the whole batch.
Readers follow the log, so they never see files orphaned by a crash, even on object stores.
"""

import json
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from motionlake.sources.landing import UNLIMITED_FILE_AGE
from motionlake.storage.location import Location
from motionlake.streaming.job import Job, StateSize

TABLE_COLUMN = "table"


class RoutedStream(NamedTuple):
    """A stream feeding multiple tables, where ``TABLE_COLUMN`` holds each row's target table.

    Spark reads a source once per derived stream, so use this for tables that share a source.
    """

    rows: DataFrame
    schemas: Mapping[str, StructType]


class FileSink:
    """Stores a job's tables as partitions of one sink, so each batch commits to all atomically."""

    def __init__(self, spark: SparkSession, job: Job):
        self.path = job.path("files")
        self._spark, self._job = spark, job
        self._schemas = Location(spark, job.path("files-schemas.json"))

    def start(
        self,
        tables: Mapping[str, DataFrame] | RoutedStream,
        conf: Mapping[str, object] | None = None,
    ) -> StreamingQuery:
        """Append each stream to its named table. Columns sharing a name must have the same type."""
        routed_df, schemas = (
            tables if isinstance(tables, RoutedStream) else _union_tables(tables)
        )
        json_schemas = {
            name: schema.toNullable().jsonValue() for name, schema in schemas.items()
        }
        self._schemas.create_once(json.dumps(json_schemas))
        writer = (
            routed_df.writeStream.format("parquet")
            .partitionBy(TABLE_COLUMN)
            .option("path", self.path)
        )
        return self._job.start(self._spark, writer, StateSize.MANY_GROUPS, conf)

    def read(self, table_name: str) -> DataFrame:
        """Return the rows committed to the table so far."""
        df = self._spark.read.schema(self._schema(table_name)).parquet(self.path)
        return df.filter(col(TABLE_COLUMN) == table_name).drop(TABLE_COLUMN)

    def stream(self, *table_names: str) -> DataFrame:
        """Stream each committed row once, with the tables' merged schema plus ``TABLE_COLUMN``."""
        reader = self._spark.readStream.schema(self._schema(*table_names))
        df = reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(self.path)
        return df.filter(col(TABLE_COLUMN).isin(*table_names))

    def _schema(self, *table_names: str) -> StructType:
        json_schemas = json.loads(self._schemas.read_text())
        fields = {
            f.name: f
            for name in table_names
            for f in StructType.fromJson(json_schemas[name])
        }
        return StructType(list(fields.values())).add(TABLE_COLUMN, "string")


def _union_tables(tables: Mapping[str, DataFrame]) -> RoutedStream:
    tagged_dfs = [df.withColumn(TABLE_COLUMN, lit(name)) for name, df in tables.items()]
    routed_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return RoutedStream(routed_df, {name: df.schema for name, df in tables.items()})
