"""Maintenance of readings tables: column profiling and archiving partitioned by day."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField

from motionlake.functions.times import utc_day
from motionlake.operators.aggregates import count_by
from motionlake.operators.joins import join_on
from motionlake.operators.selection import build_partition_filter
from motionlake.storage.scratch import materialize


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, exact distinct and anomaly counts plus min/max for each table's columns.

    ``odd_count`` counts the anomalies: NaN, infinities and empty or space-only strings.
    For string columns, min and max refer to the string length.
    """
    column_profiles = [
        _profile_column(df, field).select(
            lit(name).alias("table_name"), lit(field.name).alias("column_name"), "*"
        )
        for name, df in tables.items()
        for field in df.schema
    ]
    return reduce(DataFrame.unionByName, column_profiles)


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    """Profile one column. With Parquet column pruning, per-column scans add up to one full scan."""
    value = col("value")
    is_string = isinstance(field.dataType, StringType)
    numeric_value = (length(value) if is_string else value).cast("double")
    is_finite = F.abs(numeric_value) < math.inf
    is_anomalous = trim(value) == "" if is_string else ~is_finite

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return count_by(df.select(col(field.name).alias("value")), ["value"]).agg(
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count(value).alias("distinct_count"),
        count_rows_where(is_anomalous).alias("odd_count"),
        F.min(when(is_finite, numeric_value)).alias("min_value"),
        F.max(when(is_finite, numeric_value)).alias("max_value"),
    )


def archive_by_day(readings: DataFrame, path: str) -> DataFrame:
    """Drop exact duplicates, write the readings partitioned by UTC day and return per-day stats.

    Only the partitions for days present in the input are overwritten.
    """
    readings_with_day = readings.withColumn("day", utc_day())
    (
        readings_with_day.distinct()
        .hint("rebalance", "day")
        .sortWithinPartitions("day", "device", "creation_time")
        .write.partitionBy("day")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite")
    )
    archive = readings.sparkSession.read.schema(readings_with_day.schema).parquet(path)
    input_counts = materialize(
        count_by(readings_with_day, ["day"], "input_rows"), "days"
    )
    written_readings = archive.filter(build_partition_filter(input_counts, "day"))
    output_stats = written_readings.groupBy("day").agg(
        count("*").alias("stored_rows"),
        count_distinct("device").alias("device_count"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    )
    return join_on(input_counts, output_stats, ["day"], "inner")
