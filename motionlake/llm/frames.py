"""Materialization and join helpers shared by all corpus operators."""

from collections.abc import Iterable, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from motionlake.operators.joins import fits_broadcast
from motionlake.session import overridden
from motionlake.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and clean up its upstream shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough.

    Larger tables use a shuffle join, where adaptive execution splits the other side's skewed keys.
    """
    return broadcast(df) if fits_broadcast(df) else df


def join_totals(
    df: DataFrame, totals_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join rows to their per-key aggregates, allowing for skewed keys.

    The aggregate is materialized first, because a direct join would force each key into one task.
    """
    return df.join(
        with_join_hint(materialize_table(totals_df, "totals")), list(join_keys)
    )


def temp_column_name(label: str) -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{label}_{uuid4().hex[:8]}"


def with_lookup_value(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a materialized lookup table's ``value`` as ``output_col``, or null if no ``key`` matches."""
    key_col = temp_column_name("key")
    right_df = with_join_hint(
        lookup_df.select(col("key").alias(key_col), col("value").alias(output_col))
    )
    return df.join(right_df, join_key == col(key_col), "left").drop(key_col)


def with_struct_fields(
    df: DataFrame, struct_col: Column, fields: Iterable[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name("record")
    field_cols = {field: col(temp_col)[field] for field in fields}
    return df.withColumn(temp_col, struct_col).withColumns(field_cols).drop(temp_col)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
