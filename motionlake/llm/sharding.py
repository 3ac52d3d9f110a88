"""Partition a corpus into shards of equal byte size using a k-d tree over its metadata.

A node that must produce n shards is split along its widest dimension, at the weighted median that
divides the bytes in proportion to each side's shard count. One distributed running sum splits all
nodes of a level using only metadata. Each shard is a bounding box that readers can prune by range.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    lit,
    octet_length,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from motionlake.llm.frames import with_lookup_value, temp_column_name, materialize_table
from motionlake.llm.text import null_to_empty
from motionlake.operators.ordering import with_running_sums

ROW_OVERHEAD = 16


def stored_size(text: Column | str) -> Column:
    """Estimate a row's size as the text's UTF-8 byte length plus a fixed overhead."""
    return octet_length(null_to_empty(text)).cast("long") + ROW_OVERHEAD


def with_shards(
    rows: DataFrame,
    size: Column,
    dimensions: Sequence[Column],
    group: Column,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add or replace a zero-based ``shard`` column. Pass either ``shards`` or ``target_bytes``.

    A dimension's width in a node is the fraction of its global range that the node spans, or the
    fraction of its distinct values if it is not numeric. Nulls sort first; ties are broken by hash.

    Rows in the same ``group``, such as duplicate texts, are colocated. If a group is larger than a
    shard, only rows that also share a ``doc_id`` are. Rows are never split. A shard's size deviates
    from the mean by at most roughly the largest such unit, and a shard is empty only if units are
    too few or too large. Null sizes count as 0, and empty input gives empty output. The result is
    independent of row order and partitioning.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError(
            "give either a positive number of shards or positive target bytes"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    group_key = xxhash64(group)
    doc_key = xxhash64(group, "doc_id", lit(1))
    points = materialize_table(
        rows.select(
            group_key.alias("key"),
            doc_key.alias("own_key"),
            coalesce(size.cast("long"), lit(0)).alias("bytes"),
            *[dimension.alias(axis) for dimension, axis in zip(dimensions, axes)],
        ),
        "points",
    )
    total_bytes, *extents = points.agg(
        F.sum("bytes"), *[_dimension_extent(points, axis) for axis in axes]
    ).first()
    shards = shards or max(1, math.ceil((total_bytes or 0) / target_bytes))

    group_sizes = points.groupBy("key").agg(F.sum("bytes").alias("value"))
    oversized = materialize_table(
        group_sizes.filter(col("value") > (total_bytes or 0) / shards), "large-groups"
    )
    oversized_col = temp_column_name("large")
    unit_key = when(col(oversized_col).isNull(), col("key")).otherwise(col("own_key"))
    units = (
        with_lookup_value(points, col("key"), oversized, oversized_col)
        .groupBy(unit_key.alias("unit"))
        .agg(F.sum("bytes").alias("bytes"), *[F.min(axis).alias(axis) for axis in axes])
        .withColumns({"shard": lit(0), "leaves": lit(shards)})
    )
    for _ in range((shards - 1).bit_length()):
        units = _split_nodes(
            materialize_table(units, "nodes"), dict(zip(axes, extents))
        )
    shard_lookup = materialize_table(
        units.select("unit", "shard").toDF("key", "value"), "leaves"
    )

    shard_col = temp_column_name("shard")
    unit_key = when(col(oversized_col).isNull(), group_key).otherwise(doc_key)
    assigned = with_lookup_value(
        with_lookup_value(rows, group_key, oversized, oversized_col),
        unit_key,
        shard_lookup,
        shard_col,
    )
    return assigned.withColumn("shard", col(shard_col)).drop(oversized_col, shard_col)


def with_slots(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add or replace ``slot``, a consecutive zero-based row number within each shard.

    Rows that tie on ``order_by`` get consecutive slots in an unspecified order.
    """
    row_col = temp_column_name("row")
    sort_keys = [f"order_{i}" for i in range(len(order_by))]
    packed = rows.select(struct("*"), "shard", lit(1), *order_by).toDF(
        row_col, "shard", "rows", *sort_keys
    )
    numbered = with_running_sums(packed, ["shard"], sort_keys, ["rows"])
    slot_col = temp_column_name("slot")
    unpacked = numbered.select(f"{row_col}.*", col("rows_before").alias(slot_col))
    return unpacked.withColumn("slot", col(slot_col)).drop(slot_col)


def write_shards(rows: DataFrame, path: str) -> None:
    """Write Parquet files partitioned by ``shard``. The path must not already exist."""
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _dimension_extent(rows: DataFrame, axis: str) -> Column:
    if isinstance(rows.schema[axis].dataType, NumericType):
        value = col(axis).cast("double")
        finite = when(F.abs(value) < math.inf, value)
        return F.max(finite) - F.min(finite)
    return (approx_count_distinct(axis) - 1).cast("double")


def _split_nodes(units: DataFrame, extents: dict[str, float | None]) -> DataFrame:
    """Split each node in two. A node is keyed by its first ``shard`` and has ``leaves`` shards."""
    widths = array(
        *[
            (
                coalesce(_dimension_extent(units, axis) / global_extent, lit(0.0))
                if global_extent
                else lit(0.0)
            )
            for axis, global_extent in extents.items()
        ]
    )
    nodes = units.groupBy("shard").agg(array_position(widths, array_max(widths)))
    # There is at most one node per shard, so embed the split axes in the plan, one byte per node.
    axis_by_node = dict(nodes.collect())
    split_axes = bytes(
        axis_by_node.get(shard, 0) for shard in range(max(axis_by_node, default=0) + 1)
    )
    split_axis = substring(lit(split_axes), col("shard") + 1, 1)
    sort_keys = [
        when(split_axis == bytes([i]), col(axis))
        for i, axis in enumerate(extents, start=1)
    ]
    running_sums = with_running_sums(units, ["shard"], [*sort_keys, "unit"], ["bytes"])
    left_leaves = shiftright("leaves", 1)
    midpoint = col("bytes_before") + col("bytes") / 2
    is_left = midpoint < col("bytes_total") * (left_leaves / col("leaves"))
    return running_sums.withColumns(
        {
            "shard": when(is_left, col("shard")).otherwise(col("shard") + left_leaves),
            "leaves": when(is_left, left_leaves).otherwise(col("leaves") - left_leaves),
        }
    ).select(*units.columns)
