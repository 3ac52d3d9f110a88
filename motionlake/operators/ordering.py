"""Running totals, ranks and exact quantiles over groups of any size.

A standard window function sorts each group in a single task. These operators split each group into
ordered slices, aggregate each slice independently, and seed it with the cumulative result of the
preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftright,
    spark_partition_id,
    when,
)

from motionlake.functions.times import floor_div
from motionlake.operators.aggregates import count_by
from motionlake.operators.joins import lookup_join
from motionlake.storage.scratch import materialize

# Integers that differ only in this many low bits share a slice.
SLICE_BITS = 16


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    slice_id: Column,
    order_by: Sequence[Column | str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    ungrouped: DataFrame | None = None,
) -> DataFrame:
    """Add ``<name>_before``, each column's sum or maximum over the key's preceding rows.

    Columns in ``sums`` start at 0 and also get ``<name>_total``, the sum over all rows of the key.
    ``slice_id`` must be non-decreasing in ``order_by`` order. ``df`` is scanned twice, unless it is
    an aggregate and its source rows are passed as ``ungrouped``. Those rows must have the same sums
    and maxima per slice.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}

    key_window = Window.partitionBy(*keys)
    seed_rows = (
        (df if ungrouped is None else ungrouped)
        .groupBy(*keys, slice_id.alias("_slice"))
        .agg(*[func(name).alias(name) for name, func in agg_funcs.items()])
        .select(
            *keys,
            "_slice",
            lit(True).alias("_carried"),
            *[F.sum(name).over(key_window).alias(f"{name}_total") for name in sums],
            *[
                func(name)
                .over(key_window.orderBy("_slice").rowsBetween(*preceding_frame))
                .alias(name)
                for name, func in agg_funcs.items()
            ],
        )
    )
    # To avoid a join, each slice starts with a seed row holding the preceding slices' aggregates.
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(col("_carried").desc_nulls_last(), *order_by)
        .rowsBetween(*preceding_frame)
    )
    running_aggs = {
        f"{name}_before": func(name).over(slice_window)
        for name, func in agg_funcs.items()
    }
    totals = {
        f"{name}_total": F.max(f"{name}_total").over(slice_window) for name in sums
    }
    return (
        df.withColumn("_slice", slice_id)
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns({**running_aggs, **totals})
        .filter(col("_carried").isNull())
        .withColumns(
            {f"{name}_before": coalesce(f"{name}_before", lit(0)) for name in sums}
        )
        .drop("_slice", "_carried")
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Sequence[str],
) -> DataFrame:
    """Apply ``with_preceding`` using evenly sized range partitions as slices.

    Works for sort keys of any type and distribution. Spark picks range bounds by sampling, so the
    slices are materialized before use to keep them stable.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")
    return with_preceding(materialized, keys, col("_range"), order_by, sums).drop(
        "_range"
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a global 1-based rank as ``rank_col``. The ordering must have no ties."""
    running_counts = with_running_sums(
        df.withColumn("_one", lit(1)), [], order_by, ["_one"]
    )
    return running_counts.withColumn(rank_col, col("_one_before") + 1).drop(
        "_one", "_one_before", "_one_total"
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of an integer column per key, ignoring nulls.

    Each result is the value at 1-based rank ``ceil(percentile * n / 100)``. The first pass counts
    rows per slice of values to find the slices containing the target ranks. The second counts each
    value within only those slices. The input rows are never sorted.
    """
    slice_keys = [*keys, "_slice"]
    sliced = df.filter(col(value_col).isNotNull()).select(
        *keys, value_col, shiftright(value_col, SLICE_BITS).alias("_slice")
    )
    count = col("count")
    key_window = Window.partitionBy(*keys)
    preceding_count = F.sum(count).over(key_window.orderBy("_slice")) - count
    ranks = {
        name: floor_div(F.sum(count).over(key_window) * percentile + 99, 100)
        - preceding_count
        for name, percentile in percentiles.items()
    }
    target_slices = (
        count_by(sliced, slice_keys)
        .withColumns(ranks)
        .withColumns(
            {name: when(col(name).between(1, count), col(name)) for name in ranks}
        )
        .dropna("all", subset=list(ranks))
        .drop("count")
    )
    candidates = lookup_join(sliced, materialize(target_slices, "slices"), slice_keys)
    cumulative_count = F.sum(count).over(
        Window.partitionBy(*slice_keys).orderBy(value_col)
    )
    return (
        count_by(candidates, [*slice_keys, *ranks, value_col])
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            *[
                F.min(when(col("_reached") >= col(name), col(value_col))).alias(name)
                for name in ranks
            ]
        )
    )
