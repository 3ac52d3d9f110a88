"""Counts, means and cubes for both batch and streaming DataFrames.

Means are stored as partial aggregates (a count and a sum per measure) at the finest grain only.
These are additive, so subtotals roll up from that small result, not four copies of every reading.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    grouping_id,
    row_number,
    shiftright,
    struct,
    try_divide,
    var_pop,
)
from pyspark.sql.types import IntegralType, NumericType

ROW_COUNT = "reading_count"
GROUPING_ID = "grouping_id"
# By default, a task building sketches falls back to sort-based aggregation above 128 groups.
SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"}


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Count rows per key. Null keys form their own group."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def numeric_columns(df: DataFrame, keys: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, excluding ``keys``."""
    excluded = {key.lower() for key in keys}
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name.lower() not in excluded
    ]


def totals_by(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``ROW_COUNT`` and each measure's ``n_`` and ``sum_`` per key.

    ``measures`` defaults to all numeric non-key columns.
    """
    integral_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    totals = [F.count("*").alias(ROW_COUNT)]
    for name in numeric_columns(df, keys) if measures is None else measures:
        total = (
            _overflow_safe_sum(name)
            if name in integral_cols
            else F.sum(col(name).cast("double"))
        )
        totals += [F.count(name).alias(f"n_{name}"), total.alias(f"sum_{name}")]
    return df.groupBy(*keys).agg(*totals)


def _overflow_safe_sum(column: str) -> Column:
    """Sum an integer column by adding its upper and lower 32 bits separately.

    Just six nanosecond timestamps overflow a long, and casting them to double loses precision.
    Summing the halves avoids both problems and is twice as fast as using decimals.
    """
    value = col(column).cast("long")
    upper = shiftright(value, 32)
    lower = value.bitwiseAND(2**32 - 1)
    return F.sum(upper.cast("double")) * 2**32 + F.sum(lower.cast("double"))


def sum_by(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key."""
    return totals.groupBy(*keys).agg(*_sum_expressions(totals, keys))


def _sum_expressions(totals: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in totals.columns if name not in keys]


def with_subtotals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the totals for every subset of the keys.

    ``GROUPING_ID`` distinguishes the null of a rolled-up key from an actual null value.
    """
    return totals.cube(*keys).agg(
        grouping_id().alias(GROUPING_ID), *_sum_expressions(totals, keys)
    )


def to_means(
    totals: DataFrame, prefix: str = "avg_", count: str | None = None
) -> DataFrame:
    """Convert totals to means. If ``count`` is set, keep the row count under that name."""
    measures = [
        name.removeprefix("sum_") for name in totals.columns if name.startswith("sum_")
    ]
    agg_cols = {
        ROW_COUNT,
        *(f"{stat}_{name}" for name in measures for stat in ("n", "sum")),
    }
    means = [
        try_divide(f"sum_{name}", f"n_{name}").alias(
            prefix + name.removeprefix("reading_")
        )
        for name in measures
    ]
    keys = [name for name in totals.columns if name not in agg_cols]
    return totals.select(
        *keys, *([col(ROW_COUNT).alias(count)] if count else []), *means
    )


def means_by(df: DataFrame, keys: Sequence[str], prefix: str = "avg_") -> DataFrame:
    """Compute the mean of every numeric column per key, ignoring nulls."""
    return to_means(totals_by(df, keys), prefix)


def cube_means(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean of every numeric column for every subset of the keys in one aggregation."""
    means = [
        avg(name).alias("avg_" + name.removeprefix("reading_"))
        for name in numeric_columns(df, keys)
    ]
    return df.cube(*keys).agg(grouping_id().alias(GROUPING_ID), *means)


def moments_by(
    df: DataFrame, keys: Sequence[str | Column], measures: Sequence[str]
) -> DataFrame:
    """Compute ``ROW_COUNT`` and each measure's ``avg_`` and population variance ``var_`` per key."""
    return df.groupBy(*keys).agg(
        F.count("*").alias(ROW_COUNT),
        *[avg(name).alias(f"avg_{name}") for name in measures],
        *[var_pop(name).alias(f"var_{name}") for name in measures],
    )


def merge_moments(
    partials: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Merge each key's partial moments into overall moments. Expects few rows per key.

    Variances are pooled around the combined mean to avoid catastrophic cancellation.
    """
    window = Window.partitionBy(*keys)
    weighted = partials.withColumn(
        "_weight", col(ROW_COUNT) / F.sum(ROW_COUNT).over(window)
    )
    weight = col("_weight")
    with_means = weighted.withColumns(
        {
            f"_mean_{name}": F.sum(weight * col(f"avg_{name}")).over(window)
            for name in measures
        }
    )

    def pool_variance(name: str) -> Column:
        deviation = col(f"avg_{name}") - col(f"_mean_{name}")
        return F.sum(weight * (col(f"var_{name}") + deviation * deviation))

    return with_means.groupBy(*keys).agg(
        F.sum(ROW_COUNT).alias(ROW_COUNT),
        *[F.max(f"_mean_{name}").alias(f"avg_{name}") for name in measures],
        *[pool_variance(name).alias(f"var_{name}") for name in measures],
        *extra_aggs,
    )


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count: str | None = None,
) -> DataFrame:
    """Return the maximum tuple of ``order_by`` values per key. Null sorts lowest and NaN highest.

    If ``count`` is set, add each key's row count under that name.
    """
    count_cols = [count] if count else []
    # Spark sorts by the keys here, which is faster with the most granular (usually the last) first.
    aggregated = df.groupBy(*reversed(keys)).agg(
        F.max(struct(*order_by)).alias("_row"), *map(F.count("*").alias, count_cols)
    )
    return aggregated.select(*keys, "_row.*", *count_cols)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows per key, numbered by ``position``.

    Spark applies the per-key limit in each task before the shuffle, so skewed keys are safe.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= count)
