"""Row filters and column projections. All but partition filters and previews support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number
from pyspark.sql.types import StringType

from motionlake.functions.labels import on_stairs, truncate_text
from motionlake.functions.signal import all_finite, all_not_null
from motionlake.schema import AXES, METADATA_COLUMNS

STAIRS_COLUMNS = ("gt", "model", "arrival_time", "creation_time")
PREVIEW_ROWS = 20
PREVIEW_WIDTH = 20


def flag_stairs(readings: DataFrame) -> DataFrame:
    """Add a boolean ``stairs`` column, which is null for unlabelled readings."""
    return readings.withColumn("stairs", on_stairs())


def filter_stairs(
    readings: DataFrame, columns: Sequence[str] = STAIRS_COLUMNS
) -> DataFrame:
    return flag_stairs(readings).filter("stairs").select(*columns)


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. The string 'null' is not treated as null."""
    return df.filter(all_not_null(*columns))


def filter_valid_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Keep readings with finite values on all axes and no nulls in the given columns."""
    finite_readings = readings.filter(all_finite(*AXES))
    return drop_nulls(finite_readings, *columns) if columns else finite_readings


def build_partition_filter(df: DataFrame, column: str) -> Column:
    """Build a partition-pruning predicate from the values of ``column`` in ``df``, including null.

    The values are few enough to collect, since Spark lists a table's partitions anyway.
    """
    partition_col = col(column)
    values = {row[0] for row in df.select(partition_col).distinct().collect()}
    matches_value = partition_col.isNotNull() & partition_col.isin(
        list(values - {None})
    )
    return matches_value | partition_col.isNull() if None in values else matches_value


def drop_metadata_columns(df: DataFrame, prefix: str = "") -> DataFrame:
    """Drop the time and index columns, or their aggregates if given a prefix such as ``avg_``."""
    return df.drop(*[prefix + name for name in (*METADATA_COLUMNS, "index")])


def preview(
    df: DataFrame,
    order_by: Sequence[Column],
    count: int = PREVIEW_ROWS,
    width: int | None = PREVIEW_WIDTH,
) -> DataFrame:
    """Return the first ``count`` rows in sort order, numbered by ``position``.

    Strings are truncated to ``width`` unless it is None. Each task keeps only its own top ``count``
    rows, which avoids a global sort.
    """
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    top_rows = df.orderBy(*order_by).limit(count).select(position, "*")
    if width is None:
        return top_rows
    string_cols = [field.name for field in df.schema if field.dataType == StringType()]
    return top_rows.withColumns(
        {name: truncate_text(name, width) for name in string_cols}
    )
