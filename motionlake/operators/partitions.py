"""Repartitioning that scales the number of shuffle partitions with the input size.

Spark coalesces shuffle partitions by compressed size, which can leave millions of readings in each,
and never creates more than the session's configured count. A task that evaluates several windows
buffers all its rows once per sort.
"""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame

from motionlake.storage.location import Location

# Session config key for the input file bytes per task. The default corresponds to about 250,000
# readings in Parquet.
BYTES_PER_TASK = "motionlake.inputBytesPerTask"
DEFAULT_BYTES_PER_TASK = 4 * 1024 * 1024


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the size of the input files.

    Does not trigger a job. Spark chooses the partition count if the estimate would leave cores idle
    or there are no input files.
    """
    num_tasks = _estimate_task_count(df)
    return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)


def repartition_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on ``keys``, scaling the partition count with the size of both sides' input files.

    Intended for exploded inputs, whose broadcast size Spark underestimates by assuming one row per
    source row. Each key is joined in a single task. As in ``spread``, small inputs are left to
    Spark.
    """
    if num_tasks := _estimate_task_count(left, right):
        left, right = (
            df.repartition(num_tasks, *keys).hint("merge") for df in (left, right)
        )
    return left.join(right, list(keys))


def _estimate_task_count(*dfs: DataFrame) -> int | None:
    spark = dfs[0].sparkSession
    input_bytes = sum(
        Location(spark, unquote(uri)).size() for df in dfs for uri in df.inputFiles()
    )
    num_tasks = math.ceil(
        input_bytes / int(spark.conf.get(BYTES_PER_TASK, str(DEFAULT_BYTES_PER_TASK)))
    )
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None
