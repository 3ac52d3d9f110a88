"""Joins and per-key processing that handle data skew."""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from motionlake.functions.signal import all_of

BROADCAST_BYTES = 32 * 1024 * 1024
NUM_SALTS = 64


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping one copy of each join key column."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def fits_broadcast(lookup: DataFrame) -> bool:
    """Scan ``lookup`` to estimate its size and return whether it is small enough to broadcast."""
    size_bytes = lookup.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
    null_keys: bool = True,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with one row per key.

    A small lookup is broadcast. A larger one is replicated ``NUM_SALTS`` times for a salted join.
    When joining in a loop, call ``fits_broadcast`` once and pass the result as ``small``.
    The join is null-safe by default. With ``null_keys=False`` nulls never match, which is faster.
    """
    join_func = join_on if null_keys else type(rows).join
    if fits_broadcast(lookup) if small is None else small:
        return join_func(rows, broadcast(lookup), list(keys), how)
    # Salt by input partition ID so that even identical rows are distributed across tasks.
    salted = rows.withColumn("_salt", spark_partition_id() % NUM_SALTS)
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return join_func(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def cogroup_in_shards(
    rows: DataFrame,
    side: DataFrame,
    key: str,
    id_cols: Sequence[str],
    rows_per_shard: int,
    func: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Cogroup by ``key`` and apply ``func(rows, side)`` to shards of about ``rows_per_shard`` rows.

    Rows are assigned to shards by hashing ``id_cols``. Each shard receives all ``side`` rows for
    its key, so the caller must keep their number bounded. ``rows`` is scanned twice.
    """
    shard_counts = rows.groupBy(key).agg(
        ceil(count("*") / rows_per_shard).alias("_shards")
    )
    skewed_keys = shard_counts.where("_shards > 1")
    shard_id: Column = pmod(xxhash64(*id_cols), coalesce("_shards", lit(1)))
    sharded = lookup_join(rows, skewed_keys, [key], "left").withColumn(
        "_shard", shard_id
    )
    replicated = join_on(side, shard_counts, [key], "inner").withColumn(
        "_shard", explode(sequence(lit(0), col("_shards") - 1))
    )
    # Re-alias the columns to avoid ambiguous references when both sides derive from one table.
    left, right = (
        df.toDF(*df.columns).groupBy(key, "_shard") for df in (sharded, replicated)
    )
    return left.cogroup(right).applyInPandas(func, schema)
