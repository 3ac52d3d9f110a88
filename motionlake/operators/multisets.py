"""Multiset difference and intersection for tables that are mostly identical or mostly disjoint.

Rows are grouped into a tree of buckets, for example by day, device and minute. A single scan
computes a digest per leaf and table: the sum of the row hashes, which is independent of row and
file order. A top-down traversal then finds the subtrees that differ, and only their rows are
shuffled and compared.

For mostly disjoint tables, the same tree identifies the buckets present in both, and rows in the
other buckets are not shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from motionlake.functions.signal import all_of
from motionlake.operators.joins import fits_broadcast
from motionlake.storage.scratch import materialize

COUNT_COLUMNS = ("old_count", "new_count")
# Hashes are summed in chunks of this many bits, so the sums cannot overflow below 2**47 rows.
_PIECE_BITS = 16
# Rows are replicated in chunks of this size, as a single array of all copies could be too large.
_EXPLODE_CHUNK_SIZE = 2**20


@dataclass(frozen=True)
class Comparison:
    """Result of ``compare_multisets``.

    ``agreed`` holds one table's rows from the buckets that are identical in both. ``counted`` holds
    each distinct row from the remaining buckets, with its ``old_count`` and ``new_count``.
    """

    agreed: DataFrame
    counted: DataFrame
    old_rows: int

    def differences(self) -> DataFrame:
        """Return the distinct rows whose counts differ, with the change type in ``change``."""
        change_type = (
            when(col("old_count") == 0, "added")
            .when(col("new_count") == 0, "removed")
            .otherwise("recounted")
        )
        return self.counted.filter("old_count != new_count").withColumn(
            "change", change_type
        )

    def only_old(self) -> DataFrame:
        return _replicate_rows(self.counted, col("old_count") - col("new_count"))

    def only_new(self) -> DataFrame:
        return _replicate_rows(self.counted, col("new_count") - col("old_count"))

    def in_both(self) -> DataFrame:
        return self.agreed.unionByName(
            _replicate_rows(self.counted, least(*COUNT_COLUMNS))
        )


def compare_multisets(
    old: DataFrame, new: DataFrame, levels: Sequence[Column]
) -> Comparison:
    """Compare two tables on all columns. Null equals null, NaN equals NaN, and -0.0 equals 0.0.

    ``levels`` are the bucketing expressions, from root to leaf. They affect only performance, which
    is best when the differences are concentrated in a few buckets. Traversal stops at the first
    level with too many differing buckets to broadcast. The probability of a digest collision
    between unequal leaves is 2**-64.
    """
    columns = old.columns
    bucket_cols = [f"_node_{depth}" for depth in range(len(levels))]
    df = (
        old.withColumn("_sign", lit(1))
        .unionByName(new.withColumn("_sign", lit(-1)))
        .withColumns(
            {
                name: xxhash64(*levels[: depth + 1])
                for depth, name in enumerate(bucket_cols)
            }
        )
    )
    leaves = materialize(_compare_leaf_buckets(df, columns, bucket_cols), "digests")
    old_row_count = leaves.agg(F.sum("old_rows")).first()[0] or 0

    df = df.withColumns({"_suspect": lit(True), "_settled": lit(False)})
    for bucket_col in bucket_cols:
        bucket_status = leaves.groupBy(bucket_col).agg(
            bool_or("differs"), bool_and("differs")
        )
        differing = materialize(
            bucket_status.toDF(bucket_col, "_some", "_all").filter("_some"), "buckets"
        )
        if not fits_broadcast(differing):
            break
        # If all of a bucket's leaves differ, flag the bucket once instead of listing every leaf.
        flags = {
            "_suspect": "_settled OR _some IS TRUE",
            "_settled": "_settled OR _all IS TRUE",
        }
        df = df.join(broadcast(differing), bucket_col, "left")
        df = df.withColumns(
            {name: expr(condition) for name, condition in flags.items()}
        )
        df = df.drop("_some", "_all")
        leaves = leaves.join(
            broadcast(differing.filter("NOT _all")), bucket_col, "left_semi"
        )

    is_old = col("_sign") > 0
    counts = [
        count_if(side).alias(name)
        for side, name in zip([is_old, ~is_old], COUNT_COLUMNS)
    ]
    unchanged = df.filter(is_old & ~col("_suspect")).select(*columns)
    return Comparison(
        unchanged, df.filter("_suspect").groupBy(*columns).agg(*counts), old_row_count
    )


class IncrementalComparison(NamedTuple):
    """Result of ``compare_incremental``.

    ``apart`` holds the new rows from buckets absent from the old table. ``counted`` holds each
    distinct row that had to be compared, with its ``old_count`` and ``new_count``.
    """

    apart: DataFrame
    counted: DataFrame

    def in_both(self) -> DataFrame:
        return _replicate_rows(self.counted, least(*COUNT_COLUMNS))

    def only_new(self) -> DataFrame:
        added_count = col("new_count") - col("old_count")
        return self.apart.unionByName(_replicate_rows(self.counted, added_count))


def compare_incremental(
    old: DataFrame, new: DataFrame, levels: Sequence[Column]
) -> IncrementalComparison:
    """Identify which new rows already exist in a large old table, when few are expected to.

    Row equality and ``levels`` work as in ``compare_multisets``. The old table's top-level buckets
    rule out most new rows. The remaining candidates are used to prune the old table at the deepest
    level whose buckets can be broadcast. If there is no such level, all old rows are shuffled.
    """
    bucket_hashes = [xxhash64(*levels[: depth + 1]) for depth in range(len(levels))]
    unmatched = new.limit(0)
    if (
        bucket_hashes
        and (top_buckets := _try_broadcast_buckets(old, bucket_hashes[0])) is not None
    ):
        in_top_bucket = bucket_hashes[0] == col("_bucket")
        unmatched = new.join(top_buckets, in_top_bucket, "left_anti")
        new = materialize(
            new.join(top_buckets, in_top_bucket, "left_semi"), "candidates"
        )
    for bucket_hash in reversed(bucket_hashes):
        if (buckets := _try_broadcast_buckets(new, bucket_hash)) is not None:
            old = old.join(buckets, bucket_hash == col("_bucket"), "left_semi")
            break
    tagged = [df.withColumn("_side", lit(side)) for side, df in enumerate([old, new])]
    counts = [
        count_if(col("_side") == side).alias(name)
        for side, name in enumerate(COUNT_COLUMNS)
    ]
    return IncrementalComparison(
        unmatched, tagged[0].unionByName(tagged[1]).groupBy(*new.columns).agg(*counts)
    )


def _try_broadcast_buckets(df: DataFrame, bucket_hash: Column) -> DataFrame | None:
    """Return the distinct buckets with a broadcast hint, or None if too large to broadcast."""
    buckets = materialize(df.select(bucket_hash.alias("_bucket")).distinct(), "buckets")
    return broadcast(buckets) if fits_broadcast(buckets) else None


def count_overlap(differences: DataFrame, old_row_count: int) -> DataFrame:
    """Return one row of ``only_old``, ``only_new`` and ``in_both`` counts, including duplicates."""

    def sum_excess(left_col: str, right_col: str) -> Column:
        return coalesce(F.sum(greatest(col(left_col) - col(right_col), lit(0))), lit(0))

    return differences.agg(
        sum_excess(*COUNT_COLUMNS).alias("only_old"),
        sum_excess(*reversed(COUNT_COLUMNS)).alias("only_new"),
        (old_row_count - sum_excess(*COUNT_COLUMNS)).alias("in_both"),
    )


def _compare_leaf_buckets(
    df: DataFrame, columns: Sequence[str], bucket_cols: Sequence[str]
) -> DataFrame:
    # Spark's hash skips nulls, so include a null indicator for each column.
    hashed = df.withColumn("_hash", xxhash64(*columns, *map(isnull, columns)))
    hash_chunks = [
        shiftright("_hash", shift).bitwiseAND(2**_PIECE_BITS - 1)
        for shift in range(0, 64, _PIECE_BITS)
    ]
    digests_match = all_of(
        F.sum(col("_sign") * term) == 0 for term in [1, *hash_chunks]
    )
    return hashed.groupBy(*bucket_cols).agg(
        (~digests_match).alias("differs"), count_if(col("_sign") > 0).alias("old_rows")
    )


def _replicate_rows(counts_df: DataFrame, num_copies: Column) -> DataFrame:
    to_replicate = counts_df.withColumn("_times", num_copies).filter("_times > 0")
    chunks = to_replicate.withColumn(
        "_left", explode(sequence("_times", lit(1), lit(-_EXPLODE_CHUNK_SIZE)))
    )
    chunk_array = array_repeat(
        lit(0), least("_left", lit(_EXPLODE_CHUNK_SIZE)).cast("int")
    )
    return chunks.withColumn("_copy", explode(chunk_array)).drop(
        *COUNT_COLUMNS, "_times", "_left", "_copy"
    )
