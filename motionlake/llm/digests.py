"""SHA-256 digests of texts that are too long for one row and are split across multiple rows."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EMPTY_SHA256 = hashlib.sha256().hexdigest()
_DIGESTS_PER_BATCH = 10_000


def compute_ordered_sha256(
    df: DataFrame, keys: Sequence[str], order_by: Column, text: Column, separator: str
) -> DataFrame:
    """Compute ``sha256`` per key: the hex digest of its non-null texts, concatenated in order.

    SHA-256 cannot be parallelized, so all rows for a key are shuffled to one task. They are hashed
    incrementally, so memory use does not depend on the number of rows per key.
    """
    keys = list(keys)
    separator_bytes = separator.encode()
    schema = StructType(list(df.select(*keys).schema)).add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def hash_group(rows: Iterator[tuple]) -> str:
        digest = hashlib.sha256(next(rows)[-1])
        for row in rows:
            digest.update(separator_bytes + row[-1])
        return digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        digest_rows = (
            (*key, hash_group(group))
            for key, group in groupby(rows, itemgetter(slice(-1)))
        )
        for chunk in batched(digest_rows, _DIGESTS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    sorted_df = (
        df.select(*keys, order_by.alias("_order"), text.cast("binary").alias("_text"))
        .repartition(*keys)
        .sortWithinPartitions(*keys, col("_order"))
    )
    return sorted_df.drop("_order").mapInArrow(hash_partition, schema)
