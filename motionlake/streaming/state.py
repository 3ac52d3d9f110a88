"""Custom keyed state in Spark's state store, for logic that built-in aggregates cannot express."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StringType, StructType

# Maps a key's (state rows, input rows) to (updated state rows, output rows).
FoldFunction = Callable[
    [list[tuple], Iterator[tuple]], tuple[list[tuple], Iterable[tuple]]
]
# Maximum rows per output pandas DataFrame. Bounds memory use when a fold yields rows lazily.
_ROWS_PER_FRAME = 10_000


def pre_aggregate(
    stream: DataFrame, keys: Sequence[str], **aggregations: str
) -> DataFrame:
    """Partially aggregate the stream to one row per key within each Arrow batch.

    ``aggregations`` maps column names to min, max or sum. Spark does no map-side aggregation before
    shuffling to a custom stateful operator, so without this a hot key would overload one task.
    """
    keys, projected_df = list(keys), stream.select(*keys, *aggregations)
    output_cols = projected_df.columns
    agg_cols = [f"{name}_{func}" for name, func in aggregations.items()]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(keys, use_threads=False)
            aggregated = groups.aggregate(list(aggregations.items())).select(
                [*keys, *agg_cols]
            )
            yield from aggregated.rename_columns(output_cols).to_batches()

    return projected_df.mapInArrow(aggregate_batches, projected_df.schema.toNullable())


def fold_by_key(
    stream: DataFrame, keys: Sequence[str], fold: FoldFunction, output_ddl: str
) -> DataFrame:
    """Apply a stateful ``fold`` to each key in a batch, returning key and ``output_ddl`` columns.

    State never expires, so late rows are never dropped. Integer columns must not contain nulls, as
    pandas would convert them to floats.
    """
    value_cols = [name for name in stream.columns if name not in keys]
    schema = StructType(
        [*stream.select(*keys).schema.toNullable(), *StructType.fromDDL(output_ddl)]
    )

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old_state = list(map(tuple, json.loads(state.get[0]))) if state.exists else []
        rows = (
            row
            for pdf in pdfs
            for row in zip(*(pdf[name].tolist() for name in value_cols))
        )
        new_state, output = fold(old_state, rows)
        if new_state != old_state:
            state.update((json.dumps(new_state, separators=(",", ":")),))
        for chunk in batched(output, _ROWS_PER_FRAME):
            yield pd.DataFrame(
                [(*key, *row) for row in chunk], columns=schema.names, dtype=object
            )

    return stream.groupBy(*keys).applyInPandasWithState(
        update_state, schema, "rows string", "append", GroupStateTimeout.NoTimeout
    )


def max_row_per_time(state_rows: list[tuple], new_rows: Iterator[tuple]) -> list[tuple]:
    """Return the maximum row per timestamp (the first field) across both inputs, in time order."""
    max_by_time = {row[0]: row for row in state_rows}
    for row in new_rows:
        max_by_time[row[0]] = max(row, max_by_time.get(row[0], row))
    return sorted(max_by_time.values())


def null_safe_sort_keys(df: DataFrame, column_names: Sequence[str]) -> list[Column]:
    """Encode each string or integer column as a non-null (flag, value) pair; nulls sort first."""
    sort_keys = []
    for name in column_names:
        fill_value = lit("" if df.schema[name].dataType == StringType() else 0)
        sort_keys += [
            isnotnull(name).alias(f"has_{name}"),
            coalesce(name, fill_value).alias(name),
        ]
    return sort_keys
