"""Streaming sinks that write a stream to a result table.

The durable sinks write under the job's directory and are exactly-once across restarts. The replace
and append sinks also register a temp view named after the job, queryable while the job runs.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, struct

from motionlake.operators.selection import PREVIEW_ROWS
from motionlake.session import create_empty_df
from motionlake.storage.tables import AppendTable, SnapshotTable
from motionlake.streaming.job import Job, Running, StateSize

RESULT_TABLE = "result"

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", lit(batch_id).cast("long"))


def create_empty_like(stream: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the stream's schema, to infer a transform's output schema."""
    return create_empty_df(stream.sparkSession, stream.schema)


def write_noop(batch: DataFrame) -> None:
    """Run a replayed batch without writing it, as Spark must still rebuild its state."""
    batch.write.format("noop").mode("overwrite").save()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within the context, so that multiple actions read its source only once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def replace_table(
    aggregate: DataFrame,
    job: Job,
    finish: Transform = _identity,
    state: StateSize = StateSize.FEW_GROUPS,
) -> Running:
    """Overwrite the table after each batch with the full aggregate, transformed by ``finish``."""
    spark = aggregate.sparkSession
    table = SnapshotTable(
        spark, job.path(RESULT_TABLE), finish(create_empty_like(aggregate)).schema
    )
    table.read().createOrReplaceTempView(job.name)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.replace(finish(batch), batch_id):
            write_noop(batch)
        table.read_version(batch_id).createOrReplaceTempView(job.name)

    return Running(
        job.for_each_batch(aggregate, write_batch, "complete", state), table.read
    )


def append_table(
    stream: DataFrame, job: Job, state: StateSize = StateSize.NONE, mode: str = "append"
) -> Running:
    """Append the rows that each batch emits in the given output ``mode`` to the table."""
    table = AppendTable(stream.sparkSession, job.path(RESULT_TABLE), stream.schema)
    view_created = table.create_view(job.name)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal view_created
        if not table.append(batch, batch_id) and state is not StateSize.NONE:
            write_noop(batch)
        view_created = view_created or table.create_view(job.name)

    return Running(job.for_each_batch(stream, write_batch, mode, state), table.read)


def upsert_table(
    updates: DataFrame,
    job: Job,
    keys: Sequence[str],
    finish: Transform = _identity,
    mode: str = "update",
    beside: Mapping[str, DataFrame] | None = None,
) -> Running:
    """Upsert by appending each batch's state updates, transformed by ``finish``, to a changelog.

    The result is the latest row per key; batches never read the changelog. ``beside`` maps job
    table names to side output streams, which are appended in the same batches.
    """
    spark = updates.sparkSession
    changelog = AppendTable(
        spark, job.path(RESULT_TABLE), finish(create_empty_like(updates)).schema
    )
    beside = beside or {}
    side_tables = {name: AppendTable(spark, job.path(name)) for name in beside}
    # A query has only one sink, so union the streams with one struct column per stream.
    combined_df = updates.select(struct("*").alias(RESULT_TABLE))
    for name, side_df in beside.items():
        packed_df = side_df.select(struct("*").alias(name))
        combined_df = combined_df.unionByName(packed_df, allowMissingColumns=True)

    def unpack_rows(batch: DataFrame, name: str) -> DataFrame:
        return batch.filter(isnotnull(name)).select(f"{name}.*")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) if beside else nullcontext():
            if not changelog.append(finish(unpack_rows(batch, RESULT_TABLE)), batch_id):
                write_noop(batch)
            for name, table in side_tables.items():
                table.append(unpack_rows(batch, name), batch_id)

    query = job.for_each_batch(combined_df, write_batch, mode, StateSize.MANY_GROUPS)
    return Running(query, lambda: changelog.latest(keys))


def fold_table(
    stream: DataFrame,
    job: Job,
    initial: Callable[[], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    finish: Transform = _identity,
) -> Running:
    """Maintain a small summary that starts as ``initial()`` and is replaced by ``merge(summary,
    batch)`` after each batch. The table is the job's only state.
    """
    table = SnapshotTable(stream.sparkSession, job.path(RESULT_TABLE))
    table.read_or_fill(initial)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.replace(merge(table.read(before=batch_id + 1), batch), batch_id + 1)

    return Running(
        job.for_each_batch(stream, write_batch), lambda: finish(table.read())
    )


def snapshot_each_batch(aggregate: DataFrame, job: Job) -> Running:
    """Append a snapshot of the full aggregate after every batch, tagged with ``batch_id``."""
    schema = _with_batch_id(create_empty_like(aggregate), 0).schema
    table = AppendTable(aggregate.sparkSession, job.path(RESULT_TABLE), schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.append(_with_batch_id(batch, batch_id), batch_id):
            write_noop(batch)

    return Running(
        job.for_each_batch(aggregate, write_batch, "complete", StateSize.FEW_GROUPS),
        table.read,
    )


def memory_table(stream: DataFrame, job: Job, mode: str = "complete") -> Running:
    """Write the result to an in-memory table named after the job, for use in notebooks.

    Only for results known to be small. In append mode it cannot recover from a checkpoint.
    """
    spark = stream.sparkSession
    state = StateSize.FEW_GROUPS if mode == "complete" else StateSize.NONE
    query = job.start(
        spark, stream.writeStream.format("memory").outputMode(mode), state
    )
    return Running(query, lambda: spark.table(job.name))


def print_table(aggregate: DataFrame, job: Job, rows: int = PREVIEW_ROWS) -> Running:
    """Write the full aggregate with ``batch_id`` after each batch, and print its first rows.

    Spark's console sink would collect the whole aggregate just to print a preview.
    """
    spark = aggregate.sparkSession
    schema = _with_batch_id(create_empty_like(aggregate), 0).schema
    table = SnapshotTable(spark, job.path(RESULT_TABLE), schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.replace(_with_batch_id(batch, batch_id), batch_id):
            write_noop(batch)
        table.read_version(batch_id).show(rows)

    return Running(
        job.for_each_batch(aggregate, write_batch, "complete", StateSize.FEW_GROUPS),
        table.read,
    )
