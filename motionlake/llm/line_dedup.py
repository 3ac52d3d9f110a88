"""Cross-document line deduplication, backed by an index built incrementally in batches.

The index stores line hashes in sorted runs, which are bucketed Parquet tables. Each new batch is
sort-merge anti-joined against the runs without shuffling them, and its unseen hashes become a
level 0 run. When a level is full, its runs are compacted into a single run at the next level.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)

from motionlake.llm.frames import (
    with_lookup_value,
    with_join_hint,
    temp_column_name,
    materialize_table,
    union_all,
    with_struct_fields,
)
from motionlake.llm.text import (
    ascii_lower,
    let,
    split_lines,
    null_to_empty,
    strip_whitespace,
)
from motionlake.session import overridden, create_inline_df
from motionlake.storage.location import Location
from motionlake.storage.scratch import create_temp_folder

_INDEX_SCHEMA = "line_hash binary, n_docs long, keeper long"
# Lets joins use the existing sort order of bucket files instead of re-sorting.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class IndexRun(NamedTuple):
    """A sorted run of the hashes first seen in batches ``first`` through ``last``."""

    level: int
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"run-{self.level}-{self.first}-{self.last}"

    @property
    def ledger(self) -> str:
        return f"ledger-{self.level}-{self.first}-{self.last}"


class LineIndex:
    """A file-based index of each line's document count and maximum document ID.

    Each hash is stored in one run, with the statistics of the batch that introduced it. Later
    batches write their deltas for that hash to a ledger next to their own run, until compaction
    merges the two. Tables are committed by rename, so a failed batch can safely be retried.

    ``buckets`` is fixed at index creation and defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        runs_per_level: int = 3,
        buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self._spark = spark
        self._runs_per_level = runs_per_level
        self._folder = Location(spark, path).make_folder()
        buckets_file = self._folder / "buckets"
        buckets_file.create_once(
            str(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._buckets = int(buckets_file.read_text())
        self._written: set[str] = set()

    def runs(self) -> list[IndexRun]:
        """Return the runs not superseded by compaction, oldest first."""
        all_runs = [
            IndexRun(*map(int, run.name.split("-")[1:]))
            for run in self._folder.glob("run-*")
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, occurrences_df: DataFrame) -> None:
        """Index a batch from ``extract_line_occurrences``. A document must not span batches.

        Batch IDs must be non-negative and increasing; an ID at or below the latest is ignored.
        """
        runs = self.runs()
        if runs and batch_id <= runs[-1].last:
            return
        docs_by_line = (
            occurrences_df.select("line_hash", "doc_id").distinct().groupBy("line_hash")
        )
        batch_stats_df = docs_by_line.agg(
            count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        with self._opened(runs) as run_dfs:
            unseen_df = batch_stats_df
            for run_df in run_dfs:
                unseen_df = unseen_df.join(run_df.hint("merge"), "line_hash", "anti")
            staged_run = self._write_run(unseen_df)
        if runs:
            self._write_ledger(
                batch_stats_df, staged_run, IndexRun(0, batch_id, batch_id)
            )
        self._publish(staged_run, IndexRun(0, batch_id, batch_id))
        self._compact()

    def repeated(self, min_docs: int) -> DataFrame:
        """Return ``line_hash`` and ``keeper`` for lines in at least ``min_docs`` documents."""
        runs = self.runs()
        if not runs:
            return create_inline_df(self._spark, [], "line_hash binary, keeper long")
        ledger_df = self._ledgers(runs)
        with self._opened(runs) as run_dfs:
            repeated_df = _merge_runs_with_ledger(run_dfs, ledger_df).filter(
                col("n_docs") >= min_docs
            )
            return materialize_table(
                repeated_df.select("line_hash", "keeper"), "repeated-lines"
            )

    def _ledgers(self, runs: Sequence[IndexRun]) -> DataFrame:
        folders = [self._folder / run.ledger for run in runs]
        paths = [folder.path for folder in folders if folder.exists()]
        deltas_by_line = (
            self._spark.read.schema(_INDEX_SCHEMA).parquet(*paths).groupBy("line_hash")
        )
        return deltas_by_line.agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
        )

    def _compact(self) -> None:
        while True:
            runs = self.runs()
            level_runs = [run for run in runs if run.level == runs[-1].level]
            if len(level_runs) < self._runs_per_level:
                return
            compacted_run = IndexRun(
                level_runs[0].level + 1, level_runs[0].first, level_runs[-1].last
            )
            ledger_df = self._ledgers(level_runs)
            with self._opened(level_runs) as run_dfs:
                staged_run = self._write_run(
                    _merge_runs_with_ledger(run_dfs, ledger_df)
                )
            if len(runs) > len(level_runs):
                self._write_ledger(ledger_df, staged_run, compacted_run)
            self._publish(staged_run, compacted_run)
            for name in self._written & {
                name for run in level_runs for name in (run.name, run.ledger)
            }:
                (self._folder / name).remove()

    def _write_ledger(
        self, stats_df: DataFrame, staged_run: Location, run: IndexRun
    ) -> None:
        """Write the deltas for hashes absent from the staged run, which belong to older runs."""
        ledger = self._folder / run.ledger
        if not ledger.exists():
            with self._table(staged_run) as run_df:
                staged_ledger = ledger.draft()
                stats_df.join(run_df.hint("merge"), "line_hash", "anti").write.parquet(
                    staged_ledger.path
                )
            staged_ledger.move_to(ledger)
            self._written.add(run.ledger)

    def _write_run(self, df: DataFrame) -> Location:
        staged_run = (self._folder / "run").draft()
        table_name = f"line_run_{uuid4().hex}"
        writer = df.repartition(self._buckets, "line_hash").write.format("parquet")
        writer = writer.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
        writer.option("path", staged_run.path).saveAsTable(table_name)
        # The table is external, so dropping it removes the catalog entry but keeps the files.
        self._spark.sql(f"DROP TABLE {table_name}")
        return staged_run

    def _publish(self, staged_run: Location, run: IndexRun) -> None:
        staged_run.move_to(self._folder / run.name)
        self._written.add(run.name)

    @contextmanager
    def _opened(self, runs: Sequence[IndexRun]) -> Iterator[list[DataFrame]]:
        with ExitStack() as stack:
            yield [
                stack.enter_context(self._table(self._folder / run.name))
                for run in runs
            ]

    @contextmanager
    def _table(self, folder: Location) -> Iterator[DataFrame]:
        """Temporarily register a run in the catalog so that Spark can use its bucketing."""
        table_name = f"line_run_{uuid4().hex}"
        path = folder.path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_INDEX_SCHEMA}) USING parquet CLUSTERED BY (line_hash)"
            f" SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION '{path}'"
        )
        try:
            with overridden(self._spark, _SORTED_BUCKET_SCAN_CONF):
                yield self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _merge_runs_with_ledger(
    run_dfs: Sequence[DataFrame], ledger_df: DataFrame
) -> DataFrame:
    """Union the runs and apply the ledger's deltas to their statistics."""
    deltas_df = ledger_df.toDF("line_hash", "more_docs", "later_keeper").hint("merge")
    return union_all(
        run_df.join(deltas_df, "line_hash", "left") for run_df in run_dfs
    ).select(
        "line_hash",
        (col("n_docs") + coalesce("more_docs", lit(0))).alias("n_docs"),
        greatest("keeper", "later_keeper").alias("keeper"),
    )


def extract_line_occurrences(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``place`` and ``line_hash`` for each line occurrence.

    Lines are normalised by trimming ASCII whitespace and lowercasing A to Z. Those left with fewer
    than ``min_chars`` code points are skipped. ``row_key`` distinguishes rows that share an ID.
    """
    lines_df = docs.select(
        col("doc_id").cast("long"),
        _row_key().alias("row_key"),
        posexplode(split_lines("text")).alias("place", "line"),
    )
    trimmed_line = strip_whitespace(col("line"))
    return lines_df.filter(length(trimmed_line) >= min_chars).select(
        "doc_id",
        "row_key",
        "place",
        unhex(md5(ascii_lower(trimmed_line))).alias("line_hash"),
    )


def drop_lines(
    docs: DataFrame, occurrences_df: DataFrame, repeated_df: DataFrame
) -> DataFrame:
    """Remove each line in ``repeated_df`` from every document except its ``keeper``."""
    duplicates_df = occurrences_df.join(
        with_join_hint(repeated_df), "line_hash"
    ).filter("NOT doc_id <=> keeper")
    positions_df = (
        duplicates_df.groupBy("row_key").agg(collect_set("place")).toDF("key", "value")
    )
    positions_col = temp_column_name("places")
    drop_positions = coalesce(positions_col, array().cast("array<int>"))

    def remove_duplicate_lines(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
        return struct(
            array_join(transform(keep_positions, lambda pos: lines[pos]), "\n").alias(
                "text"
            ),
            size(lines).cast("long").alias("n_lines"),
            size(drop_positions).cast("long").alias("n_dropped"),
        )

    annotated_df = with_lookup_value(
        docs,
        _row_key(),
        materialize_table(positions_df, "dropped-lines"),
        positions_col,
    )
    cleaned = let(split_lines("text"), remove_duplicate_lines)
    return with_struct_fields(
        annotated_df, cleaned, ["text", "n_lines", "n_dropped"]
    ).drop(positions_col)


def dedup_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4
) -> DataFrame:
    """Deduplicate lines whose normalised form appears in at least ``min_docs`` documents.

    Each such line is kept only in the document with the highest ``doc_id``. Replaces ``text``, and
    adds or replaces ``n_lines`` (before deduplication) and ``n_dropped``. The corpus is loaded into
    a new index in ``batches`` batches; the batch count does not affect the result.

    Null text counts as one empty line and is returned as an empty string. Texts and lines may be of
    any length. Rows that share an ID count as one document and are all returned; a null ID sorts
    lowest. Empty input gives empty output.
    """
    spark = docs.sparkSession
    occurrences_df = materialize_table(
        extract_line_occurrences(docs, min_chars), "line-sightings"
    )
    index = LineIndex(spark, create_temp_folder(spark, "line-index").path)
    for batch_id in range(batches):
        index.add(
            batch_id,
            occurrences_df.filter(pmod(xxhash64("doc_id"), lit(batches)) == batch_id),
        )
    return drop_lines(docs, occurrences_df, index.repeated(min_docs))


def _row_key() -> Column:
    content_hash = xxhash64(null_to_empty("text")).alias("content")
    return struct(col("doc_id").cast("long").alias("id"), content_hash)
