"""Source mixing to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents, repeated for a few epochs. A document's virtual finish
time is its source's cumulative word count, including that document, divided by the source's target.
All queues are range-sorted by finish time into one stream, which is truncated at the total budget.
Every prefix of the stream matches the target proportions to within one document per source.

Only document sizes are sorted, never the texts, and no source is sorted in a single task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from motionlake.llm.frames import (
    with_lookup_value,
    with_join_hint,
    temp_column_name,
    materialize_table,
)
from motionlake.llm.text import WORD_PATTERN, count_matches, null_to_empty
from motionlake.operators.joins import join_on
from motionlake.operators.ordering import with_rank, with_running_sums


class Mix(NamedTuple):
    """A sampling plan: ``documents`` has one row per input row, ``stream`` one per sampled copy.

    ``documents``: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, and ``copies``. ``stream``: ``doc_id``, ``source``, ``size``, ``epoch``,
    ``finish_time`` and ``offset`` in words. Both have ``row_key`` as the join key to the input.
    """

    documents: DataFrame
    stream: DataFrame


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources_df = materialize_table(docs.select("source").distinct(), "sources")
    ranked_df = with_rank(sources_df, [col("source").asc_nulls_last()], "rank")
    cycle_index = ((col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked_df.select(
        "source", lit([float(w) for w in weight_cycle])[cycle_index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights_df: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget_share`` of the total word count across sources by ``weight``.

    Each document is sampled at most ``max_epochs`` times; a source's shortfall is redistributed to
    the others by weight. Documents are counted and sampled whole, however long, so the last one may
    exceed the budget. Null is treated as a regular source. Sources without a positive weight
    contribute nothing, and a source with multiple weights uses the maximum. Texts without words are
    never sampled. Duplicate rows count as separate documents. The result depends on the rows and
    the seed, not on row order or partitioning. Empty input gives an empty mix.
    """
    word_count = count_matches("text", WORD_PATTERN).alias("size")
    row_key = _row_key().alias("row_key")
    sizes_df = materialize_table(
        docs.select("doc_id", "source", word_count, row_key), "sizes"
    )
    targets_df, budget = _compute_source_targets(
        sizes_df, weights_df, budget_share, max_epochs
    )
    shuffled_df = sizes_df.withColumn("draw", xxhash64("row_key", lit(seed)))
    queued_df = with_running_sums(shuffled_df, ["source"], ["draw"], ["size"])

    def compute_finish_time(epoch: Column) -> Column:
        cumulative_words = epoch * col("source_size") + col("size_before") + col("size")
        return cumulative_words / col("target")

    epochs = sequence(lit(0), lit(max_epochs - 1))
    finish_times = when(
        (col("size") > 0) & (col("target") > 0), transform(epochs, compute_finish_time)
    )
    scheduled_df = materialize_table(
        join_on(queued_df, with_join_hint(targets_df), ["source"], "inner").select(
            *sizes_df.columns, "source_size", "target", finish_times.alias("times")
        ),
        "finish-times",
    )
    doc_epochs_df = scheduled_df.select(
        *sizes_df.columns, posexplode("times").alias("epoch", "finish_time")
    )
    stream_df = (
        with_running_sums(doc_epochs_df, [], ["finish_time", "source"], ["size"])
        .withColumnRenamed("size_before", "offset")
        .drop("size_total")
    )
    # Copies that tie on finish time with the last one within the budget are also included.
    cutoff = (
        stream_df.filter(col("offset") < budget).agg(F.max("finish_time")).first()[0]
        or 0.0
    )
    n_copies = size(F.filter(coalesce("times", array()), lambda time: time <= cutoff))
    return Mix(
        scheduled_df.withColumn("copies", n_copies).drop("times"),
        stream_df.filter(col("finish_time") <= cutoff),
    )


def apply_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each document, unchanged, as many times as the mix samples it.

    Rows with the same ID, source and text are treated as interchangeable.
    """
    plan_col = temp_column_name("plan")
    row_col = temp_column_name("row")
    counts = struct(count("*").alias("rows"), F.sum("copies").alias("copies")).alias(
        "value"
    )
    totals_df = mix.documents.groupBy(col("row_key").alias("key")).agg(counts)
    packed_df = docs.select(struct("*").alias(row_col), _row_key().alias("row_key"))
    sampled_df = with_lookup_value(
        packed_df, col("row_key"), materialize_table(totals_df, "copies"), plan_col
    ).filter(col(plan_col)["copies"] > 0)
    has_duplicates = col(plan_col)["rows"] > 1
    deduped_df = sampled_df.filter(~has_duplicates).unionByName(
        sampled_df.filter(has_duplicates).dropDuplicates(["row_key"])
    )
    copy_index = explode(sequence(lit(1), col(plan_col)["copies"]))
    return deduped_df.select(row_col, copy_index).select(f"{row_col}.*")


def _row_key() -> Column:
    content_hash = xxhash64(
        isnull("source"), "source", isnull("text"), null_to_empty("text")
    )
    return struct(col("doc_id").alias("id"), content_hash.alias("content"))


def _compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each source's size and target word count, along with the total budget.

    Targets are set by water-filling: ``min(supply, water_level * weight)``. Sorting by supply per
    unit weight puts exhausted sources first, and the water level is the maximum over all prefixes.
    """
    weights_df = weights_df.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    supply = col("source_size") * max_epochs
    allocation_cols = {"weight": greatest("weight", lit(0.0)), "supply": supply}
    sources_df = materialize_table(
        join_on(sources_df, weights_df, ["source"], "left").withColumns(
            allocation_cols
        ),
        "supplies",
    )
    budget = budget_share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    sort_keys = [col("supply") / col("weight"), "source"]
    running_sums_df = with_running_sums(
        sources_df.filter("weight > 0"), [], sort_keys, ["supply", "weight"]
    )
    remaining_weight = greatest(col("weight_total") - col("weight_before"), "weight")
    water_level = (
        running_sums_df.agg(
            F.max((budget - col("supply_before")) / remaining_weight)
        ).first()[0]
        or 0.0
    )
    target = least(col("supply").cast("double"), water_level * col("weight"))
    return sources_df.select("source", "source_size", target.alias("target")), budget
