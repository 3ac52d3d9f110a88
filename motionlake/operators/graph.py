"""Connected components by iterative graph contraction."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from motionlake.operators.joins import fits_broadcast, lookup_join
from motionlake.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge to another node to its ``component``, labelled by a member.

    ``edges`` has the non-null columns ``a`` and ``b``. Each iteration merges every node into the
    node with the lowest hash among itself and its neighbours. This shrinks any graph, including
    long chains, by a constant factor, so the iteration count is logarithmic in the graph size
    (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).

    Each ordering is used for two iterations, the number needed to collapse a star graph. The first
    ordering uses the node IDs instead of their hashes.
    """
    mappings: list[tuple[DataFrame, bool]] = []
    for iteration in itertools.count():
        edges = materialize(_drop_self_loops(edges), "edges")
        if edges.isEmpty():
            break
        mapping = materialize(_choose_merge_targets(edges, iteration // 2), "merges")
        is_small = fits_broadcast(mapping)
        mappings.append((mapping, is_small))
        for endpoint in ("a", "b"):
            edges = _remap_nodes(edges, endpoint, mapping, is_small)
    if not mappings:
        return edges.select(col("a").alias("node"), col("b").alias("component"))

    # Each mapping has fewer nodes than the previous one, so composing them in reverse is cheapest.
    resolved, resolved_is_small = mappings.pop()
    for mapping, is_small in reversed(mappings):
        resolved = _remap_nodes(mapping, "target", resolved, resolved_is_small)
        resolved_is_small = is_small
    return resolved.withColumnRenamed("target", "component")


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return normalized.filter(col("a") != col("b")).distinct()


def _choose_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        node_hash = xxhash64(lit(salt), endpoint) if salt else lit(0)
        return struct(node_hash.alias("draw"), col(endpoint).alias("node"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("choice"),
    )
    return candidates.groupBy("node").agg(F.min("choice")["node"].alias("target"))


def _remap_nodes(
    df: DataFrame, column: str, mapping: DataFrame, is_small: bool
) -> DataFrame:
    """Replace each node in ``column`` with its merge target, leaving unmapped nodes unchanged."""
    lookup = mapping.select(col("node").alias(column), col("target").alias("_next"))
    joined = lookup_join(df, lookup, [column], "left", is_small)
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")
