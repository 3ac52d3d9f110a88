"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Sets are assigned to *bands* by the log2 of their size. A set is replicated to the next band if
   it could match a set that large, so every matching pair appears in the band of its larger set.
2. Each band is split into *blocks*, so the work scales linearly rather than quadratically with the
   corpus. The hash range is partitioned into more *parts* than two matching sets can differ in, so
   they must have several identical parts (Arasu, Ganti and Kaushik, VLDB 2006). Sets that share a
   part go to the same block. This prunes only pairs that cannot match.
3. Blocks are split into *tiles* of bounded size, whose sides are hash buckets of documents. Within
   a tile, the Hamming distance between two sets' bitmaps gives an upper bound on their overlap
   (Sandes, Teodoro and Melo, Information Systems 2020), and only the remaining candidate pairs
   have their sorted arrays intersected.

For clustering, a tile emits one edge per document rather than one per pair. Duplicates already
known to be connected are not compared again, so the cost of a large cluster is linear in its size.
``find_similar_pairs`` returns the matching pairs themselves, using one representative per distinct set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from motionlake.llm.frames import (
    with_lookup_value,
    join_totals,
    with_join_hint,
    temp_column_name,
    materialize_table,
)
from motionlake.llm.tokens import (
    GOLDEN_GAMMA,
    as_lists,
    lengths_to_bounds,
    mix64,
    ngram_sets,
    bounds_to_group_ids,
    ranges,
    split_batches,
    chunk_by_bytes,
    split_words,
)
from motionlake.operators.graph import connected_components

# A part's fingerprint encodes its band in the low bits.
_BANDS = 32
_BLOCK_KEYS = ["band", "block"]
# Target documents per tile side, reduced if they would exceed the shingle limit below.
# A split block replicates each unsettled document to every bucket, so larger sides shuffle less.
TILE_SIDE = 1024
_SHINGLES_PER_TILE_SIDE = 2**20
_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``words``-word shingles have Jaccard similarity of at least ``percent``%.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``words`` words forms a single shingle. Null texts and texts without words never match.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be 51 to 100"
            )

    def differences(self, band: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for two matching sets in a band."""
        return 2 * (100 - self.percent) * ((2 << band) - 1) // (100 + self.percent)

    def agreements(self, band: np.ndarray) -> np.ndarray:
        """Return the band's part count in excess of ``differences``. A shared passage rarely matches that many."""
        return 1 + (self.differences(band) + 5) // 6


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    All rows and columns are preserved, except that these two columns are overwritten. Rows sharing
    a ``doc_id`` form one node with the edges of all their texts. A row with a null id never matches
    and gets a null component. Empty input gives empty output. ``tile_side`` affects task size only,
    never the result.
    """
    root_col = temp_column_name("root")
    return (
        with_lookup_value(
            docs, col("doc_id"), _find_components(docs, similarity, tile_side), root_col
        )
        .withColumn(
            "n_shingles",
            _map_shingle_sets(
                similarity, "long", lambda _, bounds: pa.array(np.diff(bounds))
            ),
        )
        .withColumn("component_id", coalesce(root_col, "doc_id"))
        .drop(root_col)
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, plus all unmatched rows.

    Ties on id go to the text that sorts first. Rows with a null id are kept.
    """
    root_col = temp_column_name("root")
    row_col = temp_column_name("row")
    labeled = with_lookup_value(
        docs, col("doc_id"), _find_components(docs, similarity, tile_side), root_col
    )
    representatives = (
        labeled.filter(col(root_col) == col("doc_id"))
        .groupBy(root_col)
        .agg(
            min_by(
                struct(*[labeled[c] for c in _quote_column_names(docs)]), struct("text")
            ).alias(row_col)
        )
        .select(f"{row_col}.*")
    )
    return labeled.filter(col(root_col).isNull()).drop(root_col).union(representatives)


class SimilarityJoinResult(NamedTuple):
    """All matches, with identical shingle sets collapsed into one equivalence class.

    ``members`` has one row per input row: ``doc_id``, ``class_id`` (the minimum id with the same
    set) and ``n_links`` (the number of other rows it matches, including duplicates). ``pairs`` has
    one row per pair of matching classes: ``left_id``, ``right_id``, ``overlap`` and ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = TILE_SIDE,
) -> SimilarityJoinResult:
    """Run the self-join. Cost scales with matches between distinct sets; exact duplicates add none.

    A row with no words or a null id forms its own class and has no matches. Repeated rows count as
    duplicates, and an id with several texts belongs to several classes. Other columns are ignored.
    """
    key = when(
        col("doc_id").isNotNull(),
        _map_shingle_sets(similarity, "long", _compute_fingerprints),
    )
    keyed = docs.select(col("doc_id").cast("long"), "text").withColumn("key", key)
    classes = keyed.filter("key IS NOT NULL").groupBy("key")
    classes = materialize_table(
        classes.agg(
            F.min("doc_id").alias("class_id"),
            count("*").alias("copies"),
            any_value("text").alias("text"),
        ),
        "classes",
    )
    texts = classes.select(col("key").alias("doc_id"), "text")
    pairs = _find_all_edges(
        *_build_blocked_sets(texts, similarity), similarity, tile_side
    )
    for side in ("left", "right"):
        side_classes = classes.select("key", "class_id", "copies").toDF(
            side, f"{side}_id", f"{side}_copies"
        )
        pairs = pairs.join(with_join_hint(side_classes), side)
    pairs = materialize_table(pairs, "pairs")

    counts = (
        classes.select("key", "class_id", (col("copies") - 1).alias("links"))
        .union(pairs.select("left", "left_id", "right_copies"))
        .union(pairs.select("right", "right_id", "left_copies"))
        .groupBy("key", "class_id")
        .agg(F.sum("links").alias("n_links"))
    )
    members = keyed.select("doc_id", "key").join(
        with_join_hint(materialize_table(counts, "counts")), "key", "left"
    )
    return SimilarityJoinResult(
        members.select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        ),
        pairs.select(
            least("left_id", "right_id").alias("left_id"),
            greatest("left_id", "right_id").alias("right_id"),
            "overlap",
            "jaccard",
        ),
    )


def _quote_column_names(df: DataFrame) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, tile_side: int
) -> DataFrame:
    """Map each matched document (``key``) to the minimum id in its connected component (``value``)."""
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    edges = _find_spanning_edges(
        *_build_blocked_sets(texts, similarity), similarity, tile_side
    )

    components = connected_components(edges.select("doc_id", "root").toDF("a", "b"))
    nodes = (
        edges.select(col("doc_id").alias("node"))
        .distinct()
        .join(components, "node", "left")
    )
    nodes = materialize_table(
        nodes.withColumn("component", coalesce("component", "node")), "nodes"
    )
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("value"))
    labeled = join_totals(nodes, min_ids, ["component"])
    return materialize_table(
        labeled.select(col("node").alias("key"), "value"), "groups"
    )


def _map_shingle_sets(
    similarity: SimilarityConfig, return_type: str, convert
) -> Column:
    @arrow_udf(return_type)
    def shingle_udf(texts: pa.Array) -> pa.Array:
        sets = (
            ngram_sets(split_words(texts[chunk]), similarity.words)
            for chunk in chunk_by_bytes(texts)
        )
        return pa.concat_arrays([convert(*chunk_sets) for chunk_sets in sets])

    return shingle_udf("text")


def _compute_fingerprints(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a hash of each set, or null for an empty set."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    return pa.array(
        np.diff(prefix_sums[bounds]).view(np.int64), mask=np.diff(bounds) == 0
    )


def _build_blocked_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the block memberships and the ``shingles`` of the documents assigned to a block."""
    members = materialize_table(_assign_blocks(texts, similarity), "blocks")
    shingles = _map_shingle_sets(similarity, "array<long>", as_lists).alias("shingles")
    candidates = texts.join(with_join_hint(members.select("doc_id")), "doc_id", "semi")
    return members, materialize_table(candidates.select("doc_id", shingles), "sets")


def _assign_blocks(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (``band``, ``block``, ``doc_id``) rows such that every matching pair shares a block."""
    parts = texts.mapInArrow(
        lambda batches: _iter_part_fingerprints(batches, similarity),
        "part long, spread int, doc_id long",
    )
    part_frequency = expr("count(*) OVER (PARTITION BY part, spread)")
    shared_parts = materialize_table(
        parts.withColumn("holders", part_frequency)
        .filter("doc_id IS NOT NULL AND (holders > 1 OR spread > 0)")
        .select("part", "doc_id"),
        "shared-parts",
    ).withColumn("band", col("part").bitwiseAND(_BANDS - 1).cast("int"))

    min_shared_parts = lit(similarity.agreements(np.arange(_BANDS)).tolist())[
        col("band")
    ]
    candidates = (
        shared_parts.groupBy("band", "doc_id")
        .count()
        .filter(col("count") >= min_shared_parts)
    )
    candidates = materialize_table(candidates.drop("count"), "hopeful")
    shared_parts = shared_parts.join(
        with_join_hint(candidates), ["band", "doc_id"], "semi"
    )
    leaders = shared_parts.groupBy("part").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    # With one leader for every few rows, the table is too large to benefit from a broadcast.
    doc_leaders = shared_parts.join(
        materialize_table(leaders.filter("n > 1").drop("n"), "part-leaders"), "part"
    )
    doc_leaders = materialize_table(
        doc_leaders.select("band", "doc_id", "leader").distinct(), "leaders"
    )
    # Any block id that depends only on the part is valid. Using the leader's own minimum leader
    # maps nearly all parts of a duplicate cluster to the same block.
    block_ids = doc_leaders.groupBy("band", col("doc_id").alias("leader")).agg(
        F.min("leader").alias("block")
    )
    return (
        join_totals(doc_leaders, block_ids, ["band", "leader"])
        .select(*_BLOCK_KEYS, "doc_id")
        .distinct()
    )


def _iter_part_fingerprints(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the fingerprints of each document's parts.

    Parts that repeat within a batch are already known to be shared. To avoid skew, their rows are
    salted, and only one placeholder row with a null id is matched against other batches.
    """
    for batch in split_batches(batches):
        shingles, bounds = ngram_sets(split_words(batch["text"]), similarity.words)
        parts, set_idx = _fingerprint_largest_parts(shingles, bounds, similarity)
        order = np.argsort(parts)
        parts = parts[order]
        ids = batch["doc_id"].to_numpy()[set_idx[order]]
        distinct, counts = np.unique(parts, return_counts=True)
        salts = ranges((counts > 1).astype(np.int64), counts).astype(np.int32)
        yield pa.record_batch({"part": parts, "spread": salts, "doc_id": ids})
        repeated = distinct[counts > 1]
        zeros = np.zeros(len(repeated), np.int32)
        null_ids = pa.nulls(len(repeated), pa.int64())
        yield pa.record_batch({"part": repeated, "spread": zeros, "doc_id": null_ids})


def _fingerprint_largest_parts(
    shingles: np.ndarray, bounds: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return part fingerprints and their set indices, for every band each set is assigned to.

    This is a prefix filter: a set emits only as many parts as it can differ in, plus ``agreements``.
    All sets use the same order, largest part first, so matching sets still share ``agreements`` parts.
    """
    sizes = np.diff(bounds)
    percent = similarity.percent
    base_band = np.frexp(sizes)[1].astype(np.int64) - 1
    non_empty = np.flatnonzero(sizes)
    replicated = non_empty[
        (100 * sizes[non_empty] // percent) >> (base_band[non_empty] + 1) > 0
    ]
    set_idx = np.concatenate([non_empty, replicated])
    band = np.concatenate([base_band[non_empty], base_band[replicated] + 1])
    sizes = sizes[set_idx]

    differences = similarity.differences(band)
    agreements = similarity.agreements(band)
    n_parts = differences + agreements
    part_bounds = lengths_to_bounds(n_parts)
    values = shingles[ranges(bounds[set_idx], sizes)]
    # Values are sorted, so each part is contiguous and its sum is a difference of prefix sums.
    part_idx = ((values >> 33).astype(np.int64) * np.repeat(n_parts, sizes)) >> 31
    part_sizes = np.bincount(
        part_idx + np.repeat(part_bounds[:-1], sizes), minlength=part_bounds[-1]
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    part_sums = np.diff(prefix_sums[lengths_to_bounds(part_sizes)])

    entry_idx = bounds_to_group_ids(part_bounds)
    n_selected = (
        np.minimum(differences, (100 - percent) * sizes // percent) + agreements
    )
    size_order = np.argsort(
        entry_idx * 256 - np.minimum(part_sizes, 255), kind="stable"
    )
    selected = size_order[ranges(part_bounds[:-1], n_selected)]
    entry_idx = entry_idx[selected]
    part_numbers = (selected - part_bounds[entry_idx]).astype(np.uint64)
    fingerprints = mix64(part_sums[selected] + part_numbers * GOLDEN_GAMMA) * np.uint64(
        _BANDS
    )
    return fingerprints.view(np.int64) + band[entry_idx], set_idx[entry_idx]


def _find_spanning_edges(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, tile_side: int
) -> DataFrame:
    """Return edges from ``doc_id`` to ``root`` that span the connected components of each block."""

    def count_buckets(condition: str) -> Column:
        return ceil(count_if(expr(condition)) / _tile_side_for_band(tile_side))

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        tiled_sets = sets.join(
            with_join_hint(materialize_table(tiles, "tiles")), "doc_id"
        )
        edges = tiled_sets.groupBy(*_BLOCK_KEYS, "row", "column").applyInArrow(
            lambda tile: _find_tile_components(tile, similarity.percent),
            "band int, block long, doc_id long, root long",
        )
        return materialize_table(edges, "links")

    # Pass 1: compare documents within each bucket and against the block's anchor (its minimum id).
    blocks = members.groupBy(*_BLOCK_KEYS).agg(
        F.min("doc_id").alias("anchor"), count_buckets("true").alias("sides")
    )
    members = join_totals(members, blocks, _BLOCK_KEYS)
    bucket = pmod(xxhash64("doc_id"), "sides")
    all_buckets = sequence(lit(0), col("sides") - 1)
    tile_rows = when(col("doc_id") == col("anchor"), all_buckets).otherwise(
        array(bucket)
    )
    local_edges = compare_tiles(
        members.select(
            *_BLOCK_KEYS, "doc_id", explode(tile_rows).alias("row")
        ).withColumns({"column": col("row"), "settled": lit(False)})
    )

    # Pass 2: documents connected to the anchor are settled and need not be compared with each other.
    # In a split block, compare the unsettled documents with each other and with all settled ones.
    hits = local_edges.select(
        *_BLOCK_KEYS, "doc_id", col("root").alias("anchor"), lit(1).alias("hit")
    )
    split_docs = members.filter("sides > 1").join(
        hits.distinct(), [*_BLOCK_KEYS, "doc_id", "anchor"], "left"
    )
    split_docs = materialize_table(
        split_docs.select(*_BLOCK_KEYS, "doc_id", isnotnull("hit").alias("settled")),
        "open",
    )
    if split_docs.filter("NOT settled").isEmpty():
        return local_edges
    bucket_counts = split_docs.groupBy(*_BLOCK_KEYS).agg(
        count_buckets("NOT settled").alias("open"),
        count_buckets("settled").alias("closed"),
    )
    settled_bucket = col("open") + pmod(xxhash64("doc_id"), "closed")
    bucket = when(col("settled"), settled_bucket).otherwise(
        pmod(xxhash64("doc_id"), "open")
    )
    n_target_buckets = col("open") + when(col("settled"), 0).otherwise(col("closed"))
    cross_edges = compare_tiles(
        join_totals(split_docs, bucket_counts.filter("open > 0"), _BLOCK_KEYS)
        .select(
            "*",
            bucket.alias("own"),
            explode(sequence(lit(0), n_target_buckets - 1)).alias("other"),
        )
        .select(
            *_BLOCK_KEYS,
            "doc_id",
            least("own", "other").alias("row"),
            greatest("own", "other").alias("column"),
            "settled",
        )
    )
    return local_edges.unionByName(cross_edges)


def _find_all_edges(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, tile_side: int
) -> DataFrame:
    """Return each matching pair once, as ``left``, ``right``, ``overlap`` and ``jaccard``."""
    blocks = members.groupBy(*_BLOCK_KEYS).agg(
        ceil(count("*") / _tile_side_for_band(tile_side)).alias("sides")
    )
    tiles = (
        join_totals(members, blocks, _BLOCK_KEYS)
        .withColumn("own", pmod(xxhash64("doc_id"), "sides"))
        .withColumn("other", explode(sequence(lit(0), col("sides") - 1)))
        .withColumns({"row": least("own", "other"), "column": greatest("own", "other")})
        .drop("sides", "other")
    )
    tiled_sets = sets.join(with_join_hint(materialize_table(tiles, "tiles")), "doc_id")
    edges = tiled_sets.groupBy(*_BLOCK_KEYS, "row", "column").applyInArrow(
        lambda tile: _find_tile_pairs(tile, similarity.percent),
        "left long, right long, overlap long, jaccard double",
    )
    return materialize_table(edges.distinct(), "links")


def _tile_side_for_band(tile_side: int) -> Column:
    """Return the number of documents per tile side for the row's ``band``."""
    return least(
        lit(tile_side), ceil(_SHINGLES_PER_TILE_SIDE / F.pow(2, col("band") + 1))
    )


class _TileSets:
    """A tile's sorted shingle sets and their bitmap signatures, indexed by row position."""

    def __init__(self, tile: pa.Table, percent: int):
        shingle_lists = tile["shingles"].combine_chunks()
        self.sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
        self._values = shingle_lists.flatten().to_numpy().view(np.uint64)
        self._bounds = lengths_to_bounds(self.sizes)
        n_bits = _BITS_PER_SHINGLE << tile["band"][0].as_py()
        self._bitmaps = _bitmaps(self._values, self._bounds, n_bits)
        self._percent = percent

    def candidates(
        self, probe_idx: int, eligible: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return (index, required overlap) for eligible sets that pass the size and bitmap filters."""
        totals = self.sizes + self.sizes[probe_idx]
        # The minimum overlap that satisfies 100 * overlap >= percent * (total - overlap).
        min_overlap = -(-self._percent * totals // (100 + self._percent))
        indices = np.flatnonzero(
            eligible & (np.minimum(self.sizes, self.sizes[probe_idx]) >= min_overlap)
        )
        diff_bits = self._bitmaps[indices] ^ self._bitmaps[probe_idx]
        hamming_distances = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
        indices = indices[
            (totals[indices] - hamming_distances) // 2 >= min_overlap[indices]
        ]
        return zip(indices.tolist(), min_overlap[indices].tolist())

    def overlap(self, left_idx: int, right_idx: int) -> int:
        left = self._values[self._bounds[left_idx] : self._bounds[left_idx + 1]]
        right = self._values[self._bounds[right_idx] : self._bounds[right_idx + 1]]
        return np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )


def _find_tile_pairs(tile: pa.Table, percent: int) -> pa.Table:
    """Return the matching pairs within a diagonal tile's bucket, or otherwise across its two buckets."""
    sets = _TileSets(tile, percent)
    ids = tile["doc_id"].to_numpy()
    buckets = tile["own"].to_numpy()
    is_diagonal = tile["row"][0] == tile["column"][0]
    matches = [
        (i, j, overlap)
        for i in range(len(ids))
        for j, min_overlap in sets.candidates(
            i, (ids > ids[i]) & (is_diagonal | (buckets != buckets[i]))
        )
        if (overlap := sets.overlap(i, j)) >= min_overlap
    ]
    left, right, overlap = np.array(matches, np.int64).reshape(-1, 3).T
    jaccard = overlap / (sets.sizes[left] + sets.sizes[right] - overlap)
    columns = [ids[left], ids[right], overlap, jaccard]
    return pa.table(columns, names=["left", "right", "overlap", "jaccard"])


def _find_tile_components(tile: pa.Table, percent: int) -> pa.Table:
    """Return each matched document in a tile with the minimum id in its connected component."""
    sets = _TileSets(tile, percent)
    ids = tile["doc_id"].to_numpy()
    settled = tile["settled"].to_numpy()
    labels = np.where(settled, -1, np.arange(len(ids)))
    unvisited = np.ones(len(ids), bool)
    for i in np.flatnonzero(~settled).tolist():
        unvisited[i] = False
        for j, min_overlap in sets.candidates(i, unvisited & (labels != labels[i])):
            if labels[j] != labels[i] and sets.overlap(i, j) >= min_overlap:
                labels[labels == labels[j]] = labels[i]

    _, labels, counts = np.unique(labels, return_inverse=True, return_counts=True)
    roots = np.full(len(counts), np.iinfo(np.int64).max)
    np.minimum.at(roots, labels, ids)
    has_match = counts[labels] > 1
    return (
        tile.select([*_BLOCK_KEYS, "doc_id"])
        .append_column("root", [roots[labels]])
        .filter(has_match)
    )


def _bitmaps(values: np.ndarray, bounds: np.ndarray, n_bits: int) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words. Each differing bit implies an unshared value."""
    n_bits = max(n_bits, 64)
    flags = np.zeros((len(bounds) - 1, n_bits), bool)
    flags[
        bounds_to_group_ids(bounds), (values % np.uint64(n_bits)).astype(np.int64)
    ] = True
    return np.packbits(flags, axis=1).view(np.uint64)
