"""An exact k-nearest-neighbour join for low-dimensional vectors.

A k-d tree partitions the space into cells with equal numbers of corpus points. Each query searches
its own cell first to bound the search radius, and then only the cells within that radius.
Oversized cells are searched in shards, as all cells are once the corpus outgrows the depth limit.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from motionlake.operators.aggregates import top_n_per_key
from motionlake.operators.joins import cogroup_in_shards, lookup_join
from motionlake.storage.scratch import materialize

POINTS_PER_CELL = 2_048
SHARD_QUERIES = 50_000
# The tree is fitted on a sample of at most SAMPLE_PER_CELL * 2**MAX_DEPTH (4 million) points.
SAMPLE_PER_CELL = 16
MAX_DEPTH = 18
DISTANCES_PER_BATCH = 2_000_000
# Approximate maximum size of a cell shard, as a multiple of the target points per cell.
CELL_SKEW_FACTOR = 4


@dataclass(frozen=True)
class Cells:
    """A k-d tree with median splits. Node i has children 2i and 2i + 1; leaves are the cells."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "Cells":
        axes = np.zeros(2**depth, dtype=int)
        thresholds = np.full(2**depth, np.inf)
        points = pd.DataFrame(sample)
        nodes = np.ones(len(sample), dtype=int)
        for _ in range(depth if len(sample) else 0):
            variances = points.groupby(nodes).var(ddof=0)
            axes[variances.index] = variances.to_numpy().argmax(axis=1)
            coords = sample[np.arange(len(sample)), axes[nodes]]
            thresholds[variances.index] = pd.Series(coords).groupby(nodes).median()
            nodes = 2 * nodes + (coords > thresholds[nodes])
        return cls(depth, axes, thresholds)

    def home(self, points: np.ndarray) -> np.ndarray:
        row_idx = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[row_idx, self.axis[nodes]] > self.cut[nodes])
        return nodes

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row indices, cell IDs) for cells closer than a point's radius, except its own."""
        row_idx = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        node_offsets = np.zeros_like(points)
        for _ in range(self.depth):
            split_offset = points[row_idx, self.axis[nodes]] - self.cut[nodes]
            near_child = 2 * nodes + (split_offset > 0)
            far_offsets = node_offsets.copy()
            far_offsets[np.arange(len(row_idx)), self.axis[nodes]] = split_offset
            in_radius = np.linalg.norm(far_offsets, axis=1) < radius[row_idx]
            row_idx = np.concatenate([row_idx, row_idx[in_radius]])
            nodes = np.concatenate([near_child, near_child[in_radius] ^ 1])
            node_offsets = np.concatenate([node_offsets, far_offsets[in_radius]])
        is_other_cell = nodes != self.home(points)[row_idx]
        return row_idx[is_other_cell], nodes[is_other_cell]


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    id_cols: Sequence[str],
    vector_cols: Sequence[str],
    count: int,
    points_per_cell: int = POINTS_PER_CELL,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Find the ``count`` nearest corpus rows to each query by Euclidean distance.

    Both sides must have non-null ``id_cols`` and finite ``vector_cols``. Ties are broken
    arbitrarily. The result contains the query's ID columns, ``position``, the neighbour's ID
    columns as ``match_*``, and ``distance``.
    """
    match_cols = [f"match_{name}" for name in id_cols]
    # No split can separate duplicate vectors, and no query needs more than `count` of them.
    capped = top_n_per_key(corpus, vector_cols, [col(name) for name in id_cols], count)
    corpus = materialize(
        capped.select(*id_cols, *vector_cols).toDF(*match_cols, *vector_cols), "corpus"
    )
    queries = materialize(queries.select(*id_cols, *vector_cols), "queries")
    cells = _fit_cells(corpus.select(*vector_cols), points_per_cell, max_depth)
    indexed_corpus = materialize(
        corpus.withColumn("cell", _assign_cell(cells, vector_cols)), "cells"
    )
    num_shards = ceil(F.count("*") / (CELL_SKEW_FACTOR * points_per_cell)).alias(
        "pieces"
    )
    skewed_cells = indexed_corpus.groupBy("cell").agg(num_shards).where("pieces > 1")

    def shard_cells(df: DataFrame, shard_id: Column) -> DataFrame:
        """Give each shard its own cell ID. The tree depth bounds the size of the broadcast."""
        joined = lookup_join(
            df, skewed_cells, ["cell"], "left", small=True, null_keys=False
        )
        sharded = joined.fillna({"pieces": 1}).withColumn("piece", shard_id)
        cell_id = col("cell") + col("piece") * 2 ** (cells.depth + 1)
        return sharded.withColumn("cell", cell_id).drop("pieces", "piece")

    indexed_corpus = shard_cells(indexed_corpus, pmod(xxhash64(*match_cols), "pieces"))

    def search(probes: DataFrame) -> DataFrame:
        def search_cell(
            query_pdf: pd.DataFrame, corpus_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            query_idx, corpus_idx, distance = _find_k_nearest(
                query_pdf[list(vector_cols)].to_numpy(),
                corpus_pdf[list(vector_cols)].to_numpy(),
                count,
            )
            in_radius = distance < query_pdf["radius"].to_numpy()[query_idx]
            sides = (
                query_pdf[list(id_cols)].iloc[query_idx[in_radius]],
                corpus_pdf[match_cols].iloc[corpus_idx[in_radius]],
            )
            pairs = pd.concat([side.reset_index(drop=True) for side in sides], axis=1)
            return pairs.assign(distance=distance[in_radius])

        fields = (
            queries.select(*id_cols).schema.fields
            + corpus.select(*match_cols).schema.fields
        )
        column_defs = [
            f"{field.name} {field.dataType.simpleString()}" for field in fields
        ]
        schema = ", ".join([*column_defs, "distance double"])
        probes = shard_cells(probes, explode(sequence(lit(0), col("pieces") - 1)))
        return cogroup_in_shards(
            probes, indexed_corpus, "cell", id_cols, SHARD_QUERIES, search_cell, schema
        )

    initial_probe = {"cell": _assign_cell(cells, vector_cols), "radius": lit(math.inf)}
    nearest_first = [col(name) for name in ("distance", *match_cols)]
    candidates = search(queries.withColumns(initial_probe))
    if cells.depth:
        candidates = top_n_per_key(candidates, id_cols, nearest_first, count).drop(
            "position"
        )
        candidates = materialize(candidates, "home-matches")
        radii = candidates.groupBy(*id_cols).agg(
            when(F.count("*") == count, F.max("distance")).alias("radius")
        )
        bounded_queries = queries.join(radii, list(id_cols), "left").fillna(
            {"radius": math.inf}
        )
        probes = bounded_queries.withColumn(
            "cell", explode(_find_neighbour_cells(cells, vector_cols))
        )
        candidates = candidates.unionByName(search(materialize(probes, "probes")))
    nearest = top_n_per_key(candidates, id_cols, nearest_first, count)
    return nearest.select(*id_cols, "position", *match_cols, "distance")


def _fit_cells(points: DataFrame, points_per_cell: int, max_depth: int) -> Cells:
    num_points = points.count()
    depth = min(max_depth, math.ceil(math.log2(max(1, num_points / points_per_cell))))
    if depth == 0:
        return Cells.fit(np.empty((0, len(points.columns))), depth)
    sample_size = SAMPLE_PER_CELL * 2**depth
    sample = points.sample(min(1.0, sample_size / num_points), seed=0).toArrow()
    return Cells.fit(sample.to_pandas().to_numpy(), depth)


def _assign_cell(cells: Cells, vector_cols: Sequence[str]) -> Column:
    @pandas_udf("long")
    def find_cell(points: pd.DataFrame) -> pd.Series:
        return pd.Series(cells.home(points.to_numpy()))

    return find_cell(struct(*vector_cols)) if cells.depth else lit(1).cast("long")


def _find_neighbour_cells(cells: Cells, vector_cols: Sequence[str]) -> Column:
    @pandas_udf("array<long>")
    def find_cells_in_radius(points: pd.DataFrame, radius: pd.Series) -> pd.Series:
        row_idx, cell_ids = cells.within(points.to_numpy(), radius.to_numpy())
        end_offsets = np.bincount(row_idx, minlength=len(points)).cumsum()
        return pd.Series(
            np.split(cell_ids[row_idx.argsort(kind="stable")], end_offsets[:-1])
        )

    return find_cells_in_radius(struct(*vector_cols), "radius")


def _find_k_nearest(
    queries: np.ndarray, corpus: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query indices, corpus indices, distances) for each query's ``count`` nearest rows."""
    count = min(count, len(corpus))
    if count == 0 or len(queries) == 0:
        return np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0)
    centre = np.median(corpus, axis=0)
    centred = corpus - centre
    squared_norms = (centred * centred).sum(axis=1)
    batch_size = max(1, DISTANCES_PER_BATCH // len(corpus))
    batch_matches = []
    for start in range(0, len(queries), batch_size):
        scores = (
            squared_norms
            - 2 * (queries[start : start + batch_size] - centre) @ centred.T
        )
        batch_matches.append(scores.argpartition(count - 1, axis=1)[:, :count].ravel())
    query_idx = np.repeat(np.arange(len(queries)), count)
    corpus_idx = np.concatenate(batch_matches)
    return (
        query_idx,
        corpus_idx,
        np.linalg.norm(queries[query_idx] - corpus[corpus_idx], axis=1),
    )
