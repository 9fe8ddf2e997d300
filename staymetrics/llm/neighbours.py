"""Approximate nearest neighbours by collision counting (query-aware LSH, Huang et al., 2015).

Unit vectors are projected onto many random directions and sorted. A vector collides with a query
in a direction if it lies in a window around the query's projection. Nearby vectors collide in most
directions, so only those that reach a collision threshold are scored exactly. The windows widen
(virtual rehashing) until the search radius covers the farthest neighbour found.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.llm.collisions import collision_threshold
from staymetrics.operators.frames import top_n_per_group

# Approximate rows per index shard and per query block. A task holds one of each.
SHARD_VECTORS = 8_192
BLOCK_QUERIES = 2_048

# Initial search radius, its growth factor, and the maximum distance between unit vectors.
_FIRST_RADIUS = 0.125
_GROWTH = 2.0
_DIAMETER = 2.0

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CollisionHashing:
    """LSH parameters: the projection count and maximum probability of missing a true neighbour."""

    directions: int = 128
    miss_probability: float = 0.03
    seed: int = 0

    @property
    def least_collisions(self) -> int:
        """The collision threshold, derived from the collision probability at the search radius."""
        return collision_threshold(
            self.directions, erf(sqrt(0.5)), self.miss_probability
        )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    hashing: CollisionHashing = CollisionHashing(),
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each query searches all
    vectors of the same dimension, excluding its own id. Scores are exact cosine similarities, and
    ties go to the smaller id. Rows with a null id are dropped, as are vectors that are null, zero or
    contain null or non-finite values. Among valid rows sharing an id, the lexicographically largest
    vector is used. If there are fewer than ``k`` candidates, all are returned.
    """
    num_shards = max(ceil(vectors.count() / SHARD_VECTORS), 1)
    num_blocks = max(ceil(queries.count() / BLOCK_QUERIES), 1)

    def assign_tiles(
        rows: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return _clean_vectors(rows).selectExpr(
            "*",
            "size(embedding) AS width",
            f"int(pmod(xxhash64(vec_id), {num_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard):
            return _NEIGHBOUR_SCHEMA.empty_table()
        index = CollisionIndex(*_to_scaled_matrix(shard), hashing)
        query_ids, query_vectors = _to_scaled_matrix(query_block)
        ids, scores = zip(
            *(index.search(*query, k) for query in zip(query_ids, query_vectors))
        )
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in ids]
        )
        return pa.table(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
            schema=_NEIGHBOUR_SCHEMA,
        )

    tile_keys = ("width", "shard", "block")
    candidates = (
        assign_tiles(queries, "block", num_blocks, "shard", num_shards)
        .groupBy(*tile_keys)
        .cogroup(
            assign_tiles(vectors, "shard", num_shards, "block", num_blocks).groupBy(
                *tile_keys
            )
        )
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score double")
    )
    nearest = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return nearest.selectExpr("query_id", "place AS rank", "vec_id", "score")


class CollisionIndex:
    """In-memory index of one shard of vectors, sorted by their projection onto each direction."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, hashing: CollisionHashing
    ) -> None:
        self._ids, self._vectors = ids, vectors
        self._norms = np.sqrt((vectors * vectors).sum(axis=1))
        self._least_collisions = hashing.least_collisions
        shape = (hashing.directions, vectors.shape[1])
        self._directions = np.random.default_rng(hashing.seed).normal(size=shape)
        # Offset each direction into a disjoint range so one binary search finds all windows.
        spacing = 2 * (np.linalg.norm(self._directions, axis=1).max() + _DIAMETER) + 1
        self._shifts = spacing * np.arange(hashing.directions)
        projections = self._directions @ vectors.T / self._norms + self._shifts[:, None]
        order = np.argsort(projections, axis=1)
        self._projections = np.take_along_axis(projections, order, axis=1).ravel()
        self._members = order.ravel().astype(np.min_scalar_type(len(ids)))

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the approximate top ``k``, nearest first."""
        norm = np.sqrt((query * query).sum())
        centres = self._directions @ query / norm + self._shifts
        low = high = np.searchsorted(self._projections, centres).tolist()
        collisions = np.zeros(len(self._ids), np.int64)
        unscored = self._ids != query_id
        ids = self._ids[:0]
        scores = np.zeros(0)
        radius = _FIRST_RADIUS
        while unscored.any():
            new_low = np.searchsorted(self._projections, centres - radius).tolist()
            new_high = np.searchsorted(
                self._projections, centres + radius, side="right"
            ).tolist()
            new_hits = [
                self._members[a:b] for a, b in zip(new_low + high, low + new_high)
            ]
            collisions += np.bincount(
                np.concatenate(new_hits), minlength=len(collisions)
            )
            low, high = new_low, new_high

            min_collisions = self._least_collisions if radius < _DIAMETER else 0
            candidates = np.flatnonzero(unscored & (collisions >= min_collisions))
            unscored[candidates] = False
            cosines = (self._vectors[candidates] * query).sum(axis=1) / (
                self._norms[candidates] * norm
            )
            ids = np.append(ids, self._ids[candidates])
            scores = np.append(scores, cosines)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]

            kth_distance = (
                sqrt(np.clip(2 - 2 * scores[-1], 0, 4)) if len(ids) == k else _DIAMETER
            )
            if kth_distance <= radius:
                break
            radius = min(radius * _GROWTH, kth_distance)
        return ids, scores


def _clean_vectors(rows: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    return (
        rows.select(F.col("vec_id").cast("bigint"), "embedding")
        .filter(f"vec_id IS NOT NULL AND {is_valid}")
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _to_scaled_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors, scaled by powers of two to avoid overflow without changing cosines."""
    flat = rows["embedding"].combine_chunks().flatten().to_numpy()
    vectors = flat.astype(np.float64).reshape(len(rows), -1)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return rows["vec_id"].to_numpy(), np.ldexp(vectors, -exponents)
