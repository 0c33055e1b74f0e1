"""Nearest neighbours by collision counting over sorted single projections.

Vectors are dealt into shards. Each shard projects its vectors onto random
lines and sorts them along each. Around a query's own projections, windows
grow step by step; a vector that falls into enough of them is compared
exactly. The search ends once every vector as near as the worst of the best
ones found so far would very likely have been met in enough windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.sources.tables import read_table

PROJECTIONS = 48
#: Share of the projections in whose windows a vector must fall before it is compared.
COLLISION_SHARE = 0.6
#: Standard deviations between the expected collisions of a true neighbour and the threshold when the search ends.
CERTAINTY = 1.5
GROWTH = 1.25
#: Vectors of one index, and queries that pass by it in one task, about.
SHARD_VECTORS, BLOCK_QUERIES = 50_000, 50_000


class ProjectionIndex:
    """Sorted projections of one shard's vectors."""

    def __init__(self, vectors: np.ndarray, projections: int = PROJECTIONS):
        self.vectors = vectors
        self.lines = np.random.default_rng(11).standard_normal((vectors.shape[1], projections))
        along = vectors @ self.lines
        self.order = np.argsort(along, axis=0).T.copy()
        self.sorted = np.take_along_axis(along.T, self.order, axis=1)
        self.needed = math.ceil(COLLISION_SHARE * projections)
        self.width_for_one = self._window_per_distance(projections)

    def _window_per_distance(self, projections: int) -> float:
        """Half a window's width, for distance 1, at which a vector meets the threshold with the wanted certainty."""
        for width in np.arange(0.2, 6, 0.02):
            p = math.erf(width / math.sqrt(2))
            if projections * p - CERTAINTY * math.sqrt(projections * p * (1 - p)) >= self.needed:
                return float(width)
        return 6.0

    def search(self, query: np.ndarray, count: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of at least the ``count`` nearest found; ``own`` marks rows that take no part."""
        wanted = min(count, int(np.count_nonzero(~own)))
        if not wanted:
            return np.zeros(0, dtype=np.int64), np.zeros(0)
        centre = query @ self.lines
        hits, distance = np.zeros(len(self.vectors), dtype=np.int16), np.full(len(self.vectors), np.inf)
        lines = range(len(centre))
        low = high = np.array([np.searchsorted(self.sorted[i], centre[i]) for i in lines])
        span = max(float(np.abs(self.sorted[:, [0, -1]] - centre[:, None]).max()), 1e-12)
        width = span / 64
        while True:
            new_low = np.array([np.searchsorted(self.sorted[i], centre[i] - width, "left") for i in lines])
            new_high = np.array([np.searchsorted(self.sorted[i], centre[i] + width, "right") for i in lines])
            met = np.concatenate([part for i in lines for part in (self.order[i, new_low[i] : low[i]], self.order[i, high[i] : new_high[i]])])
            hits += np.bincount(met, minlength=len(hits)).astype(np.int16)
            low, high = new_low, new_high
            ready = np.flatnonzero((hits >= self.needed) & np.isinf(distance) & ~own)
            distance[ready] = np.sqrt(((self.vectors[ready] - query) ** 2).sum(axis=1))
            found = np.flatnonzero(np.isfinite(distance))
            if len(found) >= wanted:
                worst = np.partition(distance[found], wanted - 1)[wanted - 1]
                if width >= worst * self.width_for_one or width > span:
                    keep = found[distance[found] <= worst]
                    return keep, distance[keep]
            width *= GROWTH


def usable(vector: Column) -> Column:
    """Whether a vector has a length above zero and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return np.array(vectors.flatten()).reshape(len(vectors), -1)


def _found(index: ProjectionIndex, ids: np.ndarray, queries: np.ndarray, vectors: np.ndarray, count: int) -> pa.RecordBatch:
    """The ``count`` nearest of the index for each query, ties by id."""
    near, scores, sizes = [ids[:0]], [np.zeros(0)], []
    for query, vector in zip(queries, vectors, strict=True):
        rows, distance = index.search(vector, count, ids == query)
        best = np.lexsort((ids[rows], distance))[:count]
        near.append(ids[rows[best]])
        scores.append(distance[best])
        sizes.append(len(best))
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(queries, sizes)), pa.array(np.concatenate(near)), pa.array(np.concatenate(scores))],
                                      names=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and Euclidean ``score`` of each query's ``count`` nearest found.

    Both tables have ``vec_id`` and ``embedding``, of one dimension. Null,
    zero and non-finite vectors take no part, and a query never finds rows of
    its own id. Repeated queries of one id count once. Ties go to the smaller id.
    """
    vectors = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    queries = queries.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    shards, parts = vectors.count() // SHARD_VECTORS + 1, queries.count() // BLOCK_QUERIES + 1

    def dealt(rows: DataFrame, shard: Column, part: Column, asked: int) -> DataFrame:
        rows = rows.withColumn("shard", shard).withColumn("part", part)
        return rows.select((F.col("part") * shards + F.col("shard")).cast("long").alias("place"), F.lit(asked).alias("asked"),
                           F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))

    def one_of(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, stored, index, ids = None, [], None, np.zeros(0, dtype=np.int64)
        for batch in batches:
            places, asked = (np.asarray(batch.column(c)) for c in ("place", "asked"))
            cuts = np.flatnonzero((np.diff(places) != 0) | (np.diff(asked) != 0)) + 1
            for start, stop in pairwise([0, *cuts.tolist(), len(places)]):
                if start == stop:
                    continue
                if places[start] != place:
                    place, stored, index = places[start], [], None
                rows = batch.slice(start, stop - start)
                if not asked[start]:
                    stored.append((np.array(rows.column("vec_id")), _matrix(rows.column("embedding"))))
                    continue
                if stored:
                    ids, index = np.concatenate([i for i, _ in stored]), ProjectionIndex(np.concatenate([v for _, v in stored]))
                    stored = []
                if index is not None:
                    yield _found(index, ids, np.asarray(rows.column("vec_id")), _matrix(rows.column("embedding")), count)

    # A shard's vectors come first in their task, then its queries pass by the finished index, one batch at a time.
    met = dealt(vectors, one_of(shards), every(parts), 0).union(dealt(queries, every(shards), one_of(parts), 1))
    found = met.repartition(shards * parts, "place").sortWithinPartitions("place", "asked").mapInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
