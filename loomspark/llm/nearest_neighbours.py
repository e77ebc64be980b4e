"""Approximate nearest neighbours by counting collisions on single random projections.

Vectors are dealt into blocks of bounded size.  A block keeps one sorted array per projection.  Around a
query's own projections, windows widen step by step (virtual rehashing); vectors inside the windows
of enough projections are verified by their true distance.  A query's nearest of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from loomspark.llm.vectors import is_usable, matrix
from loomspark.sources.tables import read_table

BLOCK_ROWS = 8192


class CollisionIndex:
    """Sorted projections of one block of vectors.

    A vector at distance s from the query falls in a window of half-width w with the probability
    that a normal variable of deviation s stays below w.  It is verified once it is in the windows of
    ``threshold`` of all projections.  At w = ``reach`` * s nearly all vectors within s are, so widening
    stops when the k-th verified distance is at most w / ``reach``.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, projections: int = 128, threshold: float = 0.5,
                 reach: float = 0.82, growth: float = 1.25):
        self.vectors, self.ids = vectors, ids
        self.directions = np.random.default_rng(11).standard_normal((vectors.shape[1], projections))
        projected = (vectors @ self.directions).T
        self.order = np.argsort(projected, axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)
        self.needed = threshold * projections
        self.reach, self.growth = reach, growth
        # The first windows are as wide as the middle quarter of the block on a typical projection.
        low, high = len(ids) * 3 // 8, len(ids) * 5 // 8
        self.start = float(np.median(self.sorted[:, high] - self.sorted[:, low])) / 2 or 1e-9

    def nearest(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest found, nearest first, without the query's own id."""
        count = len(self.ids)
        centre = query @ self.directions
        low = high = np.array([np.searchsorted(row, x) for row, x in zip(self.sorted, centre)])
        hits = np.zeros(count, np.int64)
        distance = np.full(count, np.inf)
        open_ = self.ids != own
        wanted = min(k, int(open_.sum()))
        width = self.start
        while wanted:
            new_low = np.array([np.searchsorted(row, x) for row, x in zip(self.sorted, centre - width)])
            new_high = np.array([np.searchsorted(row, x, "right") for row, x in zip(self.sorted, centre + width)])
            new_low, new_high = np.minimum(new_low, low), np.maximum(new_high, high)
            fresh = [row[a:b] for row, a, b in zip(self.order, new_low, low)]
            fresh += [row[a:b] for row, a, b in zip(self.order, high, new_high)]
            hits += np.bincount(np.concatenate(fresh), minlength=count)
            low, high = new_low, new_high
            found = np.flatnonzero((hits >= self.needed) & open_ & np.isinf(distance))
            apart = self.vectors[found] - query
            distance[found] = np.sqrt(np.einsum("ij,ij->i", apart, apart))
            if np.partition(distance, wanted - 1)[wanted - 1] <= width / self.reach:
                break
            if not low.any() and (high == count).all():
                break
            width *= self.growth
        best = np.flatnonzero(distance <= np.partition(distance, wanted - 1)[wanted - 1]) if wanted else np.empty(0, int)
        best = best[np.lexsort((self.ids[best], distance[best]))][:wanted]
        return self.ids[best], distance[best]


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query by Euclidean distance, ties to the smaller id.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the exact distance in double
    precision.  A query doesn't find rows with its own id.  With fewer than ``k`` other vectors all are
    returned.  Vectors that are null, zero or hold a null or non-finite component take no part, nor do
    rows without an id; vectors of different lengths don't meet.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col)
        return rows.where(is_usable(vector) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("size"))

    stored = prepared(vectors)
    blocks = max(1, -(-stored.count() // BLOCK_ROWS))
    stored = stored.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    asked = prepared(queries).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(some: pa.Table, block: pa.Table) -> pa.Table:
        rows: list[tuple] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(some) and len(block):
            index = CollisionIndex(matrix(block["vector"]), block["id"].to_numpy())
            for own, query in zip(some["id"].to_pylist(), matrix(some["vector"])):
                ids, distances = index.nearest(query, own, k)
                rows.append((np.full(len(ids), own), ids, distances))
        own, ids, distances = map(np.concatenate, zip(*rows))
        return pa.table({"query_id": own, "id": ids, "score": distances})

    found = asked.groupBy("size", "block").cogroup(stored.groupBy("size", "block")).applyInArrow(
        search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding, searched among all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)
