"""Near-duplicate embeddings by a pivot-permutation index.

Each vector is described by its nearest reference points (pivots), in order.  Inverted lists hold
the vectors that name a pivot; two vectors on a list that share enough pivots are verified by
cosine.  A list that outgrows its bound is cut into parts, and every two parts meet in a task of their own.
Tasks return link counts and one link to each connected vector's representative, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from loomspark.llm.components import connected_components
from loomspark.llm.vectors import is_usable, matrix
from loomspark.session import reliable_checkpoint
from loomspark.sources.tables import read_table

PART_ROWS = 1500
MOST_PIVOTS = 8192


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _spread(pivots: np.ndarray, closest: float = 0.7) -> np.ndarray:
    """Drop pivots near an earlier one: among many close pivots the order would be chance."""
    near = pivots @ pivots.T >= closest
    chosen: list[int] = []
    for row in range(len(pivots)):
        if not near[row, chosen].any():
            chosen.append(row)
    return pivots[chosen]


def _linked(vectors: np.ndarray, named: np.ndarray, part: np.ndarray, pivot: int, one_part: bool,
            threshold: float, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links of one list, and those that this task has to count.

    A pair on several lists is counted on the one of its smallest shared pivot.
    """
    count, width = named.shape
    pivots, place = np.unique(named, return_inverse=True)
    member = np.zeros((count, len(pivots)), np.float32)
    member[np.repeat(np.arange(count), width), place.ravel()] = 1
    links = (member @ member.T >= shared) & (vectors @ vectors.T >= threshold)
    np.fill_diagonal(links, False)
    earlier = member[:, pivots < pivot]
    counted = links & (earlier @ earlier.T == 0)
    if not one_part:
        counted &= part[:, None] != part[None, :]
    return links, counted


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, named_pivots: int = 8, shared_pivots: int = 2,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group what is connected.

    Returns one row per input row: ``id_col``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable, its own included) and ``kept`` (true for that one).  The pivots are a
    sample of at most MOST_PIVOTS distinct vectors, four times the square root of their number, so lists
    stay short as the table grows; every vector is indexed.

    Vectors that are null, zero or hold a null or non-finite component link with nothing, nor do rows
    without an id or vectors of another length.  Equal vectors form one class and count as links of each other.
    """
    vector = F.when(is_usable(F.col(vector_col)) & F.col(id_col).isNotNull(), F.col(vector_col))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    classes = reliable_checkpoint(rows.where("vector is not null").groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("weight")).withColumn("size", F.size("vector")))
    links = None
    for size, total in classes.groupBy("size").count().collect():
        same = classes.where(F.col("size") == size)
        wanted = min(MOST_PIVOTS, max(16, math.ceil(4 * math.sqrt(total))))
        pivots = same.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").toArrow()
        found = _links_by_lists(same, _spread(_unit(matrix(pivots["vector"]))), threshold, named_pivots, shared_pivots)
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = reliable_checkpoint(links)
    components = connected_components(links.select("id", "other"))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("more"))
    grouped = classes.join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "vector", F.coalesce("component", "id").alias("component_id"),
        (F.col("weight") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return rows.join(grouped, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def _links_by_lists(classes: DataFrame, pivots: np.ndarray, threshold: float, named: int, shared: int) -> DataFrame:
    """Links between classes, by the inverted lists of their nearest pivots."""
    named = min(named, len(pivots))
    shared = min(shared, named)

    def describe(batches):
        for batch in batches:
            if batch.num_rows:
                near = _unit(matrix(pa.chunked_array([batch["vector"]]))) @ pivots.T
                order = np.argsort(-near, axis=1, kind="stable")[:, :named].astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"], "weight": batch["weight"], "vector": batch["vector"],
                    "named": pa.array(list(order), pa.list_(pa.int32()))})

    described = classes.select("id", "weight", "vector").mapInArrow(
        describe, "id long, weight long, vector array<float>, named array<int>")
    listed = reliable_checkpoint(described.select("*", F.explode("named").alias("pivot")))
    # One row per pivot, so its size is bounded by MOST_PIVOTS.
    sizes = listed.groupBy("pivot").count().select("pivot", F.ceil(F.col("count") / PART_ROWS).alias("parts"))
    placed = listed.join(F.broadcast(sizes), "pivot").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    meeting = placed.withColumn("other_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    cells = meeting.select("id", "weight", "vector", "named", "pivot", "part",
                           F.least("part", "other_part").alias("a"), F.greatest("part", "other_part").alias("b"))

    def link(cell: pa.Table) -> pa.Table:
        ids, weights = cell["id"].to_numpy(), cell["weight"].to_numpy()
        names = matrix(cell["named"]).astype(np.int64)
        links, counted = _linked(
            _unit(matrix(cell["vector"])), names, cell["part"].to_numpy(), cell["pivot"][0].as_py(),
            cell["a"][0].as_py() == cell["b"][0].as_py(), threshold, shared)
        touched = np.flatnonzero(links.any(axis=1))
        links = links[np.ix_(touched, touched)]
        least = ids[touched]
        while len(touched):  # the smallest id spreads along links
            spread = np.minimum(least, np.where(links, least[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (spread == least).all():
                break
            least = spread
        return pa.table({"id": ids[touched], "other": least, "n_links": (counted[touched] @ weights).astype(np.int64)})

    return cells.groupBy("pivot", "a", "b").applyInArrow(link, "id long, other long, n_links long")


def near_duplicate_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links at a cosine of 0.95 and its connected group."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
