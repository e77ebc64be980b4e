"""Near-duplicate documents by MinHash: banded signatures, full-set verification, connected components.

Documents with equal shingle sets form one class, so exact copies cost one signature.  Classes that
agree on a whole band of minima are candidates and meet, by way of the smallest id of their bucket,
in cells of bounded size.  A cell holds each full shingle set once and works out which
sets are connected, so no list of pairs is ever written, however large a group of near copies is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loomspark.llm.components import connected_components
from loomspark.llm.word_hashes import hash_windows, hash_words, mix
from loomspark.session import reliable_checkpoint
from loomspark.sources.tables import read_table

CELL_SHINGLES = 2_000_000
SIGNATURE_STEP = 4096
ROWS_AT_ONCE = 500


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Sorted distinct ``width``-word shingle hashes of each text, A-Z lower-cased.

    A text with fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    rows, words = hash_words(texts, lower=True)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    starts, hashes = hash_windows(rows, words, width)
    cuts = np.searchsorted(starts, bounds)
    sets = []
    for row in range(len(texts)):
        first, last = bounds[row], bounds[row + 1]
        if last - first >= width or first == last:
            sets.append(np.unique(hashes[cuts[row]:cuts[row + 1]]))
        else:
            few = hash_windows(np.zeros(last - first, np.int64), words[first:last], last - first)[1]
            sets.append(few ^ np.uint64(last - first))
    return sets


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band from ``bands * rows`` minima of universal hashes of the set."""
    draws = np.random.default_rng(97).integers(0, 2**32, (2, bands * rows, 1), dtype=np.uint32)
    factors, shifts = draws[0] | np.uint32(1), draws[1]
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(bands * rows, np.uint32(2**32 - 1))
    for first in range(0, len(low), SIGNATURE_STEP):
        hashed = factors * low[first:first + SIGNATURE_STEP] + shifts
        np.minimum(minima, hashed.min(axis=1), out=minima)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in minima.reshape(bands, rows).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def connected_sets(sizes: np.ndarray, shingles: np.ndarray, percent: int) -> np.ndarray:
    """A component number for each set, linking sets whose Jaccard similarity is at least ``percent`` / 100.

    ``shingles`` holds the sets one after the other.  A set is compared with all others through an
    inverted index.  Sets already reached are compared only where they lie outside the largest
    component, which still finds every link between two components.
    """
    count = len(sizes)
    owner = np.repeat(np.arange(count), sizes)
    _, term = np.unique(shingles, return_inverse=True)
    order = np.argsort(term, kind="stable")
    postings = owner[order]
    ends = np.cumsum(np.bincount(term))
    begins = np.append(0, ends[:-1])
    bounds = np.append(0, np.cumsum(sizes))
    label = np.arange(count)
    reached = np.zeros(count, bool)
    compared = np.zeros(count, bool)

    def compare(item: int) -> None:
        terms = term[bounds[item]:bounds[item + 1]]
        lengths = ends[terms] - begins[terms]
        places = np.arange(lengths.sum()) + np.repeat(begins[terms] - np.append(0, np.cumsum(lengths)[:-1]), lengths)
        common = np.bincount(postings[places], minlength=count)
        linked = np.flatnonzero((100 * common >= percent * (sizes + sizes[item] - common)) & (common > 0))
        compared[item] = reached[linked] = True
        joined = np.unique(label[linked])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]

    for item in range(count):
        if not reached[item]:
            compare(item)
    values, members = np.unique(label, return_counts=True)
    if len(values) > 1:
        for item in np.flatnonzero((label != values[np.argmax(members)]) & ~compared):
            compare(item)
    return label


def _verified_links(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents that share a cell: one row per document that has an earlier connected one."""

    def link(cell: pa.Table) -> pa.Table:
        ids = cell["id"].to_numpy()
        sets = shingle_sets(cell["text"], width)
        label = connected_sets(np.array([len(s) for s in sets]), np.concatenate(sets), percent)
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, label, ids)
        linked = ids != smallest[label]
        return pa.table({"id": ids[linked], "other": smallest[label][linked]})

    return members.join(texts, "id").groupBy("hub", "part", "block").applyInArrow(link, "id long, other long")


def _later_meetings(split: DataFrame, components: DataFrame) -> DataFrame:
    """Cells in which documents outside a large bucket's largest component meet all of its documents.

    ``split`` has the ``id``, ``hub``, ``n_shingles`` and bucket ``total`` of each document.  Those that travel are
    cut into blocks, and each block meets each part in a cell of its own, so a cell holds about twice
    CELL_SHINGLES however many documents travel.
    """
    parts = F.ceil(F.col("total") / F.lit(CELL_SHINGLES))
    labelled = split.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    largest = labelled.groupBy("hub", "component").count().groupBy("hub").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = labelled.join(largest, "hub").where("component != main")
    blocks = outside.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / F.lit(CELL_SHINGLES)).alias("blocks"))

    def numbers(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    # Another hash than that of the parts, so that a block is spread over them.
    travelling = outside.join(blocks, "hub").select(
        "id", "hub", numbers(parts).alias("part"), F.pmod(F.xxhash64("id", F.lit("block")), F.col("blocks")).alias("block"))
    resident = split.join(blocks, "hub").select(
        "id", "hub", F.pmod(F.xxhash64("id"), parts).alias("part"), numbers(F.col("blocks")).alias("block"))
    return resident.union(travelling).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = 30,
                    band_rows: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: ``id_col``, ``n_shingles`` (set size), ``component_id`` (smallest
    linked id, its own included) and ``kept`` (true for the document with that id).  With the default
    30 bands of 5 minima a pair at exactly 0.8 is missed with probability below 0.00001.

    Null and empty texts have no shingles and link with nothing.  Rows without an id link with
    nothing and are kept.  Rows that share an id are each judged by their own text.
    """
    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def describe(batches):
        for batch in (whole.slice(first, ROWS_AT_ONCE) for whole in batches for first in range(0, whole.num_rows, ROWS_AT_ONCE)):
            sets = shingle_sets(batch["text"], shingle_words)
            with np.errstate(over="ignore"):
                first = [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets]
                second = [int(mix(s + np.uint64(77)).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            keys = [band_keys(s, bands, band_rows).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_a": first, "set_b": second, "keys": pa.array(keys, pa.list_(pa.int64()))})

    described = reliable_checkpoint(source.mapInArrow(
        describe, "id long, n_shingles long, set_a long, set_b long, keys array<long>"))
    usable = described.where("id is not null and n_shingles > 0")
    classes = usable.groupBy("set_a", "set_b").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
    classes = reliable_checkpoint(classes)

    bucketed = classes.select("id", "n_shingles", F.explode("keys").alias("key"))
    shared = bucketed.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    members = reliable_checkpoint(bucketed.join(shared, "key").select("id", "hub", "n_shingles").distinct())
    totals = members.groupBy("hub").agg(F.sum("n_shingles").alias("total"))
    cells = max(1, -(-(totals.agg(F.sum("total")).first()[0] or 0) // CELL_SHINGLES))

    # Small buckets share cells; a large one is cut into parts that each also hold its smallest document.
    large = F.col("total") > CELL_SHINGLES
    parts = F.ceil(F.col("total") / F.lit(CELL_SHINGLES))
    placed = members.join(totals, "hub")
    small_members = placed.where(~large).select(
        "id", F.lit(-1).cast("long").alias("hub"), F.pmod(F.xxhash64("hub"), F.lit(cells)).alias("part"))
    own_part = F.pmod(F.xxhash64("id"), parts).alias("part")
    split = placed.where(large)
    hubs = split.where("id = hub").select("id", "hub", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    in_parts = split.select("id", "hub", own_part).union(hubs)
    links = reliable_checkpoint(
        _verified_links(small_members.union(in_parts).distinct().withColumn("block", F.lit(0).cast("long")),
                        source, shingle_words, percent))
    components = connected_components(links)

    if split.limit(1).count():
        # Parts of a large bucket have met only inside themselves: bring every document outside
        # the bucket's largest component to all of its parts.
        meetings = _later_meetings(split, components)
        more = _verified_links(meetings, source, shingle_words, percent)
        components = connected_components(links.union(more))

    found = classes.select("set_a", "set_b", "id").join(components.withColumnRenamed("node", "id"), "id", "left")
    found = found.select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    return described.drop("keys").join(
        found, (described["set_a"] == found["set_a"]) & (described["set_b"] == found["set_b"])
        & (described["n_shingles"] > 0) & described["id"].isNotNull(), "left",
    ).select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
             F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group by two-word shingles at a similarity of 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
