"""Packing of tokenised documents into fixed-length training sequences.

Only token counts matter for packing, and there are at most as many different ones as a sequence has
places.  The plan is therefore computed from a histogram of that bounded size, in runs of
equally filled sequences, and documents take their places by a join on length and ordinal number.
The work on the driver does not grow with the corpus.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from loomspark.llm.text_encoder import text_encoder, with_end_id
from loomspark.session import fresh_path, reliable_checkpoint
from loomspark.sources.tables import read_table

ORDINAL_GROUP = 10_000


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and cut those longer than ``capacity``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit).  Null and empty texts give one piece that holds just the end id.
    The tokenizer must split text at spaces and line ends, as word-level BPE files do.
    """

    def cut(batches):
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            ends, ids = with_end_id(*encoder.encode(batch["text"]), end_id)
            lengths = np.diff(ends, prepend=0)
            pieces = -(-lengths // capacity)
            rows = np.repeat(np.arange(len(ends)), pieces)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            begin = (ends - lengths)[rows] + start
            packed = pa.Array.from_buffers(pa.large_binary(), len(rows), [
                None, pa.py_buffer(4 * np.append(begin, len(ids))), pa.py_buffer(ids.astype("<u4"))])
            columns = [batch["id"].take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start),
                       pa.array(np.minimum(lengths[rows] - start, capacity)), packed.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(cut, "id long, piece int, start long, length long, ids binary") \
        .withColumnRenamed("id", id_col)


class _Stock:
    """Documents of each length not yet placed, as ranges of ordinal numbers."""

    def __init__(self, counts: dict[int, int]):
        self.left = dict(counts)
        self.next = defaultdict(int)

    def take(self, length: int, count: int) -> int:
        first = self.next[length]
        self.next[length] += count
        self.left[length] -= count
        return first


def _equal_groups(counts: dict[int, int], groups: int) -> list[list[int]]:
    """Cut lengths, longest first, into groups of about equal numbers of documents."""
    share = sum(counts.values()) / groups
    result: list[list[int]] = []
    before = 0
    for length in sorted(counts, reverse=True):
        if not result or before >= share * len(result):
            result.append([])
        result[-1].append(length)
        before += counts[length]
    return result


def _best_configuration(sizes: list[int], demand: list[int], capacity: int) -> list[int]:
    """Groups to combine in one sequence: the largest size in demand, then the fullest completion."""
    first = next(g for g, left in enumerate(demand) if left)
    room = capacity - sizes[first]
    reached = np.full(room + 1, -1, np.int64)  # the group whose item last raised the sum to here
    reached[0] = len(sizes)
    for group in range(first, len(sizes)):
        for _ in range(min(demand[group] - (group == first), room // sizes[group])):
            new = np.flatnonzero((reached[:-sizes[group]] >= 0) & (reached[sizes[group]:] < 0)) + sizes[group]
            if not len(new):
                break
            reached[new] = group
    total = int(np.flatnonzero(reached >= 0)[-1])
    chosen = [first]
    while total:
        chosen.append(int(reached[total]))
        total -= sizes[chosen[-1]]
    return chosen


def packing_plan(counts: dict[int, int], capacity: int, groups: int = 96,
                 small_share: float = 1 / 8) -> list[tuple[int, int, int, int, int]]:
    """Where documents of each length go, as (length, first ordinal, end ordinal, first sequence, offset).

    Linear grouping: lengths above ``small_share`` of the capacity form groups of equal cardinality and
    count as their group's longest; configurations of these few sizes are chosen and repeated while
    demand lasts; actual documents take the places; small ones then go where they fit best.
    """
    stock = _Stock(counts)
    large = {length: n for length, n in counts.items() if length > capacity * small_share}
    grouped = _equal_groups(large, groups) if large else []
    sizes = [max(group) for group in grouped]
    demand = [sum(counts[length] for length in group) for group in grouped]
    runs: dict[int, list[tuple[int, tuple]]] = defaultdict(list)  # free room: (sequences, ((length, first), ...))

    while any(demand):
        chosen = _best_configuration(sizes, demand, capacity)
        times = min(demand[g] // chosen.count(g) for g in set(chosen))
        for g in chosen:
            demand[g] -= times
        while times:
            now, picks, held = times, [], defaultdict(int)
            for g in chosen:
                length = next(x for x in grouped[g] if stock.left[x] > held.get(x, 0))
                held[length] += 1
                picks.append(length)
            now = min([now, *(stock.left[length] // n for length, n in held.items())])
            places = tuple((length, stock.take(length, now)) for length in picks)
            runs[capacity - sum(picks)].append((now, places))
            times -= now

    for length in sorted((x for x in counts if x not in large), reverse=True):
        while left := stock.left[length]:
            room = min((r for r, waiting in runs.items() if r >= length and waiting), default=None)
            if room is None:
                runs[capacity].append((-(-left // (capacity // length)), ()))
                continue
            sequences, places = runs[room].pop()
            now = min(left, sequences)
            if now < sequences:
                runs[room].append((sequences - now, tuple((x, first + now) for x, first in places)))
            runs[room - length].append((now, (*places, (length, stock.take(length, now)))))

    plan, sequence = [], 0
    for waiting in runs.values():
        for sequences, places in waiting:
            offset = 0
            for length, first in places:
                plan.append((length, first, first + sequences, sequence, offset))
                offset += length
            sequence += sequences if places else 0
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it, gapless from 0.

    ``pieces`` has a long ``length`` between 1 and ``capacity``.  It is written once to the shared
    checkpoint folder, so that counting and placing see the same rows.  Only lengths and row numbers
    are sorted; the other columns, token ids above all, join their places at the end.
    """
    spark = pieces.sparkSession
    names = pieces.columns
    path = fresh_path(spark, "pieces")
    pieces.select("*", F.xxhash64(*names).alias("_hash"), F.monotonically_increasing_id().alias("_row")) \
        .write.parquet(path, compression="zstd")
    stored = spark.read.parquet(path)
    spread = max(1, -(-stored.count() // ORDINAL_GROUP))
    pieces = stored.select("length", "_hash", "_row", F.pmod("_hash", F.lit(spread)).alias("_part"))
    in_part = Window.partitionBy("length", "_part").orderBy("_hash", "_row")
    numbered = pieces.withColumn("_place", F.row_number().over(in_part) - 1)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = reliable_checkpoint(pieces.groupBy("length", "_part").agg(F.count("*").alias("n")))
    starts = parts.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))

    histogram = {row["length"]: row["n"] for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        packing_plan(histogram, capacity),
        "length long, _first long, _end long, _sequence long, offset long")
    ordinal = F.col("_start") + F.col("_place")
    placed = numbered.join(starts, ["length", "_part"]).withColumn("_ordinal", ordinal)
    # The plan's size depends on the capacity alone.
    places = placed.join(F.broadcast(plan), "length").where("_ordinal >= _first and _ordinal < _end").select(
        "_row", (F.col("_sequence") + F.col("_ordinal") - F.col("_first")).alias("sequence_id"), "offset")
    return stored.join(places, "_row").select(*names, "sequence_id", "offset")


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack documents; ``tokenizer_file`` defaults to the word BPE file in TOKENIZER_DIR.

    Returns the pieces of :func:`token_pieces`, ids included, each with its ``sequence_id`` and ``offset``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(documents, path, capacity), capacity)


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    return pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
