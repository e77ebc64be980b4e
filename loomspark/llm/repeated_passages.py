"""Removal of passages that an earlier document already holds.

Every window of a fixed number of words is hashed (Rabin-Karp) and looked up across the whole
corpus; repeated windows merge into maximal intervals, which are cut.  A table of one row per window
would outweigh the text many times, so documents are dealt into blocks of bounded size, and a block
sends each distinct window hash once, in arrays dealt by hash.  A passage shared by a third of all
documents thus reaches a task once per block, not once per copy.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from loomspark.llm.word_hashes import hash_windows, hash_words
from loomspark.sources.tables import read_table

BLOCK_BYTES = 8 << 20
LAST_ID = np.iinfo(np.int64).max


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    return column.fill_null(LAST_ID).to_numpy()


def _nullable(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """A struct column whose fields may all be null, as Spark expects results to be."""
    return column.cast(pa.struct([field.with_nullable(True) for field in column.type]))


def _first_ids(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, the smallest id of each, and each row's place among them."""
    distinct, place = np.unique(hashes, return_inverse=True)
    smallest = np.full(len(distinct), LAST_ID)
    np.minimum.at(smallest, place, ids)
    return distinct, smallest, place


def _grouped(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Distinct keys, and per key an array of each value."""
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    offsets = pa.array(np.append(starts, len(keys)), pa.int32())
    return distinct, [pa.ListArray.from_arrays(offsets, pa.array(value[order])) for value in values]


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a column of arrays, and each element's row."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy(), np.repeat(np.arange(len(column)), lengths)


def remove_repeated_passages(documents: DataFrame, window: int = 13, id_col: str = "doc_id",
                             text_col: str = "text", keep_layout: bool = False) -> DataFrame:
    """Cut every word covered by a ``window``-word passage that also starts in a document with a smaller id.

    Passages are judged on the input texts, whatever is cut from them.  Returns the input rows without
    ``text_col``, and with ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by one
    space; these replace input columns of the same names.  With ``keep_layout`` a text that loses nothing stays as it was.
    A null text has no words and gives an empty ``kept_text``.  A row without an id comes after all
    others.  Rows that share an id do not cut each other.
    """
    added = ["n_words", "n_removed", "kept_text"]
    others = [c for c in documents.columns if c not in (id_col, text_col, *added)]
    source = documents.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("others"))
    others_type = source.schema["others"].dataType
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    source = source.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)).cast("int"))

    def windows_of(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        rows, words = hash_words(texts["text"])
        starts, hashes = hash_windows(rows, words, window)
        return rows, starts, hashes, _ids(texts["id"])

    def send(texts: pa.Table) -> pa.Table:
        rows, starts, hashes, ids = windows_of(texts)
        distinct, smallest, _ = _first_ids(hashes, ids[rows[starts]])
        order = np.argsort(smallest, kind="stable")
        distinct, smallest = distinct[order], smallest[order]
        share = ((distinct >> np.uint64(32)) % np.uint64(blocks)).astype(np.int32)
        shares, (hash_lists, id_lists) = _grouped(share, distinct.view(np.int64), smallest)
        block = np.full(len(shares), texts["block"][0].as_py(), np.int32)
        return pa.table({"share": shares, "block": block, "hashes": hash_lists, "ids": id_lists})

    def look_up(sent: pa.Table) -> pa.Table:
        hashes, rows = _flat(sent["hashes"])
        ids, _ = _flat(sent["ids"])
        _, smallest, place = _first_ids(hashes, ids)
        earlier = smallest[place]
        late = np.flatnonzero(earlier < ids)
        blocks_of = sent["block"].to_numpy()[rows[late]]
        found, (hash_lists, id_lists) = _grouped(blocks_of, hashes[late], earlier[late])
        return pa.table({"block": found, "hashes": hash_lists, "ids": id_lists})

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.table({"id": texts["id"], "others": _nullable(texts["others"]), "n_words": texts["id"],
                             "n_removed": texts["id"], "kept_text": texts["text"]})
        rows, starts, hashes, ids = windows_of(texts)
        own = ids[rows[starts]]
        distinct, smallest, place = _first_ids(hashes, own)
        if len(found):
            elsewhere, _ = _flat(found["hashes"])
            earlier, _ = _flat(found["ids"])
            at = np.searchsorted(distinct, elsewhere.view(np.uint64))
            np.minimum.at(smallest, at, earlier)
        repeated = starts[smallest[place] < own]
        cover = np.zeros(len(rows) + 1, np.int64)
        np.add.at(cover, repeated, 1)
        np.add.at(cover, repeated + window, -1)
        kept = np.cumsum(cover[:-1]) == 0
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        texts_kept, counts = [], np.diff(bounds)
        removed = np.diff(np.append(0, np.cumsum(~kept))[bounds])
        for text, lost, first, last in zip(texts["text"].to_pylist(), removed, bounds[:-1], bounds[1:]):
            if keep_layout and text and not lost:
                texts_kept.append(text)
                continue
            words = text.encode().split() if text else []
            texts_kept.append(b" ".join(compress(words, kept[first:last])).decode())
        return pa.table({"id": texts["id"], "others": _nullable(texts["others"]), "n_words": counts, "n_removed": removed,
                         "kept_text": pa.array(texts_kept, pa.string())})

    sent = source.groupBy("block").applyInArrow(send, "share int, block int, hashes array<long>, ids array<long>")
    found = sent.groupBy("share").applyInArrow(look_up, "block int, hashes array<long>, ids array<long>")
    cleaned = source.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        cut, f"id long, others {others_type.simpleString()}, n_words long, n_removed long, kept_text string")
    return cleaned.select(F.col("id").alias(id_col), *[F.col("others")[c].alias(c) for c in others], *added)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its word counts and a digest of the words left after cutting 13-word repeats."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
