"""Token ids of a corpus in binary shards, with keyed access to every document.

A store is a folder:

- ``shard-N.ids``: the ids of its documents one after another, little-endian unsigned, 16 bits each where
  the vocabulary allows and 32 otherwise; ``shard-N.ends``: where each document ends, in ids, as unsigned 64-bit.
  Documents are in ascending order of their id over all shards, those without one first.
- ``index-N.npz``: minimal perfect hash of the ids in bucket N, and for each its fingerprint, the number of its first
  document and how many documents carry it.
- ``shards.npz``: first document and first id of every shard, id width and number of buckets.

Files are written under a passing name and then moved, so a task that runs again leaves the same store.  The
folder may be any address that pyarrow's file systems and Spark both open.
"""

from __future__ import annotations

import io
import os
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from loomspark.llm.perfect_hash import PerfectHash, fingerprints
from loomspark.llm.text_encoder import text_encoder, with_end_id
from loomspark.session import fresh_path
from loomspark.sources.tables import read_table

KEYS_PER_BUCKET = 100_000
READ_AT_ONCE = 1024


def _place(folder: str, name: str) -> tuple[FileSystem, str]:
    system, path = FileSystem.from_uri(folder)
    return system, f"{path}/{name}"


class _Pending:
    """A new file that takes its name when it is complete."""

    def __init__(self, folder: str, name: str):
        self._system, self._path = _place(folder, name)
        self._passing = f"{self._path}.{uuid.uuid4().hex}"
        self._stream = self._system.open_output_stream(self._passing)
        self.write = self._stream.write

    def __enter__(self) -> _Pending:
        return self

    def __exit__(self, kind, *_) -> None:
        self._stream.close()
        if kind is None:
            self._system.move(self._passing, self._path)
        else:
            self._system.delete_file(self._passing)


def _save(folder: str, name: str, **arrays: np.ndarray) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    with _Pending(folder, name) as file:
        file.write(buffer.getbuffer())


@lru_cache(maxsize=8)
def _load(folder: str, name: str) -> dict[str, np.ndarray]:
    system, path = _place(folder, name)
    with system.open_input_file(path) as file:
        return dict(np.load(io.BytesIO(file.read())))


def _bucket(key: str, buckets: int) -> F.Column:
    """Bucket of a document id; the one after the last is for documents without an id."""
    return F.when(F.col(key).isNull(), buckets).otherwise(F.pmod(F.xxhash64(key), F.lit(buckets))).cast("int")


def write_token_store(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, close each with ``end_id`` and write them to a new ``folder`` with their index.

    Null and empty texts hold the end id alone.  Rows that share an id, or have none, are all kept, side by side.
    An empty table gives a store without shards.
    """
    from tokenizers import Tokenizer

    spark = documents.sparkSession
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab_size()
    kind = "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"
    system, path = FileSystem.from_uri(folder)
    system.create_dir(path)

    def write_shard(batches):
        shard, encoder, written = TaskContext.get().partitionId(), text_encoder(tokenizer_file), 0
        batch = next(batches, None)
        if batch is None:
            return
        with _Pending(folder, f"shard-{shard}.ids") as ids_file, _Pending(folder, f"shard-{shard}.ends") as ends_file:
            row = 0
            while batch is not None:
                ends, ids = with_end_id(*encoder.encode(batch["text"]), end_id)
                ids_file.write(ids.astype(kind).data)
                ends_file.write((ends + written).astype("<u8").data)
                count = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array(np.full(count, shard, np.int32)), pa.array(np.arange(row, row + count)),
                     pa.array(np.diff(ends, prepend=0))], ["id", "shard", "row", "length"])
                written, row = written + len(ids), row + count
                batch = next(batches, None)

    # The text's hash spreads rows that share an id, or have none, over several shards.
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                            F.xxhash64(text_col).alias("hash"))
    rows.repartitionByRange("id", "hash").sortWithinPartitions("id", "hash").select("id", "text") \
        .mapInArrow(write_shard, "id long, shard int, row long, length long").write.parquet(f"{folder}/keys")
    keys = spark.read.schema("id long, shard int, row long, length long").parquet(f"{folder}/keys")

    shards = keys.groupBy("shard").agg(F.count("*"), F.sum("length")).orderBy("shard").collect()  # a row per file
    number, count, length = np.array([tuple(r) for r in shards], np.int64).reshape(-1, 3).T
    first = np.concatenate([[0], np.cumsum(count)])
    buckets = int(max(1, -(-first[-1] // KEYS_PER_BUCKET)))
    _save(folder, "shards.npz", shard=number, first=first, start=np.concatenate([[0], np.cumsum(length)]),
          width=np.array(int(kind[-1])), buckets=np.array(buckets))

    def write_index(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        ids = table["id"].fill_null(0).to_numpy()
        hashed = PerfectHash.build(ids)
        order = np.argsort(hashed.numbers(ids))
        _save(folder, f"index-{bucket}.npz", bits=hashed.bits, starts=hashed.starts, fingerprint=fingerprints(ids)[order],
              document=table["document"].to_numpy()[order], copies=table["copies"].to_numpy()[order])
        return pa.table({"bucket": pa.array([bucket], pa.int32())})

    offsets = spark.createDataFrame([(int(n), int(f)) for n, f in zip(number, first)], "shard int, first long")
    numbered = keys.join(F.broadcast(offsets), "shard").groupBy("id").agg(
        F.min(F.col("first") + F.col("row")).alias("document"), F.count("*").alias("copies"))
    numbered.withColumn("bucket", _bucket("id", buckets)).groupBy("bucket").applyInArrow(
        write_index, "bucket int").agg(F.count("*")).collect()


def _find(folder: str, bucket: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which ids the bucket's index holds, with the number of their first document and their copies."""
    index = _load(folder, f"index-{bucket}.npz")
    number = PerfectHash.load(index["bits"], index["starts"]).numbers(ids)
    held = np.flatnonzero(number >= 0)
    held = held[index["fingerprint"][number[held]] == fingerprints(ids[held])]
    return held, index["document"][number[held]], index["copies"][number[held]]


def read_documents(spark: SparkSession, folder: str, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents of a store by their ids: one row for each document that carries one of the ids in ``keys``.

    Returns ``id_col``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit).  A null asks for the documents without an id; ids that are not there give no row.
    """
    manifest = _load(folder, "shards.npz")
    buckets = int(manifest["buckets"])

    def look_up(batches):
        for batch in batches:
            bucket = batch["bucket"].to_numpy()
            for first, last in _runs(bucket[1:] != bucket[:-1], len(bucket)):
                part = batch.slice(first, last - first)
                held, document, copies = _find(folder, bucket[first], part["id"].fill_null(0).to_numpy())
                shards = _load(folder, "shards.npz")
                rows = np.repeat(np.arange(len(held)), copies)
                document = document[rows] + np.arange(len(rows)) - np.repeat(np.cumsum(copies) - copies, copies)
                shard = np.searchsorted(shards["first"], document, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(held[rows])), pa.array(shard, pa.int32()), pa.array(document)],
                    ["id", "shard", "document"])

    def read(batches):
        for whole in batches:
            for first in range(0, whole.num_rows, READ_AT_ONCE):
                batch = whole.slice(first, READ_AT_ONCE)
                shard = batch["shard"].to_numpy()
                for begin, end in _runs(shard[1:] != shard[:-1], len(shard)):
                    part = batch.slice(begin, end - begin)
                    yield from _read_shard(folder, int(shard[begin]), part["id"], part["document"].to_numpy())

    asked = keys.select(F.col(id_col).cast("long").alias("id")).distinct().withColumn("bucket", _bucket("id", buckets))
    if not len(manifest["shard"]):
        asked = asked.limit(0)
    places = asked.repartition("bucket").sortWithinPartitions("bucket") \
        .mapInArrow(look_up, "id long, shard int, document long")
    return places.repartitionByRange("document").sortWithinPartitions("document") \
        .mapInArrow(read, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def _runs(breaks: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Stretches between the positions after which ``breaks`` is true."""
    cuts = [0, *(np.flatnonzero(breaks) + 1).tolist(), size]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


@lru_cache(maxsize=2)
def _ends(folder: str, shard: int) -> np.ndarray:
    system, path = _place(folder, f"shard-{shard}.ends")
    with system.open_input_file(path) as file:
        return np.concatenate([[0], np.frombuffer(file.read(), "<u8")]).astype(np.int64)


def _read_shard(folder: str, place: int, ids: pa.Array, documents: np.ndarray):
    """Batches of documents of one shard, each stretch of neighbours read at once."""
    manifest = _load(folder, "shards.npz")
    shard, width = int(manifest["shard"][place]), int(manifest["width"])
    ends = _ends(folder, shard)
    rows = documents - manifest["first"][place]
    system, path = _place(folder, f"shard-{shard}.ids")
    with system.open_input_file(path) as file:
        for first, last in _runs(np.diff(rows) != 1, len(rows)):
            bounds = ends[rows[first]:rows[last - 1] + 2]
            raw = file.read_at(width * int(bounds[-1] - bounds[0]), width * int(bounds[0]))
            tokens = np.frombuffer(raw, f"<u{width}").astype("<u4")
            packed = pa.Array.from_buffers(pa.large_binary(), last - first, [
                None, pa.py_buffer(4 * (bounds - bounds[0])), pa.py_buffer(tokens)])
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, last - first), pa.array(bounds[:-1] + manifest["start"][place]),
                 pa.array(np.diff(bounds)), packed.cast(pa.binary())], ["id", "start", "n_tokens", "ids"])


def stored_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded to a token store and read back by their ids: place, length and checksum of each."""
    documents = read_table(spark, folder, "documents")
    store = fresh_path(spark, "token-store")
    write_token_store(documents, store, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_documents(spark, store, documents).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
