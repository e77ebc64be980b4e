"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut between lines into prefix, middle and suffix, and the middle moves to the end behind markers.
The work is a secondary sort: texts travel as chunks keyed by document and place in the output, each partition is
sorted by that key, and documents are then put together, or checked, chunk by chunk in one pass.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from loomspark.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
CHUNK_CHARS = 1 << 14
BATCH_BYTES = 1 << 22

_UNIT = re.compile(r"[^\n]*\n|[^\n]+")
_KEY = "id long, hash long, row long"
_FACTS = "n long, form string, prefix_chars long, middle_chars long"
_CHUNKS = f"{_KEY}, place long, chunk string, {_FACTS}"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: str, size: int) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of limited size; ``size`` is the place of the column that holds the text."""
    names, kinds = zip(*(part.split() for part in schema.split(", ")))
    types = [pa.int64() if kind == "long" else pa.string() for kind in kinds]
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += 100 + len(row[size] or "")
        if weight > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _cut(key: int | None, text: str, seed: int, fim_share: float, spm_share: float) -> tuple[str, int, list[str]]:
    """Form, number of lines, and prefix, middle and suffix (or the whole text, if plain) of one document."""
    units = _UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or h3 % 100 >= 100 * fim_share or any(marker in text for marker in MARKERS):
        return "plain", len(units), [text]
    first, last = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    parts = ["".join(units[:first]), "".join(units[first:last]), "".join(units[last:])]
    return "spm" if h4 % 100 < 100 * spm_share else "psm", len(units), parts


def output_chunks(documents: DataFrame, seed: int = 7, fim_share: float = 1.0, spm_share: float = 0.5,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rearranged texts as chunks, each document's together and in order within one partition.

    Returns ``id``, ``hash`` and ``row`` (which tell documents apart), ``place``, ``chunk``, and the document's
    ``n`` lines, ``form``, ``prefix_chars`` and ``middle_chars``.
    """
    def emit(key, digest, row, text):
        text = text or ""
        form, n, parts = _cut(key, text, seed, fim_share, spm_share)
        sizes = (None, None)
        if form != "plain":
            prefix, middle, suffix = parts
            sizes = (len(prefix), len(middle))
            parts = [PREFIX + prefix, SUFFIX + suffix, MIDDLE + middle]
            if form == "spm":
                parts[:2] = parts[1::-1]
        chunks = [part[i:i + CHUNK_CHARS] for part in parts for i in range(0, max(1, len(part)), CHUNK_CHARS)]
        return ((key, digest, row, place, chunk, n, form, *sizes) for place, chunk in enumerate(chunks))

    def cut(batches):
        yield from _batches((chunk for row in _rows(batches) for chunk in emit(*row)), _CHUNKS, 4)

    # Documents meet by content, so rows without an id spread; the row number only keeps equal rows apart.
    return documents.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("hash"),
                            F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text")) \
        .mapInArrow(cut, _CHUNKS).repartition("id", "hash").sortWithinPartitions("id", "hash", "row", "place")


def fill_in_middle(documents: DataFrame, seed: int = 7, fim_share: float = 1.0, spm_share: float = 0.5,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rearrange each text as prefix, suffix, middle (psm) or suffix, prefix, middle (spm).

    Returns one row per input row: ``id_col``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``.  The cuts depend on the id and the seed alone.  Texts that are null, empty or hold a marker, and those
    beyond ``fim_share``, stay as they are (plain, null becoming empty).  Rows without an id share their hashes.
    """
    schema = f"id long, {_FACTS}, output string"

    def join(batches):
        def documents():
            for _, chunks in groupby(_rows(batches), itemgetter(0, 1, 2)):
                chunks = list(chunks)
                yield (chunks[0][0], *chunks[0][5:], "".join(chunk[4] for chunk in chunks))
        yield from _batches(documents(), schema, 5)

    return output_chunks(documents, seed, fim_share, spm_share, id_col, text_col) \
        .mapInArrow(join, schema).withColumnRenamed("id", id_col)


def check_restoration(chunks: DataFrame) -> DataFrame:
    """Digests of rearranged documents and of the texts rebuilt from them, from :func:`output_chunks`.

    The first pass digests each output and reads from its markers where every chunk stood in the text; chunks are
    then sorted back within their partition and digested again.  No step holds a whole document.
    Returns ``id``, the facts of the chunks, ``output_sha256`` and ``restored_sha256``.
    """
    back = f"{_KEY}, part long, place long, chunk string, {_FACTS}, output_sha256 string"
    done = f"id long, {_FACTS}, output_sha256 string, restored_sha256 string"
    original = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

    def digest_outputs(batches):
        def rows():
            for key, chunks in groupby(_rows(batches), itemgetter(0, 1, 2)):
                digest, part = hashlib.sha256(), 0
                for _, _, _, place, chunk, *facts in chunks:
                    digest.update(chunk.encode())
                    if facts[1] != "plain" and chunk[:3] in original:
                        part, chunk = original[chunk[:3]], chunk[3:]
                    yield (*key, part, place, chunk, None, None, None, None, None)
                yield (*key, len(original), 0, "", *facts, digest.hexdigest())
        yield from _batches(rows(), back, 5)

    def digest_texts(batches):
        def rows():
            for key, chunks in groupby(_rows(batches), itemgetter(0, 1, 2)):
                digest = hashlib.sha256()
                for chunk in chunks:
                    digest.update(chunk[5].encode())
                yield (key[0], *chunk[6:], digest.hexdigest())
        yield from _batches(rows(), done, 6)

    return chunks.mapInArrow(digest_outputs, back) \
        .sortWithinPartitions("id", "hash", "row", "part", "place").mapInArrow(digest_texts, done)


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged for filling in the middle, with digests of the outputs and of the texts restored."""
    documents = read_table(spark, folder, "documents")
    return check_restoration(output_chunks(documents)).withColumnRenamed("id", "doc_id")
