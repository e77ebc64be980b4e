"""SentencePiece models run by the tokenizers library.

The model file is read directly, and its normaliser, space marker, pieces and byte fallback are rebuilt as a
tokenizers pipeline that encodes batches on several threads.  Every distinct word is also encoded by the
sentencepiece library, so each document says whether both agree.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from loomspark.sources.tables import read_table

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
WORDS_KEPT = 600_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = varint() if key & 7 == 2 else {1: 8, 5: 4}[key & 7]
        yield key >> 3, data[at:at + size]
        at += size


def read_model(path: str) -> dict:
    """Pieces as (text, score, type), the model type, byte fallback and normaliser settings of a model file."""
    pieces, trainer, normalizer = [], {}, {}
    with open(path, "rb") as file:
        for number, value in _fields(file.read()):
            if number == 1:
                piece = dict(_fields(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
    return {"pieces": pieces, "type": trainer.get(3, UNIGRAM), "byte_fallback": bool(trainer.get(35, 0)),
            "charsmap": normalizer.get(2, b""), "prefix": bool(normalizer.get(3, 1)),
            "strip": bool(normalizer.get(4, 1))}


def build_tokenizer(path: str):
    """A tokenizers pipeline with the ids of the SentencePiece model in ``path``."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    model = read_model(path)
    pieces = model["pieces"]
    unknown = next(i for i, piece in enumerate(pieces) if piece[2] == UNKNOWN)
    if model["type"] == UNIGRAM:
        core = models.Unigram([(text, score) for text, score, _ in pieces], unknown, model["byte_fallback"])
    elif model["type"] == BPE:
        ids = {text: number for number, (text, _, _) in enumerate(pieces)}
        joinable = {text for text, _, kind in pieces if kind == NORMAL}
        merges = []
        for text, score, kind in pieces:
            if kind == NORMAL:
                halves = [(text[:cut], text[cut:]) for cut in range(1, len(text))]
                halves = [half for half in halves if joinable.issuperset(half)]
                merges += [(-score, *sorted_half) for sorted_half in sorted(halves, key=lambda h: (ids[h[0]], ids[h[1]]))]
        merges.sort(key=lambda merge: merge[0])
        core = models.BPE(ids, [merge[1:] for merge in merges], unk_token=pieces[unknown][0], fuse_unk=True,
                          byte_fallback=model["byte_fallback"])
    else:
        raise ValueError(f"model type {model['type']} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model["charsmap"])] if model["charsmap"] else []
    if model["strip"]:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(SPACE)] if model["prefix"] else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in text.lstrip(SPACE) for text, _, _ in pieces):
        # No piece crosses from a word into the next space, so words can be encoded one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if model["prefix"] else [])])
    return tokenizer


class Codec:
    """Both libraries' view of one model, with a memory of encoded words."""

    def __init__(self, path: str, threads: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        import sentencepiece

        self.tokenizer = build_tokenizer(path)
        self.original = sentencepiece.SentencePieceProcessor(model_file=path)
        model = read_model(path)
        self.by_word = self.tokenizer.pre_tokenizer is not None and model["prefix"] and not model["strip"]
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()

    def _split(self, text: str) -> list[str]:
        """Parts that are encoded alone; the space before each part stands for its marker."""
        if not self.by_word or not text:
            return [text] if text else []
        if "  " in text or text[0] == " " or text[-1] == " ":
            parts = re.split("(?<=[^ ]) (?=[^ ])", text)
            return parts
        return text.split(" ")

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bool]]:
        """Little-endian unsigned 32-bit ids of each text, and whether both libraries agree on them."""
        for first in range(0, len(texts), 512):
            split = [self._split(text) for text in texts[first:first + 512]]
            if len(self.known) > WORDS_KEPT:
                self.known.clear()
                self.differing.clear()
            new = list(set().union(*split).difference(self.known))
            expected = self.original.encode(new, num_threads=1)
            for word, encoded, ids in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), expected):
                if encoded.ids != ids:
                    self.differing.add(word)
                self.known[word] = struct.pack(f"<{len(encoded.ids)}I", *encoded.ids)
            for parts in split:
                yield b"".join(map(self.known.__getitem__, parts)), self.differing.isdisjoint(parts)

    def decode(self, ids: list[bytes]) -> list[str]:
        """Texts of packed ids."""
        return self.tokenizer.decode_batch([np.frombuffer(x, "<u4").tolist() for x in ids], skip_special_tokens=False)


@lru_cache(maxsize=1)
def _codec(path: str, threads: int) -> Codec:
    """One codec per worker process."""
    return Codec(path, threads)


def encode_documents(documents: DataFrame, model_file: str, threads: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode them again.

    Returns ``id_col``, ``ids`` (packed little-endian unsigned 32-bit), ``decoded`` and ``agrees``: true if the
    sentencepiece library gives the same ids for every word.  Null texts count as empty and have no ids.
    """
    def encode(batches):
        codec = _codec(model_file, threads)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                encoded = list(codec.encode([text or "" for text in part["text"].to_pylist()]))
                ids = [x for x, _ in encoded]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(ids, pa.binary()), pa.array(codec.decode(ids), pa.string()),
                     pa.array([agrees for _, agrees in encoded], pa.bool_())], ["id", "ids", "decoded", "agrees"])

    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(encode, "id long, ids binary, decoded string, agrees boolean").withColumnRenamed("id", id_col)


def encoded_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded with the piece BPE model in TOKENIZER_DIR and decoded again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(read_table(spark, folder, "documents"), model)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_ids"), F.crc32("ids").alias("ids_crc32"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")
