"""Every stage of the corpus pipeline on documents made up for the tests, odd rows included."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loomspark.session import fresh_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, kept boolean, _row long"
MAIL = "write to jane.doe@example.org today"


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(2000)]
    texts = [" ".join(draw.choices(words, k=80)) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=60))
    fresh = [" ".join(draw.choices(words, k=80)) for _ in range(3)]
    texts += [texts[0], texts[0] + " more", f"{fresh[0]} {passage}", f"{fresh[1]} {passage} end", f"{fresh[2]} {MAIL}"]
    rows = [(n, text) for n, text in enumerate(texts)]
    rows += [(100, None), (101, ""), (102, "123 456"), (None, " ".join(draw.choices(words, k=50))), (5, texts[5]),
             (103, "word " * 30_000)]
    return spark.createDataFrame([(n, text, "en", "web", len(text or ""), "extra", False, 7) for n, text in rows], SCHEMA)


def test_each_stage_does_its_work_and_keeps_the_columns(spark, documents):
    kept, docs = {}, documents
    for name, stage in corpus_pipeline.STAGES:
        path = fresh_path(spark, "stage")
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = docs
        if name != "packing":
            assert docs.dtypes == documents.dtypes
            assert docs.where("spans != 'extra' or kept or _row != 7").count() == 0

    def ids(name):
        return {r.doc_id for r in kept[name].select("doc_id").collect()}

    everything = {r.doc_id for r in documents.select("doc_id").collect()}
    assert everything - ids("language") == {100, 101, 102}
    assert not {40, 41} & ids("near duplicates") and {0, 1, 2, None, 103} <= ids("near duplicates")
    texts = {name: {r.doc_id: r.text for r in kept[name].collect()} for name in ("near duplicates", "repeated passages", "personal data")}
    before, cut, redacted = texts.values()
    assert len(before[43].split()) - len(cut[43].split()) == 60 and cut[42] == before[42]
    assert "jane.doe" in cut[44] and "jane.doe" not in redacted[44]
    assert redacted[0] == before[0]

    pieces = kept["packing"].orderBy("sequence_id", "offset").collect()
    assert {r.doc_id for r in pieces} == ids("personal data")
    filled = {}
    for r in pieces:
        assert r.offset == filled.get(r.sequence_id, 0) and len(np.frombuffer(bytes(r.ids), "<u4")) == r.length
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048


def test_stages_accept_an_empty_table(spark, documents):
    nothing = documents.where(F.lit(False))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, "").count() == 0, name
