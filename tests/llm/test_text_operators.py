"""Text operators against brute-force versions on small invented documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomspark.llm import (
    importance_resampling,
    language_id,
    license_scan,
    personal_data,
    repeated_passages,
    sentencepiece_codec,
    sequence_packing,
    text_dedup,
)

SCHEMA = "doc_id long, text string, lang string, kept_text string"


def _texts() -> list[tuple]:
    """Unrelated texts, near copies in a chain, shared passages, and odd rows."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(900)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(50)]
    chain = draw.choices(words, k=80)
    for step in range(8):
        chain = [*chain]
        chain[step * 9] = f"new{step}"
        texts.append(" ".join(chain))
    passage = " ".join(draw.choices(words, k=30))
    texts += [f"{x}\n{passage} {x}" for x in ("one", "two  three", "four")] + [texts[0], texts[0].upper()]
    odd = ["", None, " \n\t ", "word", "WORD", "é ü 😀 x", "tail " * 3000]
    return [(n, text, "en", "extra") for n, text in enumerate([*texts, *odd])] + [(None, texts[1], None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_brute_force(documents, nothing, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 5_000)
    rows = [(n if n is not None else 10**9, (text or "").encode().split()) for n, text, *_ in _texts()]
    first: dict = {}
    for n, words in sorted(rows, key=lambda row: row[0]):
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at:at + 13]), n)
    expected = {}
    for n, words in rows:
        gone = set()
        for at in range(len(words) - 12):
            if first[tuple(words[at:at + 13])] < n:
                gone.update(range(at, at + 13))
        expected[n] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    cleaned = repeated_passages.remove_repeated_passages(documents)
    assert cleaned.columns == ["doc_id", "lang", "n_words", "n_removed", "kept_text"]
    got = {r.doc_id if r.doc_id is not None else 10**9: (r.n_words, r.n_removed, r.kept_text) for r in cleaned.collect()}
    assert got == expected
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("cell", [2_000_000, 300])
def test_near_duplicates_match_brute_force(documents, nothing, monkeypatch, cell):
    monkeypatch.setattr(text_dedup, "CELL_SHINGLES", cell)
    sets = {}
    for n, text, *_ in _texts():
        words = (text or "").encode().lower().split()
        if n is not None:
            sets[n] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
    group = {n: n for n in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    found = text_dedup.near_duplicates(documents, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
        n: (len(s), group[n], group[n] == n) for n, s in sets.items()}
    assert [r.kept for r in found if r.doc_id is None] == [True]
    assert text_dedup.near_duplicates(nothing).count() == 0


def test_cells_stay_bounded_when_large_families_share_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(text_dedup, "CELL_SHINGLES", 1000)
    # Two families of 400 documents with 10 shingles each.
    split = spark.range(800).select("id", F.lit(0).cast("long").alias("hub"), F.lit(10).cast("long").alias("n_shingles"),
                                    F.lit(8000).cast("long").alias("total"))
    families = spark.range(800).select(F.col("id").alias("node"), (F.col("id") % 2).alias("component"))
    cells = defaultdict(set)
    for r in text_dedup._later_meetings(split, families).collect():
        cells[r.part, r.block].add(r.id)
    assert max(map(len, cells.values())) * 10 <= 3 * 1000
    met = {(a, b) for cell in cells.values() for a in cell if a % 2 == 0 for b in cell if b % 2}
    assert len(met) == 400 * 400


def test_packing_places_every_token_once(documents, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for n, text, *_ in _texts():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(n, i, at, len(ids[at:at + 256]), ids[at:at + 256].tolist())
                     for i, at in enumerate(range(0, len(ids), 256))]
    packed = sequence_packing.pack_documents(documents, path, 256).collect()
    assert sorted(map(str, expected)) == sorted(
        str((*tuple(r)[:4], np.frombuffer(bytes(r.ids), "<u4").tolist())) for r in packed)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in map(sorted, sequences.values()):
        assert [at for at, _ in places] == [sum(x for _, x in places[:i]) for i in range(len(places))]
        assert sum(x for _, x in places) <= 256
    assert sequence_packing.pack_documents(nothing, path).count() == 0


@pytest.mark.parametrize("count", [1, 40, 5000])
def test_packing_plan_is_near_the_lower_bound(count):
    draw = random.Random(count)
    counts: dict[int, int] = defaultdict(int)
    for _ in range(count):
        counts[min(2048, 1 + int(draw.lognormvariate(6.3, 0.9)))] += 1
    plan = sequence_packing.packing_plan(counts, 2048)
    used = max(sequence + end - first for _, first, end, sequence, _ in plan)
    assert sum(end - first for _, first, end, _, _ in plan) == count
    assert used <= 1 + 1.02 * sum(length * n for length, n in counts.items()) / 2048


def test_personal_data_rules_match_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = [None, "", "a@b.c_d@e.f é😀 x.@q.r", "1.2.3.4.5.6.7.8 999.1.1.1 007.0.0.1", "+49 (30) 123-4567. +1",
             "4111 1111 1111 1111 4111-1111-1111-1112", "7" * 20_000 + " 1" * 9_000, "u@v.w " * 3000, " a@b.cd"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(part) < 256 for part in value.split("."))
        if kind == "card" and 16 <= len(digits) <= 19:
            return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or kind == "phone" and 8 <= len(digits) <= 15

    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = personal_data.find_personal_data(rows).withColumn("clean", personal_data.redact(F.col("text"), F.col("spans")))
    for r in found.collect():
        expected = [(n, m.start(), m.end()) for n, (kind, pattern) in enumerate(patterns.items())
                    for m in re.finditer(pattern, texts[r.doc_id] or "") if valid(kind, m[0])]
        assert [tuple(s) for s in r.spans] == expected
        if r.doc_id == 4:
            assert r.clean == "[PHONE]. +1"


def test_span_model_adds_credentials(spark):
    draw = random.Random(5)
    rows = []
    for n in range(400):  # made-up tokens
        token = "".join(draw.choices("0123456789abcdef", k=40))
        rows.append((n, f'so token = "{token}" and' if n % 2 else f"file{n:020d}name of it"))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    spans = personal_data.find_personal_data(documents, personal_data.fit_span_model(documents)).collect()
    assert all(bool(r.spans) == bool(r.doc_id % 2) for r in spans)
    assert personal_data.fit_span_model(documents.limit(0)) is None


def test_rare_credentials_are_learnt_in_a_large_corpus(spark):
    # Made-up tokens in 16 of 80,000 documents.
    name = F.concat(F.lit("file"), F.lpad(F.col("id").cast("string"), 20, "0"), F.lit("name of it"))
    token = F.concat(F.lit('so token = "'), F.sha1(F.col("id").cast("string")), F.lit('" and'))
    documents = spark.range(80_000).select("id", F.when(F.col("id") % 5000 == 0, token).otherwise(name).alias("text"))
    found = personal_data.find_personal_data(documents, personal_data.fit_span_model(documents))
    assert {r.id for r in found.where(F.size("spans") > 0).select("id").collect()} == set(range(0, 80_000, 5000))


def test_languages_are_told_apart_on_unseen_texts(spark):
    common = {"en": "the and of with that this for you are was", "de": "der und die mit das nicht ein ist auch sich",
              "fr": "le et les des que dans pour une est avec", "es": "el los que con para una por las del como"}
    draw = random.Random(2)
    rows = [(n, " ".join(draw.choices(common[lang].split(), k=30)), lang) for n in range(400) for lang in [draw.choice("en de fr es".split())]]
    seen = spark.createDataFrame([*rows[:300], (900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string")
    predict = language_id.language_predictor(language_id.fit_language_model(seen))
    unseen = spark.createDataFrame([*rows[300:], (902, None, None), (903, "12 !?", None)], seen.schema)
    got = unseen.select("doc_id", "lang", predict("text").alias("p")).collect()
    assert all(r.p.lang_pred == (r.lang or "und") and 0 <= r.p.score <= 1 for r in got)
    empty = language_id.language_predictor(language_id.fit_language_model(seen.limit(0)))
    assert {r.p.lang_pred for r in unseen.select(empty("text").alias("p")).collect()} == {"und"}


def test_sentencepiece_ids_and_round_trip(documents, spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    original = sentencepiece.SentencePieceProcessor(model_file=path)
    spaced = spark.createDataFrame([(500, "  a   b  "), (501, " "), (502, "a  \n b ▁c")], "doc_id long, text string")
    for r in sentencepiece_codec.encode_documents(documents.select("doc_id", "text").union(spaced), path).join(
            documents.select("doc_id", "text").union(spaced), "doc_id").collect():
        ids = original.encode(r.text or "")
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == ids and r.agrees
        assert r.decoded == original.decode(ids)


def test_resampling_prefers_target_texts(spark, nothing):
    draw = random.Random(4)
    rows = [(n, " ".join(draw.choices(("good fine clear" if n % 2 else "bad junk noise").split(), k=40)), n % 2 == 1 and n < 100)
            for n in range(300)] + [(300, None, None), (301, "", False)]
    found = importance_resampling.resample(spark.createDataFrame(rows, "doc_id long, text string, wanted boolean"), "wanted", 0.5)
    kept = {r.doc_id for r in found.collect() if r.kept}
    assert len(kept) == 151 and len([n for n in kept if n % 2]) >= 149
    assert importance_resampling.resample(nothing.withColumn("wanted", F.lit(True)), "wanted", 0.5).count() == 0


def test_licences_come_from_the_text_or_the_nearest_directory(spark, nothing):
    files = spark.createDataFrame([
        (1, "LICENSE", "Released under the MIT License."), (2, "a/x.c", "int x;"), (3, "a/b/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
        (4, "a/b/c/d.c", None), (5, "a/b/y.c", "/* code */\nLICENSED under the Apache License, Version 2.0. More."),
        (6, None, "no licence text, just talk of licences and of many other things that nobody needs"), (7, "ab/z.c", "")],
        "doc_id long, path string, text string")
    got = {r.doc_id: (r.licence, r.inherited_from) for r in license_scan.scan_licences(files).collect()}
    assert got == {1: ("MIT", None), 2: ("MIT", ""), 3: ("CC-BY-NC-4.0", None), 4: ("CC-BY-NC-4.0", "a/b"),
                   5: ("Apache-2.0", None), 6: (None, None), 7: ("MIT", "")}
    assert license_scan.scan_licences(nothing.withColumn("path", F.lit("x"))).count() == 0


@pytest.mark.parametrize("scattered", [False, True])
def test_related_licences_are_told_apart(spark, scattered):
    """Notices in the wording that projects use; names and years are made up."""
    bsd = ("Copyright 2031 A. Nobody\n\nRedistribution and use in source and binary forms, with or without\nmodification, are "
           "permitted provided that the following conditions are met:\n\n1. Keep this notice.\n")
    texts = {
        "LGPL-3.0": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                    "General Public License, version 3.",
        "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\nPreamble",
        "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nPreamble",
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.", "CC-BY-4.0": "Licensed under CC BY 4.0.",
        "MPL-2.0": "Mozilla Public License Version 2.0\n==================================",
        "BSD-2-Clause": bsd.replace("without\n", "without "),
        "BSD-3-Clause": bsd.replace("without\n", "without ") + "3. Neither the name of the copyright holder nor the names of its contributors may be "
                        "used to endorse or promote products derived from this software without specific prior written permission.",
        "Apache-2.0": "// SPDX-License-Identifier: Apache-2.0\nint x;",
        "unknown": "Licensed under the Grand Imaginary License, version 9.", "unknown ": "Licensed under CC BY 3.0.",
    }
    rows = [(n, f"{n}/LICENSE" if scattered else f"src/{n}.c", text) for n, text in enumerate(texts.values())]
    rows += [(-1, "LICENSE", "Released under the MIT License.")] * 2 + [(-2, "src/plain.c", "int main;")]
    found = license_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {r.doc_id: r.licence for r in found} == {-1: "MIT", -2: "MIT", **{n: name.strip() for n, name in enumerate(texts)}}
    assert len(found) == len(rows)


def test_digest_of_no_words_is_that_of_an_empty_text(spark):
    row = repeated_passages.remove_repeated_passages(spark.createDataFrame([(1, None)], "doc_id long, text string"))
    assert row.select(F.sha2("kept_text", 256)).first()[0] == hashlib.sha256(b"").hexdigest()


def test_targets_are_bounded_and_leave_documents_whole(spark, documents):
    labels = spark.createDataFrame([(n, 1, 0) for n in range(20)] + [(3, 0, 0), (4, None, 0), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    for most, expected in ((100, 18), (5, 5)):
        marked = importance_resampling.label_targets(documents, labels, good, most)
        assert marked.count() == documents.count() and marked.where("target").count() == expected
        assert marked.where("target and doc_id in (3, 4)").count() == 0
