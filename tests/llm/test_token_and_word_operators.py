"""Token stores, fill-in-the-middle and spelling variants against plain Python on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomspark.llm import fill_in_middle as fim, spelling_variants as spelling, token_store
from loomspark.llm.perfect_hash import PerfectHash, fingerprints
from loomspark.llm.text_encoder import TextEncoder
from loomspark.session import fresh_path

TEXTS = ["", None, " ", "a", " lead", "trail ", "two  spaces", "a   b\n\n c\n d \n", "it's  don't, I'll. 's", "x\x01y \x02z",
         "Hi <|endoftext|> there.", "one\ntwo three\nfour", "é. É, ß! 漢字 🙂.", "12. 3, a1. ...", "a\x1c b \x85 c", "\n\n\na",
         "line\n", "<P>\nmarked\ntext", "word " * 60_000]
SCHEMA = "doc_id long, text string, shard int, hash string, n long, place long, id string"


@pytest.fixture(scope="module")
def documents(spark):
    """Ids that are null or repeated, equal rows, and extra columns named like the operators' own."""
    rows = [(number, text) for number, text in enumerate(TEXTS)]
    rows += [(None, "no id"), (None, "no id either"), (3, "a"), (3, "another"), (-5, "negative")]
    return spark.createDataFrame([(*row, 1, "x", 2, 3, "y") for row in rows], SCHEMA).repartition(3)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_tokenizers_ids(name):
    tokenizer, encoder = Tokenizer.from_file(tokenizer_path(name)), TextEncoder(tokenizer_path(name), words_kept=20)
    for texts in [TEXTS, TEXTS[::-1], [], [None]]:
        ends, ids = encoder.encode(pa.array(texts, pa.string()))
        for text, part in zip(texts, np.split(ids, ends[:-1]), strict=bool(texts)):
            assert part.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_numbers_keys_without_gaps(count):
    keys = np.random.default_rng(count).permutation(np.arange(-count, count, 2))
    hashed = PerfectHash.build(keys)
    assert sorted(hashed.numbers(keys)) == list(range(count))
    assert len(hashed.bits) <= count + 8
    assert len(np.unique(fingerprints(keys))) >= count * 0.999


def test_token_store_returns_every_document(spark, documents, monkeypatch):
    monkeypatch.setattr(token_store, "KEYS_PER_BUCKET", 5)
    store = fresh_path(spark, "store")
    token_store.write_token_store(documents, store, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    read = token_store.read_documents(spark, store, documents).orderBy("start").collect()
    place, found = 0, []
    for row in read:
        assert (row.start, row.n_tokens) == (place, len(row.ids) // 4)
        place += row.n_tokens
        found.append((row.doc_id, np.frombuffer(bytes(row.ids), "<u4").tolist()))
    expected = [(r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2])
                for r in documents.select("doc_id", "text").collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))
    assert [key for key, _ in found] == sorted((key for key, _ in found), key=lambda key: (key is not None, key or 0))
    asked = spark.createDataFrame([(4,), (4,), (999,), (-6,)], "doc_id long")
    assert [r.doc_id for r in token_store.read_documents(spark, store, asked).collect()] == [4]


def test_empty_token_store(spark, documents):
    store = fresh_path(spark, "store")
    token_store.write_token_store(documents.limit(0), store, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    assert token_store.read_documents(spark, store, documents).count() == 0


def rearranged(key, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or "<P>" in text:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), output


def test_fill_in_middle_moves_the_middle_and_restores_the_text(documents):
    def digest(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    rows = documents.select("doc_id", "text").collect()
    outputs = [tuple(r) for r in fim.fill_in_middle(documents).collect()]
    assert sorted(map(str, outputs)) == sorted(str((r.doc_id, *rearranged(*r))) for r in rows)
    checked = [tuple(r) for r in fim.check_restoration(fim.output_chunks(documents)).collect()]
    assert sorted(map(str, checked)) == sorted(
        str((r.doc_id, *(facts := rearranged(*r))[:4], digest(facts[4]), digest(r.text))) for r in rows)
    assert fim.fill_in_middle(documents.limit(0)).count() == 0
    assert {r.form for r in fim.fill_in_middle(documents, fim_share=0.0).collect()} == {"plain"}


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("cell_words", [20_000, 3])
def test_spelling_variants_equal_brute_force(spark, cell_words):
    draw = random.Random(3)
    words = {"".join(draw.choices("abàÉz", k=draw.randint(7, 9))): 0 for _ in range(150)}
    for word in [*words][:60]:
        place = draw.randrange(len(word))
        words[word[:place] + draw.choice(["", "b", "àa"]) + word[place + 1:]] = 0
    words |= {"y" * 5000: 0, "y" * 5001: 0, "short": 0}
    counts = {word: draw.choice([1, 2, 3, 30, 300, 4000]) for word in words}
    table = spark.createDataFrame([*counts.items(), (None, 50)], "word string, times int")
    occurrences = table.select("word", F.explode(F.sequence(F.lit(1), "times")).alias("n"))
    kept = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    near = {word: [other for other in kept if one_edit(word, other)] for word in kept}
    best = {word: min(others, key=lambda other: (-kept[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if kept[other] >= 10 * kept[word]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(word, n, len(near[word]), form.get(word), kept.get(form.get(word)), root(word)) for word, n in kept.items()}
    found = spelling.spelling_variants(occurrences, cell_words=cell_words).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert any(form.get(other) for other in form.values())
    assert spelling.spelling_variants(occurrences.limit(0)).count() == 0


def test_words_of_texts(spark):
    rows = spark.createDataFrame([(1, "ÉtÉ—İstanbul SS×2 don't"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.text_words(rows).collect()] == \
        [(1, word) for word in ("ÉtÉ", "stanbul", "ss×", "don", "t")]
