"""Grouping of spelling variants: rare words that differ from a frequent one by a single edit.

One edit changes the letter counts of a word by a squared distance of at most two.  NumPy products of letter-count
blocks give these distances for many words at once, and only close pairs of nearly equal length are compared letter
by letter.  Blocks stay small without losing a pair: letters form four groups, one edit touches at most two of them,
so near words agree in the counts of two whole groups and meet under that pair's key.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from loomspark.llm.word_hashes import mix
from loomspark.session import reliable_checkpoint

WORD = "[A-Za-zÀ-ÿ]+"
CELL_WORDS = 20_000
BLOCK_ROWS = 1024
COMPARED_AT_ONCE = 1 << 22

#: Letters by how common they are, so that dealing them out in turn gives groups of equal weight.
_LETTERS = "etaoinshrdlucmfwypvbgkjqxz"
_DIMENSIONS = 32
_GROUP_PAIRS = list(combinations(range(4), 2))
_WEIGHTS = np.random.default_rng(7).integers(1, 2**63, _DIMENSIONS, dtype=np.uint64)


def text_words(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of Latin letters in every text, with A-Z in lower case: ``id_col``, ``word``."""
    lower = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select(id_col, F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))


class _Words:
    """Code points, letter counts and block keys of a column of words."""

    def __init__(self, words: pa.Array):
        text = "".join(words.to_pylist())
        self.codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        dimension = np.arange(max(256, self.codes.max(initial=0) + 1)) % (_DIMENSIONS - len(_LETTERS)) + len(_LETTERS)
        dimension[[ord(letter) for letter in _LETTERS]] = np.arange(len(_LETTERS))
        rows = np.repeat(np.arange(len(words)), self.lengths)
        self.counts = np.bincount(rows * _DIMENSIONS + dimension[self.codes], minlength=len(words) * _DIMENSIONS) \
            .reshape(-1, _DIMENSIONS)
        with np.errstate(over="ignore"):
            weighted = self.counts.astype(np.uint64) * _WEIGHTS
            groups = [weighted[:, group::4].sum(axis=1) for group in range(4)]
            self.keys = np.stack([mix(groups[a] + mix(groups[b] + np.uint64(number)))
                                  for number, (a, b) in enumerate(_GROUP_PAIRS)], axis=1)


def _close_pairs(words: _Words, rows: np.ndarray, part: np.ndarray, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``rows`` whose letter counts are at most two apart, in adjacent length blocks.

    Where two parts of a key's words meet, only pairs across them count.
    """
    rows = rows[np.argsort(words.lengths[rows], kind="stable")]
    part = part[rows]
    counts = words.counts[rows].astype(np.float64 if words.lengths[rows[-1]] > 2000 else np.float32)
    norms = np.einsum("ij,ij->i", counts, counts)
    lengths = words.lengths[rows]
    found = [np.empty((2, 0), np.int64)]
    for first in range(0, len(rows), BLOCK_ROWS):
        last = min(first + BLOCK_ROWS, len(rows))
        end = int(np.searchsorted(lengths, lengths[last - 1] + 1, side="right"))
        distance = norms[first:last, None] + norms[None, first:end] - 2 * counts[first:last] @ counts[first:end].T
        left, right = np.nonzero(distance <= 2)
        keep = (right > left) & (lengths[first + right] - lengths[first + left] <= 1)
        if across:
            keep &= part[first + left] != part[first + right]
        found.append(np.stack([first + left[keep], first + right[keep]]))
    left, right = np.concatenate(found, axis=1)
    return rows[left], rows[right]


def _one_edit_apart(words: _Words, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    result = np.zeros(len(shorter), bool)
    order = np.argsort(words.lengths[longer], kind="stable")
    first = 0
    while first < len(order):
        width = int(words.lengths[longer[order[min(first + 4096, len(order)) - 1]]])
        some = order[first:first + max(1, min(4096, COMPARED_AT_ONCE // width))]
        first += len(some)
        a, b = shorter[some], longer[some]
        size, steps = words.lengths[a], np.arange(int(words.lengths[b].max()))
        inside = steps < size[:, None]

        def agreeing(from_a: np.ndarray, from_b: np.ndarray) -> np.ndarray:
            same = inside & (words.codes[np.where(inside, from_a, 0)] == words.codes[np.where(inside, from_b, 0)])
            return np.where(same.all(axis=1), same.shape[1], np.argmin(same, axis=1))

        head = agreeing(words.starts[a][:, None] + steps, words.starts[b][:, None] + steps)
        tail = agreeing((words.starts[a] + size - 1)[:, None] - steps,
                        (words.starts[b] + words.lengths[b] - 1)[:, None] - steps)
        result[some] = head + tail >= size - (size == words.lengths[b])
    return result


def _whole_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut anew so that none parts the rows of a cell."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cell, pair = batch["cell"].to_numpy(), batch["pair"].to_numpy()
        change = np.flatnonzero((cell[1:] != cell[:-1]) | (pair[1:] != pair[:-1])) + 1
        if held and (cell[0], pair[0]) != (held[-1]["cell"][-1].as_py(), held[-1]["pair"][-1].as_py()):
            change = np.append(0, change)
        if len(change):
            last = int(change[-1])
            if whole := [b for b in (*held, batch.slice(0, last)) if b.num_rows]:
                yield pa.concat_batches(whole)
            held = []
            batch = batch.slice(last)
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def _near_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a cell: how many near ones it meets here for the first time, and the most frequent."""
    for batch in _whole_cells(batches):
        words, part = _Words(batch["word"]), batch["part"].to_numpy()
        cell, pair, number = (batch[name].to_numpy() for name in ("cell", "pair", "number"))
        across = batch["across"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((cell[1:] != cell[:-1]) | (pair[1:] != pair[:-1])) + 1
        bounds = np.concatenate([[0], cuts, [len(cell)]])
        pairs = [np.empty((2, 0), np.int64)]
        for row in np.flatnonzero(np.diff(bounds) > 1):
            left, right = _close_pairs(words, np.arange(bounds[row], bounds[row + 1]), part, across[bounds[row]])
            if number[bounds[row]]:  # an earlier key that both share has found the pair already
                before = slice(0, number[bounds[row]])
                new = ~(words.keys[left, before] == words.keys[right, before]).any(axis=1)
                left, right = left[new], right[new]
            pairs.append(np.stack([left, right]))
        left, right = np.concatenate(pairs, axis=1)
        near = _one_edit_apart(words, left, right)
        word, other = np.concatenate([left[near], right[near]]), np.concatenate([right[near], left[near]])
        n = batch["n"].to_numpy()
        rank = np.empty(len(n), np.int64)
        rank[pc.sort_indices(batch["word"].cast(pa.binary())).to_numpy()] = np.arange(len(n))
        order = np.lexsort((rank[other], -n[other], word))
        word, other = word[order], other[order]
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        yield pa.RecordBatch.from_arrays(
            [batch["word"].take(pa.array(word[firsts])), pa.array(np.diff(np.append(firsts, len(word)))),
             pa.array(-n[other[firsts]]), batch["word"].take(pa.array(other[firsts]))], ["word", "near", "order", "best"])


def near_words(vocabulary: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """Near words of each word in ``vocabulary`` (distinct ``word``, its count ``n``), for words that have any.

    Returns ``word``, ``n_near`` and ``best``, a struct of the most frequent near word's negated count and the word.
    A key with more than ``cell_words`` words is cut into parts, and every two parts meet in a cell of their own.
    """
    def key(batches):
        for batch in batches:
            keys = _Words(batch["word"]).keys.astype(np.int64)
            rows = pa.array(np.repeat(np.arange(len(keys)), len(_GROUP_PAIRS)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.tile(np.arange(len(_GROUP_PAIRS), dtype=np.int32), len(keys))),
                 batch["word"].take(rows), batch["n"].take(rows)], ["cell", "number", "word", "n"])

    keyed = vocabulary.select("word", "n").mapInArrow(key, "cell long, number int, word string, n long")
    large = keyed.groupBy("cell").agg(F.ceil(F.count("*") / cell_words).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    met = keyed.join(large, "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    meeting = F.least("part", "other") * F.col("parts").cast("long") + F.greatest("part", "other")
    across = (F.col("part") != F.col("other")).alias("across")
    cells = met.select("cell", meeting.alias("pair"), "number", "part", across, "word", "n")
    return cells.repartition("cell", "pair").sortWithinPartitions("cell", "pair") \
        .mapInArrow(_near_words, "word string, near long, order long, best string") \
        .groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("order", "best")).alias("best"))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, factor: int = 10,
                      word_col: str = "word", cell_words: int = CELL_WORDS) -> DataFrame:
    """Give each word the far more frequent word that it is probably a misspelling of.

    ``words`` has a row per occurrence; nulls and words below ``min_length`` letters or ``min_count`` occurrences take
    no part.  Returns ``word``, ``n`` (occurrences), ``n_near`` (words one edit away), ``form`` and ``form_n`` (the
    most frequent of these, the smallest of equals, if at least ``factor`` times as frequent; else null), and ``root``
    (the last word reached by following forms, the word itself if it has none).
    """
    vocabulary = reliable_checkpoint(
        words.select(F.col(word_col).alias("word")).where(F.char_length("word") >= min_length)
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    best_n = -F.col("best.order")
    found = vocabulary.join(near_words(vocabulary, cell_words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(best_n >= factor * F.col("n"), F.struct(F.col("best.best").alias("form"), best_n.alias("n"))).alias("form"))
    found = reliable_checkpoint(found.select("word", "n", "n_near", "form.form", F.col("form.n").alias("form_n")))

    # Counts grow by the factor at each step, so paths are short; each join doubles the distance covered.
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    largest = found.agg(F.max("n")).first()[0] or 1
    steps = 1
    while steps < math.log(largest, factor):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = reliable_checkpoint(
            links.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
        steps *= 2
    return found.join(links, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
