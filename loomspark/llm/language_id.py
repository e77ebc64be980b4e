"""Language identification in two steps: first the language family, then the language within it.

Texts are described by the frequencies of hashed byte trigrams.  Linear support vector machines tell the
families apart, and within a family one machine for each pair of languages casts a vote.  A linear
score is a sum over the text, so prediction reads whole texts once and keeps nothing per text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loomspark.llm.word_hashes import row_slices, text_bytes
from loomspark.sources.tables import read_table

FEATURES = 2048
ROWS_AT_ONCE = 500
UNKNOWN = "und"

#: Language families by ISO 639-1 code; other languages count as one family of their own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk"),
    "semitic": ("ar", "he"),
}
_FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[*range(9, 14), *range(33, 65)]] = 32  # white space, digits and ASCII punctuation separate words


def _trigrams(texts: pa.Array):
    """For slices of rows: first and last row, hashed trigram at every byte, and each row's bounds."""
    data, offsets = text_bytes(texts)
    for first, last in row_slices(offsets):
        bounds = offsets[first:last + 1] - offsets[first]
        values = _LOWER[data[offsets[first]:offsets[last]]]
        before, after = np.roll(values, 1), np.roll(values, -1)
        filled = bounds[:-1][np.diff(bounds) > 0]
        before[filled] = 32
        after[filled - 1] = 32  # the byte before a row's first is the last of the row before; -1 wraps to the end
        hashed = ((before << np.uint32(16) | values << np.uint32(8) | after) * np.uint32(2654435761)) >> np.uint32(21)
        yield first, last, hashed, bounds


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each row's values; 0 for an empty row."""
    return np.diff(np.append(0.0, np.cumsum(values, dtype=np.float64))[bounds])


def _frequencies(texts: pa.Array) -> np.ndarray:
    """One row of trigram frequencies for each text."""
    result = np.zeros((len(texts), FEATURES), np.float32)
    for first, last, hashed, bounds in _trigrams(texts):
        for row in range(last - first):
            part = hashed[bounds[row]:bounds[row + 1]]
            if len(part):
                result[first + row] = np.bincount(part, minlength=FEATURES) / len(part)
    return result


def _fit_machine(features: np.ndarray, positive: np.ndarray, steps: int = 150, penalty: float = 1e-2) -> np.ndarray:
    """Weights and, last, the bias of a linear machine with squared hinge loss, by accelerated descent."""
    target = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    inputs = np.hstack([features, np.ones((len(features), 1), np.float32)])
    direction = np.ones(inputs.shape[1], np.float32)
    for _ in range(20):  # largest curvature by power iteration
        direction = inputs.T @ (share * (inputs @ direction))
        curvature = float(np.linalg.norm(direction))
        direction /= max(curvature, 1e-12)
    rate = 1 / (2 * curvature + penalty)
    weights = ahead = np.zeros(inputs.shape[1], np.float32)
    for step in range(steps):
        lack = np.maximum(0, 1 - target * (inputs @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * inputs.T @ (share * target * lack))
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the machines: one per family, and one per pair of languages of a family."""

    families: tuple[str, ...]
    languages: tuple[tuple[str, ...], ...]
    family_weights: np.ndarray
    language_weights: tuple[np.ndarray, ...]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and confidence of each text; ``und`` and 0 without any letter."""
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        family, score = self._choose(self._margins(texts, self.family_weights))
        result = np.full(len(texts), UNKNOWN, object)
        for number, languages in enumerate(self.languages):
            rows = np.flatnonzero(letters & (family == number))
            if len(rows):
                margins = np.clip(self._margins(texts.take(pa.array(rows)), self.language_weights[number]), -1, 1)
                votes = np.zeros((len(rows), len(languages)))
                for pair, (first, second) in enumerate(combinations(range(len(languages)), 2)):
                    votes[:, first] += margins[:, pair]
                    votes[:, second] -= margins[:, pair]
                choice, sure = self._choose(votes)
                result[rows] = np.array(languages, object)[choice]
                score[rows] *= sure
        return result.tolist(), np.where(result == UNKNOWN, 0.0, score)

    @staticmethod
    def _margins(texts: pa.Array, machines: np.ndarray) -> np.ndarray:
        """Score of each text by each machine."""
        margins = np.zeros((len(texts), len(machines)))
        for first, last, hashed, bounds in _trigrams(texts):
            size = np.maximum(1, np.diff(bounds))
            for number, weights in enumerate(machines):
                margins[first:last, number] = _row_sums(weights[hashed], bounds) / size + weights[-1]
        return margins

    @staticmethod
    def _choose(support: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best class of each text, and a confidence from its lead over the second best."""
        if support.shape[1] < 2:
            return np.zeros(len(support), np.int64), np.ones(len(support))
        ordered = np.sort(support, axis=1)
        return support.argmax(axis=1), 1 / (1 + np.exp(-2 * np.clip(ordered[:, -1] - ordered[:, -2], 0, 50)))


def fit_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
                       rows_per_language: int = 600, id_col: str = "doc_id") -> LanguageModel:
    """Fit the machines on about ``rows_per_language`` whole texts of each language.

    The rows are chosen by a hash of ``id_col``, so the choice is repeatable.  Rows with a null text or label
    are left out.  Without any rows the model knows no language and answers ``und``.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    if not counts:
        return LanguageModel((), (), np.zeros((0, FEATURES + 1), np.float32), ())
    limits = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, int(1e6 * min(1, rows_per_language / n)))])
    chosen = rows.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < limits[F.col(label_col)])

    def describe(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                frequencies = [row.tobytes() for row in _frequencies(part["text"])]
                yield pa.RecordBatch.from_pydict({"label": part["label"], "features": pa.array(frequencies, pa.binary())})

    described = chosen.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).mapInArrow(
        describe, "label string, features binary").toArrow()
    labels = np.array(described["label"].to_pylist(), object)
    features = np.frombuffer(b"".join(described["features"].to_pylist()), np.float32).reshape(len(labels), FEATURES)
    scale = features.std(axis=0) + 1e-4
    middle = features.mean(axis=0)
    features = (features - middle) / scale / np.float32(np.sqrt(FEATURES))

    def machines(tasks: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """One machine for each pair of rows to tell apart: those for it, and those against it."""
        fitted = np.zeros((len(tasks), FEATURES + 1), np.float32)
        for number, (wanted, others) in enumerate(tasks):
            rows = wanted | others
            fitted[number] = _fit_machine(features[rows], wanted[rows])
        fitted[:, :-1] /= scale * np.float32(np.sqrt(FEATURES))
        fitted[:, -1] -= fitted[:, :-1] @ middle
        return fitted

    family_of = np.array([_FAMILY_OF.get(label, "other") for label in labels], object)
    families = tuple(sorted(set(family_of)))
    languages = tuple(tuple(sorted(set(labels[family_of == family]))) for family in families)
    against_rest = machines([(family_of == f, family_of != f) for f in families])
    pairs = tuple(machines([(labels == a, labels == b) for a, b in combinations(group, 2)]) for group in languages)
    return LanguageModel(families, languages, against_rest, pairs)


def language_predictor(model: LanguageModel) -> Callable[[Column], Column]:
    """A column function: text to a struct of ``lang_pred`` and ``score``."""

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [model.predict(texts.slice(first, ROWS_AT_ONCE)) for first in range(0, len(texts), ROWS_AT_ONCE)]
        languages = pa.array([language for part, _ in parts for language in part], pa.string())
        scores = pa.array(np.concatenate([np.empty(0), *[part for _, part in parts]]))
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    return predict


def is_held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents that models are not fitted on, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, fitted on the three quarters of ids that are not held out."""
    documents = read_table(spark, folder, "documents")
    predict = language_predictor(fit_language_model(documents.where(~is_held_out())))
    found = documents.select("doc_id", is_held_out().alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
