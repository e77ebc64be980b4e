"""Selection of documents that resemble a target set, by importance resampling.

Two bag-of-n-grams models over a fixed number of hash buckets, one of target texts and one of all texts,
give every document the log ratio of its probabilities.  Adding Gumbel noise and keeping the k largest
sums draws k documents without replacement, with chances in proportion to that ratio.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loomspark.llm.word_hashes import hash_windows, hash_words
from loomspark.operators.ranking import global_positions
from loomspark.sources.tables import read_table

BUCKETS = 1 << 14
BUCKET_SHIFT = np.uint64(50)
TARGETS_KEPT = 100_000


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word and every pair of neighbouring words."""
    rows, words = hash_words(texts, lower=True)
    starts, pairs = hash_windows(rows, words, 2)
    return np.concatenate([rows, rows[starts]]), (np.concatenate([words, pairs]) >> BUCKET_SHIFT).astype(np.int64)


def ngram_log_ratios(documents: DataFrame, target: str, text_col: str = "text", smoothing: float = 1.0) -> np.ndarray:
    """Log ratio of each bucket's probability in target texts to that in all texts.

    ``target`` names a boolean column.  All documents are counted; each task sends one row per bucket.
    """
    def count(batches):
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            rows, buckets = _ngrams(batch["text"])
            wanted = batch["target"].fill_null(False).to_numpy(zero_copy_only=False)
            totals[0] += np.bincount(buckets, minlength=BUCKETS)
            totals[1] += np.bincount(buckets[wanted[rows]], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "raw": totals[0], "target": totals[1]})

    counted = documents.select(F.col(text_col).alias("text"), F.col(target).alias("target")).mapInArrow(
        count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    totals = np.full((2, BUCKETS), smoothing)
    for bucket, raw, wanted in counted.collect():  # BUCKETS rows at most
        totals[:, bucket] += raw, wanted
    raw, wanted = totals / totals.sum(axis=1, keepdims=True)
    return np.log(wanted / raw)


def resample(documents: DataFrame, target: str, keep_share: float, seed: int = 1, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Draw ``keep_share`` of all documents, rounded up, by their likeness to those where ``target`` is true.

    Returns one row per input row: ``id_col``, ``log_weight`` (0 for null and empty texts), ``rank`` by the
    noisy weight, and ``kept`` for the ranks drawn.  The noise depends on the id, the text and the seed, so a draw is
    repeatable.  Rows without an id take part like others.
    """
    ratios = ngram_log_ratios(documents, target, text_col)

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        rows, buckets = _ngrams(texts)
        return pa.array(np.bincount(rows, ratios[buckets], minlength=len(texts)))

    chance = (F.pmod(F.xxhash64(id_col, text_col, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = documents.select(
        F.col(id_col), log_weight(F.col(text_col)).alias("log_weight"), (-F.log(-F.log(chance))).alias("_noise"))
    ranked = global_positions(scored, [(F.col("log_weight") + F.col("_noise")).desc(), F.col(id_col)], "rank")
    wanted = int(np.ceil(keep_share * ranked.count()))
    return ranked.select(id_col, "log_weight", "rank", (F.col("rank") <= wanted).alias("kept"))


def label_targets(documents: DataFrame, labels: DataFrame, wanted: Column, max_targets: int = TARGETS_KEPT,
                  id_col: str = "doc_id", target: str = "target") -> DataFrame:
    """Mark documents whose label rows all meet ``wanted``, at most ``max_targets`` of them, drawn by a hash of the id.

    The drawn ids are few enough to send to every task, so no text moves to meet its label.
    """
    good = labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.bool_and(F.coalesce(wanted, F.lit(False))).alias("_good"))
    drawn = good.where("_good").orderBy(F.xxhash64(id_col), id_col).limit(max_targets)
    return documents.join(F.broadcast(drawn), id_col, "left") \
        .withColumn(target, F.coalesce("_good", F.lit(False))).drop("_good")


def quality_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good and not toxic, as many as that label's share."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.groupBy("doc_id").agg(F.bool_and(F.coalesce(good, F.lit(False))).alias("good")) \
        .agg(F.avg(F.col("good").cast("double"))).first()[0]
    return resample(label_targets(documents, labels, good), "target", 1.0 if share is None else share)
