"""Matching events to time intervals that may overlap, such as blacklist entries with an expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def merge_intervals(intervals: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Overlapping and touching intervals of each key as one; starts are included, ends are not."""
    earlier = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy(*keys).orderBy(start, end)
    apart = F.coalesce(F.col(start) > F.max(end).over(earlier), F.lit(True))
    return intervals.where(F.col(start) < F.col(end)).select(*keys, start, end).distinct() \
        .withColumn("_apart", apart.cast("int")).withColumn("_run", F.sum("_apart").over(until)) \
        .groupBy(*keys, "_run").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_run")


def flag_covered(events: DataFrame, intervals: DataFrame, keys: list[str], time: str, start: str, end: str,
                 name: str = "covered", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add whether an interval of the event's key holds its ``time``; every event comes back once.

    Intervals are merged first, so at most one can match, and cut at bucket limits.  The join is on key and bucket,
    which spreads a key with very many events over its hours.
    """
    def bucket(moment):
        return F.floor(F.unix_micros(moment) / F.lit(bucket_seconds * 1_000_000))

    last = F.floor((F.unix_micros(end) - 1) / F.lit(bucket_seconds * 1_000_000))
    spans = merge_intervals(intervals, keys, start, end).select(
        *[F.col(key).alias("_i_" + key) for key in keys], F.col(start).alias("_start"), F.col(end).alias("_end"),
        F.explode(F.sequence(bucket(F.col(start)), last)).alias("_span"))
    match = [F.col(key) == F.col("_i_" + key) for key in keys] + [
        bucket(F.col(time)) == F.col("_span"), F.col(time) >= F.col("_start"), F.col(time) < F.col("_end")]
    # Two merged intervals of a key can share a bucket, but never a moment.
    return events.join(spans, match, "left").select(*events.columns, F.col("_span").isNotNull().alias(name))
