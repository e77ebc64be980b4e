"""Inclusive range join of numbers (IPv4 addresses) to non-overlapping ranges.

Spark plans a bare ``between`` join as a nested loop.  Here each range is
exploded into the ``2^shift``-wide buckets it touches and joined on the bucket
number, then the exact ``between`` test runs on the few candidates.  The
result equals the plain theta join; the plan is an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucketed_ranges(ranges: DataFrame, start_col: str = "start_num", end_col: str = "end_num",
                    shift: int = 16) -> DataFrame:
    """One row per (range, bucket) it covers, bucket = number >> shift."""
    return ranges.filter(F.col(start_col).isNotNull() & F.col(end_col).isNotNull()).withColumn(
        "_bucket",
        F.explode(F.sequence(F.shiftright(F.col(start_col), shift), F.shiftright(F.col(end_col), shift))),
    )


def range_join(df: DataFrame, num_col: str, ranges: DataFrame, range_cols: list[str],
               start_col: str = "start_num", end_col: str = "end_num", how: str = "left",
               shift: int = 16) -> DataFrame:
    """Attach ``range_cols`` of the range holding ``df[num_col]`` (both ends inclusive).

    ``how`` is ``left`` (misses keep null range columns) or ``inner``.  Ranges
    must not overlap, so a row never multiplies.  Spark broadcasts the exploded
    range table while its size in bytes allows; a larger table is joined by
    shuffling both sides on the bucket, where adaptive execution splits a hot bucket.
    """
    exploded = bucketed_ranges(ranges, start_col, end_col, shift).select(
        "_bucket", F.col(start_col).alias("_lo"), F.col(end_col).alias("_hi"),
        *[F.col(c).alias("_r_" + c) for c in range_cols],
    )
    left = df.withColumn("_bucket", F.shiftright(F.col(num_col), shift))
    cond = (
        (left["_bucket"] == exploded["_bucket"])
        & (left[num_col] >= exploded["_lo"]) & (left[num_col] <= exploded["_hi"])
    )
    joined = left.join(exploded, cond, how)
    return joined.select(
        *[left[c] for c in df.columns],
        *[exploded["_r_" + c].alias(c) for c in range_cols],
    )
