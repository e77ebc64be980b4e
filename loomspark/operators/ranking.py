"""Ranking, top-k and ordered positions without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomspark.session import reliable_checkpoint

#: ``monotonically_increasing_id`` holds the partition number above this many bits of row number.
PARTITION_SHIFT = 33


def _order_cols(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_positions(df: DataFrame, order: list, name: str = "pos") -> DataFrame:
    """Adds the 1-based position of each row in ``order``.

    A window with no partition key would pull every row into one task.  Instead
    the rows are range-partitioned and sorted on the order keys, and each takes
    its partition and its place there in the same pass.  That result is written
    once to the shared checkpoint folder: range boundaries come from a sample and
    may differ when a plan runs again, so the partition sizes that give the
    offsets must be counted on the same copy.  ``order`` must be a total order
    for the positions to be deterministic.
    """
    keys = _order_cols(order)
    placed = reliable_checkpoint(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()))
    partition = F.shiftright("_row", PARTITION_SHIFT)
    sizes = placed.groupBy(partition.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    place = F.col("_row").bitwiseAND(F.lit((1 << PARTITION_SHIFT) - 1)) + 1
    # One row per partition, so its size is bounded by the number of tasks.
    out = placed.withColumn("_pid", partition).join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (place + F.col("_offset")).cast("bigint")).drop("_pid", "_row", "_offset")


def positions_within(df: DataFrame, group_cols: list[str], order: list, name: str = "pos") -> DataFrame:
    """1-based position of each row within its group, for groups too large for one task.

    Rows are range-partitioned and sorted by (group, order) and written once, as in :func:`global_positions`.  A
    group's rows in one partition are counted on from those in the partitions before.  These counts are joined by
    partition and group, so that no task reads the whole of a large group.
    """
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + _order_cols(order)
    placed = reliable_checkpoint(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())) \
        .withColumn("_pid", F.shiftright("_row", PARTITION_SHIFT))
    parts_before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_pid", *group_cols).agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).select(
        F.col("_pid").alias("_p"), *[F.col(c).alias("_s_" + c) for c in group_cols],
        (F.col("_first") - F.coalesce(F.sum("_n").over(parts_before), F.lit(0))).alias("_start"))
    cond = [F.col("_pid") == F.col("_p"), *[F.col(c).eqNullSafe(F.col("_s_" + c)) for c in group_cols]]
    return placed.join(starts, cond, "inner").select(
        *df.columns, (F.col("_row") - F.col("_start") + 1).cast("bigint").alias(name)
    )


def top_k(df: DataFrame, order: list, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its own
    best ``k``), so only ``k`` rows per task ever move.
    """
    best = df.orderBy(*_order_cols(order)).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*_order_cols(order))).cast("int"))


def top_n_per_group(df: DataFrame, by: list[str], order: list, n: int, name: str = "rn") -> DataFrame:
    """Rows at positions 1..n of each group; ``row_number`` with the limit pushed into the window."""
    w = Window.partitionBy(*by).orderBy(*_order_cols(order))
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= n)


def rank_within(df: DataFrame, by: list[str], order: list) -> DataFrame:
    """Adds ``rnk`` (ties share, gaps follow) and ``dense`` (no gaps) within each group."""
    w = Window.partitionBy(*by).orderBy(*_order_cols(order))
    return df.withColumn("rnk", F.rank().over(w).cast("int")).withColumn("dense", F.dense_rank().over(w).cast("int"))


def first_per_key(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """One row per key: the first in ``order``.

    ``min_by`` over a struct of the order keys is a partial aggregation, so a
    key holding a large share of the rows is reduced inside each task before
    the shuffle.
    """
    cols = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in cols])
    order_key = F.struct(*_order_cols_as_values(order))
    return df.groupBy(*key).agg(F.min_by(packed, order_key).alias("_row")).select(*key, "_row.*")


def _order_cols_as_values(order: list) -> list[Column]:
    """Order keys as plain values for struct comparison (ascending, nulls sorted last)."""
    out = []
    for c in order:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.isNull())
        out.append(col)
    return out


def latest_per_key(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """Rows at each key's largest ``order_col``; ties are all kept.

    The maximum is a partial aggregation joined back on (key, value), so a hot
    key's rows spread over many values rather than one window partition.
    """
    latest = df.groupBy(*key).agg(F.max(order_col).alias(order_col))
    return df.join(latest, [*key, order_col], "left_semi")


def rank_within_large(df: DataFrame, by: list[str], value: str, descending: bool = True) -> DataFrame:
    """``rnk`` and ``dense`` of ``value`` within each group, for groups too large for one task.

    Rows are first counted per value.  The distinct values are range-partitioned and sorted once; running sums over
    them give both ranks, ``rnk`` from the counts and ``dense`` from the values themselves.  A group that fills many
    partitions is summed in each and shifted by the totals of those before.  Nulls are one value and rank last.
    """
    keys = [*by, value]
    order = [F.col(c).asc_nulls_first() for c in by] + [
        F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()]
    counted = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    # Written once, since range boundaries come from a sample and may differ when a plan runs again.
    placed = reliable_checkpoint(
        counted.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()))
    placed = placed.withColumn("_pid", F.shiftright("_row", PARTITION_SHIFT))

    so_far = Window.partitionBy("_pid", *by).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    parts_before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_pid", *by).agg(F.sum("_n").alias("_rows"), F.count("*").alias("_values")).select(
        F.col("_pid").alias("_p"), *[F.col(c).alias("_b_" + c) for c in by],
        *[F.coalesce(F.sum(c).over(parts_before), F.lit(0)).alias(c) for c in ("_rows", "_values")])
    ranks = placed.withColumn("_above", F.coalesce(F.sum("_n").over(so_far), F.lit(0))) \
        .withColumn("_higher", F.count("*").over(so_far)) \
        .join(before, [F.col("_pid") == F.col("_p"), *[F.col(c).eqNullSafe(F.col("_b_" + c)) for c in by]]) \
        .select(*[F.col(c).alias("_k_" + c) for c in keys], (F.col("_above") + F.col("_rows") + 1).alias("rnk"),
                (F.col("_higher") + F.col("_values") + 1).alias("dense"))
    return df.join(ranks, [F.col(c).eqNullSafe(F.col("_k_" + c)) for c in keys]).select(*df.columns, "rnk", "dense")
