"""General relational operators: counts, keyed reductions, joins, windows and splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tokens(text: Column, sep: str = " ") -> Column:
    """Tokens of ``text`` split on a literal separator, empty tokens dropped, compared exactly."""
    return F.filter(F.split(text, "\\Q" + sep + "\\E", -1), lambda t: t != "")


def _exploded_tokens(df: DataFrame, text_col: str, sep: str, keep: list[str]) -> DataFrame:
    """One row per non-empty token; the empty-token filter runs after the explode, inside generated code."""
    return df.select(*keep, F.explode(F.split(F.col(text_col), "\\Q" + sep + "\\E", -1)).alias("word")) \
        .filter(F.col("word") != "")


def word_count(df: DataFrame, text_col: str, sep: str = " ") -> DataFrame:
    """Occurrences of each token across all rows (partial counts per task before the shuffle)."""
    return _exploded_tokens(df, text_col, sep, []).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _row_token_counts(df: DataFrame, doc_col: str, text_col: str, sep: str) -> DataFrame:
    """Occurrences of each token within each row: the lengths of the runs of equal tokens once they are sorted."""
    starts = F.array_compact(F.transform("_words", lambda word, i: F.when(
        (word != "") & ((i == 0) | (word != F.get("_words", i - 1))), i)))
    next_start = F.coalesce(F.get("_starts", F.col("_run") + 1), F.size("_words"))
    # An inner explode would add a filter on the size of _starts, for which each text is split and sorted again.
    return df.select(doc_col, F.sort_array(F.split(text_col, "\\Q" + sep + "\\E", -1)).alias("_words")) \
        .withColumn("_starts", starts) \
        .select(doc_col, "_words", "_starts", F.posexplode_outer("_starts").alias("_run", "_start")) \
        .filter(F.col("_start").isNotNull()) \
        .select(F.get("_words", F.col("_start")).alias("word"), doc_col,
                (next_start - F.col("_start")).cast("bigint").alias("occurrences"))


def inverted_index(df: DataFrame, doc_col: str, text_col: str, sep: str = " ") -> DataFrame:
    """Occurrences of each token in each document.

    Tokens are counted row by row, so a task holds the words of one text and not of all its documents.  Only
    documents that come in several rows are grouped, to add up their rows.
    """
    several = df.groupBy(F.col(doc_col).alias("_doc")).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    same = F.col(doc_col).eqNullSafe(F.col("_doc"))
    texts = df.select(doc_col, text_col)
    summed = _exploded_tokens(texts.join(several, same, "left_semi"), text_col, sep, [doc_col]) \
        .groupBy("word", doc_col).agg(F.count(F.lit(1)).alias("occurrences"))
    return _row_token_counts(texts.join(several, same, "left_anti"), doc_col, text_col, sep).unionByName(summed)


def reduce_all(df: DataFrame, aggs: list[Column]) -> DataFrame:
    """Whole table to one row; each task reduces its rows before one small final merge."""
    return df.agg(*aggs)


def reduce_by_key(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Grouped aggregates with map-side partial aggregation."""
    return df.groupBy(*keys).agg(*aggs)


def seeded_max(df: DataFrame, key: list[str], col: str, seed: float, name: str) -> DataFrame:
    """Per key, the largest ``col`` but never below ``seed`` (``seed`` when all are null)."""
    return df.groupBy(*key).agg(F.greatest(F.lit(seed), F.max(col)).alias(name))


def concat_values(df: DataFrame, key: list[str], col: str, order: list[str], seed: str,
                  sep: str = "|", name: str = "trail") -> DataFrame:
    """Per key, ``seed`` then the non-null values of ``col`` in ``order`` (nulls last), joined by ``sep``.

    Only a small struct per row is collected, and the sort runs per group on
    the collected array.
    """
    keys = []
    for c in order:
        keys += [F.col(c).isNull(), F.col(c)]
    packed = F.collect_list(F.when(F.col(col).isNotNull(), F.struct(*keys, F.col(col).alias("_v"))))
    ordered = F.transform(F.array_sort(packed), lambda s: s["_v"])
    return df.groupBy(*key).agg(F.array_join(F.concat(F.array(F.lit(seed)), ordered), sep).alias(name))


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union by column name, then distinct rows."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out.distinct()


def inner_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Equi-join; duplicate keys multiply and null keys never match."""
    return left.join(right, on, "inner")


def dimension_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Left join a dimension on its unique key; missing keys give nulls.

    Spark broadcasts the dimension while its size in bytes allows, and shuffles both sides beyond.
    """
    return fact.join(dim, fact[fact_key] == dim[dim_key], "left")


def window_aggregates(df: DataFrame, by: list[str], order: list[str], col: str) -> DataFrame:
    """Whole-group and running count, max, min, sum and average of ``col``.

    The running frame is the default ``RANGE`` frame, so rows tied on the order
    keys share their values.
    """
    whole = Window.partitionBy(*by)
    running = Window.partitionBy(*by).orderBy(*order)
    c = F.col(col)
    return df.select(
        "*",
        F.count(c).over(whole).alias("cnt"), F.max(c).over(whole).alias("max_amt"),
        F.min(c).over(whole).alias("min_amt"), F.sum(c).over(whole).alias("sum_amt"),
        F.avg(c).over(whole).alias("avg_amt"),
        F.count(c).over(running).alias("run_cnt"), F.sum(c).over(running).alias("run_sum"),
        F.avg(c).over(running).alias("run_avg"),
    )


def window_neighbours(df: DataFrame, by: list[str], order: list, col: str) -> DataFrame:
    """First, last, previous and next value of ``col`` within each ordered group."""
    w = Window.partitionBy(*by).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    c = F.col(col)
    return df.select(
        "*",
        F.first(c).over(whole).alias("first_amt"), F.last(c).over(whole).alias("last_amt"),
        F.lag(c).over(w).alias("prev_amt"), F.lead(c).over(w).alias("next_amt"),
    )


def split_by_threshold(df: DataFrame, col: str, threshold: float, name: str = "bucket") -> DataFrame:
    """Bucket 0 when ``col`` exceeds ``threshold``, else 1 (nulls in 1)."""
    return df.withColumn(name, F.when(F.col(col) > threshold, F.lit(0)).otherwise(F.lit(1)))


def split_by_prefix(df: DataFrame, col: str, prefixes: list[str], name: str = "bucket") -> DataFrame:
    """Bucket i for the i-th prefix ``col`` starts with; ``len(prefixes)`` for anything else."""
    bucket = F.lit(len(prefixes))
    for i, p in reversed(list(enumerate(prefixes))):
        bucket = F.when(F.col(col).startswith(p), F.lit(i)).otherwise(bucket)
    return df.withColumn(name, bucket.cast("int"))


def write_buckets(df: DataFrame, path: str, bucket_col: str, sort_cols: list | None = None,
                  fmt: str = "parquet") -> None:
    """One output folder per bucket value.

    A large bucket is written by many tasks, each a file of its own.  With ``sort_cols`` every file is
    sorted and holds a range of the bucket, so the files in the order of their names are sorted as a whole.
    """
    if sort_cols:
        out = df.repartitionByRange(bucket_col, *sort_cols).sortWithinPartitions(bucket_col, *sort_cols)
    else:
        out = df.hint("rebalance", F.col(bucket_col))
    out.write.mode("overwrite").partitionBy(bucket_col).format(fmt).save(path)


def invert_adjacency(edges: DataFrame, user: str = "user", friend: str = "friend") -> DataFrame:
    """For each friend, the sorted distinct users who list them."""
    return edges.groupBy(friend).agg(F.array_sort(F.collect_set(user)).alias("users"))


def common_friends(edges: DataFrame, user: str = "user", friend: str = "friend") -> DataFrame:
    """For each user pair a < b with a common friend, the sorted friends both list.

    Every (pair, friend) triple is part of the answer, so the self-join on
    ``friend`` produces no row that the result does not contain.  The join is an
    equi-join: adaptive execution splits the partition of a friend listed by
    very many users instead of leaving it in one task.
    """
    e = edges.select(F.col(user).alias("u"), F.col(friend).alias("f")).distinct()
    a = e.select(F.col("u").alias("user_a"), "f")
    b = e.select(F.col("u").alias("user_b"), "f")
    pairs = a.join(b, "f").filter(F.col("user_a") < F.col("user_b"))
    return pairs.groupBy("user_a", "user_b").agg(F.array_sort(F.collect_list("f")).alias("common"))


def select_where(df: DataFrame, cols: list, pred: Column | str | None = None) -> DataFrame:
    """Projection (names or expressions) after an optional filter; both reach the scan when they can."""
    out = df.filter(pred) if pred is not None else df
    return out.select(*cols)


def run_sql(spark, sql: str, **views: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return spark.sql(sql)


def distinct_rows(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Whole-row distinct, or one row per key (the first by a partial aggregation)."""
    return df.distinct() if not keys else df.dropDuplicates(keys)


def exclude_listed(df: DataFrame, listed: DataFrame, key: str, flag: str | None = None) -> DataFrame:
    """Rows whose ``key`` is not listed (with ``flag`` true when given); works for a stream against a table."""
    keys = listed.filter(F.col(flag)) if flag else listed
    return df.join(keys.select(F.col(key)).distinct(), key, "left_anti")


def secondary_sort(df: DataFrame, first: str, second: str) -> DataFrame:
    """Rows ordered by ``first`` then ``second``, duplicates kept (a distributed range sort)."""
    return df.orderBy(first, second)


def union_streams(*dfs: DataFrame) -> DataFrame:
    """Merge streams or tables with the same columns, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def access_gaps(df: DataFrame, keys: list[str], ts: str, name: str = "gap_ms") -> DataFrame:
    """Milliseconds since the previous hit of the same key, times truncated to whole seconds."""
    sec = F.unix_seconds(F.col(ts))
    w = Window.partitionBy(*keys).orderBy(sec)
    return df.withColumn(name, (sec - F.lag(sec).over(w)) * 1000)


def apply_function(df: DataFrame, fn, cols: list[str], name: str, return_type: str = "string") -> DataFrame:
    """Add ``name`` computed by a user's vectorised function of pandas Series (Arrow batches, not rows)."""
    from pyspark.sql.functions import pandas_udf
    udf = pandas_udf(fn, return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in cols]))


def register_function(spark, name: str, fn, return_type: str = "string") -> None:
    """Make a vectorised pandas function callable from SQL as ``name``."""
    from pyspark.sql.functions import pandas_udf
    spark.udf.register(name, pandas_udf(fn, return_type))
