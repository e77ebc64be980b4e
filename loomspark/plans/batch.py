"""General batch jobs over order, line, customer, part, label and document tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.operators import ranking, relational
from loomspark.sources.files import read_as
from loomspark.sources.tables import read_table


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts over all documents, most frequent first, with their rank."""
    counts = relational.word_count(read_table(spark, root, "documents"), "text")
    return ranking.global_positions(counts, [F.col("count").desc(), F.col("word").asc()], "rank") \
        .select("rank", "word", "count")


def inverted_index_job(spark: SparkSession, root: str) -> DataFrame:
    return relational.inverted_index(read_table(spark, root, "documents"), "doc_id", "text") \
        .select("word", "doc_id", "occurrences")


def order_stats_job(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "orders")
    return relational.reduce_by_key(orders, ["o_custkey"], [
        F.sum("o_totalprice").alias("total"), F.max("o_totalprice").alias("max_price"),
        F.min("o_totalprice").alias("min_price"), F.count(F.lit(1)).alias("orders"),
    ])


def lineitem_totals_job(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "lineitem")
    return relational.reduce_all(lines, [
        F.count(F.lit(1)).alias("lines"), F.sum("l_quantity").alias("quantity"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
        F.max("l_extendedprice").alias("max_price"),
    ])


SEED_PRICE = 100000.0


def seeded_max_price_job(spark: SparkSession, root: str) -> DataFrame:
    return relational.seeded_max(read_table(spark, root, "orders"), ["o_custkey"], "o_totalprice",
                                 SEED_PRICE, "max_price")


TRAIL_SEED = "start"


def priority_trail_job(spark: SparkSession, root: str) -> DataFrame:
    return relational.concat_values(read_table(spark, root, "orders"), ["o_custkey"], "o_orderpriority",
                                    ["o_orderdate", "o_orderkey"], TRAIL_SEED)


def union_distinct_nations_job(spark: SparkSession, root: str) -> DataFrame:
    c = read_table(spark, root, "customer").select(F.col("c_nationkey").alias("nationkey"))
    s = read_table(spark, root, "supplier").select(F.col("s_nationkey").alias("nationkey"))
    return relational.union_distinct(c, s)


def supplier_name_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "lineitem").select("l_orderkey", "l_linenumber", "l_suppkey")
    suppliers = read_table(spark, root, "supplier").select("s_suppkey", "s_name")
    return relational.dimension_lookup(lines, suppliers, "l_suppkey", "s_suppkey") \
        .select("l_orderkey", "l_linenumber", "l_suppkey", "s_name")


def order_line_join_job(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_custkey")
    lines = read_table(spark, root, "lineitem").select("l_orderkey", "l_linenumber", "l_extendedprice")
    return relational.inner_join(orders, lines, orders["o_orderkey"] == lines["l_orderkey"]) \
        .select("o_orderkey", "o_custkey", "l_linenumber", "l_extendedprice")


def top_orders_per_priority_job(spark: SparkSession, root: str) -> DataFrame:
    """Three largest orders per priority.

    ``row_number() <= 3`` lets Spark insert a partial per-group limit before the
    shuffle, so each task sends at most three rows per priority.
    """
    orders = read_table(spark, root, "orders")
    top = ranking.top_n_per_group(orders, ["o_orderpriority"],
                                  [F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey").asc()], 3)
    return top.select("o_orderpriority", "rn", "o_orderkey", "o_totalprice")


def balance_ranks_job(spark: SparkSession, root: str) -> DataFrame:
    """Balance rank per nation with and without gaps.

    A nation holds a large share of all customers, so the ranks are computed
    with distributed positions rather than one window task per nation.
    """
    customers = read_table(spark, root, "customer").select("c_custkey", "c_nationkey", "c_acctbal")
    return ranking.rank_within_large(customers, ["c_nationkey"], "c_acctbal") \
        .select("c_custkey", "c_nationkey", "c_acctbal", F.col("rnk").cast("int").alias("rnk"),
                F.col("dense").cast("int").alias("dense"))


def rank_balances_large_job(spark: SparkSession, root: str) -> DataFrame:
    """Balance rank of every account within its nation, where one nation can hold most accounts."""
    accounts = read_table(spark, root, "account_balances").select("account_id", "nation_id", "balance")
    return ranking.rank_within_large(accounts, ["nation_id"], "balance")


RANK_BALANCES_LARGE_SQL = """
SELECT account_id, nation_id, balance,
       rank() OVER (PARTITION BY nation_id ORDER BY balance DESC NULLS LAST) AS rnk,
       dense_rank() OVER (PARTITION BY nation_id ORDER BY balance DESC NULLS LAST) AS dense
FROM account_balances
"""


def full_upper(texts: pd.Series) -> pd.Series:
    """Upper case by Unicode's full mapping, in which one letter can become two."""
    return texts.str.upper()


def user_function_calls_job(spark: SparkSession, root: str) -> DataFrame:
    """A user's own function of whole texts, called by its name in SQL and on a column."""
    relational.register_function(spark, "full_upper", full_upper)
    documents = relational.apply_function(read_table(spark, root, "documents"), full_upper, ["text"], "by_column")
    return spark.sql("SELECT doc_id, full_upper(text) AS by_sql, by_column FROM {documents}", documents=documents)


def order_line_window_stats_job(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "lineitem").select("l_orderkey", "l_linenumber", "l_extendedprice")
    return relational.window_aggregates(lines, ["l_orderkey"], [F.col("l_linenumber").asc_nulls_last()],
                                        "l_extendedprice")


def order_line_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "lineitem").select("l_orderkey", "l_linenumber", "l_extendedprice")
    return relational.window_neighbours(lines, ["l_orderkey"],
                                        [F.col("l_linenumber").asc_nulls_last(), F.col("l_extendedprice").asc_nulls_last()],
                                        "l_extendedprice")


def first_order_per_customer_job(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "orders").select("o_custkey", "o_orderkey", "o_orderdate", "o_totalprice")
    return ranking.first_per_key(orders, ["o_custkey"], ["o_orderdate", "o_orderkey"]) \
        .select("o_custkey", "o_orderkey", "o_orderdate", "o_totalprice")


def top_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import Window
    lines = read_table(spark, root, "lineitem").select("l_orderkey", "l_linenumber", "l_extendedprice")
    w = Window.partitionBy("l_orderkey").orderBy(F.col("l_extendedprice").desc_nulls_last(),
                                                 F.col("l_linenumber").asc_nulls_last())
    return lines.withColumn("rn", F.row_number().over(w).cast("int")) \
        .select("l_orderkey", "rn", "l_linenumber", "l_extendedprice", (F.col("rn") == 1).alias("is_top"))


def brand_size_sort_job(spark: SparkSession, root: str) -> DataFrame:
    """(brand, size) pairs of all parts in order, with their position; duplicates kept.

    Duplicate pairs are interchangeable, so ``p_partkey`` only makes the order
    total for the distributed numbering.
    """
    parts = read_table(spark, root, "part").select("p_partkey", "p_brand", "p_size")
    order = [F.col("p_brand").asc_nulls_last(), F.col("p_size").asc_nulls_last(), F.col("p_partkey").asc()]
    return ranking.global_positions(parts, order, "pos").select("pos", "p_brand", "p_size")


QUANTITY_THRESHOLD = 15


def quantity_split_job(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "lineitem").select("l_orderkey", "l_linenumber", "l_quantity")
    split = relational.split_by_threshold(lines, "l_quantity", QUANTITY_THRESHOLD)
    order = [F.col("l_quantity").asc_nulls_last(), F.col("l_orderkey").asc_nulls_last(),
             F.col("l_linenumber").asc_nulls_last()]
    out = ranking.positions_within(split, ["bucket"], order, "pos") \
        .select(F.col("bucket").cast("int").alias("bucket"), "pos", "l_orderkey", "l_linenumber", "l_quantity")
    from loomspark.session import fresh_path
    path = fresh_path(spark, "quantity-split")
    write_quantity_split(out, path)
    return read_as(out, path).select(out.columns)


def write_quantity_split(df: DataFrame, path: str) -> None:
    """One sorted output folder per bucket."""
    relational.write_buckets(df, path, "bucket", ["pos"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(string_split(text, ' ')) AS word FROM documents)
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, word, count(*) AS count
FROM w WHERE word != '' GROUP BY word
"""

INVERTED_INDEX_SQL = """
WITH w AS (SELECT doc_id, unnest(string_split(text, ' ')) AS word FROM documents)
SELECT word, doc_id, count(*) AS occurrences FROM w WHERE word != '' GROUP BY word, doc_id
"""

ORDER_STATS_SQL = """
SELECT o_custkey, sum(o_totalprice) AS total, max(o_totalprice) AS max_price, min(o_totalprice) AS min_price,
       count(*) AS orders FROM orders GROUP BY o_custkey
"""

LINEITEM_TOTALS_SQL = """
SELECT count(*) AS lines, sum(l_quantity) AS quantity, sum(l_extendedprice * (1 - l_discount)) AS revenue,
       max(l_extendedprice) AS max_price FROM lineitem
"""

SEEDED_MAX_PRICE_SQL = """
SELECT o_custkey, greatest(100000.0, coalesce(max(o_totalprice), 100000.0)) AS max_price FROM orders GROUP BY o_custkey
"""

PRIORITY_TRAIL_SQL = """
SELECT o_custkey, 'start' || coalesce(string_agg('|' || o_orderpriority, '' ORDER BY o_orderdate, o_orderkey)
       FILTER (WHERE o_orderpriority IS NOT NULL), '') AS trail
FROM orders GROUP BY o_custkey
"""

UNION_DISTINCT_NATIONS_SQL = """
SELECT c_nationkey AS nationkey FROM customer UNION SELECT s_nationkey FROM supplier
"""

SUPPLIER_NAME_LOOKUP_SQL = """
SELECT l_orderkey, l_linenumber, l_suppkey, s_name FROM lineitem LEFT JOIN supplier ON s_suppkey = l_suppkey
"""

ORDER_LINE_JOIN_SQL = """
SELECT o_orderkey, o_custkey, l_linenumber, l_extendedprice FROM orders JOIN lineitem ON o_orderkey = l_orderkey
"""

TOP_ORDERS_PER_PRIORITY_SQL = """
SELECT * FROM (
  SELECT o_orderpriority, row_number() OVER (PARTITION BY o_orderpriority
         ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS rn, o_orderkey, o_totalprice FROM orders)
WHERE rn <= 3
"""

BALANCE_RANKS_SQL = """
SELECT c_custkey, c_nationkey, c_acctbal,
       rank() OVER (PARTITION BY c_nationkey ORDER BY c_acctbal DESC NULLS LAST) AS rnk,
       dense_rank() OVER (PARTITION BY c_nationkey ORDER BY c_acctbal DESC NULLS LAST) AS dense
FROM customer
"""

ORDER_LINE_WINDOW_STATS_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice,
  count(l_extendedprice) OVER w AS cnt, max(l_extendedprice) OVER w AS max_amt, min(l_extendedprice) OVER w AS min_amt,
  sum(l_extendedprice) OVER w AS sum_amt, avg(l_extendedprice) OVER w AS avg_amt,
  count(l_extendedprice) OVER r AS run_cnt, sum(l_extendedprice) OVER r AS run_sum, avg(l_extendedprice) OVER r AS run_avg
FROM lineitem
WINDOW w AS (PARTITION BY l_orderkey), r AS (PARTITION BY l_orderkey ORDER BY l_linenumber)
"""

ORDER_LINE_NEIGHBOURS_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice,
  first_value(l_extendedprice) OVER f AS first_amt, last_value(l_extendedprice) OVER f AS last_amt,
  lag(l_extendedprice) OVER w AS prev_amt, lead(l_extendedprice) OVER w AS next_amt
FROM lineitem
WINDOW w AS (PARTITION BY l_orderkey ORDER BY l_linenumber, l_extendedprice NULLS LAST),
       f AS (PARTITION BY l_orderkey ORDER BY l_linenumber, l_extendedprice NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

FIRST_ORDER_PER_CUSTOMER_SQL = """
SELECT o_custkey, o_orderkey, o_orderdate, o_totalprice FROM (
  SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS LAST, o_orderkey) AS rn FROM orders)
WHERE rn = 1
"""

TOP_ORDER_LINES_SQL = """
SELECT l_orderkey, rn, l_linenumber, l_extendedprice, rn = 1 AS is_top FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY l_orderkey
         ORDER BY l_extendedprice DESC NULLS LAST, l_linenumber) AS INTEGER) AS rn FROM lineitem)
"""

BRAND_SIZE_SORT_SQL = """
SELECT row_number() OVER (ORDER BY p_brand NULLS LAST, p_size NULLS LAST, p_partkey) AS pos, p_brand, p_size FROM part
"""

QUANTITY_SPLIT_SQL = """
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY l_quantity, l_orderkey, l_linenumber) AS pos,
       l_orderkey, l_linenumber, l_quantity
FROM (SELECT *, CASE WHEN l_quantity > 15 THEN 0 ELSE 1 END AS bucket FROM lineitem)
"""


# ---------------------------------------------------------------- phone traffic, friends, reviews, files

TRAFFIC_MEASURES = ["up", "down", "total_up", "total_down"]
PHONE_PREFIXES = ["135", "136", "137", "138", "139"]


def phone_traffic_totals(records: DataFrame) -> DataFrame:
    """Per phone number, the sums of the four traffic measures."""
    return relational.reduce_by_key(records, ["phone"], [F.sum(m).cast("bigint").alias(m) for m in TRAFFIC_MEASURES])


def traffic_sorted(totals: DataFrame) -> DataFrame:
    """Totals ordered by upstream volume, largest first, ties by phone; rank is the position."""
    return ranking.global_positions(totals, [F.col("up").desc(), F.col("phone").asc()], "rank") \
        .select("rank", "phone", *TRAFFIC_MEASURES)


def traffic_by_prefix(totals: DataFrame) -> DataFrame:
    """Totals with bucket 0-4 for phones starting 135-139 and 5 for any other prefix."""
    return relational.split_by_prefix(totals, "phone", PHONE_PREFIXES).select("phone", "bucket", "up", "down")


def split_reviews(reviews: DataFrame, rating_col: str) -> DataFrame:
    """``good`` when the rating field is exactly '0', else ``bad`` (neutral and missing included)."""
    verdict = F.when(F.col(rating_col) == "0", F.lit("good")).otherwise(F.lit("bad"))
    return reviews.withColumn("verdict", verdict)


def write_reviews(reviews: DataFrame, path: str) -> None:
    """Good and bad reviews to separate folders."""
    relational.write_buckets(reviews, path, "verdict")


def count_window_sums_job(spark: SparkSession, root: str) -> DataFrame:
    """On every third event of each user, the sum of that user's last five values."""
    from loomspark.streaming.events import count_window_sums
    return count_window_sums(read_table(spark, root, "events"))


COUNT_WINDOW_SUMS_SQL = """
SELECT user_id, n, total FROM (
  SELECT user_id, n, sum(value) OVER (PARTITION BY user_id ORDER BY n ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS total
  FROM (SELECT user_id, value, row_number() OVER (PARTITION BY user_id
               ORDER BY ts NULLS LAST, event_id NULLS LAST, value NULLS LAST) AS n
        FROM events WHERE user_id IS NOT NULL))
WHERE n % 3 = 0
"""
