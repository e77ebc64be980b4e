"""Site traffic reports over the raw request log: daily views, visitors, visits and windows.

A visitor is the session cookie; a visit is a run of one visitor's requests
with no gap over thirty minutes, counted on the day it starts.  Days are the
local dates written in the requests' ISO times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomspark.functions.requests import SESSION_COOKIE, iso_local_date, request_path, well_formed_requests
from loomspark.functions.text import first_value, key_value_pairs
from loomspark.operators.ranking import top_n_per_group
from loomspark.sources.files import read_as
from loomspark.sources.tables import read_table

VISIT_GAP_SECONDS = 30 * 60


def dated_requests(parsed: DataFrame) -> DataFrame:
    """Requests with a parsable ISO time: ``day``, ``event_time``, client IP and raw session cookie."""
    session = first_value(key_value_pairs(F.col("http_cookie"), ";", "="), SESSION_COOKIE)
    return parsed.filter(F.col("event_time").isNotNull()).select(
        iso_local_date(F.col("time_iso8601")).alias("day"), "event_time", "remote_addr",
        F.when(session != "", session).alias("visitor"),
    )


def visit_starts(dated: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Per day, the number of visits starting that day.

    Requests are first reduced to distinct (visitor, time, day) rows, a partial
    aggregation that collapses a crawler's bursts, before the per-visitor
    ordering that finds gaps longer than ``gap_seconds``.
    """
    moments = dated.filter(F.col("visitor").isNotNull()).groupBy("visitor", "event_time") \
        .agg(F.min("day").alias("day"))
    w = Window.partitionBy("visitor").orderBy("event_time", "day")
    prev = F.lag("event_time").over(w)
    starts = moments.withColumn(
        "_start", prev.isNull() | (F.unix_micros("event_time") - F.unix_micros(prev) > gap_seconds * 1_000_000)
    )
    return starts.filter("_start").groupBy("day").agg(F.count(F.lit(1)).alias("visits"))


def daily_traffic(parsed: DataFrame) -> DataFrame:
    """Per day: views, distinct visitors and IPs, new visitors, visits and views per visitor."""
    dated = dated_requests(parsed)
    base = dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct("visitor").alias("uv"),
        F.count_distinct(F.when(F.col("remote_addr") != "", F.col("remote_addr"))).alias("ip"),
    )
    first_days = dated.filter(F.col("visitor").isNotNull()).groupBy("visitor").agg(F.min("day").alias("day")) \
        .groupBy("day").agg(F.count(F.lit(1)).alias("new_uv"))
    out = base.join(first_days, "day", "left").join(visit_starts(dated), "day", "left")
    return out.select(
        "day", "pv", "uv", "ip",
        F.coalesce("new_uv", F.lit(0)).cast("bigint").alias("new_uv"),
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        F.when(F.col("uv") > 0, F.col("pv") / F.col("uv")).cast("double").alias("avg_pv"),
    )


def traffic_series(daily: DataFrame) -> DataFrame:
    """Daily rows as parallel arrays in day order, for charting.

    One row per day goes into a single sorted list; the number of days is
    bounded by the calendar, not by the log's size.
    """
    cols = ["pv", "uv", "ip", "new_uv", "visits"]
    rows = F.array_sort(F.collect_list(F.struct("day", *cols)))
    return daily.agg(rows.alias("_r")).select(
        F.transform("_r", lambda r: F.date_format(r["day"], "yyyy-MM-dd")).alias("days"),
        *[F.transform("_r", _field_of(c)).alias(c) for c in cols],
    )


def _field_of(name: str):
    return lambda r: r[name]


def recent_avg_views(daily: DataFrame, lo: str, hi: str, n: int = 7) -> DataFrame:
    """Average views per visitor for the newest ``n`` days strictly between ``lo`` and ``hi``."""
    inside = daily.filter((F.col("day") > F.lit(lo).cast("date")) & (F.col("day") < F.lit(hi).cast("date")))
    best = inside.orderBy(F.col("day").desc()).limit(n)
    return best.select(F.row_number().over(Window.orderBy(F.col("day").desc())).cast("int").alias("rank"),
                       "day", "avg_pv")


def approx_daily_ips(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client IPs per day (HyperLogLog++, relative standard error ``rsd``)."""
    dated = dated_requests(parsed).filter(F.col("remote_addr") != "")
    return dated.groupBy("day").agg(F.approx_count_distinct("remote_addr", rsd).alias("approx_ips"))


def link_stats_snapshots(parsed: DataFrame, ttl_seconds: int = 86400) -> DataFrame:
    """Hourly per-server request counts as JSON snapshots that expire a day after their hour ends."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    hourly = parsed.groupBy(hour.alias("hour"), "server_addr") \
        .agg(F.count(F.lit(1)).alias("requests"))
    return hourly.select(
        "hour", "server_addr", "requests",
        F.to_json(F.struct(F.col("server_addr").alias("server"), F.col("requests"))).alias("snapshot"),
        (F.col("hour") + F.make_interval(secs=F.lit(3600 + ttl_seconds))).alias("expires_at"),
    )


def live_snapshots(snapshots: DataFrame, as_of) -> DataFrame:
    """Snapshots that have not expired at ``as_of``."""
    return snapshots.filter(F.col("expires_at") > F.lit(as_of).cast("timestamp"))


def window_counts(parsed: DataFrame, size: str, key: str, slide: str | None = None) -> DataFrame:
    """Messages per (event-time window, key); sliding when ``slide`` is given."""
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return parsed.filter(F.col("event_time").isNotNull()).groupBy(w.alias("w"), key) \
        .agg(F.count(F.lit(1)).alias("hits")).select(F.col("w.start").alias("window_start"), key, "hits")


def trending_paths(parsed: DataFrame, size: str = "60 seconds", slide: str = "20 seconds", k: int = 3) -> DataFrame:
    """Top ``k`` request paths per sliding window, ties by path; rank 1..k."""
    paths = parsed.withColumn("path", request_path(F.col("request")))
    counts = window_counts(paths, size, "path", slide)
    return top_n_per_group(counts, ["window_start"], [F.col("hits").desc(), F.col("path").asc()], k, "rank") \
        .select("window_start", "rank", "path", "hits")


def merged_positions(request_log: DataFrame, query_records: DataFrame) -> DataFrame:
    """Positions of both topics in one table, duplicates kept."""
    cols = ["kafka_partition", "kafka_offset", "received_at"]
    return request_log.select(F.lit("raw").alias("topic"), *cols) \
        .unionByName(query_records.select(F.lit("query").alias("topic"), *cols))


def write_requests_json(parsed: DataFrame, path: str) -> None:
    """Parsed requests as JSON lines, one folder per (server, local day), replacing the target."""
    # The calendar day at UTC+8, computed from epoch seconds so the session time zone does not matter.
    day = F.date_from_unix_date(F.floor((F.unix_seconds("event_time") + 8 * 3600) / 86400).cast("int"))
    parsed.select("kafka_partition", "kafka_offset", "server_addr", day.alias("day"), "request") \
        .write.mode("overwrite").partitionBy("server_addr", "day").json(path)


def read_requests_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported folders back with a declared schema; folder values become columns."""
    schema = "kafka_partition int, kafka_offset bigint, request string, server_addr string, day date"
    return spark.read.schema(schema).json(path) \
        .select("kafka_partition", "kafka_offset", "server_addr", "day", "request")


# ---------------------------------------------------------------- jobs over a table folder

def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return well_formed_requests(read_table(spark, root, "request_log"))


def daily_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_traffic(_parsed(spark, root))


def traffic_series_job(spark: SparkSession, root: str) -> DataFrame:
    return traffic_series(daily_traffic(_parsed(spark, root)))


RECENT_LO, RECENT_HI = "2024-03-04", "2024-03-11"


def recent_avg_views_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_avg_views(daily_traffic(_parsed(spark, root)), RECENT_LO, RECENT_HI)


def approx_daily_ips_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_ips(_parsed(spark, root))


def link_stats_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots published with their expiry (one folder per expiry day) and read back."""
    from loomspark.session import fresh_path
    path = fresh_path(spark, "snapshots")
    snapshots = link_stats_snapshots(_parsed(spark, root))
    snapshots.withColumn("expires_day", F.to_date("expires_at")).write.partitionBy("expires_day").parquet(path)
    return read_as(snapshots, path).select("hour", "server_addr", "requests", "snapshot", "expires_at")


def ip_hits_3s_job(spark: SparkSession, root: str) -> DataFrame:
    return window_counts(_parsed(spark, root), "3 seconds", "remote_addr").select("window_start", "remote_addr", "hits")


def trending_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return trending_paths(_parsed(spark, root))


def merged_topics_job(spark: SparkSession, root: str) -> DataFrame:
    return merged_positions(read_table(spark, root, "request_log"), read_table(spark, root, "query_records"))


def request_json_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Export parsed requests as JSON folders under the checkpoint root and read them back."""
    from loomspark.session import fresh_path
    path = fresh_path(spark, "request-json")
    write_requests_json(_parsed(spark, root), path)
    return read_requests_json(spark, path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

from loomspark.plans.weblog import PARSED_REQUESTS_SQL

DAILY_TRAFFIC_SQL = "WITH " + PARSED_REQUESTS_SQL + """, dated AS (
  SELECT CAST(substr(time_iso, 1, 10) AS DATE) AS day, event_time, remote_addr,
         nullif((SELECT CASE WHEN strpos(p, '=') > 0 THEN substr(p, strpos(p, '=') + 1) END
                 FROM (SELECT list_filter(string_split(http_cookie, ';'), lambda x: trim(CASE WHEN strpos(x, '=') > 0
                        THEN substr(x, 1, strpos(x, '=') - 1) ELSE x END) = 'JSESSIONID')[1] AS p)), '') AS visitor
  FROM parsed WHERE event_time IS NOT NULL
), firsts AS (
  SELECT min(day) AS day, visitor FROM dated WHERE visitor IS NOT NULL GROUP BY visitor
), moments AS (
  SELECT visitor, event_time, min(day) AS day FROM dated WHERE visitor IS NOT NULL GROUP BY visitor, event_time
), starts AS (
  SELECT day, event_time - lag(event_time) OVER (PARTITION BY visitor ORDER BY event_time, day) AS gap FROM moments
), base AS (
  SELECT day, count(*) AS pv, count(DISTINCT visitor) AS uv, count(DISTINCT nullif(remote_addr, '')) AS ip
  FROM dated GROUP BY day
)
SELECT b.day, b.pv, b.uv, b.ip,
       coalesce((SELECT count(*) FROM firsts f WHERE f.day = b.day), 0) AS new_uv,
       coalesce((SELECT count(*) FROM starts s WHERE s.day = b.day
                 AND (s.gap IS NULL OR s.gap > INTERVAL 30 MINUTE)), 0) AS visits,
       CASE WHEN b.uv > 0 THEN b.pv / b.uv END AS avg_pv
FROM base b
"""

IP_HITS_3S_SQL = "WITH " + PARSED_REQUESTS_SQL + """
SELECT to_timestamp(floor(epoch(event_time) / 3) * 3) AS window_start, remote_addr, count(*) AS hits
FROM parsed WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

LINK_STATS_SNAPSHOTS_SQL = "WITH " + PARSED_REQUESTS_SQL + """
SELECT date_trunc('hour', received_at) AS hour, server_addr, count(*) AS requests,
       '{"server":"' || server_addr || '","requests":' || count(*) || '}' AS snapshot,
       date_trunc('hour', received_at) + INTERVAL 1 HOUR + INTERVAL 86400 SECOND AS expires_at
FROM parsed GROUP BY 1, 2
"""

MERGED_TOPICS_SQL = """
SELECT 'raw' AS topic, kafka_partition, kafka_offset, received_at FROM request_log
UNION ALL SELECT 'query', kafka_partition, kafka_offset, received_at FROM query_records
"""
