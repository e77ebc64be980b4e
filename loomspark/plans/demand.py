"""What people look for and buy on the site: searches per route, bookings per visit, ways through the pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomspark.functions.records import decode_records
from loomspark.functions.requests import malformed_requests, request_path
from loomspark.functions.rules import MatchRules
from loomspark.operators.intervals import flag_covered
from loomspark.plans import crawler, weblog
from loomspark.session import fresh_path
from loomspark.sources.files import read_as, write_and_read
from loomspark.sources.tables import read_table

VISIT_GAP_SECONDS = 1800
LOCAL_OFFSET_SECONDS = 8 * 3600


def local_day(moment: Column) -> Column:
    """Date of ``moment`` in UTC+8, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor((F.unix_seconds(moment) + LOCAL_OFFSET_SECONDS) / 86400).cast("int"))


def route_demand(records: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Searches and searching sessions per day and route, with those of blacklisted IPs counted apart.

    A record counts as a crawler's while any blacklist entry of its IP is in force.  City codes are compared without
    padding and case.
    """
    def city(name: str) -> Column:
        return F.upper(F.regexp_replace(name, r"^\s+|\s+$", "")).alias(name)

    seen = records.where("event_time is not null and remote_addr is not null").select(
        "remote_addr", "event_time", "session_id", city("dep_city"), city("arr_city"))
    flagged = flag_covered(seen, blacklist, ["remote_addr"], "event_time", "window_start", "expires_at", "crawler")
    return flagged.groupBy(local_day(F.col("event_time")).alias("day"), "dep_city", "arr_city").agg(
        F.count_if(~F.col("crawler")).alias("searches"),
        F.count_distinct(F.when(~F.col("crawler"), F.col("session_id"))).alias("sessions"),
        F.count_if("crawler").alias("crawler_searches"))


def route_demand_job(spark: SparkSession, root: str) -> DataFrame:
    records = crawler.processed_records(read_table(spark, root, "query_records"))
    return route_demand(records, crawler.build_blacklist(crawler.crawler_flow_scores_job(spark, root)))


def booking_conversion(requests: DataFrame) -> DataFrame:
    """Per day and flight type, how many sessions that searched went on to book.

    ``requests`` has ``session_id``, ``event_time``, ``flight_type`` and ``behavior``.  A session counts on the day of its
    first search; it has booked if its last booking comes at that moment or later.
    """
    placed = requests.where("session_id is not null and event_time is not null")
    sessions = placed.groupBy("session_id", "flight_type").agg(
        F.min(F.when(F.col("behavior") == "Query", F.col("event_time"))).alias("searched"),
        F.max(F.when(F.col("behavior") == "Book", F.col("event_time"))).alias("booked")).where("searched is not null")
    counts = sessions.groupBy(local_day(F.col("searched")).alias("day"), "flight_type").agg(
        F.count("*").alias("sessions"), F.count_if(F.col("booked") >= F.col("searched")).alias("booked_sessions"))
    return counts.withColumn("conversion", F.col("booked_sessions") / F.col("sessions"))


def booking_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    rules = MatchRules.load(read_table(spark, root, "match_rules"))
    return booking_conversion(weblog.with_cookie_ids(weblog.routed_requests(read_table(spark, root, "request_log"), rules)))


def blacklist_from_raw_log_job(spark: SparkSession, root: str) -> DataFrame:
    """From raw request lines to blacklist entries in one run.

    Processed search requests, malformed lines and the entries by expiry hour are written on the way.
    """
    log, match_rules = read_table(spark, root, "request_log"), read_table(spark, root, "match_rules")
    malformed_requests(log).write.parquet(fresh_path(spark, "malformed-requests"))
    records = weblog.preprocess_requests(log, match_rules, read_table(spark, root, "parse_rules"))
    searches = write_and_read(records.where("topic = 'query'").drop("topic"), fresh_path(spark, "query-records"))
    metrics = crawler.crawler_ip_metrics(decode_records(searches), MatchRules.load(match_rules))
    entries = crawler.build_blacklist(crawler.score_flows(metrics, crawler.crawler_flows_assembled_job(spark, root)))
    path = fresh_path(spark, "blacklist")
    crawler.write_hourly(entries, path, "expires_at")
    return read_as(entries, path).select(entries.columns)


def page_steps(messages: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS, block_seconds: int = 6 * 3600) -> DataFrame:
    """Every step of every visit: ``session_id``, ``from_path``, ``to_path``; null stands for outside.

    ``messages`` has ``session_id``, ``event_time``, ``kafka_partition``, ``kafka_offset`` and ``path``.  A session is
    ordered block by block, and the blocks are then linked by their first and last message, so one that never ends
    does not gather in one task.
    """
    message = F.struct("event_time", "kafka_partition", "kafka_offset", "path")
    placed = messages.select("session_id", message.alias("now"),
                             F.floor(F.unix_seconds("event_time") / block_seconds).alias("block"))
    inside = placed.withColumn("before", F.lag("now").over(Window.partitionBy("session_id", "block").orderBy("now"))) \
        .where("before is not null").select("session_id", "before", "now")
    blocks = placed.groupBy("session_id", "block").agg(F.min("now").alias("first"), F.max("now").alias("last"))
    in_turn = Window.partitionBy("session_id").orderBy("block")
    linked = blocks.withColumn("before", F.lag("last").over(in_turn)).withColumn("after", F.lead("block").over(in_turn))
    ends = linked.where("after is null").select("session_id", F.col("last").alias("before"), F.lit(None).alias("now"))
    pairs = inside.unionByName(linked.select("session_id", "before", F.col("first").alias("now"))).unionByName(ends)

    apart = F.unix_micros("now.event_time") - F.unix_micros("before.event_time") > gap_seconds * 1_000_000
    outside = F.lit(None).cast("string")
    step = F.struct(F.col("before.path").alias("from_path"), F.col("now.path").alias("to_path"))
    leave = F.struct(F.col("before.path").alias("from_path"), outside.alias("to_path"))
    enter = F.struct(outside.alias("from_path"), F.col("now.path").alias("to_path"))
    steps = F.when(apart, F.array(leave, enter)).otherwise(F.array(step))
    return pairs.select("session_id", F.explode(steps).alias("step")).select("session_id", "step.*")


def page_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """How often visitors go from one page to the next, enter the site or leave it, and how many do."""
    rules = MatchRules.load(read_table(spark, root, "match_rules"))
    requests = weblog.with_cookie_ids(weblog.unfiltered_requests(read_table(spark, root, "request_log"), rules))
    messages = requests.withColumn("path", request_path(F.col("request"))) \
        .where("session_id is not null and event_time is not null and path is not null")
    return page_steps(messages).groupBy("from_path", "to_path").agg(
        F.count("*").alias("steps"), F.count_distinct("session_id").alias("visitors"))


ROUTE_DEMAND_SQL = "WITH blacklist AS (" + crawler.CRAWLER_BLACKLIST_SQL + """), messages AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) string_split(record, '#CS#') AS f FROM query_records
), records AS (
  SELECT NULLIF(f[4], 'NULL') AS remote_addr, try_strptime(NULLIF(f[6], 'NULL'), '%Y-%m-%dT%H:%M:%S%z') AS event_time,
         upper(trim(NULLIF(f[13], 'NULL'))) AS dep_city, upper(trim(NULLIF(f[14], 'NULL'))) AS arr_city,
         NULLIF(f[15], 'NULL') AS session_id
  FROM messages WHERE len(f) = 19
), judged AS (
  SELECT *, EXISTS (SELECT 1 FROM blacklist b WHERE b.remote_addr = r.remote_addr AND b.window_start <= r.event_time
                    AND r.event_time < b.expires_at) AS crawler
  FROM records r WHERE event_time IS NOT NULL AND remote_addr IS NOT NULL
)
SELECT CAST(event_time AT TIME ZONE 'UTC' + INTERVAL 8 HOUR AS DATE) AS day, dep_city, arr_city,
       count(*) FILTER (NOT crawler) AS searches, count(DISTINCT session_id) FILTER (NOT crawler) AS sessions,
       count(*) FILTER (crawler) AS crawler_searches
FROM judged GROUP BY ALL
"""
