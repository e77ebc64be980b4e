"""The eight crawler indicators computed continuously from the processed query topic.

The stateful part is one update-mode aggregation per (10-second window, IP)
that keeps counts and the small sets the exact indicators need; a window's
state is dropped once the event-time watermark passes it.  Each micro-batch
turns the updated rows into indicators and appends them to a batch-id sink;
reading keeps the newest row per (window, IP) and adds the IP-block totals,
which need every IP of the window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.functions.records import decode_records
from loomspark.functions.rules import MatchRules
from loomspark.functions.requests import distinct_messages
from loomspark.plans.crawler import (
    RAPID_GAP_MS, WINDOW_SECONDS, build_blacklist, crawler_ip_metrics, expiry, score_flows, with_block_hits)
from loomspark.session import reliable_checkpoint
from loomspark.streaming.core import read_latest, run_available, write_batch
from loomspark.streaming.versions import SLOT, add_to_slots, publish_slots, read_added, read_slots

RECORDS_SCHEMA = "kafka_partition int, kafka_offset bigint, received_at timestamp, record string"
KEY = ["kafka_partition", "kafka_offset"]


def _pairs(sorted_arr: Column, step) -> Column:
    """``step(previous, current)`` for each consecutive pair of a sorted array (null for the first)."""
    return F.filter(F.transform(sorted_arr, lambda e, i: F.when(i > 0, step(F.element_at(sorted_arr, i), e))),
                    lambda x: x.isNotNull())


def indicators_from_state(df: DataFrame, gap_ms: int = RAPID_GAP_MS) -> DataFrame:
    """Indicators of updated (window, IP) rows from their aggregated sets and lists.

    The lists are sorted as columns of their own: inside :func:`_pairs` they would be sorted again for every element.
    """
    gaps = _pairs(F.col("_secs"), lambda a, b: (b - a) * 1000)
    rapid = F.size(_pairs(F.col("_by_request"), lambda a, b: F.when(
        (a["request"] == b["request"]) & ((b["sec"] - a["sec"]) * 1000 < gap_ms), F.lit(1))))
    sorted_lists = df.withColumns({"_secs": F.sort_array("crit.sec"), "_by_request": F.sort_array("crit")})
    return sorted_lists.select(
        F.col("window.start").alias("window_start"), "remote_addr", "ip_hits", "critical_hits",
        F.size("agents").cast("int").alias("agent_variety"),
        F.when(F.size("crit") < 2, F.lit(-1)).otherwise(F.array_min(gaps)).cast("bigint").alias("min_critical_gap_ms"),
        rapid.cast("bigint").alias("rapid_critical"),
        F.size("trips").cast("int").alias("distinct_trips"),
        F.size("sessions").cast("int").alias("critical_sessions"),
    )


def crawler_metrics_stream(records: DataFrame, rules: MatchRules, sink_path: str, checkpoint: str,
                           delay: str = "1 hour", window_seconds: int = WINDOW_SECONDS) -> None:
    """Run the indicator stream over everything available, resuming from ``checkpoint``."""
    # The filter stays above the watermark.  Pushed down to the raw records, it would split and parse each of them again.
    decoded = decode_records(records) \
        .withColumn("event_time", F.when(F.col("remote_addr").isNotNull(), F.col("event_time")))
    events = decoded.withWatermark("event_time", delay).filter(F.col("event_time").isNotNull()) \
        .dropDuplicatesWithinWatermark(KEY) \
        .withColumn("critical", rules.is_critical(F.col("request"))) \
        .withColumn("sec", F.unix_seconds("event_time"))
    state = events.groupBy(F.window("event_time", f"{window_seconds} seconds").alias("window"), "remote_addr").agg(
        F.count(F.lit(1)).alias("ip_hits"),
        F.count_if("critical").alias("critical_hits"),
        F.collect_set(F.struct("user_agent")).alias("agents"),
        F.collect_set(F.struct("dep_city", "arr_city")).alias("trips"),
        F.collect_set(F.when(F.col("critical"), F.struct("session_id"))).alias("sessions"),
        F.collect_list(F.when(F.col("critical"), F.struct("request", "sec"))).alias("crit"),
    )

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(indicators_from_state(df), sink_path, batch_id)

    run_available(state.writeStream.outputMode("update").foreachBatch(sink), checkpoint, "crawler-metrics")


def read_crawler_metrics(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current indicator table: newest row per (window, IP) plus the block totals."""
    latest = read_latest(spark, sink_path, ["window_start", "remote_addr"])
    return with_block_hits(latest).select(
        "window_start", "remote_addr", "block_hits", "ip_hits", "critical_hits", "agent_variety",
        "min_critical_gap_ms", "rapid_critical", "distinct_trips", "critical_sessions")


SLOT_SECONDS = 600
EVENTS_SCHEMA = ("kafka_partition int, kafka_offset bigint, event_time timestamp, remote_addr string, request string, "
                 "user_agent string, dep_city string, arr_city string, session_id string")
SCORES_SCHEMA = ("window_start timestamp, remote_addr string, flow_id bigint, score bigint, threshold double, "
                 "flagged boolean, hit_rules array<string>, expires_at timestamp")
BLACKLIST_SCHEMA = ("key string, remote_addr string, window_start timestamp, flows array<bigint>, max_score bigint, "
                    "expires_at timestamp")


def crawler_scores_stream(records: DataFrame, load_match_rules: Callable[[], DataFrame],
                          load_flows: Callable[[], DataFrame], folder: str, checkpoint: str,
                          slot_seconds: int = SLOT_SECONDS) -> None:
    """Score every IP window and keep the blacklist current, resuming from ``checkpoint``.

    Each batch adds its records to a log cut into stretches of event time, and scores the stretches it touches
    anew from all their records.  So a late record reopens its own window, however old, and a message delivered again
    counts once.  Critical pages and assembled flows are loaded for every batch; edits apply from the next one.
    ``folder`` receives the log, the scores and the blacklist.
    """
    if slot_seconds % WINDOW_SECONDS:
        raise ValueError("a slot must hold whole windows")

    def slot(moment: str) -> Column:
        return F.floor(F.unix_seconds(moment) / slot_seconds).cast("long")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        names = [part.split()[0] for part in EVENTS_SCHEMA.split(", ")]
        new = decode_records(batch).where("event_time is not null and remote_addr is not null") \
            .select(*names, slot("event_time").alias(SLOT))
        slots = add_to_slots(new, f"{folder}/events", batch_id)
        if not slots:
            return
        stored = read_added(spark, f"{folder}/events", slots, EVENTS_SCHEMA)
        events = distinct_messages(stored.where(F.col("batch_id") <= batch_id).select(*names))
        metrics = crawler_ip_metrics(events, MatchRules.load(load_match_rules()))
        scores = reliable_checkpoint(score_flows(metrics, load_flows()))
        touched = spark.createDataFrame([(s,) for s in slots], f"{SLOT} long")
        # Brought together by slot, the scores take one file for each slot and not one for every task.
        publish_slots(scores.withColumn("expires_at", F.when(F.col("flagged"), expiry()))
                      .withColumn(SLOT, slot("window_start")).repartition(SLOT), f"{folder}/scores", batch_id, touched)
        publish_slots(build_blacklist(scores).withColumn(SLOT, slot("window_start")),
                      f"{folder}/blacklist", batch_id, touched)

    run_available(records.writeStream.foreachBatch(sink), checkpoint, "crawler-scores")


def read_crawler_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The current score of every (window, IP, active flow)."""
    return read_slots(spark, f"{folder}/scores", SCORES_SCHEMA).drop(SLOT)


def read_live_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """The current blacklist entries with their expiry."""
    return read_slots(spark, f"{folder}/blacklist", BLACKLIST_SCHEMA).drop(SLOT)
