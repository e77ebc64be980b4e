"""Versioned stream tables, live rules and database batches on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from loomspark.functions.records import RECORD_FIELDS
from loomspark.functions.rules import MatchRules
from loomspark.session import fresh_path
from loomspark.streaming import crawler, versions
from loomspark.streaming.core import file_stream

START = dt.datetime(2024, 3, 4, 8, tzinfo=dt.timezone.utc)


def test_newest_version_of_each_slot_counts(spark):
    path = fresh_path(spark, "slots")
    schema = "name string"

    def publish(batch_id, rows, touched):
        versions.publish_slots(spark.createDataFrame(rows, "name string, slot long"), path, batch_id,
                               spark.createDataFrame([(slot,) for slot in touched], "slot long"))

    def read(**options):
        return sorted(tuple(r) for r in versions.read_slots(spark, path, schema, **options).collect())

    assert read() == []
    publish(0, [("a", 1), ("b", 2)], [1, 2])
    publish(1, [("c", 2), ("d", -3)], [2, -3])
    publish(2, [], [1])
    assert read() == [("c", 2), ("d", -3)]
    assert read(before=1) == [("a", 1), ("b", 2)]
    publish(2, [("again", 1)], [1])
    assert read() == [("again", 1), ("c", 2), ("d", -3)]


def test_a_batch_adds_one_file_to_each_slot(spark):
    path = fresh_path(spark, "log")
    rows = spark.range(0, 300, numPartitions=4).selectExpr("id", "id % 3 as slot")
    assert sorted(versions.add_to_slots(rows, path, 5)) == [0, 1, 2]
    stored = versions.read_added(spark, path, [0, 1, 2], "id long")
    assert len(stored.inputFiles()) == 3
    assert sorted((r.id, r.slot, r.batch_id) for r in stored.collect()) == [(i, i % 3, 5) for i in range(300)]


def record(ip: str, second: int) -> str:
    values = {"source": "NULL", "method": "GET", "request": "GET /buy HTTP/1.1", "remote_addr": ip, "user_agent": "agent",
              "time_iso": (START + dt.timedelta(seconds=second)).strftime("%Y-%m-%dT%H:%M:%S+00:00")}
    return "#CS#".join(values.get(name, "NULL") for name in RECORD_FIELDS)


def test_indicators_sort_each_list_once_and_leave_out_odd_records(spark, monkeypatch):
    source, sink, checkpoint = (fresh_path(spark, name) for name in ("records", "metrics", "checkpoint"))
    rules = spark.createDataFrame([(1, "critical", "GET /buy.*", None, None, None)],
                                  "rule_id long, rule_set string, expression string, flight_type int, "
                                  "operation_type int, filter_type int")
    lines = [record("10.0.0.1", second) for second in (9, 2, 2, 6)] + \
        [record("10.0.0.2", 3), record("NULL", 1), record("10.0.0.1", 1).replace("2024-", "in "), "too#CS#short", None]
    rows = [(0, offset, START, line) for offset, line in enumerate(lines)]
    spark.createDataFrame(rows + rows[:2], crawler.RECORDS_SCHEMA).write.parquet(source)
    plans, write = [], crawler.write_batch

    def noted(df, *rest):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, *rest)

    monkeypatch.setattr(crawler, "write_batch", noted)
    crawler.crawler_metrics_stream(file_stream(spark, source, crawler.RECORDS_SCHEMA, 100), MatchRules.load(rules), sink,
                                   checkpoint)
    assert plans[0].count("sort_array(") == 2 and "array_sort(" not in plans[0]
    found = crawler.read_crawler_metrics(spark, sink).orderBy("remote_addr").collect()
    assert [(r.remote_addr, r.block_hits, r.ip_hits, r.critical_hits, r.min_critical_gap_ms, r.rapid_critical)
            for r in found] == [("10.0.0.1", 5, 4, 4, 0, 1), ("10.0.0.2", 5, 1, 1, -1, 0)]


def test_late_records_and_edited_flows_rescore_their_windows(spark):
    folder, source, checkpoint = (fresh_path(spark, name) for name in ("scores", "records", "checkpoint"))
    rules = spark.createDataFrame([(1, "critical", "GET /buy.*", None, None, None)],
                                  "rule_id long, rule_set string, expression string, flight_type int, "
                                  "operation_type int, filter_type int")
    threshold = {"now": 5.0}

    def flows():
        rule = (1, "ip_hits", "hits", "ip", 0, 1.0, 0.0, 10)
        return spark.createDataFrame(
            [(7, "flow", threshold["now"], [rule])],
            "flow_id long, process_name string, threshold double, rules array<struct<rule_id long, rule_name string, "
            "rule_real_name string, rule_type string, status int, arg0 double, arg1 double, score int>>")

    def send(rows):
        spark.createDataFrame([(0, offset, START, text) for offset, text in rows], crawler.RECORDS_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(source)
        crawler.crawler_scores_stream(file_stream(spark, source, crawler.RECORDS_SCHEMA), lambda: rules, flows, folder, checkpoint)
        scores = crawler.read_crawler_scores(spark, folder).collect()
        return {(r.remote_addr, int((r.window_start.replace(tzinfo=dt.timezone.utc) - START).total_seconds())):
                (r.score, r.flagged) for r in scores}

    assert send([(0, record("10.0.0.1", 1)), (1, record("10.0.0.2", 4000))]) == \
        {("10.0.0.1", 0): (0, False), ("10.0.0.2", 4000): (0, False)}
    # A copy changes nothing; a record an hour late makes two hits.
    assert send([(0, record("10.0.0.1", 1))])["10.0.0.1", 0] == (0, False)
    assert send([(2, record("10.0.0.1", 2))])["10.0.0.1", 0] == (10, True)
    assert [r.key for r in crawler.read_live_blacklist(spark, folder).collect()] == ["blacklist:10.0.0.1"]
    threshold["now"] = 50.0
    found = send([(3, record("10.0.0.1", 30)), (4, record("10.0.0.1", 31))])
    assert found["10.0.0.1", 30] == (10, False)
    assert crawler.read_live_blacklist(spark, folder).count() == 0
