"""Visits, bookings and intervals against plain Python on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from loomspark.operators.intervals import flag_covered
from loomspark.operators.ranking import rank_within_large
from loomspark.plans import demand

START = dt.datetime(2024, 3, 4, 15, 30, tzinfo=dt.timezone.utc)


def test_page_steps_equal_a_walk_through_each_session(spark):
    draw = random.Random(5)
    rows, moment = [], defaultdict(int)
    for offset in range(600):
        session = draw.choice(["a", "a", "a", "b", "c"])
        moment[session] += draw.choice([0, 1, 60, 1800, 1801, 20_000])
        rows.append((session, START + dt.timedelta(seconds=moment[session]), 0, offset, draw.choice(["/", "/x", "/y"])))
    rows.append(("once", START, 0, 601, "/only"))
    expected: Counter = Counter()
    for session in {row[0] for row in rows}:
        before = None
        for _, now, _, _, path in sorted(row for row in rows if row[0] == session):
            if before and (now - before[0]).total_seconds() <= 1800:
                expected[session, before[1], path] += 1
            else:
                expected[session, None, path] += 1
                if before:
                    expected[session, before[1], None] += 1
            before = (now, path)
        expected[session, before[1], None] += 1
    messages = spark.createDataFrame(
        rows, "session_id string, event_time timestamp, kafka_partition int, kafka_offset long, path string")
    found = Counter(tuple(r) for r in demand.page_steps(messages.repartition(4)).collect())
    assert found == expected


def test_booking_conversion_counts_a_session_once(spark):
    def at(minutes):
        return START + dt.timedelta(minutes=minutes)

    rows = [("a", at(0), "National", "Query"), ("a", at(40), "National", "Query"), ("a", at(50), "National", "Book"),
            ("b", at(5), "National", "Query"), ("b", at(4), "National", "Book"), ("b", at(9), "International", "Book"),
            ("c", at(45), "National", "Query"), ("c", at(45), "National", "Book"), (None, at(0), "National", "Query"),
            ("d", None, "National", "Query")]
    table = spark.createDataFrame(rows, "session_id string, event_time timestamp, flight_type string, behavior string")
    found = {tuple(r) for r in demand.booking_conversion(table).collect()}
    assert found == {(dt.date(2024, 3, 4), "National", 2, 1, 0.5), (dt.date(2024, 3, 5), "National", 1, 1, 1.0)}


def test_overlapping_intervals_flag_each_event_once(spark):
    draw = random.Random(1)
    spans = [(draw.choice("ab"), start := draw.randrange(40_000), start + draw.choice([0, 5, 3600, 9000])) for _ in range(30)]
    events = [(n, draw.choice(["a", "b", "c", None]), draw.randrange(50_000)) for n in range(800)]
    events += [(1000 + n, key, end) for n, (key, _, end) in enumerate(spans)]
    intervals = spark.createDataFrame(spans, "ip string, s long, e long").select(
        "ip", F.timestamp_seconds("s").alias("s"), F.timestamp_seconds("e").alias("e"))
    table = spark.createDataFrame(events, "n long, ip string, t long").withColumn("t", F.timestamp_seconds("t"))
    found = {r.n: r.covered for r in flag_covered(table, intervals, ["ip"], "t", "s", "e").collect()}
    assert found == {n: any(key == ip and s <= t < e for key, s, e in spans) for n, ip, t in events}


def test_ranks_in_one_large_group_need_one_range_sort(spark):
    table = spark.range(20_000).select("id", F.when(F.col("id") % 50 > 0, 1).when(F.col("id") % 100 == 0, 2).alias("g"),
                                       F.when(F.col("id") % 7 > 0, F.pmod(F.hash("id"), F.lit(900))).alias("v"))
    rows = table.collect()
    ranked = rank_within_large(table.repartition(8), ["g"], "v")
    groups = defaultdict(list)
    for r in rows:
        groups[r.g].append(-r.v if r.v is not None else 1)
    ranks = {}
    for g, values in groups.items():
        ordered = sorted(values)
        for number, value in enumerate(ordered):
            ranks.setdefault((g, value), number + 1)
        for number, value in enumerate(sorted(set(values))):
            ranks[g, value] = (ranks[g, value], number + 1)
    found = ranked.collect()
    assert len(found) == len(rows)
    assert all((r.rnk, r.dense) == ranks[r.g, -r.v if r.v is not None else 1] for r in found)
