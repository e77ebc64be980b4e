"""Request stages checked against a plain-Python reading of the same raw log."""

from __future__ import annotations

import os
import re
import urllib.parse
from datetime import datetime

import pytest

from loomspark.plans import weblog
from loomspark.sources.tables import read_table


def _messages(spark, root):
    rows = read_table(spark, root, "request_log").select("kafka_partition", "kafka_offset", "line").collect()
    out = {}
    for r in rows:
        f = r.line.split("#CS#")
        if len(f) == 12 and re.fullmatch(r"[+-]?[0-9]+", f[11].strip(" ")):
            out[(r.kafka_partition, r.kafka_offset)] = f
    return out


def _rules(spark, root):
    return [r.asDict() for r in read_table(spark, root, "match_rules").collect()]


def _cookie(cookie, name):
    for piece in cookie.split(";"):
        k, sep, v = piece.partition("=")
        if k.strip(" ") == name:
            if not sep or v == "":
                return None
            if re.search(r"%u[0-9a-fA-F]{4}", v):
                if re.search(r"%(?!u[0-9a-fA-F]{4}|[0-9a-fA-F]{2})", v):
                    return None
                units = re.sub(r"%u([0-9a-fA-F]{4})", lambda m: chr(int(m.group(1), 16)), v)
                units = re.sub(r"%([0-9a-fA-F]{2})", lambda m: chr(int(m.group(1), 16)), units)
                return units.encode("utf-16", "surrogatepass").decode("utf-16") or None
            if re.search(r"%(?![0-9a-fA-F]{2})", v):
                return None
            try:
                return urllib.parse.unquote_plus(v, errors="strict") or None
            except UnicodeDecodeError:
                return None
    return None


@pytest.fixture(scope="module")
def tables(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    return root, _messages(spark, root), _rules(spark, root)


def test_filter_classify_route_match_python(spark, tables):
    root, msgs, rules = tables
    filters = [r["expression"] for r in rules if r["rule_set"] == "filter" and r["filter_type"] == 0]
    kept = {k: f for k, f in msgs.items() if not any(re.fullmatch(p, f[1]) for p in filters)}
    assert {(r.kafka_partition, r.kafka_offset) for r in weblog.request_filter_job(spark, root).collect()} == set(kept)
    order = [((0, 0), ("National", "Query")), ((1, 0), ("International", "Query")),
             ((0, 1), ("National", "Book")), ((1, 1), ("International", "Book"))]
    expected = {}
    for k, f in kept.items():
        label = ("Other", "Other")
        for key, lab in order:
            pats = [r["expression"] for r in rules if r["rule_set"] == "classify"
                    and (r["flight_type"], r["operation_type"]) == key]
            if any(re.fullmatch(p, f[1]) for p in pats):
                label = lab
                break
        expected[k] = label
    got = {(r.kafka_partition, r.kafka_offset): (r.flight_type, r.behavior)
           for r in weblog.request_classify_job(spark, root).collect()}
    assert got == expected
    routed = {(r.kafka_partition, r.kafka_offset): r.topic for r in weblog.request_routing_job(spark, root).collect()}
    assert routed == {k: {"Query": "query", "Book": "book"}[v[1]] for k, v in expected.items() if v[1] != "Other"}


def test_trip_cookies_blacklist_match_python(spark, tables):
    root, msgs, rules = tables
    trips = {(r.kafka_partition, r.kafka_offset): (r.date_values, r.trip_type)
             for r in weblog.request_trip_type_job(spark, root).collect()}
    for k, f in msgs.items():
        query = f[5].split("?", 1)[1] if "?" in f[5] else None
        n = 0 if query is None else sum(
            1 for p in query.split("&") if "=" in p and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", p.split("=", 1)[1]))
        assert trips[k] == (n, {1: "OneWay", 2: "RoundTrip"}.get(n, "Unknown")), f[5]
    cookies = {(r.kafka_partition, r.kafka_offset): (r.session_id, r.user_id)
               for r in weblog.request_cookie_ids_job(spark, root).collect()}
    for k, f in msgs.items():
        assert cookies[k] == (_cookie(f[10], "JSESSIONID"), _cookie(f[10], "userId4logCookie")), f[10]
    listed = {r["expression"].strip() for r in rules if r["rule_set"] == "blacklist"}
    flags = {(r.kafka_partition, r.kafka_offset): r.blacklisted
             for r in weblog.request_blacklist_flag_job(spark, root).collect()}
    assert flags == {k: f[6] in listed for k, f in msgs.items()}


def test_link_stats_match_python(spark, tables):
    root, msgs, _ = tables
    expected = {}
    for f in msgs.values():
        n, best = expected.get(f[9], (0, None))
        conn = int(f[11].strip(" "))
        try:
            t = datetime.strptime(f[8], "%Y-%m-%dT%H:%M:%S%z")
        except ValueError:
            t = None
        if t is not None and (best is None or (t, conn) > best):
            best = (t, conn)
        expected[f[9]] = (n + 1, best)
    got = {r.server_addr: (r.requests, r.latest_connections) for r in weblog.request_link_stats_job(spark, root).collect()}
    assert got == {s: (n, b[1] if b else None) for s, (n, b) in expected.items()}
