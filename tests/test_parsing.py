"""Search and booking extraction checked against a plain-Python extractor on the real request log."""

from __future__ import annotations

import hashlib
import json
import os
import re
import urllib.parse
import xml.etree.ElementTree as ET

import pytest

from loomspark.functions import parsing
from loomspark.plans import weblog
from loomspark.sources.tables import read_table

BAD_ESCAPE = re.compile(r"%(?![0-9a-fA-F]{2})")


def url_decode(v):
    if v is None or BAD_ESCAPE.search(v):
        return None
    try:
        return urllib.parse.unquote_plus(v, errors="strict")
    except UnicodeDecodeError:
        return None


def last_pair(text, name):
    if text is None:
        return None
    found = None
    for piece in text.split("&"):
        if "=" in piece:
            k, v = piece.split("=", 1)
            if k == name:
                found = v
        elif piece == name:
            found = None
    return found


def json_path(doc, path):
    try:
        node = json.loads(doc, parse_int=str, parse_float=str)
    except (TypeError, ValueError):
        return None
    for step in path[2:].split("."):
        if not isinstance(node, dict) or step not in node:
            return None
        node = node[step]
    if node is None:
        return None
    if isinstance(node, bool):
        return "true" if node else "false"
    if isinstance(node, (dict, list)):
        return json.dumps(node, separators=(",", ":"))
    return node


def xml_path(body, path):
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    parts = path.strip("/").split("/")
    if root.tag != parts[0]:
        return None
    node = root.find("/".join(parts[1:]))
    return None if node is None else (node.text or "")


def python_search(rule, request, body):
    out = {}
    for name in parsing.SEARCH_FIELDS:
        path = rule.paths.get(parsing.SEARCH_PATHS[name])
        if path is None:
            out[name] = None
        elif rule.is_xml:
            out[name] = xml_path(body, path)
        elif rule.is_json:
            doc = body if (rule.is_application_json or not rule.form_field) else url_decode(last_pair(body, rule.form_field))
            out[name] = json_path(doc, path) if doc is not None else None
        elif rule.is_normal_get:
            target = request.split(" ")[1] if len(request.split(" ")) > 1 else ""
            query = target.split("?", 1)[1] if "?" in target else None
            out[name] = url_decode(last_pair(query, path))
        else:
            out[name] = url_decode(last_pair(body, path))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_search_fields_match_python(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    rules = {r.rule_id: r for r in parsing.load_parse_rules(read_table(spark, root, "parse_rules"))}
    staged, _ = weblog._routed_with_rule(spark, root)
    staged = staged.filter("behavior = 'Query' AND rule_id IS NOT NULL")
    got = {(r.kafka_partition, r.kafka_offset): r for r in weblog.search_fields_job(spark, root).collect()}
    rows = staged.select("kafka_partition", "kafka_offset", "rule_id", "request", "request_body").collect()
    assert len(rows) == len(got)
    mismatches = []
    for r in rows:
        expected = python_search(rules[r.rule_id], r.request, r.request_body)
        actual = got[(r.kafka_partition, r.kafka_offset)].asDict()
        if any(expected[k] != actual[k] for k in expected):
            mismatches.append((r.rule_id, r.request_body[:120], expected, actual))
    assert not mismatches, mismatches[:3]


def test_booking_digests_and_names(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = weblog.booking_fields_job(spark, root).collect()
    assert rows
    for r in rows:
        for card in r.id_cards or []:
            assert re.fullmatch(r"[0-9A-F]{32}", card)
        if r.contact_phone is not None:
            assert re.fullmatch(r"[0-9A-F]{32}", r.contact_phone)
        if r.passenger_names is not None and r.passenger_types is not None:
            assert len(r.passenger_names) >= 1


def test_digest_is_upper_md5(spark):
    from pyspark.sql import functions as F
    from loomspark.functions.text import upper_md5
    got = spark.createDataFrame([("13812345678",)], "v string").select(upper_md5(F.col("v")).alias("d")).first().d
    assert got == hashlib.md5(b"13812345678").hexdigest().upper()
