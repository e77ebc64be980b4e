"""Column expressions checked on small invented rows against plain-Python versions."""

from __future__ import annotations

import hashlib
import random
import re
import urllib.parse

import pytest
from pyspark.sql import functions as F

from loomspark.functions import requests as rq
from loomspark.functions.geo import geohash
from loomspark.functions.records import RECORD_FIELDS, decode_records, encode_record


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


# ---------------------------------------------------------------- cookies

@pytest.mark.parametrize("cookie,session,user", [
    ("JSESSIONID=abc; userId4logCookie=m1", "abc", "m1"),
    ("lang=zh;JSESSIONID=abc", "abc", None),                      # no space after ';'
    ("JSESSIONID=first; JSESSIONID=second", "first", None),       # repeated name: first wins
    ("JSESSIONID=a=b", "a=b", None),                              # '=' inside the value
    ("userId4logCookie=%u5C71%u4E2D", None, "山中"),               # %u escapes
    ("userId4logCookie=%E5%B1%B1", None, "山"),                   # URL-encoded UTF-8
    ("userId4logCookie=%zz", None, None),                         # bad escape
    ("JSESSIONID=", None, None),                                  # empty value
    ("jsessionid=abc", None, None),                               # names are case-sensitive
    ("", None, None),
])
def test_cookie_values(spark, cookie, session, user):
    assert _one(spark, cookie, lambda c: rq.cookie_value(c, "JSESSIONID")) == session
    assert _one(spark, cookie, lambda c: rq.cookie_value(c, "userId4logCookie")) == user


def test_percent_u_surrogate_pair(spark):
    # An emoji written as two %u code units decodes as one character.
    assert _one(spark, "userId4logCookie=%uD83D%uDE00x", lambda c: rq.cookie_value(c, "userId4logCookie")) == "\U0001F600x"


# ---------------------------------------------------------------- masking

_PHONE = re.compile(rq.PHONE_PATTERN)
_SENSITIVE = re.compile(rq.SENSITIVE_PATTERN)


def _mask_python(text):
    return _SENSITIVE.sub(lambda m: hashlib.md5(m.group(0).encode()).hexdigest().upper(), text)


# Made-up phone and identity numbers for the test.
MASK_CASES = [
    "mobile=13812345678&pwd=x",
    "13812345678",                      # match at offset 0
    "a15412345678b",                    # 154 is not a mobile prefix
    "x147123456789",                    # 12 digits: no match
    "id=11010519491231002X&n=1",
    "id=11010519491231002x",
    "id=110105194912310",               # 15 digits
    "id=1101051949123100",              # 16 digits: no match
    "18512345678/18612345678",
    "phone 17012345678 and 14512345678",
    "no digits here",
    "",
]


@pytest.mark.parametrize("text", MASK_CASES)
def test_masking_matches_python(spark, text):
    assert _one(spark, text, rq.mask_sensitive) == _mask_python(text)


def test_masking_random_texts(spark):
    rnd = random.Random(7)
    texts = ["".join(rnd.choice("0123456789xX&=a ") for _ in range(rnd.randint(0, 60))) for _ in range(300)]
    rows = spark.createDataFrame([(t,) for t in texts], "v string") \
        .select("v", rq.mask_sensitive(F.col("v")).alias("m")).collect()
    for r in rows:
        assert r["m"] == _mask_python(r["v"]), r["v"]


# ---------------------------------------------------------------- trips and fields

@pytest.mark.parametrize("referer,n,kind", [
    ("http://x/f?d1=2024-03-01", 1, "OneWay"),
    ("http://x/f?d1=2024-03-01&d2=2024-00-31", 2, "RoundTrip"),   # shape only
    ("http://x/f?d1=2024-03-01&d2=2024-03-02&d3=2024-03-03", 3, "Unknown"),
    ("http://x/f", 0, "Unknown"),
    ("", 0, "Unknown"),
    ("http://x/f?d1=2024-3-1&a", 0, "Unknown"),
])
def test_trip_type(spark, referer, n, kind):
    assert _one(spark, referer, rq.referer_date_values) == n
    assert _one(spark, referer, lambda c: rq.trip_type(rq.referer_date_values(c))) == kind


@pytest.mark.parametrize("ip,num", [
    ("10.0.0.1", 10 * 2 ** 24 + 1), ("255.255.255.255", 2 ** 32 - 1), ("0.0.0.0", 0),
    ("256.1.1.1", None), ("1.2.3", None), ("a.b.c.d", None), ("", None), (None, None),
])
def test_ip_to_number(spark, ip, num):
    assert _one(spark, ip, rq.ip_to_number) == num


def test_raw_line_split_and_rejects(spark):
    good = "#CS#".join(["t", "GET / HTTP/1.1", "GET", "", "", "", "10.0.0.1", "ua", "2024-03-04T16:43:28+08:00",
                        "10.200.0.1", "", " 12 "])
    rows = [(0, 1, None, good), (0, 1, None, good), (0, 2, None, good + "#CS#extra"),
            (0, 3, None, good[: good.rfind("#CS#")]), (0, 4, None, good.replace(" 12 ", "-"))]
    log = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, received_at timestamp, line string")
    parsed = rq.well_formed_requests(log).collect()
    assert [(r.kafka_offset, r.connections_active, r.request_body) for r in parsed] == [(1, 12, "")]
    assert parsed[0].event_time is not None
    rejects = {r.kafka_offset: r.reason for r in rq.malformed_requests(log).collect()}
    assert rejects == {2: "field_count", 3: "field_count", 4: "connections"}


# ---------------------------------------------------------------- processed records

def test_record_roundtrip(spark):
    values = {n: f"v{i}" for i, n in enumerate(RECORD_FIELDS)}
    values["time_iso"] = "2024-03-04T16:43:28+08:00"
    values["blacklisted"] = "TRUE"
    values["session_id"] = None
    df = spark.createDataFrame([tuple(values.values())], ", ".join(f"{n} string" for n in RECORD_FIELDS))
    encoded = df.select(F.lit(0).alias("kafka_partition"), F.lit(7).cast("bigint").alias("kafka_offset"),
                        encode_record({n: F.col(n) for n in RECORD_FIELDS}).alias("record"))
    assert "#CS#NULL#CS#" in encoded.first()["record"]
    back = decode_records(encoded, keep_payloads=True).first()
    assert back["session_id"] is None and back["blacklisted"] is True
    assert back["dep_city"] == values["dep_city"] and back["referer"] == values["referer"]
    assert back["event_time"] is not None


# ---------------------------------------------------------------- geohash

def _geohash_bisect(lat, lon, precision):
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lat_r, lon_r, out, code, nbits, even = [-90.0, 90.0], [-180.0, 180.0], [], 0, 0, True
    while len(out) < precision:
        rng, v = (lon_r, lon) if even else (lat_r, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            code, rng[0] = code * 2 + 1, mid
        else:
            code, rng[1] = code * 2, mid
        even, nbits = not even, nbits + 1
        if nbits == 5:
            out.append(alphabet[code])
            code, nbits = 0, 0
    return "".join(out)


def test_geohash_matches_bisection(spark):
    rnd = random.Random(11)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(500)] + [(0.0, 0.0), (90.0, 180.0)]
    rows = spark.createDataFrame(pts, "lat double, lon double") \
        .select("lat", "lon", geohash(F.col("lat"), F.col("lon")).alias("g")).collect()
    for r in rows:
        assert r.g == _geohash_bisect(r.lat, r.lon, 8)
    assert spark.createDataFrame([(None, 1.0)], "lat double, lon double") \
        .select(geohash(F.col("lat"), F.col("lon")).alias("g")).first().g is None


def test_url_decoding_agrees_with_python(spark):
    # Made-up form values for the test.
    for raw in ["a%20b", "a+b", "%E4%B8%AD", "plain"]:
        assert _one(spark, raw, F.try_url_decode) == urllib.parse.unquote_plus(raw)


def test_masking_leaves_numbers_only_inside_digests(spark, data_root):
    """After one pass, any number-shaped run left is part of a 32-character digest the pass wrote."""
    import os
    from loomspark.sources.tables import read_table
    parsed = rq.well_formed_requests(read_table(spark, os.path.join(data_root, "sf0.01"), "request_log"))
    cols = ("request", "request_body", "http_cookie")
    masked = parsed.select(*[rq.mask_sensitive(F.col(c)).alias(c) for c in cols]).collect()
    digests = re.compile("[0-9A-F]{32}")
    for row in masked:
        for c in cols:
            text = row[c] or ""
            spans = [m.span() for m in digests.finditer(text)]
            for m in _SENSITIVE.finditer(text):
                assert any(a <= m.start() and m.end() <= b for a, b in spans), (c, text[max(0, m.start() - 40):m.end() + 40])
    before = parsed.filter(F.col("request_body").rlike("1[3-9][0-9]{9}")).count()
    assert before > 0
