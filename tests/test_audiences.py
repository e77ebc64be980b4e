"""Audience tags, profiles and components against plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loomspark.operators.graph import connected_components
from loomspark.plans import ads
from loomspark.sources.tables import read_table


def components(edges):
    """Smallest member of each node's component, by merging sets."""
    group = {}
    for a, b in edges:
        merged = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in group.items()}


def test_components_of_chains_and_stars(spark):
    draw = random.Random(2)
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(200, 260)] + [(400, 400)]
    edges += [(draw.randrange(300, 900), draw.randrange(300, 900)) for _ in range(300)]
    draw.shuffle(edges)
    named = [(f"{a:04d}", f"{b:04d}") for a, b in edges]
    found = connected_components(spark.createDataFrame(named, "a string, b string")).collect()
    expected = {node: root for node, root in components(named).items() if sum(r == root for r in components(named).values()) > 1}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def stored_events(spark, root):
    """The copy of each event that counts, with its range, chosen row by row."""
    log, best = read_table(spark, root, "ad_log"), {}
    order = ads.copy_order(log.columns)

    def key(row):
        return [(row[c] is not None, row[c].encode() if isinstance(row[c], str) else row[c] or 0) for c in order]

    for row in log.collect():
        if row.uuid not in best or key(row) > key(best[row.uuid]):
            best[row.uuid] = row
    ranges = read_table(spark, root, "ip_ranges").collect()

    def place(ip):
        parts = (ip or "").split(".")
        if len(parts) != 4 or not all(p.isdigit() and int(p) <= 255 for p in parts):
            return None
        number = sum(int(p) << shift for p, shift in zip(parts, (24, 16, 8, 0)))
        return next((r for r in ranges if r.start_num <= number <= r.end_num), None)
    return [(row, place(row.ip)) for row in best.values()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audiences_equal_plain_python(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    codes, apps = defaultdict(set), defaultdict(set)
    for r in read_table(spark, root, "ad_dicts").collect():
        if r.line and "##" in r.line:
            name, value = (part.strip() for part in r.line.split("##", 1))
            (apps if r.dict == "app" else codes)[name].add(value)
    areas = {r.geohash: r.area for r in read_table(spark, root, "area_dim").collect()}
    events = stored_events(spark, root)
    places = spark.createDataFrame([(row.uuid, place and place.latitude, place and place.longitude) for row, place in events],
                                   "uuid string, latitude double, longitude double")
    cells = {r.uuid: r.cell for r in places.select("uuid", ads.geohash(F.col("latitude"), F.col("longitude")).alias("cell")).collect()}

    tags = {}
    for row, place in events:
        found = [("AT", row.adspacetype), ("CI", row.channelid), ("S", row.sex), ("A", row.age),
                 ("R", place and place.region), ("C", place and place.city)]
        found += [("KW", word) for word in (row.keywords or "").split(",")] + [("AN", name) for name in apps[row.appid]]
        found += [("AREA", name) for name in (areas.get(cells[row.uuid]) or "").split(",")]
        tags[row.uuid] = {prefix + str(value) for prefix, value in found if value not in (None, "")}
        for name, prefix, default in ((row.osversion, "D0001", "D00010004"), (row.networkmannername, "D0002", "D00020005"),
                                      (row.ispname, "D0003", "D00030004")):
            tags[row.uuid] |= {code for code in codes.get(name, ()) if code.startswith(prefix)} or {default}
    assert {r.uuid: set(r.tags) for r in ads.audience_tags_job(spark, root).collect()} == tags

    report = defaultdict(lambda: [0, 0, 0])
    for row, _ in events:
        for tag in tags[row.uuid]:
            report[tag][0] += 1
            report[tag][1] += row.iseffective == 1 and row.requestmode == 2
            report[tag][2] += row.iseffective == 1 and row.requestmode == 3
    assert {r.tag: [r.events, r.shows, r.clicks] for r in ads.audience_tag_report_job(spark, root).collect()} == report

    ids = {row.uuid: {f"{c}:{row[c]}" for c in ads.DEVICE_ID_COLUMNS if row[c] and row[c].strip()} for row, _ in events}
    roots = components([(uuid, "~" + name) for uuid, names in ids.items() for name in names])
    profiles = defaultdict(lambda: [0, set(), Counter()])
    for uuid in ids:
        profile = profiles[roots.get(uuid, uuid)]
        profile[0] += 1
        profile[1] |= ids[uuid]
        profile[2].update(tags[uuid])
    found = {r.profile_id: [r.events, r.ids, r.tags] for r in ads.audience_profiles_job(spark, root).collect()}
    assert found == {uuid: [n, sorted(names), dict(counts)] for uuid, (n, names, counts) in profiles.items()}
