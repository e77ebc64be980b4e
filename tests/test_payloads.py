"""Payload maps, cell look-ups and user functions on rows made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from loomspark.functions.parsing import cut_element, json_to_map, trip_type_from_xml, xml_to_map
from loomspark.operators import cells
from loomspark.plans import batch
from loomspark.session import fresh_path


def strict_map(text):
    """The same rules with Python's JSON reader."""
    def refuse(_):
        raise ValueError

    def pairs(items):
        if any(isinstance(value, (dict, list)) for _, value in items):
            raise ValueError
        return {name: {True: "true", False: "false"}.get(value, value) if isinstance(value, bool) else value
                for name, value in items}
    try:
        value = json.loads(text, object_pairs_hook=pairs, parse_int=str, parse_float=str, parse_constant=refuse)
        return value if isinstance(value, dict) else None
    except (TypeError, ValueError):
        return None


def test_json_objects_become_maps(spark):
    texts = [None, "", "NULL", "{}", " { } ", '{"a": 1, "b": 1.50, "c": -2E+3, "d": true, "e": false, "f": null}',
             '{"a": "x", "A": " y ", "a": "last", "": ""}', r'{"a\u0062": "q\"\\\n\u00e9/\/", "ab": "twice"}', '{"a": 1} tail',
             '{"a": 1', '{"a": 01}', '{"a": [1]}', '{"a": 1,}', '["a"]', '"text"', "{'a': 1}", '{"a": "}{,:"}',
             '{"\U0001f642": "漢字 ß"}', json.dumps({"long": "x y" * 50_000}), json.dumps({f"n{i}": i for i in range(300)})]
    table = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = {r.n: r.fields for r in table.select("n", json_to_map(F.col("text")).alias("fields")).collect()}
    assert found == {n: strict_map(text) for n, text in enumerate(texts)}


def test_members_of_a_json_object_are_read_once(spark):
    plan = spark.range(1).select(json_to_map(F.col("id").cast("string")).alias("fields"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("arrays_zip(") == 1


def test_xml_payloads_are_cut_out_and_numbered(spark):
    bodies = {
        "q=<page><SEGTYPE>R</SEGTYPE><p><l>A</l></p><p><l/></p><p><l>C &amp; D</l></p></page> <page>": ("RoundTrip", {"l0": "A", "l1": "", "l2": "C & D"}),
        "<page><SEGTYPE>S</SEGTYPE></page>": ("OneWay", {}),
        "<page><SEGTYPE>S</SEGTYPE>": ("Unknown", None),
        "<page><SEGTYPE>S</page>": ("Unknown", None),
        "</page><page><x/></page>": ("Unknown", {}),
    }
    payload = cut_element(F.col("body"), "page")
    table = spark.createDataFrame([(body,) for body in bodies], "body string")
    found = table.select("body", trip_type_from_xml(payload).alias("trip"), xml_to_map(payload, {"l": "/page/p/l"}).alias("map"))
    assert {r.body: (r.trip, r.map) for r in found.collect()} == bodies


def test_cell_lookups_push_their_keys_into_the_scan(spark):
    path = fresh_path(spark, "cells")
    rows = spark.createDataFrame([(f"k{n:02d}", "f", q, str(n), 1) for n in range(20) for q in "ab"],
                                 "row_key string, family string, qualifier string, value string, version long")
    cells.export_sorted_cells(rows, path)
    stored = spark.read.parquet(path)
    for found, count, pushed in [(cells.get_row(stored, "k03"), 2, "EqualTo(row_key,k03)"),
                                 (cells.get_row(stored, "k03", "f", "a"), 1, "EqualTo(row_key,k03)"),
                                 (cells.filter_row_keys(stored, "<", "k03"), 6, "LessThan(row_key,k03)"),
                                 (cells.filter_row_keys(stored, "prefix", "k1"), 20, "StringStartsWith(row_key,k1)"),
                                 (cells.get_row(stored, "none"), 0, "EqualTo(row_key,none)")]:
        assert found.count() == count
        assert pushed in found._jdf.queryExecution().executedPlan().toString()


def test_user_function_by_name_and_on_a_column(spark):
    path = fresh_path(spark, "texts")
    texts = ["straße ŉ", None, "", "漢字 12\n", "ΐ ﬁ", "x" * 100_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    found = {r.doc_id: (r.by_sql, r.by_column) for r in batch.user_function_calls_job(spark, path).collect()}
    assert found == {n: (text and text.upper(),) * 2 if text else (text, text) for n, text in enumerate(texts)}


def test_deleting_newest_versions_takes_one_join(spark):
    schema = "row_key string, family string, qualifier string, value string, version long"
    rows = [("a", "f", "q", "old", 1), ("a", "f", "q", "new", 2), ("a", "f", "q", "newer twin", 2), ("a", "f", "r", "other", 5),
            ("b", "f", "q", "only", 1), (None, "f", "q", "no key", 1)]
    table = spark.createDataFrame(rows, schema)
    targets = table.where("qualifier = 'q' and (row_key = 'a' or row_key is null)").unionByName(
        spark.createDataFrame([("absent", "f", "q", "", 1)], schema))
    left = cells.delete_newest(table, targets).select(*cells.CELL_COLUMNS)
    assert {tuple(r) for r in left.collect()} == {rows[0], *rows[3:]}
    assert left._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
