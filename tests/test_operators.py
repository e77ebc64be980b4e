"""Operators checked against brute-force versions on small invented tables."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from loomspark.operators import cells, keyed, ranking, relational
from loomspark.operators.range_join import range_join


def test_range_join_equals_between_join(spark):
    rnd = random.Random(3)
    ranges, start = [], 0
    for i in range(300):
        start += rnd.randint(1, 400_000)
        end = start + rnd.randint(0, 900_000)
        ranges.append((i, start, end, f"r{i}"))
        start = end + 1
    nums = [(rnd.randint(0, start + 10),) for _ in range(2000)] + [(r[1],) for r in ranges[:20]] \
        + [(r[2],) for r in ranges[:20]] + [(None,)]
    rdf = spark.createDataFrame(ranges, "range_id long, start_num long, end_num long, region string")
    ndf = spark.createDataFrame(nums, "n long")
    got = sorted(repr(tuple(r)) for r in range_join(ndf, "n", rdf, ["range_id", "region"]).collect())
    brute = {}
    for (n,) in nums:
        hit = [r for r in ranges if n is not None and r[1] <= n <= r[2]]
        brute.setdefault(n, []).append((hit[0][0], hit[0][3]) if hit else (None, None))
    expected = sorted(repr((n, rid, reg)) for (n,) in nums for rid, reg in [brute[n][0]])
    assert got == expected


def test_range_join_plan_has_no_nested_loop(spark):
    rdf = spark.createDataFrame([(1, 0, 100, "a")], "range_id long, start_num long, end_num long, region string")
    ndf = spark.createDataFrame([(5,)], "n long")
    plan = range_join(ndf, "n", rdf, ["region"])._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_global_positions_match_row_number(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "v int, id int").repartition(7)
    got = {r.id: r.pos for r in ranking.global_positions(df, [F.col("v").desc(), F.col("id")], "pos").collect()}
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert all(got[r[1]] == i + 1 for i, r in enumerate(expected))


def test_positions_within_groups(spark):
    rows = [(g, v, i) for i, (g, v) in enumerate([(i % 3 if i % 5 else None, (i * 7) % 11) for i in range(500)])]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    got = {r.id: r.pos for r in ranking.positions_within(df, ["g"], [F.col("v"), F.col("id")], "pos").collect()}
    w = Window.partitionBy("g").orderBy("v", "id")
    expected = {r.id: r.p for r in df.withColumn("p", F.row_number().over(w)).collect()}
    assert got == expected


def test_positions_within_one_large_group_use_many_tasks(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df = spark.range(20_000).select(F.lit("all").alias("g"), "id")
        ranked = ranking.positions_within(df, ["g"], [F.col("id").desc()], "pos")
        rows = ranked.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((r.id, r.pos) for r in rows) == [(i, 20_000 - i) for i in range(20_000)]
    tasks = [r.task for r in rows]
    assert max(tasks.count(task) for task in set(tasks)) < 15_000


def test_keyed_operations(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    new = spark.createDataFrame([(2, "B"), (4, "D")], "k int, v string")
    up = keyed.upsert_rows(base, new, ["k"])
    assert sorted(map(tuple, up.collect())) == [(1, "a"), (2, "B"), (3, "c"), (4, "D")]
    assert sorted(map(tuple, keyed.upsert_rows(up, new, ["k"]).collect())) == sorted(map(tuple, up.collect()))
    assert sorted(map(tuple, keyed.update_rows(base, new, ["k"]).collect())) == [(1, "a"), (2, "B"), (3, "c")]
    assert sorted(map(tuple, keyed.delete_rows(base, new, ["k"]).collect())) == [(1, "a"), (3, "c")]
    ins = sorted(map(tuple, keyed.insert_rows(base, new, ["k"]).collect()))
    assert (2, "B", "conflict") in ins and (4, "D", "inserted") in ins and (2, "b", "kept") in ins


def test_cells_latest_delete_and_page(spark):
    writes = spark.createDataFrame(
        [("r1", "f1", "name", "x", 1), ("r1", "f1", "name", "y", 2), ("r2", "f1", "name", "z", 1),
         ("r3", "f2", "seg", "s", 1)], "row_key string, family string, qualifier string, value string, version long")
    latest = {(r.row_key, r.qualifier): r.value for r in cells.latest_cells(writes).collect()}
    assert latest[("r1", "name")] == "y"
    targets = writes.filter("row_key = 'r1'")
    after = {(r.row_key, r.qualifier): r.value for r in cells.latest_cells(cells.delete_newest(writes, targets)).collect()}
    assert after[("r1", "name")] == "x"
    page2 = cells.page_rows(cells.latest_cells(writes), 2, page=2).collect()
    assert [r.row_key for r in page2] == ["r3"]
    kept = {r.row_key for r in cells.filter_rows_by_column(cells.latest_cells(writes), "f2", "seg", "other").collect()}
    assert kept == {"r1", "r2"}


def test_common_friends_brute_force(spark):
    rnd = random.Random(9)
    edges = {(rnd.randint(1, 30), rnd.randint(1, 30)) for _ in range(200)}
    edges = [(u, f) for u, f in edges if u != f]
    df = spark.createDataFrame(edges, "user long, friend long")
    got = {(r.user_a, r.user_b): list(r.common) for r in relational.common_friends(df).collect()}
    lists = {}
    for u, f in edges:
        lists.setdefault(u, set()).add(f)
    expected = {}
    for a in lists:
        for b in lists:
            if a < b and lists[a] & lists[b]:
                expected[(a, b)] = sorted(lists[a] & lists[b])
    assert got == expected


def test_word_count_drops_empty_tokens(spark):
    # Made-up text with doubled spaces and a tab that stays inside a token.
    df = spark.createDataFrame([("a  b a",), ("b\tc a",)], "text string")
    got = {r.word: r["count"] for r in relational.word_count(df, "text").collect()}
    assert got == {"a": 3, "b": 1, "b\tc": 1}


def test_global_positions_keep_every_row_of_a_large_input(spark):
    """Columns outside the sort keys and many rows: each row comes back once, ranked 1 to N."""
    count = 2_000_000
    rows = spark.range(count).select(
        (F.xxhash64("id") % 1000).alias("value"), "id", F.rand(5).alias("payload"), F.lit("x").alias("extra"))
    ranked = ranking.global_positions(rows, [F.col("value").desc(), F.col("id")], "pos")
    found = ranked.agg(F.count("*"), F.countDistinct("id"), F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(found) == (count, count, count, 1, count)


def test_inverted_index_groups_only_documents_of_several_rows(spark):
    rows = [(1, "b a  b B "), (2, "a"), (2, "a c a"), (3, None), (4, ""), (None, "x"), (None, "x y"), (5, " z")]
    found = relational.inverted_index(spark.createDataFrame(rows, "doc long, text string"), "doc", "text")
    assert {(r.word, r.doc): r.occurrences for r in found.collect()} == {
        ("a", 1): 1, ("b", 1): 2, ("B", 1): 1, ("a", 2): 3, ("c", 2): 1, ("x", None): 2, ("y", None): 1, ("z", 5): 1}
    assert found.count() == 8
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan.partition("Aggregate [word")[0]
