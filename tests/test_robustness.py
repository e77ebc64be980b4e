"""Inputs that once lost rows or ended a job.  All rows and bodies here are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from loomspark.functions.parsing import xml_ok, xml_texts
from loomspark.functions.rules import MatchRules
from loomspark.operators.relational import write_buckets
from loomspark.plans import ads
from loomspark.sources.files import compact_small_files, read_as, read_packed_files, read_whole_files
from loomspark.sources.tables import read_table


def test_twenty_thousand_listed_addresses(spark):
    rules = spark.range(20_000).select(
        F.col("id").alias("rule_id"), F.lit("blacklist").alias("rule_set"),
        F.concat(F.lit(" 10.0."), (F.col("id") / 200).cast("int"), F.lit("."), F.col("id") % 200).alias("expression"),
        *[F.lit(None).cast("int").alias(c) for c in ("flight_type", "operation_type", "filter_type")])
    seen = spark.createDataFrame([("10.0.99.199",), ("10.0.1.201",), (None,)], "remote_addr string")
    flags = {r.remote_addr: r.blacklisted for r in MatchRules.load(rules).flag_blacklisted(seen).collect()}
    assert flags == {"10.0.99.199": True, "10.0.1.201": False, None: False}


def test_empty_files_are_records(spark, tmp_path):
    (tmp_path / "full").write_bytes(b"x")
    (tmp_path / "empty").write_bytes(b"")
    assert sorted(r["size"] for r in read_whole_files(spark, str(tmp_path)).collect()) == [0, 1]


def test_reading_back_a_job_that_wrote_nothing(spark, tmp_path):
    written = spark.createDataFrame([], "day string, n int")
    written.write.partitionBy("day").parquet(str(tmp_path / "none"))
    back = read_as(written, str(tmp_path / "none"))
    assert back.columns == ["n", "day"] or back.columns == ["day", "n"]
    assert back.count() == 0


def test_ad_reports_without_any_event(spark, data_root, tmp_path):
    for name in ("ad_log", "ip_ranges"):
        table = read_table(spark, f"{data_root}/sf0.001", name)
        (table.limit(0) if name == "ad_log" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (ads.ad_region_report_job, ads.ad_funnel_report_job, ads.daily_ad_reports_job):
        report = job(spark, str(tmp_path))
        assert {"region", "city"} < set(report.columns) and report.count() == 0


def test_a_large_bucket_is_written_by_several_tasks_in_order(spark, tmp_path):
    rows = spark.range(200_000).select((F.col("id") % 10 == 0).cast("int").alias("bucket"), F.hash("id").alias("key"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_buckets(rows, str(tmp_path / "split"), "bucket", ["key"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted((tmp_path / "split" / "bucket=0").glob("*.parquet"))
    keys = [row.key for file in files for row in spark.read.parquet(str(file)).collect()]
    assert len(files) > 1 and len(keys) == 180_000 and keys == sorted(keys)
    write_buckets(rows, str(tmp_path / "unsorted"), "bucket")
    assert read_as(rows, str(tmp_path / "unsorted")).groupBy("bucket").count().orderBy("bucket").collect() == [
        (0, 180_000), (1, 20_000)]


def test_xml_with_anything_beside_its_root_is_unparsable(spark):
    good = '<?xml version="1.0"?>\n<page><p><n>Ann</n></p><p><n/></p><p><n></n></p><p><n>Bo</n></p></page>\n'
    bodies = [good, "<page/><page/>", "<page></page> text </page>", "<page></page> text", "<page><n></page>", "", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "id int, body string").repartition(2)
    body = F.col("body")
    got = {r.id: r.names for r in rows.select("id", xml_texts(body, "/page/p/n", xml_ok(body)).alias("names")).collect()}
    assert got == {0: ["Ann", "", "", "Bo"], **{n: None for n in range(1, 7)}}


def test_small_files_are_packed_by_several_tasks(spark, tmp_path):
    source = tmp_path / "many files"
    source.mkdir()
    contents = {f"file {i}+é%20.txt": b"" if i % 50 == 0 else b"\xff%d" % i for i in range(150)}
    for name, content in contents.items():
        (source / name).write_bytes(content)
    assert read_whole_files(spark, str(source)).rdd.getNumPartitions() > 3
    compact_small_files(spark, str(source), str(tmp_path / "packed"), relative_to=str(source))
    packed = read_packed_files(spark, str(tmp_path / "packed")).collect()
    assert len(packed) == 150 and {r.path: bytes(r.content) for r in packed} == contents
    assert all(r.size == len(r.content) for r in packed)
    assert len(list((tmp_path / "packed").glob("part-*"))) < 5
