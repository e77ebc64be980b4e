"""Ad-exchange jobs: ETL with geo enrichment, daily reports, area dimension and audience tags.

The stored ad table holds one row per event ``uuid`` enriched with the region,
city and coordinates of the IP range holding the event's IP.  Reports group it
by region and city; the area dimension maps geohash cells to business-area
names taken from stored geocoder replies; audience tags turn each event into a
map of tags for targeting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.functions.geo import geohash
from loomspark.functions.requests import ip_to_number
from loomspark.operators.keyed import upsert_rows
from loomspark.operators.graph import connected_components
from loomspark.operators.range_join import range_join
from loomspark.session import reliable_checkpoint
from loomspark.sources.files import read_as, write_and_read
from loomspark.sources.tables import read_table

GEO_COLUMNS = ["region", "city", "longitude", "latitude"]

# Columns of the delivered ad log, in delivery order; the stored table appends the four geo columns.
AD_LOG_COLUMNS = ["uuid", "sessionid", "sdkversion", "adplatformkey", "requestdate", "ip", "appid",
    "appname", "device", "osversion", "density", "ispname", "networkmannername", "adspacetypename",
    "district", "cur", "imei", "mac", "idfa", "openudid", "androidid", "rtbprovince", "rtbcity",
    "rtbdistrict", "rtbstreet", "storeurl", "realip", "imeimd5", "macmd5", "idfamd5", "openudidmd5",
    "androididmd5", "imeisha1", "macsha1", "idfasha1", "openudidsha1", "androididsha1", "uuidunknow",
    "userid", "reqdate", "title", "keywords", "tagid", "callbackdate", "channelid", "email", "tel", "age",
    "sex", "advertisersid", "adorderid", "adcreativeid", "adplatformproviderid", "putinmodeltype",
    "requestmode", "client", "pw", "ph", "ispid", "networkmannerid", "iseffective", "isbilling",
    "adspacetype", "devicetype", "processnode", "apptype", "paymode", "isbid", "iswin", "isqualityapp", "aw",
    "ah", "reqhour", "iptype", "mediatype", "adprice", "adppprice", "bidprice", "winprice", "rate",
    "cnywinprice", "bidfloor", "initbidprice", "adpayment", "agentrate", "lomarkrate", "adxrate"]

# Flag columns that decide which copy of a resent event is kept (largest first).
_COPY_ORDER = ["iseffective", "isbilling", "isbid", "iswin"]


def copy_order(columns: list[str]) -> list[str]:
    """Columns by which copies of an event are compared: the flags, then the others by name."""
    return _COPY_ORDER + sorted(c for c in columns if c != "uuid" and c not in _COPY_ORDER)


def one_row_per_event(ad_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``uuid``, with all columns or just some.

    Resent events share a uuid; when copies differ, the largest by :func:`copy_order` is kept whole, so the
    choice never depends on file order.  Only the few events that have copies are compared in full width;
    of the others no more than ``columns`` is read.
    """
    kept = ["uuid", *[c for c in columns or ad_log.columns if c != "uuid"]]
    resent = ad_log.groupBy("uuid").agg(F.count("*").alias("_n")).where("_n > 1").select("uuid")
    largest = ad_log.join(resent, "uuid", "left_semi").groupBy("uuid") \
        .agg(F.max(F.struct(*copy_order(ad_log.columns))).alias("_row"))
    return ad_log.select(*kept).join(resent, "uuid", "left_anti").unionByName(
        largest.select("uuid", *[F.col("_row." + c).alias(c) for c in kept[1:]]))


def enrich_geo(ads: DataFrame, ip_ranges: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Adds region, city, longitude and latitude of the range holding the event IP (null when none)."""
    keyed = ads.withColumn("_ip_num", ip_to_number(F.col(ip_col)))
    return range_join(keyed, "_ip_num", ip_ranges, GEO_COLUMNS).drop("_ip_num")


def stored_ad_table(ad_log: DataFrame, ip_ranges: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One enriched row per event; ``columns`` names those of the log that are needed."""
    return enrich_geo(one_row_per_event(ad_log, columns and ["ip", *[c for c in columns if c != "ip"]]), ip_ranges)


def conform_ad_log(enriched: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The stored layout: ``uuid`` first, then the delivered columns, then the four geo columns."""
    cols = columns or [c for c in enriched.columns if c not in GEO_COLUMNS and c != "uuid"]
    return enriched.select("uuid", *cols, *GEO_COLUMNS)


def ad_etl(raw: DataFrame, ip_ranges: DataFrame, processors=(), path: str | None = None) -> DataFrame:
    """Run the enrichment steps over raw ad events, conform them, and publish them per day when ``path`` is given.

    ``processors`` are extra DataFrame-to-DataFrame steps applied in order
    with ``DataFrame.transform``.
    """
    out = stored_ad_table(raw, ip_ranges)
    for step in processors:
        out = out.transform(step)
    out = conform_ad_log(out)
    if path is not None:
        # Events without a parsable request date land in the default partition, so none is lost.
        publish_daily(with_day(out), path)
    return out


# ---------------------------------------------------------------- reports

def region_report(ads: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Events (distinct uuids) per region and city; null is its own group."""
    keys = (extra_keys or []) + ["region", "city"]
    return ads.groupBy(*keys).agg(F.count_distinct("uuid").alias("events"))


def funnel_measures() -> list[Column]:
    """The eleven request, bid, win, show, click and money measures as aggregate columns.

    A null in a tested column fails that test; money is floored per row before
    summing and null prices add nothing.
    """
    c = F.col
    billed = (c("iseffective") == 1) & (c("isbilling") == 1)
    exchange = billed & (c("adplatformproviderid") >= 100000)
    win = exchange & (c("iswin") == 1)
    paid = win & (c("adorderid") > 20000) & (c("adcreativeid") > 200000)

    def n(cond: Column, name: str) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False))).alias(name)

    def money(col: str, name: str) -> Column:
        per_row = F.when(F.coalesce(paid, F.lit(False)), F.floor(c(col) / 1000))
        return F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint").alias(name)

    return [
        n((c("requestmode") == 1) & (c("processnode") >= 1), "orginal_req_cnt"),
        n((c("requestmode") == 1) & (c("processnode") >= 2), "valid_req_cnt"),
        n((c("requestmode") == 1) & (c("processnode") == 3), "ad_req_cnt"),
        n(exchange & (c("isbid") == 1) & (c("adorderid") != 0), "join_rtx_cnt"),
        n(win, "success_rtx_cnt"),
        n((c("iseffective") == 1) & (c("requestmode") == 2), "ad_show_cnt"),
        n((c("iseffective") == 1) & (c("requestmode") == 3), "ad_click_cnt"),
        n(billed & (c("requestmode") == 2), "media_show_cnt"),
        n(billed & (c("requestmode") == 3), "media_click_cnt"),
        money("winprice", "dsp_pay_money"),
        money("adpayment", "dsp_cost_money"),
    ]


FUNNEL_INPUTS = ["iseffective", "isbilling", "adplatformproviderid", "iswin", "adorderid", "adcreativeid", "requestmode",
                 "processnode", "isbid", "winprice", "adpayment"]
FUNNEL_COLUMNS = ["orginal_req_cnt", "valid_req_cnt", "ad_req_cnt", "join_rtx_cnt", "success_rtx_cnt",
                  "ad_show_cnt", "ad_click_cnt", "media_show_cnt", "media_click_cnt", "dsp_pay_money",
                  "dsp_cost_money"]


def ad_funnel(ads: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """The eleven funnel measures per region and city, in one aggregation."""
    keys = (extra_keys or []) + ["region", "city"]
    return ads.groupBy(*keys).agg(*funnel_measures())


def ad_funnel_rates(funnel: DataFrame) -> DataFrame:
    """Win rate and click rate for groups whose bids, wins, media clicks and clicks are all non-zero."""
    kept = funnel.filter((F.col("join_rtx_cnt") != 0) & (F.col("success_rtx_cnt") != 0)
                         & (F.col("media_click_cnt") != 0) & (F.col("ad_click_cnt") != 0))
    return kept.select(
        "region", "city",
        (F.col("success_rtx_cnt") / F.col("join_rtx_cnt")).cast("double").alias("success_rtx_rate"),
        (F.col("media_click_cnt") / F.col("ad_click_cnt")).cast("double").alias("ad_click_rate"),
    )


def with_day(ads: DataFrame) -> DataFrame:
    """Adds ``dt``: the calendar date of ``requestdate`` (``yyyy-MM-dd HH:mm:ss``), null when unparsable."""
    ts = F.try_to_timestamp(F.col("requestdate"), F.lit("yyyy-MM-dd HH:mm:ss"))
    return ads.withColumn("dt", F.when(ts.isNotNull(), F.to_date(F.substring("requestdate", 1, 10))))


def daily_reports(ads: DataFrame) -> DataFrame:
    """Per (day, region, city): events and the eleven funnel measures of that day's rows only."""
    dated = with_day(ads).filter(F.col("dt").isNotNull())
    return dated.groupBy("dt", "region", "city").agg(
        F.count_distinct("uuid").alias("events"), *funnel_measures()
    )


def publish_daily(df: DataFrame, path: str, day_col: str = "dt") -> None:
    """Replace the published days present in ``df``, leaving other days' folders untouched.

    Dynamic partition overwrite rewrites only the ``dt=`` folders this run
    produces, so re-running one day is idempotent and never touches another.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(day_col).parquet(path))


def run_daily_reports(ads: DataFrame, path: str) -> None:
    """Compute every day's region and funnel report and publish each day, replacing only that day."""
    publish_daily(daily_reports(ads), path)


def read_published_day(spark: SparkSession, path: str, day, day_col: str = "dt") -> DataFrame | None:
    """One published day's report, or ``None`` when that day was never published."""
    from pyspark.errors import AnalysisException
    try:
        df = spark.read.parquet(f"{path.rstrip('/')}/{day_col}={day}")
    except AnalysisException:
        return None
    return df.withColumn(day_col, F.lit(str(day)).cast("date"))


# ---------------------------------------------------------------- area dimension

REPLY_SCHEMA = "status string, regeocode struct<addressComponent: struct<businessAreas: array<struct<name: string>>>>"


def area_names(reply: Column) -> Column:
    """Comma-joined business-area names of a stored geocoder reply; '' when unusable.

    Unusable means missing, not valid JSON, a status other than '1', or no names.
    """
    parsed = F.from_json(reply, REPLY_SCHEMA, {"mode": "PERMISSIVE"})
    areas = parsed["regeocode"]["addressComponent"]["businessAreas"]
    names = F.filter(F.transform(areas, lambda a: a["name"]), lambda n: n.isNotNull())
    joined = F.when(parsed["status"] == "1", F.array_join(names, ","))
    return F.coalesce(joined, F.lit(""))


def ad_cells(ads: DataFrame, precision: int = 8) -> DataFrame:
    """Distinct geohash cells of events with both coordinates."""
    return ads.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .select(geohash(F.col("latitude"), F.col("longitude"), precision).alias("geohash")).distinct()


def latest_replies(replies: DataFrame) -> DataFrame:
    """The latest stored reply per cell."""
    return replies.groupBy("geohash").agg(F.max_by("reply", "fetched_at").alias("reply"))


def resolve_areas(cells: DataFrame, replies: DataFrame) -> DataFrame:
    """Area names for each cell from its latest reply ('' when none)."""
    return cells.join(latest_replies(replies), "geohash", "left") \
        .select("geohash", area_names(F.col("reply")).alias("area"))


def build_area_dimension(ads: DataFrame, replies: DataFrame) -> DataFrame:
    """Business-area names for every cell holding ad events."""
    return resolve_areas(ad_cells(ads), replies)


def extend_area_dimension(area_dim: DataFrame, ads: DataFrame, replies: DataFrame) -> DataFrame:
    """Upsert the stored dimension, resolving only cells that are missing or have a null area.

    Cells with a known area (empty text included) are skipped before any reply
    is read, then the resolved cells are upserted by geohash.
    """
    known = area_dim.filter(F.col("area").isNotNull()).select("geohash")
    needed = ad_cells(ads).join(known, "geohash", "left_anti")
    return upsert_rows(area_dim.select("geohash", "area"), resolve_areas(needed, replies), ["geohash"])


# ---------------------------------------------------------------- dictionaries and tags

def _strip(c: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(c, "^\\s+|\\s+$", "")


def parse_dictionary(ad_dicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs, rejects): lines split at the first '##' into trimmed key and value.

    Lines without '##' are rejected.  Identical (dict, key, value) results are
    kept once; a key with several values keeps each.
    """
    pos = F.instr(F.col("line"), "##")
    pairs = ad_dicts.filter(pos > 0).select(
        "dict",
        _strip(F.substring_index(F.col("line"), "##", 1)).alias("key"),
        _strip(F.substring(F.col("line"), pos + 2, F.length("line"))).alias("value"),
    ).distinct()
    rejects = ad_dicts.filter(pos == 0).select("dict", "line")
    return pairs, rejects


DEVICE_DEFAULTS = {"osversion": ("D0001", "D00010004"),
                   "networkmannername": ("D0002", "D00020005"),
                   "ispname": ("D0003", "D00030004")}


def _lookup(ads: DataFrame, table: DataFrame, ad_col: str, out: str) -> DataFrame:
    """Left-join ``table(key, values)`` on an ad column; the table has one row per key."""
    t = table.withColumnRenamed("key", "_k").withColumnRenamed("values", out)
    return ads.join(t, ads[ad_col] == t["_k"], "left").drop("_k")


TAG_COLUMNS = ["adspacetype", "channelid", "keywords", "sex", "age", "appid", *DEVICE_DEFAULTS]


def audience_tags(ads: DataFrame, area_dim: DataFrame, dict_pairs: DataFrame, keep: tuple = ()) -> DataFrame:
    """Per event, the map of audience tags to 1.0, besides the columns to ``keep``.

    Dictionaries are aggregated to one row per key before joining, so an event
    row never multiplies and no regrouping by uuid is needed afterwards.
    """
    apps = dict_pairs.filter(F.col("dict") == "app").groupBy("key").agg(F.collect_set("value").alias("values"))
    df = _lookup(ads, apps, "appid", "_apps")
    for col, (prefix, default) in DEVICE_DEFAULTS.items():
        codes = dict_pairs.filter((F.col("dict") == "device") & F.col("value").startswith(prefix)) \
            .groupBy("key").agg(F.array_sort(F.collect_set("value")).alias("values"))
        df = _lookup(df, codes, col, "_dev_" + col)
        df = df.withColumn("_dev_" + col, F.coalesce(F.col("_dev_" + col), F.array(F.lit(default))))
    df = df.withColumn("_cell", geohash(F.col("latitude"), F.col("longitude")))
    areas = area_dim.select(F.col("geohash").alias("_cell"), F.col("area").alias("_area"))
    df = df.join(areas, "_cell", "left")

    def one(prefix: str, value: Column) -> Column:
        v = value.cast("string")
        return F.array(F.when(v.isNotNull() & (v != ""), F.concat(F.lit(prefix), v)))

    def each(prefix: str, values: Column) -> Column:
        return F.transform(F.coalesce(values, F.array().cast("array<string>")),
                           lambda v: F.when(v.isNotNull() & (v != ""), F.concat(F.lit(prefix), v)))

    tags = F.concat(
        one("AT", F.col("adspacetype")), one("CI", F.col("channelid")),
        each("KW", F.split(F.col("keywords"), ",", -1)),
        one("R", F.col("region")), one("C", F.col("city")),
        one("S", F.col("sex")), one("A", F.col("age")),
        each("AN", F.col("_apps")),
        each("AREA", F.split(F.col("_area"), ",", -1)),
        *[F.col("_dev_" + c) for c in DEVICE_DEFAULTS],
    )
    distinct_tags = F.array_distinct(F.array_compact(tags))
    return df.select(
        "uuid", *keep,
        F.map_from_entries(F.transform(distinct_tags, lambda t: F.struct(t, F.lit(1.0)))).alias("tags"),
    )


DEVICE_ID_COLUMNS = ["imei", "imeimd5", "imeisha1", "mac", "macmd5", "macsha1", "openudid", "openudidmd5",
                     "openudidsha1", "idfa", "idfamd5", "idfasha1"]


def identifiers() -> Column:
    """The non-blank device identifiers of an event as name and value."""
    entries = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in DEVICE_ID_COLUMNS])
    return F.filter(entries, lambda e: e["v"].isNotNull() & ~e["v"].rlike("^\\s*$"))


def device_ids(ad_log: DataFrame) -> DataFrame:
    """Per event, the map of non-blank device identifiers under their column names."""
    return ad_log.dropDuplicates(["uuid"]).select("uuid", F.map_from_entries(identifiers()).alias("ids"))


def audience_tag_report(tagged: DataFrame) -> DataFrame:
    """Per audience tag, the events that have it, and those of them shown and clicked."""
    effective = F.col("iseffective") == 1
    return tagged.select("iseffective", "requestmode", F.explode(F.map_keys("tags")).alias("tag")).groupBy("tag").agg(
        F.count("*").alias("events"), F.count_if(effective & (F.col("requestmode") == 2)).alias("shows"),
        F.count_if(effective & (F.col("requestmode") == 3)).alias("clicks"))


def audience_profiles(tagged: DataFrame) -> DataFrame:
    """Events that share a device, directly or through others, as one profile with its identifiers and tag counts.

    ``tagged`` has ``uuid``, ``tags`` and ``ids`` (identifiers as name:value).  Events are linked to the smallest event of
    each identifier, so one that very many share makes no more links than it has events.
    """
    owned = tagged.select("uuid", F.explode("ids").alias("id"))
    first = owned.groupBy("id").agg(F.min("uuid").alias("first"))
    groups = connected_components(owned.join(first, "id").select("uuid", "first").where("uuid != first"))
    member = tagged.join(groups.withColumnRenamed("node", "uuid"), "uuid", "left") \
        .withColumn("profile_id", F.coalesce("component", "uuid"))
    events = member.groupBy("profile_id").agg(F.count("*").alias("events"))
    ids = member.select("profile_id", F.explode("ids").alias("id")).distinct() \
        .groupBy("profile_id").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    tags = member.select("profile_id", F.explode(F.map_keys("tags")).alias("tag")) \
        .groupBy("profile_id", "tag").agg(F.count("*").cast("double").alias("n")) \
        .groupBy("profile_id").agg(F.map_from_entries(F.collect_list(F.struct("tag", "n"))).alias("tags"))
    return events.join(ids, "profile_id", "left").join(tags, "profile_id", "left").select(
        "profile_id", "events", F.coalesce("ids", F.array().cast("array<string>")).alias("ids"),
        F.coalesce("tags", F.create_map().cast("map<string,double>")).alias("tags"))


def region_hierarchy(ip_ranges: DataFrame) -> DataFrame:
    """Three rows per range: country; country and region; country, region and city, joined with no separator."""
    c = F.col
    levels = F.array(
        F.struct(F.lit(1).alias("level"), c("country").alias("place")),
        F.struct(F.lit(2).alias("level"), F.concat(c("country"), c("region")).alias("place")),
        F.struct(F.lit(3).alias("level"), F.concat(c("country"), c("region"), c("city")).alias("place")),
    )
    return ip_ranges.select("range_id", F.inline(levels))


# ---------------------------------------------------------------- jobs over a table folder

def _stored(spark: SparkSession, root: str) -> DataFrame:
    """The stored ad table: the ETL publishes it once, and reports read it back.

    Reading the published Parquet lets every report scan only the columns it
    uses; only the ETL carries the full event width through its shuffle.
    """
    from loomspark.session import fresh_path
    path = fresh_path(spark, "ads-stored")
    stored = ad_etl(read_table(spark, root, "ad_log"), read_table(spark, root, "ip_ranges"), path=path)
    return read_as(with_day(stored), path)


def _events(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The stored table's rows with just the columns of one report, straight from the log."""
    return stored_ad_table(read_table(spark, root, "ad_log"), read_table(spark, root, "ip_ranges"), columns)


def _tagged(spark: SparkSession, root: str, keep: list[str]) -> DataFrame:
    """Every event with its audience tags and some columns of the log."""
    pairs, _ = parse_dictionary(read_table(spark, root, "ad_dicts"))
    return audience_tags(_events(spark, root, [*TAG_COLUMNS, *keep]), read_table(spark, root, "area_dim"), pairs, tuple(keep))


def ad_region_report_job(spark: SparkSession, root: str) -> DataFrame:
    return region_report(_events(spark, root, ["ip"]))


def ad_funnel_report_job(spark: SparkSession, root: str) -> DataFrame:
    return ad_funnel(_events(spark, root, FUNNEL_INPUTS))


def ad_funnel_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return ad_funnel_rates(ad_funnel(_events(spark, root, FUNNEL_INPUTS)))


def daily_ad_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """ETL publishes the stored table per day; each present day's reports are published, replacing that day.

    Days whose stored folder is absent simply have no partition to read, so
    they produce no report and never disturb another day's.
    """
    from loomspark.session import fresh_path
    path, ads = fresh_path(spark, "ads-reports"), _stored(spark, root)
    run_daily_reports(ads, path)
    return read_as(daily_reports(ads), path).select("dt", "region", "city", "events", *FUNNEL_COLUMNS)


def area_dimension_build_job(spark: SparkSession, root: str) -> DataFrame:
    return build_area_dimension(_events(spark, root, ["ip"]), read_table(spark, root, "geocode_replies"))


def area_dimension_extend_job(spark: SparkSession, root: str) -> DataFrame:
    """The upserted area dimension, written as the new stored table and read back."""
    from loomspark.session import fresh_path
    extended = extend_area_dimension(read_table(spark, root, "area_dim"), _events(spark, root, ["ip"]),
                                     read_table(spark, root, "geocode_replies"))
    return write_and_read(extended, fresh_path(spark, "area-dim"))


def audience_tags_job(spark: SparkSession, root: str) -> DataFrame:
    return _tagged(spark, root, [])


def audience_tag_report_job(spark: SparkSession, root: str) -> DataFrame:
    return audience_tag_report(_tagged(spark, root, ["iseffective", "requestmode"]))


def audience_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Audience profiles of all ad events, from one tagged copy of them."""
    ids = F.transform(identifiers(), lambda e: F.concat(e["k"], F.lit(":"), e["v"]))
    tagged = _tagged(spark, root, DEVICE_ID_COLUMNS).select("uuid", "tags", ids.alias("ids"))
    return audience_profiles(reliable_checkpoint(tagged))


def device_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return device_ids(read_table(spark, root, "ad_log"))


def region_hierarchy_job(spark: SparkSession, root: str) -> DataFrame:
    return region_hierarchy(read_table(spark, root, "ip_ranges"))


def ad_dictionary_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Parsed dictionary pairs; lines without a separator are written to a rejects folder."""
    from loomspark.session import fresh_path
    pairs, rejects = parse_dictionary(read_table(spark, root, "ad_dicts"))
    rejects.write.parquet(fresh_path(spark, "dictionary-rejects"))
    return pairs


# ---------------------------------------------------------------- reference SQL (DuckDB)

# One row per uuid (largest flags kept), enriched with the range holding its IP.
_STORED_AD_SQL = """
one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY """ + ", ".join(
        f"{c} DESC NULLS LAST" for c in copy_order(AD_LOG_COLUMNS)) + """) AS rn
    FROM ad_log) WHERE rn = 1
), num AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
                  AND list_max(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER))) <= 255
             THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
                + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_num
  FROM one
), stored AS (
  SELECT num.*, r.region, r.city, r.longitude, r.latitude
  FROM num LEFT JOIN ip_ranges r ON num.ip_num BETWEEN r.start_num AND r.end_num
)"""

_FUNNEL_SQL = """
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS orginal_req_cnt,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_req_cnt,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_req_cnt,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000
                   AND isbid = 1 AND adorderid != 0) AS join_rtx_cnt,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000
                   AND iswin = 1) AS success_rtx_cnt,
  count(*) FILTER (WHERE iseffective = 1 AND requestmode = 2) AS ad_show_cnt,
  count(*) FILTER (WHERE iseffective = 1 AND requestmode = 3) AS ad_click_cnt,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND requestmode = 2) AS media_show_cnt,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND requestmode = 3) AS media_click_cnt,
  coalesce(sum(floor(winprice / 1000)) FILTER (WHERE iseffective = 1 AND isbilling = 1
           AND adplatformproviderid >= 100000 AND iswin = 1 AND adorderid > 20000 AND adcreativeid > 200000), 0)
           AS dsp_pay_money,
  coalesce(sum(floor(adpayment / 1000)) FILTER (WHERE iseffective = 1 AND isbilling = 1
           AND adplatformproviderid >= 100000 AND iswin = 1 AND adorderid > 20000 AND adcreativeid > 200000), 0)
           AS dsp_cost_money"""

AD_REGION_REPORT_SQL = "WITH " + _STORED_AD_SQL + """
SELECT region, city, count(DISTINCT uuid) AS events FROM stored GROUP BY region, city
"""

AD_FUNNEL_REPORT_SQL = "WITH " + _STORED_AD_SQL + """
SELECT region, city, """ + _FUNNEL_SQL + """
FROM stored GROUP BY region, city
"""

AD_FUNNEL_RATES_SQL = "WITH " + _STORED_AD_SQL + """, f AS (
  SELECT region, city, """ + _FUNNEL_SQL + """ FROM stored GROUP BY region, city
)
SELECT region, city, success_rtx_cnt / join_rtx_cnt AS success_rtx_rate,
       media_click_cnt / ad_click_cnt AS ad_click_rate
FROM f WHERE join_rtx_cnt != 0 AND success_rtx_cnt != 0 AND media_click_cnt != 0 AND ad_click_cnt != 0
"""

DAILY_AD_REPORTS_SQL = "WITH " + _STORED_AD_SQL + """, dated AS (
  SELECT *, CAST(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS DATE) AS dt FROM stored
)
SELECT dt, region, city, count(DISTINCT uuid) AS events, """ + _FUNNEL_SQL + """
FROM dated WHERE dt IS NOT NULL GROUP BY dt, region, city
"""

REGION_HIERARCHY_SQL = """
SELECT range_id, 1 AS level, country AS place FROM ip_ranges
UNION ALL SELECT range_id, 2, country || region FROM ip_ranges
UNION ALL SELECT range_id, 3, country || region || city FROM ip_ranges
"""

AD_DICTIONARY_LOAD_SQL = """
SELECT DISTINCT dict,
       regexp_replace(split_part(line, '##', 1), '^\\s+|\\s+$', '', 'g') AS key,
       regexp_replace(substr(line, strpos(line, '##') + 2), '^\\s+|\\s+$', '', 'g') AS value
FROM ad_dicts WHERE strpos(line, '##') > 0
"""
