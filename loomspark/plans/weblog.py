"""Request-log preprocessing: raw collector lines to routed, masked 19-field records.

The stages are separate functions so each can be run, tested and reused on
its own, and :func:`preprocess_requests` fuses them into one plan: Catalyst
pipelines the per-row stages inside whole-stage code generation, with the
de-duplication on message position as the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomspark.functions import parsing
from loomspark.functions.records import RECORD_FIELDS, encode_record
from loomspark.functions.requests import (
    SESSION_COOKIE, USER_COOKIE, cookie_value, ip_to_number, malformed_requests, mask_sensitive,
    referer_date_values, trip_type, well_formed_requests,
)
from loomspark.functions.rules import MatchRules
from loomspark.operators.range_join import range_join
from loomspark.operators.ranking import top_k
from loomspark.sources.files import read_as, write_and_read
from loomspark.sources.tables import read_table

KEY = ["kafka_partition", "kafka_offset"]


# ---------------------------------------------------------------- stages over parsed messages

def link_stats(parsed: DataFrame) -> DataFrame:
    """Per server: messages logged and the active-connection count of its latest message.

    Latest is by event time, ties by the larger count; messages without a time
    are ignored for that column only.
    """
    latest = F.max(F.when(F.col("event_time").isNotNull(), F.struct("event_time", "connections_active")))
    return parsed.groupBy("server_addr").agg(
        F.count(F.lit(1)).alias("requests"),
        latest["connections_active"].alias("latest_connections"),
    )


def keep_unfiltered(parsed: DataFrame, rules: MatchRules) -> DataFrame:
    """Messages whose request line no active filter rule matches."""
    return parsed.filter(~rules.is_filtered(F.col("request")))


def classify(kept: DataFrame, rules: MatchRules) -> DataFrame:
    """Adds ``flight_type`` and ``behavior`` labels from the ordered classification rules."""
    flight, behavior = rules.classify(F.col("request"))
    return kept.withColumn("flight_type", flight).withColumn("behavior", behavior)


def with_trip_type(parsed: DataFrame) -> DataFrame:
    """Adds ``date_values`` (date-shaped referer values) and ``trip_type``."""
    return parsed.withColumn("date_values", referer_date_values(F.col("http_referer"))) \
        .withColumn("trip_type", trip_type(F.col("date_values")))


def with_cookie_ids(parsed: DataFrame) -> DataFrame:
    """Adds ``session_id`` and ``user_id`` from the cookie header."""
    return parsed.withColumn("session_id", cookie_value(F.col("http_cookie"), SESSION_COOKIE)) \
        .withColumn("user_id", cookie_value(F.col("http_cookie"), USER_COOKIE))


def with_masking(parsed: DataFrame, cols=("request", "request_body", "http_cookie")) -> DataFrame:
    """Replaces phone and identity numbers in ``cols`` by their upper-case MD5."""
    for c in cols:
        parsed = parsed.withColumn(c, mask_sensitive(F.col(c)))
    return parsed


def with_blacklist_flag(parsed: DataFrame, rules: MatchRules) -> DataFrame:
    """Adds ``blacklisted``: the client IP is a listed address."""
    return rules.flag_blacklisted(parsed)


def route(classified: DataFrame) -> DataFrame:
    """Query and booking requests with their topic; everything else is dropped."""
    topic = F.when(F.col("behavior") == "Query", F.lit("query")).when(F.col("behavior") == "Book", F.lit("book"))
    return classified.withColumn("topic", topic).filter(F.col("topic").isNotNull())


def routed_requests(log: DataFrame, rules: MatchRules) -> DataFrame:
    """Distinct query and booking requests of a raw log, labelled and with their topic."""
    return well_formed_requests(log, lambda parsed: route(classify(keep_unfiltered(parsed, rules), rules)))


def unfiltered_requests(log: DataFrame, rules: MatchRules) -> DataFrame:
    """Distinct requests of a raw log that no active filter rule matches."""
    return well_formed_requests(log, lambda parsed: keep_unfiltered(parsed, rules))


def with_parse_rule(routed: DataFrame, rules: list[parsing.ParseRule]) -> DataFrame:
    """Adds ``rule_id``: the parse rule that says where the request's fields sit."""
    return routed.withColumn(
        "rule_id",
        parsing.matching_rule_id(rules, F.col("behavior"), F.col("request_method"), F.col("request")),
    )


def with_search(df: DataFrame, rules: list[parsing.ParseRule]) -> DataFrame:
    """Adds the ``search`` struct for query requests."""
    staged, ctx = parsing.prepare_documents(df, rules, "rule_id", "request", "request_body", 0)
    s = parsing.search_fields(ctx)
    out = staged.withColumn("search", F.when((F.col("behavior") == "Query") & F.col("rule_id").isNotNull(), s))
    return parsing.drop_helpers(out)


def with_booking(df: DataFrame, rules: list[parsing.ParseRule]) -> DataFrame:
    """Adds the ``booking`` struct for booking requests."""
    staged, ctx = parsing.prepare_documents(df, rules, "rule_id", "request", "request_body", 1)
    b = parsing.booking_fields(ctx)
    out = staged.withColumn("booking", F.when((F.col("behavior") == "Book") & F.col("rule_id").isNotNull(), b))
    return parsing.drop_helpers(out)


def package_records(df: DataFrame) -> DataFrame:
    """One 19-field processed record per routed request, with its topic.

    Date and cities come from the search when present, else from the booking;
    the user id taken from the cookie is masked like the rest of the text.
    """
    s, b = F.col("search"), F.col("booking")
    cols = {
        "source": F.lit(None).cast("string"),
        "method": F.col("request_method"),
        "request": F.col("request"),
        "remote_addr": F.col("remote_addr"),
        "user_agent": F.col("http_user_agent"),
        "time_iso": F.col("time_iso8601"),
        "server_addr": F.col("server_addr"),
        "blacklisted": F.when(F.col("blacklisted"), F.lit("true")).otherwise(F.lit("false")),
        "flight_type": F.col("flight_type"),
        "behavior": F.col("behavior"),
        "trip_type": F.col("trip_type"),
        "flight_date": F.coalesce(s["flight_date"], b["flight_date"]),
        "dep_city": F.coalesce(s["dep_city"], b["dep_city"]),
        "arr_city": F.coalesce(s["arr_city"], b["arr_city"]),
        "session_id": F.col("session_id"),
        "user_id": mask_sensitive(F.col("user_id")),
        "search_json": F.when(s.isNotNull(), F.to_json(s)),
        "booking_json": F.when(b.isNotNull(), F.to_json(b)),
        "referer": F.col("http_referer"),
    }
    return df.select(*KEY, "topic", encode_record(cols).alias("record"))


def preprocess_requests(request_log: DataFrame, match_rules: DataFrame, parse_rules: DataFrame) -> DataFrame:
    """Raw lines to routed records: parse, filter, classify, extract, mask, flag and encode.

    Cookie ids and search and booking fields are read before masking, so
    extraction sees the original text; the digests then replace the numbers.
    """
    rules = MatchRules.load(match_rules)
    prules = parsing.load_parse_rules(parse_rules)
    staged = with_cookie_ids(with_trip_type(routed_requests(request_log, rules)))
    staged = with_booking(with_search(with_parse_rule(staged, prules), prules), prules)
    staged = with_blacklist_flag(with_masking(staged), rules)
    return package_records(staged)


def write_by_topic(records: DataFrame, path: str) -> None:
    """Write each topic's records to its own folder ``topic=<name>``."""
    records.write.mode("overwrite").partitionBy("topic").parquet(path)


def roundtrip_check(query_records: DataFrame) -> DataFrame:
    """Encode each decoded 19-field record again and compare the fields it decodes to.

    ``fields_equal`` is false where the wire format loses information, such as
    an empty field that travels as ``NULL``.
    """
    from loomspark.functions.records import with_record_fields, NULL_TEXT
    from loomspark.functions.requests import distinct_messages
    from loomspark.functions.text import field, split_literal

    def nullable(c):
        return F.when(c != F.lit(NULL_TEXT), c)

    shaped = with_record_fields(distinct_messages(query_records)).filter("shape_ok")
    original = {n: nullable(field(F.col("_fields"), i)) for i, n in enumerate(RECORD_FIELDS)}
    reencoded = shaped.withColumn("reencoded", encode_record(original))
    back = split_literal(F.col("reencoded"), "#CS#")
    same = F.size(back) == 19
    for i, n in enumerate(RECORD_FIELDS):
        same = same & nullable(field(back, i)).eqNullSafe(original[n])
    return reencoded.select(*KEY, "record", "reencoded", same.alias("fields_equal"))


# ---------------------------------------------------------------- jobs over a table folder

def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "request_log"), read_table(spark, root, "match_rules"))


def request_stream_rows(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the parsed-request table: one row per well-formed message."""
    parsed = well_formed_requests(read_table(spark, root, "request_log"))
    return parsed.drop("received_at")


def request_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Malformed messages written to a table of their own, read back from there."""
    from loomspark.session import fresh_path
    return write_and_read(malformed_requests(read_table(spark, root, "request_log")), fresh_path(spark, "rejects"))


def request_link_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return link_stats(well_formed_requests(read_table(spark, root, "request_log")))


def request_filter_job(spark: SparkSession, root: str) -> DataFrame:
    log, mr = _tables(spark, root)
    return unfiltered_requests(log, MatchRules.load(mr)).select(*KEY, "request")


def request_classify_job(spark: SparkSession, root: str) -> DataFrame:
    log, mr = _tables(spark, root)
    rules = MatchRules.load(mr)
    return classify(unfiltered_requests(log, rules), rules).select(*KEY, "flight_type", "behavior")


def request_trip_type_job(spark: SparkSession, root: str) -> DataFrame:
    return with_trip_type(well_formed_requests(read_table(spark, root, "request_log"))) \
        .select(*KEY, "date_values", "trip_type")


def request_cookie_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return with_cookie_ids(well_formed_requests(read_table(spark, root, "request_log"))) \
        .select(*KEY, "session_id", "user_id")


def request_masking_job(spark: SparkSession, root: str) -> DataFrame:
    return with_masking(well_formed_requests(read_table(spark, root, "request_log"))) \
        .select(*KEY, "request", "request_body", "http_cookie")


def request_blacklist_flag_job(spark: SparkSession, root: str) -> DataFrame:
    log, mr = _tables(spark, root)
    return with_blacklist_flag(well_formed_requests(log), MatchRules.load(mr)).select(*KEY, "remote_addr", "blacklisted")


def request_routing_job(spark: SparkSession, root: str) -> DataFrame:
    """Routed requests written to one folder per topic, read back from those folders."""
    from loomspark.session import fresh_path
    log, mr = _tables(spark, root)
    routed = routed_requests(log, MatchRules.load(mr)).select(*KEY, "topic", "flight_type")
    path = fresh_path(spark, "routed")
    write_by_topic(routed, path)
    return read_as(routed, path)


def _routed_with_rule(spark: SparkSession, root: str):
    log, mr = _tables(spark, root)
    rules = MatchRules.load(mr)
    prules = parsing.load_parse_rules(read_table(spark, root, "parse_rules"))
    return with_parse_rule(routed_requests(log, rules), prules), prules


def request_parse_rule_job(spark: SparkSession, root: str) -> DataFrame:
    staged, _ = _routed_with_rule(spark, root)
    return staged.select(*KEY, "behavior", "rule_id")


def search_fields_job(spark: SparkSession, root: str) -> DataFrame:
    staged, prules = _routed_with_rule(spark, root)
    staged = with_search(staged.filter((F.col("behavior") == "Query") & F.col("rule_id").isNotNull()), prules)
    return staged.select(*KEY, "search.*")


def booking_fields_job(spark: SparkSession, root: str) -> DataFrame:
    staged, prules = _routed_with_rule(spark, root)
    staged = with_booking(staged.filter((F.col("behavior") == "Book") & F.col("rule_id").isNotNull()), prules)
    return staged.select(*KEY, *[F.col("booking." + c) for c in
                                 ["passenger_names", "passenger_types", "id_types", "id_cards", "contact_name",
                                  "contact_phone", "dep_city", "arr_city", "flight_date", "flight_no", "cabin"]])


def processed_record_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    return preprocess_requests(read_table(spark, root, "request_log"), read_table(spark, root, "match_rules"),
                               read_table(spark, root, "parse_rules"))


def request_preprocessing_job(spark: SparkSession, root: str) -> DataFrame:
    return processed_record_encoding_job(spark, root)


def processed_record_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    return roundtrip_check(read_table(spark, root, "query_records"))


# ---------------------------------------------------------------- IP placement and counts

def client_ip_ranges(parsed: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Each distinct client IP with its number and the range holding it (or nulls)."""
    ips = parsed.select("remote_addr").distinct().withColumn("ip_num", ip_to_number(F.col("remote_addr")))
    return range_join(ips, "ip_num", ip_ranges, ["range_id", "region", "city"])


def ip_range_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    parsed = well_formed_requests(read_table(spark, root, "request_log"))
    return client_ip_ranges(parsed, read_table(spark, root, "ip_ranges")) \
        .select("remote_addr", "ip_num", "range_id", "region", "city")


def hits_by_location(parsed: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Requests per (longitude, latitude) of the client IP's range, busiest first, with rank.

    Requests are first counted per client IP (a partial aggregation), so only
    distinct IPs go through the range join.  The result has at most one row per
    range, a bounded dimension, so ranking it in one window is safe.
    """
    per_ip = parsed.groupBy("remote_addr").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("ip_num", ip_to_number(F.col("remote_addr")))
    placed = range_join(per_ip, "ip_num", ip_ranges, ["longitude", "latitude"], how="inner")
    per_place = placed.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()) \
        .groupBy("longitude", "latitude").agg(F.sum("n").alias("hits"))
    order = [F.col("hits").desc(), F.col("longitude").asc(), F.col("latitude").asc()]
    from pyspark.sql import Window
    return per_place.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("longitude", "latitude", "hits", "rank")


def hits_by_location_job(spark: SparkSession, root: str) -> DataFrame:
    parsed = well_formed_requests(read_table(spark, root, "request_log"))
    return hits_by_location(parsed, read_table(spark, root, "ip_ranges"))


def page_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct message positions, malformed lines included."""
    log = read_table(spark, root, "request_log")
    return log.agg(F.count_distinct("kafka_partition", "kafka_offset").alias("views"))


def unique_visitor_ips_job(spark: SparkSession, root: str) -> DataFrame:
    parsed = well_formed_requests(read_table(spark, root, "request_log"))
    return parsed.filter(F.col("remote_addr") != "").agg(F.count_distinct("remote_addr").alias("ips"))


def top_client_ips_job(spark: SparkSession, root: str) -> DataFrame:
    parsed = well_formed_requests(read_table(spark, root, "request_log"))
    counts = parsed.filter(F.col("remote_addr") != "").groupBy("remote_addr").agg(F.count(F.lit(1)).alias("hits"))
    return top_k(counts, [F.col("hits").desc(), F.col("remote_addr").asc()], 5).select("rank", "remote_addr", "hits")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Well-formed, de-duplicated raw requests with their fields, as DuckDB SQL.
PARSED_REQUESTS_SQL = """
msg AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, received_at,
         string_split(line, '#CS#') AS f
  FROM request_log
), parsed AS (
  SELECT kafka_partition, kafka_offset, received_at, f[2] AS request, f[7] AS remote_addr, f[9] AS time_iso,
         f[10] AS server_addr, f[11] AS http_cookie,
         try_strptime(f[9], '%Y-%m-%dT%H:%M:%S%z') AS event_time
  FROM msg WHERE len(f) = 12 AND regexp_full_match(trim(f[12]), '[+-]?[0-9]+')
)"""


IP_NUMBER_SQL = """CASE WHEN regexp_full_match(remote_addr, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
       AND list_max(list_transform(string_split(remote_addr, '.'), lambda x: CAST(x AS INTEGER))) <= 255
  THEN CAST(string_split(remote_addr, '.')[1] AS BIGINT) * 16777216
     + CAST(string_split(remote_addr, '.')[2] AS BIGINT) * 65536
     + CAST(string_split(remote_addr, '.')[3] AS BIGINT) * 256 + CAST(string_split(remote_addr, '.')[4] AS BIGINT) END"""

IP_RANGE_LOOKUP_SQL = "WITH " + PARSED_REQUESTS_SQL + """, ips AS (
  SELECT DISTINCT remote_addr, """ + IP_NUMBER_SQL + """ AS ip_num FROM parsed
)
SELECT ips.remote_addr, ips.ip_num, r.range_id, r.region, r.city
FROM ips LEFT JOIN ip_ranges r ON ips.ip_num BETWEEN r.start_num AND r.end_num
"""

HITS_BY_LOCATION_SQL = "WITH " + PARSED_REQUESTS_SQL + """, placed AS (
  SELECT r.longitude, r.latitude FROM parsed p
  JOIN ip_ranges r ON (""" + IP_NUMBER_SQL.replace("remote_addr", "p.remote_addr") + """) BETWEEN r.start_num AND r.end_num
  WHERE r.longitude IS NOT NULL AND r.latitude IS NOT NULL
), hits AS (SELECT longitude, latitude, count(*) AS hits FROM placed GROUP BY 1, 2)
SELECT longitude, latitude, hits,
       CAST(row_number() OVER (ORDER BY hits DESC, longitude, latitude) AS INTEGER) AS rank FROM hits
"""

PAGE_VIEWS_SQL = """
SELECT count(*) AS views FROM (SELECT DISTINCT kafka_partition, kafka_offset FROM request_log)
"""

UNIQUE_VISITOR_IPS_SQL = "WITH " + PARSED_REQUESTS_SQL + """
SELECT count(DISTINCT remote_addr) AS ips FROM parsed WHERE remote_addr <> ''
"""

TOP_CLIENT_IPS_SQL = "WITH " + PARSED_REQUESTS_SQL + """, c AS (
  SELECT remote_addr, count(*) AS hits FROM parsed WHERE remote_addr <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, remote_addr) AS INTEGER) AS rank, remote_addr, hits
FROM c ORDER BY hits DESC, remote_addr LIMIT 5
"""

REQUEST_REJECTS_SQL = """
WITH msg AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, line,
         string_split(line, '#CS#') AS f
  FROM request_log
)
SELECT kafka_partition, kafka_offset, line,
       CASE WHEN len(f) <> 12 THEN 'field_count' ELSE 'connections' END AS reason
FROM msg WHERE len(f) <> 12 OR NOT regexp_full_match(trim(f[12]), '[+-]?[0-9]+')
"""
