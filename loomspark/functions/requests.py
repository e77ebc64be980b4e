"""Column expressions over raw collector lines.

A collector line is twelve fields joined by ``#CS#``: local time, request
line, method, content type, body, referer, client IP, user agent, ISO time,
server IP, cookie header and active connections.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomspark.functions.text import field, first_value, key_value_pairs, split_literal, try_cast, upper_md5

LINE_SEPARATOR = "#CS#"

# Names of the twelve collector fields, in wire order.
RAW_FIELDS = [
    "time_local", "request", "request_method", "content_type", "request_body",
    "http_referer", "remote_addr", "http_user_agent", "time_iso8601",
    "server_addr", "http_cookie", "connections_active",
]

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
INTEGER_TEXT = "^[+-]?[0-9]+$"


def iso_time(col: Column) -> Column:
    """ISO-8601 text with an offset (``2024-03-04T16:43:28+08:00``) as a timestamp; null if it does not parse."""
    return F.try_to_timestamp(col, F.lit(ISO_FORMAT))


def iso_local_date(col: Column) -> Column:
    """The calendar date written in ISO-8601 text, in the offset the text carries."""
    return F.when(iso_time(col).isNotNull(), F.to_date(F.substring(col, 1, 10)))


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message position: redelivered copies share (partition, offset).

    The shuffle is keyed on the position, which is unique per message, so a hot
    client IP or server cannot skew it.
    """
    return log.dropDuplicates(["kafka_partition", "kafka_offset"])


def with_split_line(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``_fields`` (the split line) and ``reject_reason`` (null when well-formed)."""
    fields = split_literal(F.col(line_col), LINE_SEPARATOR)
    conn = F.trim(field(fields, 11))
    reason = (
        F.when(F.size(fields) != 12, F.lit("field_count"))
        .when(~conn.rlike(INTEGER_TEXT) | try_cast(conn, "bigint").isNull(), F.lit("connections"))
    )
    return df.withColumn("_fields", fields).withColumn("reject_reason", reason)


def parse_fields(df: DataFrame, malformed: bool = False) -> DataFrame:
    """Well-formed messages with the twelve fields as named text columns.

    Text is unchanged (empty stays empty); ``connections_active`` becomes a long
    and ``event_time`` is the ISO field read as a timestamp.  With ``malformed``,
    the other messages stay too: they alone have a ``reject_reason`` and their ``line``.
    """
    f, well_formed = F.col("_fields"), F.col("reject_reason").isNull()
    cols = [field(f, i).alias(name) for i, name in enumerate(RAW_FIELDS[:11])]
    rejected = [F.when(~well_formed, F.col("line")).alias("line"), "reject_reason"] if malformed else []
    return (
        (df if malformed else df.filter(well_formed))
        .select(
            "kafka_partition", "kafka_offset", "received_at", *cols,
            try_cast(F.trim(field(f, 11)), "bigint").alias("connections_active"),
            iso_time(field(f, 8)).alias("event_time"), *rejected,
        )
    )


def well_formed_requests(log: DataFrame, choose: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Distinct, well-formed messages of a raw request log, split into fields.

    Lines are split before redeliveries are removed: copies of a message are
    identical, so the result is the same, and the de-duplicating shuffle then
    carries only the fields a job goes on to use rather than the whole line.
    ``choose`` drops or labels messages one by one; it too runs before the
    shuffle, so dropped messages never reach it.
    """
    parsed = parse_fields(with_split_line(log))
    return distinct_messages(choose(parsed) if choose else parsed)


def malformed_requests(log: DataFrame) -> DataFrame:
    """Distinct messages that cannot be split into the twelve fields, with the reason."""
    rejects = with_split_line(log).filter(F.col("reject_reason").isNotNull()) \
        .select("kafka_partition", "kafka_offset", "line", F.col("reject_reason").alias("reason"))
    return distinct_messages(rejects)


# ---------------------------------------------------------------- cookies

_U_RUN = "(?:%u[0-9a-fA-F]{4})+"
_TOKENS = _U_RUN + "|%[0-9a-fA-F]{2}|%|[^%]+"


def unescape_percent_u(col: Column) -> Column:
    """Undo JavaScript-style ``escape``: ``%uXXXX`` is a UTF-16 code unit, ``%XX`` a Latin-1 character.

    Runs of ``%u`` escapes decode together so surrogate pairs survive.  A ``%``
    that starts neither form makes the whole value undecodable (null).
    """
    tokens = F.regexp_extract_all(col, F.lit("(" + _TOKENS + ")"), F.lit(1))

    def decode(t: Column) -> Column:
        return (
            F.when(t.rlike("^" + _U_RUN + "$"),
                   F.decode(F.unhex(F.regexp_replace(t, "%u", "")), "UTF-16BE"))
            .when(t.rlike("^%[0-9a-fA-F]{2}$"), F.decode(F.unhex(F.substring(t, 2, 2)), "ISO-8859-1"))
            .when(t == F.lit("%"), F.lit(None).cast("string"))
            .otherwise(t)
        )

    decoded = F.transform(tokens, decode)
    return F.when(F.exists(decoded, lambda d: d.isNull()), F.lit(None).cast("string")).otherwise(
        F.array_join(decoded, "")
    )


def decode_cookie_value(col: Column) -> Column:
    """Cookie value text: ``%u`` escapes unescaped, anything else URL-decoded; empty or bad is null."""
    decoded = F.when(col.rlike("%u[0-9a-fA-F]{4}"), unescape_percent_u(col)).otherwise(F.try_url_decode(col))
    return F.when(col.isNull() | (col == ""), F.lit(None).cast("string")).otherwise(
        F.when(decoded == "", F.lit(None).cast("string")).otherwise(decoded)
    )


def cookie_value(cookie: Column, name: str) -> Column:
    """Decoded value of the first cookie called ``name`` (names trimmed, case-sensitive)."""
    pairs = key_value_pairs(cookie, ";", "=", trim_names=True)
    return decode_cookie_value(first_value(pairs, name))


SESSION_COOKIE = "JSESSIONID"
USER_COOKIE = "userId4logCookie"


# ---------------------------------------------------------------- masking

# Mobile numbers: 11 digits starting 13x, 145, 147, 15x except 154, 17x, 180, 185-189.
PHONE_PATTERN = "(?<![0-9])1(?:3[0-9]|4[57]|5[0-35-9]|7[0-9]|8[05-9])[0-9]{8}(?![0-9])"
# Identity numbers: 18 digits, 17 digits then X or x, or 15 digits.
ID_NUMBER_PATTERN = "(?<![0-9Xx])(?:[0-9]{17}[0-9Xx]|[0-9]{15})(?![0-9Xx])"
SENSITIVE_PATTERN = PHONE_PATTERN + "|" + ID_NUMBER_PATTERN


def mask_sensitive(col: Column, pattern: str = SENSITIVE_PATTERN) -> Column:
    """Replace each match of ``pattern`` by the upper-case MD5 of its own text, in one left-to-right pass.

    The text is split around the matches and re-joined with the digests, which
    keeps the work in built-in expressions; a cheap digit-run test skips texts
    that cannot hold a number.
    """
    parts = F.split(col, pattern, -1)
    digests = F.transform(F.regexp_extract_all(col, F.lit("(" + pattern + ")"), F.lit(1)), upper_md5)
    joined = F.array_join(
        F.zip_with(parts, F.concat(digests, F.array(F.lit(""))), lambda p, d: F.concat(p, d)), ""
    )
    return F.when(col.rlike("[0-9]{11}"), joined).otherwise(col)


# ---------------------------------------------------------------- trips

DATE_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def referer_date_values(referer: Column) -> Column:
    """Number of query-string values of the referer shaped ``yyyy-MM-dd`` (shape only)."""
    query = F.when(F.instr(referer, "?") > 0, F.substring(referer, F.instr(referer, "?") + 1, F.length(referer)))
    pairs = key_value_pairs(query, "&", "=", trim_names=False)
    n = F.size(F.filter(pairs, lambda e: e["value"].rlike(DATE_SHAPE)))
    return F.when(query.isNull(), F.lit(0)).otherwise(n).cast("int")


def trip_type(date_values: Column) -> Column:
    """One date is a one-way search, two a round trip, anything else unknown."""
    return (
        F.when(date_values == 1, F.lit("OneWay"))
        .when(date_values == 2, F.lit("RoundTrip"))
        .otherwise(F.lit("Unknown"))
    )


# ---------------------------------------------------------------- IP numbers

def ip_to_number(col: Column) -> Column:
    """Dotted IPv4 ``a.b.c.d`` as ``a*2^24 + b*2^16 + c*2^8 + d``; null unless four parts 0..255."""
    parts = split_literal(col, ".")
    ok = col.rlike("^[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}$") & F.forall(
        parts, lambda p: try_cast(p, "int") <= 255
    )
    value = F.aggregate(parts, F.lit(0).cast("bigint"), lambda acc, p: acc * 256 + try_cast(p, "bigint"))
    return F.when(ok, value)


def ip_block(col: Column) -> Column:
    """First two dotted parts of an IP, the key of its /16 block."""
    return F.substring_index(col, ".", 2)


def url_query(request_line: Column) -> Column:
    """Query string of a request line ``METHOD /path?query HTTP/1.1``: after '?' up to the next space."""
    target = F.regexp_extract(request_line, "^\\S*\\s+(\\S*)", 1)
    pos = F.instr(target, "?")
    return F.when(pos > 0, F.substring(target, pos + 1, F.length(target)))


def request_path(request_line: Column) -> Column:
    """Path of a request line: text between the first and second space, cut before any '?'."""
    target = F.try_element_at(F.split(request_line, " ", -1), F.lit(2))
    return F.substring_index(target, "?", 1)
