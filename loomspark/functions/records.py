"""The 19-field processed record exchanged between the preprocessing and crawler jobs.

Fields are joined by ``#CS#`` and an empty or missing value travels as the
text ``NULL``.  The search and booking payloads travel as JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomspark.functions.requests import LINE_SEPARATOR, iso_time
from loomspark.functions.text import field, split_literal

# Names of the nineteen processed-record fields, in wire order.
RECORD_FIELDS = [
    "source", "method", "request", "remote_addr", "user_agent", "time_iso",
    "server_addr", "blacklisted", "flight_type", "behavior", "trip_type",
    "flight_date", "dep_city", "arr_city", "session_id", "user_id",
    "search_json", "booking_json", "referer",
]

NULL_TEXT = "NULL"


def _nullable(col: Column) -> Column:
    return F.when(col == F.lit(NULL_TEXT), F.lit(None).cast("string")).otherwise(col)


def encode_record(cols: dict[str, Column]) -> Column:
    """Join the nineteen fields with ``#CS#``; null or empty values become ``NULL``."""
    parts = []
    for name in RECORD_FIELDS:
        c = cols.get(name, F.lit(None).cast("string")).cast("string")
        parts.append(F.when(c.isNull() | (c == ""), F.lit(NULL_TEXT)).otherwise(c))
    return F.concat_ws(LINE_SEPARATOR, *parts)


def with_record_fields(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Adds ``_fields`` and ``shape_ok`` (exactly nineteen fields)."""
    fields = split_literal(F.col(record_col), LINE_SEPARATOR)
    return df.withColumn("_fields", fields).withColumn("shape_ok", F.size(fields) == 19)


def decode_records(df: DataFrame, keep_payloads: bool = False) -> DataFrame:
    """Records with nineteen fields as typed columns; ``NULL`` text is null.

    ``event_time`` is the ISO time as a timestamp (null if unparsable) and
    ``blacklisted`` is true only for the text ``true`` in any case.
    """
    f = F.col("_fields")
    named = {name: _nullable(field(f, i)) for i, name in enumerate(RECORD_FIELDS)}
    cols = [
        named["method"].alias("method"),
        named["request"].alias("request"),
        named["remote_addr"].alias("remote_addr"),
        named["user_agent"].alias("user_agent"),
        iso_time(named["time_iso"]).alias("event_time"),
        named["server_addr"].alias("server_addr"),
        F.coalesce(F.lower(named["blacklisted"]) == "true", F.lit(False)).alias("blacklisted"),
    ] + [named[n].alias(n) for n in
         ["flight_type", "behavior", "trip_type", "flight_date", "dep_city", "arr_city",
          "session_id", "user_id"]]
    if keep_payloads:
        cols += [named["source"].alias("source"), named["search_json"].alias("search_json"),
                 named["booking_json"].alias("booking_json")]
    cols.append(named["referer"].alias("referer"))
    base = with_record_fields(df).filter("shape_ok")
    extra = [c for c in ("received_at",) if c in df.columns]
    return base.select("kafka_partition", "kafka_offset", *extra, *cols)


def misshapen_records(df: DataFrame) -> DataFrame:
    """Records that do not have nineteen fields, set aside whole with their field count."""
    return (
        with_record_fields(df)
        .filter(~F.col("shape_ok"))
        .select("kafka_partition", "kafka_offset", "record", F.size("_fields").alias("field_count"))
    )
