"""Property tests: encoding round trips and operator identities on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loomspark.functions.records import RECORD_FIELDS, decode_records, encode_record
from loomspark.operators import keyed

# Field text: anything without the separator, never the literal NULL marker, never empty.
FIELD = st.text(alphabet=st.characters(blacklist_characters="#\n", blacklist_categories=("Cs",)),
                min_size=1, max_size=12).filter(lambda t: t != "NULL")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.one_of(st.none(), FIELD), min_size=19, max_size=19), min_size=1, max_size=5))
def test_decode_undoes_encode(spark, rows):
    schema = ", ".join(f"{n} string" for n in RECORD_FIELDS)
    df = spark.createDataFrame([tuple(r) for r in rows], schema).withColumn("kafka_offset", F.monotonically_increasing_id())
    encoded = df.select(F.lit(0).alias("kafka_partition"), "kafka_offset",
                        encode_record({n: F.col(n) for n in RECORD_FIELDS}).alias("record"))
    back = {r.kafka_offset: r for r in decode_records(encoded, keep_payloads=True).collect()}
    original = {r.kafka_offset: r for r in df.collect()}
    assert set(back) == set(original)
    for k, row in original.items():
        for name in ("method", "request", "remote_addr", "dep_city", "session_id", "user_id", "referer",
                     "search_json", "booking_json", "source"):
            assert back[k][name] == row[name]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(0, 40), st.text(max_size=3), max_size=15),
       st.dictionaries(st.integers(0, 40), st.text(max_size=3), max_size=15))
def test_upsert_is_idempotent_and_wins(spark, base_rows, change_rows):
    base = spark.createDataFrame(list(base_rows.items()), "k int, v string")
    changes = spark.createDataFrame(list(change_rows.items()), "k int, v string")
    once = keyed.upsert_rows(base, changes, ["k"])
    twice = keyed.upsert_rows(once, changes, ["k"])
    expected = {**base_rows, **change_rows}
    assert {r.k: r.v for r in once.collect()} == expected
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
