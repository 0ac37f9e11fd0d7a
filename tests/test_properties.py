"""Property tests: cipher round trips and row-key order."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickpath.functions import rowkeys as K
from clickpath.functions.crypto import decrypt_hex, encrypt_hex
from tests.aes_plain import decrypt_status, encrypt_hex as plain_encrypt

# A made-up key for the test.
KEY = "k3y-for-testing!"

texts = st.text(st.characters(exclude_categories=("Cs",)), max_size=40)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=30))
def test_decrypt_inverts_encrypt(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", encrypt_hex(F.col("v"), KEY).alias("c")).select(
        "v", "c", decrypt_hex(F.col("c"), KEY).alias("back")
    ).collect()
    for r in rows:
        assert r.back == r.v
        assert r.c == plain_encrypt(r.v, KEY.encode())
        assert decrypt_status(r.c, KEY.encode()) == (r.v, None)


parts = st.tuples(
    st.integers(0, 99999),
    st.datetimes(dt.datetime(1970, 1, 1), dt.datetime(2999, 12, 31)).map(lambda t: t.replace(microsecond=0)),
    st.integers(0, 9999999999),
    st.integers(0, 99999),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(parts, min_size=2, max_size=40, unique=True))
def test_score_key_order_is_tuple_order(spark, rows):
    df = spark.createDataFrame(rows, "d int, ts timestamp, u bigint, a int")
    keyed = df.select(
        "d", "ts", "u", "a", K.score_key(F.col("d"), F.col("ts"), F.col("u"), F.col("a")).alias("k")
    ).collect()
    by_key = [(r.d, r.ts, r.u, r.a) for r in sorted(keyed, key=lambda r: r.k.encode())]
    assert by_key == sorted(by_key)
