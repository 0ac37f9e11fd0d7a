"""The cipher expressions against published AES-128 ECB / PKCS5 vectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickpath.functions.crypto import BadKeyError, check_key, decrypt_failure_reason, decrypt_hex, encrypt_hex

# A made-up key for the test, unrelated to any real deployment.
TEST_KEY = "0123456789abcdef"
VECTORS = [
    ("-1", "206F1557B408F9D3E3404D0AB2ADDC4A"),
    ("42", "ACC3BD11DBD711D3A55454BF243C4AAE"),
    ("", "377222E061A924C591CD9C27EA163ED4"),
    ("男", "2BE1CF7206062619211C4AD956D21EA7"),
    ("Customer#000000007", "278DA086BD30E087B1BA7912F1C4737F29ABB4C23727DA6BC8115CB9FEB83E2E"),
]


def test_vectors_both_ways(spark):
    df = spark.createDataFrame(VECTORS, "plain string, cipher string")
    rows = df.select(
        "plain",
        "cipher",
        encrypt_hex(F.col("plain"), TEST_KEY).alias("enc"),
        decrypt_hex(F.col("cipher"), TEST_KEY).alias("dec"),
        decrypt_hex(F.lower("cipher"), TEST_KEY).alias("dec_lower"),
    ).collect()
    for r in rows:
        assert r.enc == r.cipher and r.dec == r.plain and r.dec_lower == r.plain


@pytest.mark.parametrize(
    "cipher,reason",
    [("zz", "not_hex"), ("ABC", "not_hex"), ("ABCD", "not_hex"), ("", "not_hex"), (None, "not_hex"),
     ("null", "not_hex"), ("0" * 32, "bad_padding"), ("206F1557B408F9D3E3404D0AB2ADDC4A\r", "not_hex")],
)
def test_failures_have_reasons(spark, cipher, reason):
    row = spark.createDataFrame([(cipher,)], "cipher string").select(
        decrypt_hex(F.col("cipher"), TEST_KEY).alias("plain"),
        decrypt_failure_reason(F.col("cipher"), TEST_KEY).alias("reason"),
    ).first()
    assert row.plain is None and row.reason == reason


def test_key_must_be_16_bytes():
    with pytest.raises(BadKeyError):
        check_key("12345")
    assert check_key(TEST_KEY) == TEST_KEY.encode()
