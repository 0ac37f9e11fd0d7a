"""AES-128 ECB / PKCS5 helpers for tracker user ids.

The tracker export stores each business user id as the upper-case hex of its
UTF-8 bytes encrypted with AES-128 in ECB mode with PKCS5 padding.  ECB keeps
equal ids equal, which is what lets a ciphertext serve as a join key, and it
gives no integrity protection; it is used here only to stay compatible with
that format.

Everything is built from Spark's ``aes_encrypt`` / ``try_aes_decrypt``, so the
cipher runs inside generated code on the executors.  The key is checked on the
Spark driver before any job is planned, and :func:`hide_key` adds it to the
session's redaction pattern so it does not show in ``explain`` output or in
the SQL listener's plan descriptions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A ciphertext is one or more whole 16-byte blocks written as hex, either case.
HEX_BLOCKS = r"^([0-9A-Fa-f]{32})+\z"

REDACTION_CONF = "spark.sql.redaction.string.regex"


class BadKeyError(ValueError):
    """Raised for a key that AES-128 cannot use."""


def check_key(key: str | bytes) -> bytes:
    """Return the key as bytes, raising unless it is exactly 16 bytes long."""
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) != 16:
        raise BadKeyError(f"AES-128 needs a 16-byte key, got {len(raw)} bytes")
    return raw


def hide_key(spark: SparkSession, key: str | bytes) -> None:
    """Add the key, as text and as hex, to the session's redaction pattern."""
    raw = check_key(key)
    parts = [re.escape(raw.hex()), re.escape(raw.hex().upper())]
    try:
        parts.append(re.escape(raw.decode("ascii")))
    except UnicodeDecodeError:
        pass
    current = spark.conf.get(REDACTION_CONF, None)
    pattern = "|".join(parts)
    if current:
        if pattern in current:
            return
        pattern = f"{current}|{pattern}"
    spark.conf.set(REDACTION_CONF, pattern)


def _key_lit(key: str | bytes) -> Column:
    return F.lit(bytearray(check_key(key)))


def is_hex_blocks(cipher: Column) -> Column:
    """True when ``cipher`` is whole 32-digit hex groups; null stays null."""
    return cipher.rlike(HEX_BLOCKS)


def decrypt_bytes(cipher: Column, key: str | bytes) -> Column:
    """Plaintext bytes of a hex ciphertext, null for non-hex input or bad padding."""
    return F.when(
        is_hex_blocks(cipher),
        F.try_aes_decrypt(F.unhex(cipher), _key_lit(key), F.lit("ECB"), F.lit("PKCS")),
    )


def decrypt_hex(cipher: Column, key: str | bytes) -> Column:
    """Decrypted UTF-8 text of a hex ciphertext; null unless every step succeeds.

    An empty plaintext (a ciphertext of one padding block) stays ``''``.
    """
    plain = decrypt_bytes(cipher, key).cast("string")
    return F.when(F.is_valid_utf8(plain), plain)


def decrypt_failure_reason(cipher: Column, key: str | bytes) -> Column:
    """``not_hex``, ``bad_padding``, ``bad_utf8`` or null when the value decrypts."""
    plain = decrypt_bytes(cipher, key)
    return (
        F.when(F.coalesce(is_hex_blocks(cipher), F.lit(False)) == F.lit(False), F.lit("not_hex"))
        .when(plain.isNull(), F.lit("bad_padding"))
        .when(~F.is_valid_utf8(plain.cast("string")), F.lit("bad_utf8"))
    )


def encrypt_hex(plain: Column, key: str | bytes) -> Column:
    """Upper-case hex of the UTF-8 bytes of ``plain`` under AES-128 ECB / PKCS5."""
    return F.hex(F.aes_encrypt(plain.cast("binary"), _key_lit(key), F.lit("ECB"), F.lit("PKCS")))
