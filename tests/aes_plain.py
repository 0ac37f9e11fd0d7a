"""A small pure-Python AES-128 (ECB, PKCS5) used only as an independent check.

The S-box is derived from its rule: the multiplicative inverse in GF(2^8)
followed by the AES affine map.  Slow, but plenty for a few thousand ids.
"""

from __future__ import annotations


def _gmul(a: int, b: int) -> int:
    p = 0
    for _ in range(8):
        if b & 1:
            p ^= a
        hi = a & 0x80
        a = (a << 1) & 0xFF
        if hi:
            a ^= 0x1B
        b >>= 1
    return p


def _inverse(x: int) -> int:
    if x == 0:
        return 0
    result, power, e = 1, x, 254
    while e:
        if e & 1:
            result = _gmul(result, power)
        power = _gmul(power, power)
        e >>= 1
    return result


def _rotl(x: int, n: int) -> int:
    return ((x << n) | (x >> (8 - n))) & 0xFF


SBOX = []
for _x in range(256):
    _i = _inverse(_x)
    SBOX.append(_i ^ _rotl(_i, 1) ^ _rotl(_i, 2) ^ _rotl(_i, 3) ^ _rotl(_i, 4) ^ 0x63)
INV_SBOX = [0] * 256
for _x, _s in enumerate(SBOX):
    INV_SBOX[_s] = _x


def _expand(key: bytes) -> list[list[int]]:
    words = [list(key[i : i + 4]) for i in range(0, 16, 4)]
    rcon = 1
    for i in range(4, 44):
        t = list(words[i - 1])
        if i % 4 == 0:
            t = [SBOX[b] for b in t[1:] + t[:1]]
            t[0] ^= rcon
            rcon = _gmul(rcon, 2)
        words.append([a ^ b for a, b in zip(words[i - 4], t)])
    return [sum(words[4 * r : 4 * r + 4], []) for r in range(11)]


def _add(state, rk):
    return [a ^ b for a, b in zip(state, rk)]


def _shift(state, sign):
    return [state[r + 4 * ((c + sign * r) % 4)] for c in range(4) for r in range(4)]


def _mix(state, m):
    out = []
    for c in range(4):
        col = state[4 * c : 4 * c + 4]
        for r in range(4):
            v = 0
            for k in range(4):
                v ^= _gmul(m[(k - r) % 4], col[k])
            out.append(v)
    return out


def encrypt_block(block: bytes, rks) -> bytes:
    s = _add(list(block), rks[0])
    for rnd in range(1, 11):
        s = [SBOX[b] for b in s]
        s = _shift(s, 1)
        if rnd < 10:
            s = _mix(s, [2, 3, 1, 1])
        s = _add(s, rks[rnd])
    return bytes(s)


def decrypt_block(block: bytes, rks) -> bytes:
    s = _add(list(block), rks[10])
    for rnd in range(9, -1, -1):
        s = _shift(s, -1)
        s = [INV_SBOX[b] for b in s]
        s = _add(s, rks[rnd])
        if rnd > 0:
            s = _mix(s, [14, 11, 13, 9])
    return bytes(s)


def encrypt_hex(plain: str, key: bytes) -> str:
    rks = _expand(key)
    data = plain.encode("utf-8")
    pad = 16 - len(data) % 16
    data += bytes([pad]) * pad
    return b"".join(encrypt_block(data[i : i + 16], rks) for i in range(0, len(data), 16)).hex().upper()


def decrypt_status(cipher: str | None, key: bytes) -> tuple[str | None, str | None]:
    """``(plaintext, None)`` on success, else ``(None, reason)``."""
    import re

    if cipher is None or not re.fullmatch(r"(?:[0-9A-Fa-f]{32})+", cipher):
        return None, "not_hex"
    rks = _expand(key)
    raw = bytes.fromhex(cipher)
    data = b"".join(decrypt_block(raw[i : i + 16], rks) for i in range(0, len(raw), 16))
    pad = data[-1]
    if pad < 1 or pad > 16 or data[-pad:] != bytes([pad]) * pad:
        return None, "bad_padding"
    try:
        return data[:-pad].decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "bad_utf8"
