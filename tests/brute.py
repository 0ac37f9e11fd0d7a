"""Plain-Python versions of the export jobs, written from their definitions.

They read the Parquet tables with pyarrow and loop over rows; they are the
brute-force side of the tests and only suit small tables.
"""

from __future__ import annotations

import functools
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.aes_plain import decrypt_status, encrypt_hex

# The key under which the test tables store app_user_id values.
KEY = b"tb7Qm2xWc9Lp4Rz8"


def rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@functools.lru_cache(maxsize=None)
def _decrypt(cipher, key=KEY):
    return decrypt_status(cipher, key)


def identity_lines(data_dir: str) -> list[dict]:
    out = []
    for r in rows(data_dir, "property_lines"):
        f = r["line"].split("\t")
        if len(f) >= 6 and f[3] == "app_user_id":
            plain, reason = _decrypt(f[5])
            out.append(
                dict(src_file=r["src_file"], line_no=r["line_no"], outer_user_id=f[1], cipher=f[5],
                     biz_user_id=plain, decrypt_ok=plain is not None, reason=reason)
            )
    return out


EVENT_POS = dict(device_id=1, outer_user_id=2, event_name=4, event_id=5, event_time=7, event_day=8)


def events(data_dir: str) -> list[dict]:
    out = []
    for r in rows(data_dir, "event_lines"):
        f = r["line"].split("\t")
        if len(f) >= 9:
            e = {k: f[p] for k, p in EVENT_POS.items()}
            e.update(src_file=r["src_file"], line_no=r["line_no"])
            out.append(e)
    return out


ORDER = ["event_time", "event_id", "biz_user_id", "device_id", "outer_user_id", "event_name", "event_day"]
WIRE = dict(device_id="deviceId", outer_user_id="outerUserId", event_name="eventName", event_id="eventId",
            event_time="eventTime", event_day="eventDay", biz_user_id="bizUserId")


def enriched(data_dir: str, user_ids=None) -> list[dict]:
    ids = defaultdict(list)
    for i in identity_lines(data_dir):
        ids[i["outer_user_id"]].append(i["biz_user_id"])
    out = []
    for e in events(data_dir):
        if user_ids is not None and e["outer_user_id"] not in user_ids:
            continue
        for biz in ids.get(e["outer_user_id"], [None]):
            rec = {k: e[k] for k in EVENT_POS}
            rec["biz_user_id"] = biz
            out.append(rec)

    def key(r):
        return tuple((r[c] is not None, r[c] or "") for c in ORDER)

    return sorted(out, key=key)


def pages(data_dir: str, user_ids=None, size: int = 1000, start_date: str = "2024-04-01 00:00") -> list[dict]:
    recs = enriched(data_dir, user_ids)
    out = []
    for i in range(0, len(recs), size):
        data = [{WIRE[k]: v for k, v in r.items() if v is not None} for r in recs[i : i + size]]
        out.append(dict(page_index=i // size, n_records=len(data),
                        value=dict(businessType="CollectEvent", data=data, startDate=start_date, pageNo=1000)))
    return out


def components(data_dir: str) -> dict[str, tuple[str, int]]:
    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    users = set()
    for e in events(data_dir):
        u = e["outer_user_id"]
        if u:
            users.add(u)
            find("u:" + u)
            if e["device_id"]:
                union("u:" + u, "d:" + e["device_id"])
    for i in identity_lines(data_dir):
        u, b = i["outer_user_id"], i["biz_user_id"]
        if i["decrypt_ok"] and u:
            users.add(u)
            find("u:" + u)
            if b:
                union("u:" + u, "b:" + b)
    members = defaultdict(list)
    for u in users:
        members[find("u:" + u)].append(u)
    out = {}
    for group in members.values():
        gid = min(group, key=lambda s: s.encode("utf-8"))
        for u in group:
            out[u] = (gid, len(group))
    return out


def multiset(items) -> Counter:
    return Counter(items)


def rotate(cipher: str, new_key: bytes) -> str | None:
    plain, _ = _decrypt(cipher)
    return None if plain is None else encrypt_hex(plain, new_key)
