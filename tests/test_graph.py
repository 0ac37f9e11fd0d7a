"""Connected components on small made-up graphs."""

from __future__ import annotations

from clickpath.operators.graph import connected_users, stitch


def test_long_chain_and_separate_components(spark, scratch):
    # Made-up user ids: a chain u00-d0-u01-d1-...-u30, a star around one device, and a loner.
    edges = []
    for i in range(30):
        edges += [(f"u{i:02d}", f"d:{i}"), (f"u{i + 1:02d}", f"d:{i}")]
    edges += [(f"s{i}", "d:hub") for i in range(5)]
    edges += [("s4", "b:x"), ("t1", "b:x")]
    users = [u for u, _ in edges] + ["alone"]
    edges_df = spark.createDataFrame(edges, "user string, node string")
    edges_df.write.parquet(f"{scratch}/edges")
    stored = spark.read.parquet(f"{scratch}/edges")
    users_df = spark.createDataFrame([(u,) for u in users], "user string")
    got = {r.user: r.group_id for r in connected_users(spark, users_df, stored, f"{scratch}/cc").collect()}
    assert all(got[f"u{i:02d}"] == "u00" for i in range(31))
    assert all(got[u] == "s0" for u in ["s0", "s1", "s2", "s3", "s4", "t1"])
    assert got["alone"] == "alone"


def test_device_shared_by_thousands(spark, scratch):
    # Made-up users: 5,000 on one device, each also with a device of their own, and two without any.
    events = spark.sql(
        "select lpad(string(id), 5, '0') as outer_user_id, explode(array('hub', 'own' || id)) as device_id "
        "from range(5000) union all select 'z' || id, '' from range(2)"
    )
    ids = spark.createDataFrame([], "outer_user_id string, biz_user_id string, decrypt_ok boolean")
    got = {r.outer_user_id: (r.group_id, r.group_size) for r in stitch(spark, events, ids, scratch).collect()}
    assert len(got) == 5002 and got["z0"] == ("z0", 1) and got["z1"] == ("z1", 1)
    assert all(v == ("00000", 5000) for k, v in got.items() if k[0] != "z")
