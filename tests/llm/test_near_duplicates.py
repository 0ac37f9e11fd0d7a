"""SimHash groups against a comparison of all pairs, and connected components."""

from __future__ import annotations

import random

import pytest
import xxhash

from clickpath.llm import simhash
from clickpath.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    """The smallest member of each node's group, by merging sets pair by pair."""
    group = {n: {n} for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and group[a] is not group[b]:
                group[a] |= group[b]
                for n in group[b]:
                    group[n] = group[a]
    return {n: min(g) for n, g in group.items()}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "one two", 6: "É é", 7: "x" * 5000}
    for i in range(10, 60):
        texts[i] = " ".join(rng.choices(words, k=400))
    for i in range(60, 140):
        copy = texts[rng.randrange(10, 30)].split(" ")
        copy[rng.randrange(400)] = "changed"
        texts[i] = " ".join(copy)
    rows = [(i, t, "en") for i, t in texts.items()] + [(10, texts[10], "en")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{prints[i]:016x}", groups[i]) for i in texts
    }
    assert len(set(groups.values())) < len(texts) - 20


def test_crowded_buckets_are_cut_again(spark):
    # All within a few bits of each other, so every first bucket is over the bound.
    fps = sorted({1 << a | 1 << b | 1 << c for a in range(8) for b in range(20, 28) for c in range(40, 44)})
    table = spark.createDataFrame([(f,) for f in fps], "fp bigint")
    links = simhash.fingerprint_links(table, max_distance=2, bucket_rows=20)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = plain_groups(fps, lambda a, b: (a ^ b).bit_count() <= 2)
    assert got == want


def test_rows_without_id_and_empty_table(spark):
    rows = [(None, "a b c d", "en"), (7, "a b c d", "en"), (None, "only here once", "en")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 7), (7, 7)]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(i, i + 1) for i in range(100, 130)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    pairs = {frozenset(e) for e in edges if e[0] != e[1]}
    assert got == plain_groups(sorted({n for p in pairs for n in p}), lambda a, b: frozenset((a, b)) in pairs)
