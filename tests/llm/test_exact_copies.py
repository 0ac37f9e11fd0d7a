"""Exact duplicates against a plain grouping of the normalised texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from clickpath.llm import exact

SCHEMA = "doc_id bigint, text string, row string, keep_id string, digest string"


def documents(spark, rows):
    # Columns named like those of the result and of the steps between must not disturb it.
    return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in rows], SCHEMA)


def check(spark, rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = Counter(
        (i, min((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )
    got = exact.exact_copies(documents(spark, rows), with_digests=True).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_odd_rows(spark):
    long = "word " * 60_000
    rows = [
        (5, "a  b\n"), (3, "a b "), (9, "a\tb\x0b\x0c"), (4, "a b"), (8, "A b "),
        (1, None), (2, ""), (0, " "), (7, "\n\n"),
        (10, long + "x"), (11, long + "y"), (12, long.replace(" ", "\r\n") + "x"),
        (20, "same"), (20, "same"), (20, "other"), (None, "same"), (None, "nameless"), (None, "nameless"),
        (30, " "), (31, "  "), (32, "\U0001f600 中"), (33, "\U0001f600\n中"),
    ]
    check(spark, rows)


@pytest.mark.parametrize("mark_rows", [1, 1 << 18])
def test_random_texts(spark, monkeypatch, mark_rows):
    # With a single row of marks nearly every text is hashed in full; the result is the same.
    monkeypatch.setattr(exact, "MARK_ROWS", mark_rows)
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice("ab \n") for _ in range(rng.randrange(7)))) for i in rng.sample(range(10_000), 600)]
    check(spark, rows)


def test_without_digests_and_empty(spark):
    docs = documents(spark, [(1, "a"), (2, "a"), (3, "b")])
    assert sorted(map(tuple, exact.exact_copies(docs).collect())) == [(1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True)]
    assert exact.exact_copies(docs.where("false"), with_digests=True).count() == 0


def test_no_python_workers(spark):
    docs = documents(spark, [(1, "a"), (2, "a")])
    plan = exact.exact_copies(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
