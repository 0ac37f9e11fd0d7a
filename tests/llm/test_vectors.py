"""Centroid clusters and hard negatives against plain loops over made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from clickpath.llm import centroids, negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, block string, anchor string, tile string, cluster string"


def vectors(spark, rows):
    # Columns named like those of the steps between must not disturb the result.
    return spark.createDataFrame([(i, v, label, "x", "y", "z", "c") for i, v, label in rows], SCHEMA)


def around(rng, width, middles=6):
    """A random vector near one of a few axes, in quarters so that many scores tie."""
    return [round(4 * rng.gauss(j == rng.randrange(middles), 0.4)) / 4 for j in range(width)]


def usable(vector, width=None):
    return bool(vector) and (width is None or len(vector) == width) and all(x is not None and math.isfinite(x) for x in vector)


ODD = [
    (1000, None, 1), (1001, [], 1), (1002, [None, 1.0, 0.0, 0.0], 1), (1003, [float("nan")] * 4, 1),
    (1004, [float("inf"), 0.0, 0.0, 0.0], 1), (None, [1.0, 0.0, 0.0, 0.0], 1), (1005, [0.0] * 4, 2), (1006, [1.0] * 4, None),
]


def plain_clusters(rows, clusters, rounds, width, seed):
    rows = [(i, v) for i, v, _ in rows if i is not None and usable(v, width)]
    values = np.floor(centroids.SCALE * np.array([v for _, v in rows])).astype(int)
    order = sorted(range(len(rows)), key=lambda n: (hashlib.sha256(f"{seed}:{rows[n][0]}".encode()).hexdigest(), rows[n][1]))
    middles = values[order[:clusters]].copy()
    for left in range(rounds, -1, -1):
        away = ((values[:, None] - middles[None]) ** 2).sum(axis=2)
        owner = away.argmin(axis=1)
        for cluster in set(owner.tolist()) if left else ():
            middles[cluster] = values[owner == cluster].sum(axis=0) // (owner == cluster).sum()
    return sorted((i, int(c), int(d)) for (i, _), c, d in zip(rows, owner, away.min(axis=1))), middles.tolist()


@pytest.mark.parametrize("clusters,rounds", [(1, 2), (7, 0), (7, 6), (5000, 2)])
def test_clusters_match_plain_rounds(spark, monkeypatch, clusters, rounds):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 50)
    rng = random.Random(clusters)
    rows = [(i, around(rng, 4), 0) for i in range(300)] + [(3, [1.0] * 4, 0)] * 40 + ODD
    found, middles = centroids.cluster_vectors(vectors(spark, rows), clusters, rounds, width=4, seed=9)
    want, want_middles = plain_clusters(rows, clusters, rounds, 4, 9)
    assert sorted(map(tuple, found.collect())) == want
    assert middles.tolist() == want_middles


def test_only_expired_vectors_are_rescanned(spark):
    rows = np.array([[0.0, 0], [1, 0], [9, 0], [10, 0], [5, 0]])
    gaps = centroids.Gaps([[], []])
    middles = np.array([[0.0, 0], [10, 0]])
    away = np.sqrt(centroids.square_distances(rows, middles))
    for row, both in enumerate(away):
        gaps.add(row, int(both.argmin()), abs(both[0] - both[1]))
    assert gaps.expired(np.array([0.0, 0.0])) == [4]
    assert sorted(centroids.Gaps.load(*gaps.dump()).expired(np.array([8.5, 0.0]))) == [1]


def test_no_vectors_give_no_clusters(spark):
    found, middles = centroids.cluster_vectors(vectors(spark, ODD[:3]), width=4)
    assert found.count() == 0 and len(middles) == 0
    assert not spark.catalog.listTables()


def plain_negatives(rows, step, positives, negatives_wanted, shares):
    rows = list({(i, tuple(v), label): None for i, v, label in rows if None not in (i, label) and usable(v)})
    out = []
    scaled = {row: [math.floor(negatives.SCALE * x) for x in row[1]] for row in rows}
    for anchor in rows:
        if anchor[0] % step:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(scaled[anchor], scaled[row])), row[0], row[2]) for row in rows if row[0] != anchor[0]
        )
        for p, positive, _ in [x for x in scored if x[2] == anchor[2]][:positives]:
            fits = [x for x in scored if x[2] != anchor[2] and shares[0] * -p <= 100 * -x[0] <= shares[1] * -p]
            out += [(anchor[0], positive, n + 1, x[1], -p, -x[0]) for n, x in enumerate(fits[:negatives_wanted])]
    return sorted(out)


@pytest.mark.parametrize("tile_rows,shelf_rows", [(1 << 16, 1 << 16), (40, 7)])
def test_negatives_match_plain_search(spark, monkeypatch, tile_rows, shelf_rows):
    monkeypatch.setattr(negatives, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(negatives, "SHELF_ROWS", shelf_rows)
    monkeypatch.setattr(negatives, "FIRST_STEP", 8)
    rng = random.Random(tile_rows)
    rows = [(i, around(rng, 4), rng.randrange(3)) for i in range(400)] + [(1, [1.0, 0.0, 0.0, 0.0], 1)] * 3 + [(401, [2.0], 0)] + ODD
    found = negatives.hard_negatives(vectors(spark, rows), anchor_step=10, positives=3, negatives=4, shares=(30, 90))
    want = plain_negatives(rows, 10, 3, 4, (30, 90))
    assert len(want) > 300
    assert sorted(map(tuple, found.collect())) == want


def test_no_anchor_gives_no_negatives(spark):
    assert negatives.hard_negatives(vectors(spark, [(1, [1.0], 0), (2, [1.0], 1)])).count() == 0
    assert negatives.hard_negatives(vectors(spark, [(100, [1.0], 0)])).count() == 0


def test_bounds_hold_for_every_member():
    rng = np.random.default_rng(5)
    members, others = rng.normal(size=(50, 6)) + 2, rng.normal(size=(200, 6))
    _, units = negatives.directions(members)
    length, other_units = negatives.directions(others)
    bounds = negatives.angular_bounds(units[0], units, length, other_units)
    assert (units @ others.T <= bounds).all()
