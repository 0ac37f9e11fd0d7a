"""Cover trees over blocks of vectors, and the dual-tree search for top inner products."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np

LEAF_ROWS = 512
MAX_CHILDREN = 16
# A split that leaves one child more than this share of the rows isn't worth a level.
LARGEST_CHILD = 0.75
# Results held for all queries before the worst are dropped.
HELD_RESULTS = 1 << 18


class CoverTree:
    """Rows reordered so that each node is a run of them around one of its own rows.

    Nodes are in preorder: ``after[i]`` is the first node outside the subtree
    of ``i``.  ``radius`` is the exact distance from the centre to the farthest
    row.  Children are picked farthest first until they cover their parent at
    half its radius, or there are ``MAX_CHILDREN``.
    """

    FIELDS = ("rows", "ids", "begin", "end", "after", "centre", "radius")

    def __init__(self, **fields: np.ndarray):
        for name in self.FIELDS:
            setattr(self, name, fields[name])
        self.norm = np.linalg.norm(self.rows[self.centre].astype(float), axis=1)

    @classmethod
    def build(cls, rows: np.ndarray, ids: np.ndarray) -> CoverTree:
        begin, end, after, centre, radius, order = [], [], [], [], [], []

        def grow(members: np.ndarray, middle: int) -> None:
            away = np.linalg.norm(rows[members] - rows[middle], axis=1)
            node = len(begin)
            begin.append(len(order))
            radius.append(away.max())
            centre.append(middle)
            end.append(len(order) + len(members))
            after.append(0)
            middles, nearest, owner = [middle], away, np.zeros(len(members), dtype=int)
            if len(members) > LEAF_ROWS:
                while nearest.max() > radius[node] / 2 and len(middles) < MAX_CHILDREN:
                    middles.append(members[nearest.argmax()])
                    other = np.linalg.norm(rows[members] - rows[middles[-1]], axis=1)
                    owner[other < nearest] = len(middles) - 1
                    nearest = np.minimum(nearest, other)
            if np.bincount(owner).max() > LARGEST_CHILD * len(members):
                order.extend(members.tolist())
            else:
                for child, own in enumerate(middles):
                    grow(members[owner == child], own)
            after[node] = len(begin)

        grow(np.arange(len(rows)), 0)
        place = np.empty(len(rows), dtype=int)
        place[order] = np.arange(len(rows))
        return cls(
            rows=rows[order],
            ids=ids[order],
            begin=np.array(begin),
            end=np.array(end),
            after=np.array(after),
            centre=place[centre],
            radius=np.array(radius),
        )

    def dump(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **{name: getattr(self, name) for name in self.FIELDS})
        return buffer.getvalue()

    @classmethod
    def load(cls, data: bytes) -> CoverTree:
        with np.load(io.BytesIO(data)) as fields:
            return cls(**fields)

    def children(self, node: int) -> Iterator[int]:
        child = node + 1
        while child < self.after[node]:
            yield child
            child = self.after[child]


def best_of(row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ``k`` best results of each row, best first, and their ranks from 0."""
    order = np.lexsort((ids, -score, row))
    ordered = row[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < k], rank[rank < k]


def top_products(
    queries: CoverTree, data: CoverTree, k: int, floors: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest inner products of every query row with the rows of ``data``.

    Returns query rows, scores and ids of the results, ties by smaller id, and
    the kth score of every query row (its floor, or -inf, if fewer were found).
    A row is no match for a query of its own id.  ``floors`` are scores below
    which a query needs no results.

    Two nodes are compared through the largest product that their centres and
    covering radii allow; below the worst kth score of the query node's rows,
    the pair is dropped with everything under it.
    """
    worst = np.full(len(queries.rows), -np.inf) if floors is None else floors.astype(float)
    middles = queries.rows[queries.centre].astype(float) @ data.rows[data.centre].astype(float).T
    limits = (
        middles
        + np.outer(queries.radius, data.norm)
        + np.outer(queries.norm, data.radius)
        + np.outer(queries.radius, data.radius)
    )
    limits += 1e-6 * np.abs(limits) + 1e-6
    row, score, ids = np.zeros(0, dtype=int), np.zeros(0), np.zeros(0, dtype=np.int64)
    waiting, size = [], 0

    def settle() -> None:
        nonlocal row, score, ids, waiting, size
        row, score, ids = (np.concatenate(x) for x in zip((row, score, ids), *waiting))
        best, rank = best_of(row, score, ids, k)
        row, score, ids = row[best], score[best], ids[best]
        full = rank == k - 1
        worst[row[full]] = np.maximum(worst[row[full]], score[full])
        waiting, size = [], 0

    pairs = [(0, 0)]
    while pairs:
        q, d = pairs.pop()
        rows = slice(queries.begin[q], queries.end[q])
        if limits[q, d] < worst[rows].min():
            continue
        q_leaf, d_leaf = queries.after[q] == q + 1, data.after[d] == d + 1
        if q_leaf and d_leaf:
            own = slice(data.begin[d], data.end[d])
            products = queries.rows[rows] @ data.rows[own].T
            at, found = np.nonzero(products >= worst[rows, None])
            other = queries.ids[rows][at] != data.ids[own][found]
            at, found = at[other], found[other]
            waiting.append((at + queries.begin[q], products[at, found].astype(float), data.ids[own][found]))
            size += len(at)
            if size > HELD_RESULTS:
                settle()
        elif d_leaf or (not q_leaf and queries.radius[q] > data.radius[d]):
            pairs.extend((child, d) for child in queries.children(q))
        else:
            pairs.extend((q, child) for child in sorted(data.children(d), key=lambda c: limits[q, c]))
    settle()
    return row, score, ids, worst
