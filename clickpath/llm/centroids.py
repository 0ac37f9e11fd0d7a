"""Exact k-means over whole-number vectors, with heaps of expiring bounds.

A vector can only change its cluster once the centroids have moved so far that
another one may be nearer.  How far that is, its gap, is known when the vector
is assigned: the distance to the second nearest centroid less that to the
nearest.  Each block of vectors keeps one heap of gaps for each cluster.  After
a round, only vectors whose gap is used up by their cluster's drift so far are
popped and compared with all centroids; the others aren't touched.

The vectors are packed into blocks and written once, bucketed by block.  The
assignments and heaps of a round are a small table with the same buckets, so
joining the two moves no data.  The driver sees only the centroids.
"""

from __future__ import annotations

import hashlib
import heapq
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.common import corpus_table, stored
from clickpath.sources.workspace import new_folder

CLUSTERS = 40
ROUNDS = 5
SCALE = 256
WIDTH = 64
SEED = 2
BLOCK_ROWS = 4096
BLOCKS_PER_BUCKET = 256

STATE = "block bigint, owners binary, gaps binary, rows binary, ends binary"
CHANGES = "cluster int, place int, change bigint"


def clusterable(vectors: DataFrame, width: int = WIDTH) -> DataFrame:
    """Rows with an id and exactly ``width`` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") == width) & finite
    return vectors.where(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The scaled vectors whose ids have the smallest hashes under ``seed``, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    picked = vectors.orderBy(digest, "embedding").limit(count).select("embedding").toPandas()
    return np.floor(SCALE * np.array(picked["embedding"].tolist(), dtype=float))


def packed_blocks(vectors: DataFrame) -> DataFrame:
    """``block, ids, kind, components``: up to ``BLOCK_ROWS`` scaled vectors a row, in the smallest number type."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            rows = np.floor(SCALE * batch.column("embedding").flatten().to_numpy().reshape(len(ids), -1))
            for at in range(0, len(ids), BLOCK_ROWS):
                part = rows[at : at + BLOCK_ROWS]
                kind = next(k for k in ("int16", "int32", "float64") if k == "float64" or np.abs(part).max() <= np.iinfo(k).max)
                yield pa.RecordBatch.from_pydict(
                    {
                        "ids": pa.array([ids[at : at + BLOCK_ROWS].tobytes()], pa.binary()),
                        "kind": [kind],
                        "components": pa.array([part.astype(kind).tobytes()], pa.binary()),
                    }
                )

    packed = vectors.mapInArrow(pack, "ids binary, kind string, components binary")
    return packed.select(F.monotonically_increasing_id().alias("block"), "*")


def bucketed(df: DataFrame, buckets: int, names: list[str]) -> DataFrame:
    """``df`` written to the shared folder in buckets of ``block``; its table's name is added to ``names``."""
    names.append(f"clickpath_{uuid.uuid4().hex}")
    path = new_folder(df.sparkSession, "vector-buckets")
    df.write.bucketBy(buckets, "block").option("path", path).saveAsTable(names[-1])
    return df.sparkSession.table(names[-1])


def unpacked(kind: str, components: bytes, width: int) -> np.ndarray:
    return np.frombuffer(components, kind).reshape(-1, width).astype(float)


def square_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centroid, exact for whole numbers below 2^53."""
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centroids.T + (centroids**2).sum(axis=1)


class Gaps:
    """One heap for each cluster of ``(gap + the cluster's drift when it was measured, row)``."""

    def __init__(self, heaps: list[list[tuple[float, int]]]):
        self.heaps = heaps

    @classmethod
    def load(cls, gaps: bytes, rows: bytes, ends: bytes) -> Gaps:
        items = list(zip(np.frombuffer(gaps).tolist(), np.frombuffer(rows, np.int32).tolist()))
        bounds = [0, *np.frombuffer(ends, np.int32).tolist()]
        return cls([items[a:b] for a, b in zip(bounds, bounds[1:])])

    def dump(self) -> tuple[bytes, bytes, bytes]:
        items = [item for heap in self.heaps for item in heap]
        gaps, rows = np.array([g for g, _ in items]), np.array([r for _, r in items], np.int32)
        return gaps.tobytes(), rows.tobytes(), np.cumsum([len(h) for h in self.heaps], dtype=np.int32).tobytes()

    def expired(self, drift: np.ndarray) -> list[int]:
        """Pop the rows whose cluster has drifted as far as their gap."""
        popped = []
        for heap, moved in zip(self.heaps, drift.tolist()):
            # Bounds are rounded, so a gap counts as used up a little early; equal distances must be compared too.
            while heap and heap[0][0] <= moved + 1e-6 * (1 + moved):
                popped.append(heapq.heappop(heap)[1])
        return popped

    def add(self, row: int, cluster: int, gap: float) -> None:
        heapq.heappush(self.heaps[cluster], (gap, row))


def reassigned(centroids: np.ndarray, drift: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A task that rescans the expired rows of each block; blocks without a state are new, all of their rows expired.

    ``drift`` holds how much each cluster's gaps have shrunk so far.
    """
    width = centroids.shape[1]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, kind, components, owners, *state in batch.itertuples(index=False, name=None):
                values = unpacked(kind, components, width)
                if owners is None:
                    owners, gaps, rows = np.full(len(values), -1, np.int32), Gaps([[] for _ in centroids]), np.arange(len(values))
                else:
                    owners, gaps = np.frombuffer(owners, np.int32).copy(), Gaps.load(*state)
                    rows = np.array(gaps.expired(drift), dtype=int)
                if len(rows):
                    away = square_distances(values[rows], centroids)
                    nearest = away.argmin(axis=1)
                    ranked = np.sqrt(np.partition(away, 1, axis=1)[:, :2]) if len(centroids) > 1 else None
                    gap = np.full(len(rows), np.inf) if ranked is None else ranked[:, 1] - ranked[:, 0]
                    for row, cluster, left in zip(rows.tolist(), nearest.tolist(), (gap + drift[nearest]).tolist()):
                        gaps.add(row, cluster, left)
                    owners[rows] = nearest
                yield pd.DataFrame([(block, owners.tobytes(), *gaps.dump())], columns=["block", "owners", "gaps", "rows", "ends"])

    return assign


def member_changes(clusters: int, width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A task that sums, over its blocks, the vectors that joined each cluster less those that left it.

    The place after the last component holds the number of vectors.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        changes = np.zeros((clusters, width + 1))
        for batch in batches:
            for kind, components, after, before in batch.itertuples(index=False, name=None):
                values = unpacked(kind, components, width)
                after = np.frombuffer(after, np.int32)
                before = np.full(len(after), -1, np.int32) if before is None else np.frombuffer(before, np.int32)
                moved = np.flatnonzero(after != before)
                counted = np.column_stack([values[moved], np.ones(len(moved))])
                np.add.at(changes, after[moved], counted)
                left = before[moved] >= 0
                np.subtract.at(changes, before[moved][left], counted[left])
        cluster, place = np.nonzero(changes)
        yield pd.DataFrame({"cluster": cluster, "place": place, "change": changes[cluster, place].astype(np.int64)})

    return add_up


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of every vector after ``rounds`` of k-means, and the centroids.

    Components are scaled to whole numbers.  Each round assigns every vector to
    the nearest centroid (ties: the smaller number) and moves a centroid that
    has vectors to their mean, rounded down; at last the vectors are assigned
    once more.  ``distance`` is squared, and exact below 2^53.

    Rows without an id, and vectors that are null, of another width or hold a
    null or non-finite component, take no part.  Repeated rows count each time.
    With fewer vectors than ``clusters`` each one starts a cluster; without any
    the result is empty.
    """
    spark = vectors.sparkSession
    usable = clusterable(vectors, width)
    centroids = first_centroids(usable, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), centroids
    names: list[str] = []
    packed = stored(packed_blocks(usable), "packed-vectors")
    buckets = max(spark.sparkContext.defaultParallelism, -(-packed.count() // BLOCKS_PER_BUCKET))
    blocks = bucketed(packed.repartition(buckets, "block"), buckets, names)
    state = spark.createDataFrame([], STATE)
    totals = np.zeros((len(centroids), width + 1), dtype=object)
    drift = np.zeros(len(centroids))
    for left in range(rounds, -1, -1):
        known = blocks.select("block", "kind", "components").join(state, "block", "left")
        after = bucketed(known.mapInPandas(reassigned(centroids, drift), STATE), buckets, names)
        if left:
            both = blocks.join(after.select("block", F.col("owners").alias("after")), "block").join(
                state.select("block", "owners"), "block", "left"
            )
            sums = both.select("kind", "components", "after", "owners").mapInPandas(member_changes(*centroids.shape), CHANGES)
            for cluster, place, change in sums.groupBy("cluster", "place").agg(F.sum("change")).collect():
                totals[cluster, place] += change
            moved = centroids.copy()
            for cluster in np.flatnonzero(totals[:, -1]):
                moved[cluster] = (totals[cluster, :-1] // totals[cluster, -1]).astype(float)
            steps = np.linalg.norm(moved - centroids, axis=1)
            others = np.array([np.delete(steps, i).max(initial=0) for i in range(len(steps))])
            drift, centroids = drift + steps + others, moved
        state = after

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, kind, components, owners in batch.itertuples(index=False, name=None):
                cluster = np.frombuffer(owners, np.int32)
                away = ((unpacked(kind, components, width) - centroids[cluster]) ** 2).sum(axis=1)
                yield pd.DataFrame({"vec_id": np.frombuffer(ids, np.int64), "cluster": cluster, "distance": away.astype(np.int64)})

    found = blocks.join(state.select("block", "owners"), "block").select("ids", "kind", "components", "owners")
    assigned = stored(found.mapInPandas(measure, "vec_id bigint, cluster int, distance bigint"), "vector-clusters")
    # The files stay in the shared folder; only the names leave the catalog.
    for name in names:
        spark.sql(f"DROP TABLE {name}")
    return assigned, centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every one of the ``embeddings``, with the inertia and a digest of its centroid."""
    assigned, centroids = cluster_vectors(corpus_table(spark, data_dir, "embeddings"))
    digests = [
        (i, hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest()) for i, c in enumerate(centroids)
    ]
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each centroid.
    centres = spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(inertia, "cluster")
    total = assigned.select(F.sum("distance")).scalar()
    return assigned.join(F.broadcast(centres), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256"
    )
