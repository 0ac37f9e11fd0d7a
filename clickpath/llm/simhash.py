"""SimHash near-duplicates, found through pivot distance tables.

A document's fingerprint has a bit for every bit that more than half of its
shingle hashes set.  Documents are near-duplicates when their fingerprints
differ in at most ``max_distance`` bits, directly or through others.

For every distinct fingerprint the Hamming distances to a set of reference
fingerprints (pivots) are computed once.  By the triangle inequality the
distances of two fingerprints to any pivot differ by no more than the
fingerprints themselves, so a pair whose largest coordinate difference exceeds
``max_distance`` is discarded without looking at it; survivors are verified
bit by bit.

Only pairs that can match are brought together.  Cut into ``max_distance + 2``
parts, two matching fingerprints agree on at least two of the parts, so they
share a bucket for some pair of parts.  A bucket with more fingerprints than
one task should compare is cut again by the same rule on its free bits, until
it is small enough; the last cut leaves so few free bits that it always is.
Inside a bucket links are reduced to one edge per fingerprint, so a large
group of near copies costs a row for each member, not for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.common import corpus_table, stored
from clickpath.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
PIVOTS = 16
# Fingerprints that one task compares with each other at a time.
BUCKET_ROWS = 2048
# Shingles whose hashes are held as single bits at a time.
SLICE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of ``text`` as an unsigned integer; 0 without words.

    A-Z are lower-cased and words split at ASCII white space.  A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), SLICE):
        octets = hashes[i : i + SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        values = [fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", simhash("text").alias("fp"))


def pivot_fingerprints(n: int = PIVOTS) -> list[int]:
    """``n`` fixed reference fingerprints, as signed integers."""
    hashes = [xxhash.xxh64_intdigest(str(i).encode(), HASH_SEED) for i in range(n)]
    return np.array(hashes, dtype=np.uint64).view(np.int64).tolist()


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _cuts(shared: int, parts: int) -> list[int]:
    """Bit masks that add two of ``parts`` equal shares of the free bits to ``shared``."""
    free = [b for b in range(64) if not shared >> b & 1]
    shares = [sum(1 << int(b) for b in share) for share in np.array_split(free, parts)]
    return [shared | a | b for a, b in combinations(shares, 2)]


def matching_edges(distances: np.ndarray, fps: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the fingerprints of one bucket just as all matching pairs do.

    ``distances`` has a row of pivot distances for each fingerprint.  Returns
    the positions of each linked fingerprint and of the first of its group.
    """
    n = len(fps)
    label = np.arange(n)
    left, right = [], []
    step = max(1, (1 << 22) // (n * distances.shape[1]))
    for i in range(0, n, step):
        rows = distances[i : i + step]
        near = np.ones((len(rows), n), dtype=bool)
        for p in range(distances.shape[1]):
            near &= np.abs(rows[:, p, None] - distances[None, :, p]) <= max_distance
        a, b = np.nonzero(near)
        a += i
        a, b = a[a < b], b[a < b]
        same = np.bitwise_count(fps[a] ^ fps[b]) <= max_distance
        left.append(a[same])
        right.append(b[same])
    a, b = np.concatenate(left), np.concatenate(right)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = np.nonzero(label != np.arange(n))[0]
    return linked, label[linked]


def fingerprint_links(fps: DataFrame, max_distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Edges ``a, b`` between distinct fingerprints ``fp`` that span every group of matches."""
    distances = F.array(*[F.bit_count(F.col("fp").bitwiseXOR(F.lit(p))).cast("short") for p in pivot_fingerprints()])
    table = stored(fps.select("fp", distances.alias("distances")), "pivot-distances")
    parts = max_distance + 2

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members, rows in batch.itertuples(index=False, name=None):
                a, b = matching_edges(np.stack(rows), members.view(np.uint64), max_distance)
                yield pd.DataFrame({"a": members[a], "b": members[b]})

    edges = None
    crowded, masks = table.withColumn("shared", F.lit(0).cast("bigint")), [0]
    while True:
        cuts = {m: _cuts(m, parts) for m in masks}
        choice = F.create_map(
            *[F.lit(x) for m, new in cuts.items() for x in (_signed(m), [_signed(c) for c in new])]
        )
        spread = crowded.select("fp", "distances", F.explode(choice[F.col("shared")]).alias("shared")).withColumn(
            "bucket", F.col("fp").bitwiseAND(F.col("shared"))
        )
        sizes = stored(
            spread.groupBy("shared", "bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1), "buckets"
        )
        masks = sorted({c for new in cuts.values() for c in new})
        # With so few free bits left no bucket can exceed the bound.
        free = max(64 - m.bit_count() for m in masks)
        done = free < 63 and 1 << free <= bucket_rows or free <= parts
        small = sizes if done else sizes.where(F.col("n") <= bucket_rows)
        found = (
            spread.join(small.drop("n"), ["shared", "bucket"])
            .groupBy("shared", "bucket")
            .agg(F.collect_list("fp").alias("members"), F.collect_list("distances").alias("rows"))
            .select("members", "rows")
            .mapInPandas(compare, "a bigint, b bigint")
        )
        edges = found if edges is None else edges.unionByName(found)
        large = sizes.where(F.col("n") > bucket_rows)
        if done or large.isEmpty():
            return edges
        crowded = stored(spread.join(large.drop("n"), ["shared", "bucket"]).drop("bucket"), "crowded")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the
    smallest ``doc_id`` reachable over links of at most ``max_distance`` bits,
    the document's own included.  Null and empty texts have fingerprint zero
    and are linked like any other.  Repeated rows stay repeated.  Rows without
    a ``doc_id`` take part but never name a group; a group of only such rows
    has a null ``component_id``.  Other columns are ignored.
    """
    prints = stored(with_fingerprint(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_distance))
    linked = stored(groups.withColumnRenamed("node", "fp").join(distinct, "fp"), "linked")
    first = stored(linked.groupBy("component").agg(F.min("first_doc").alias("component_id")), "first-documents")
    named = linked.join(first, "component").select("fp", "component_id")
    lone = distinct.join(linked, "fp", "left_anti").select("fp", F.col("first_doc").alias("component_id"))
    ids = stored(named.unionByName(lone), "component-ids")
    return prints.join(ids, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"))
