"""Hard negatives for contrastive training: anchor clusters share sorted candidate lists.

An anchor's positives are its nearest rows of the same label.  Its negatives are
the nearest rows of another label whose score keeps a stated distance from the
positive's, so that they are hard but not mislabelled copies.

Anchors of similar direction form a cluster.  No member's score with a candidate
exceeds a bound that follows from the candidate's angle to the cluster's centre
and the cluster's width.  The candidates are sorted by that bound once for each
cluster, and every member walks the list until the bound falls below the worst
score it still needs.

Candidates are cut into tiles and anchors into shelves of bounded size, and
each task searches one tile for one shelf.  Tiles are searched in waves, each as
large as all before it: what was found so far tells the next wave which scores are
still needed, so the results of all waves together grow with the logarithm of the
number of tiles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.common import stored
from clickpath.llm.covertree import best_of

ANCHOR_STEP = 100
POSITIVES = 5
NEGATIVES = 10
# A negative's score as a percentage of the positive's.
LEAST_SHARE = 30
LARGEST_SHARE = 90
SCALE = 256

TILE_ROWS = 1 << 16
LEAST_TILE_ROWS = 1 << 12
SHELF_ROWS = 1 << 16
MAX_CLUSTERS = 64
# Rows of a block of scores.
SCORED_MEMBERS = 1024
FIRST_STEP, LARGEST_STEP = 256, 4096

FOUND = "anchor bigint, slot int, vec_id bigint, score bigint"


def scaled_rows(embeddings: pd.Series, width: int) -> np.ndarray:
    """``floor(SCALE * x)`` of every component; missing trailing ones are zero."""
    rows = np.zeros((len(embeddings), width))
    for row, values in zip(rows, embeddings):
        row[: len(values)] = values
    return np.floor(SCALE * rows)


def directions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and unit vectors; a zero row stays zero."""
    length = np.linalg.norm(rows, axis=1)
    return length, rows / np.where(length > 0, length, 1)[:, None]


def clusters_of(units: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Centre and members of each cluster; centres are rows picked farthest first."""
    middles, nearest, owner = [0], units @ units[0], np.zeros(len(units), dtype=int)
    while len(middles) < min(MAX_CLUSTERS, 1 + len(units) // 16) and nearest.min() < 1 - 1e-9:
        middles.append(int(nearest.argmin()))
        closeness = units @ units[middles[-1]]
        owner[closeness > nearest] = len(middles) - 1
        nearest = np.maximum(nearest, closeness)
    return [(units[middle], np.flatnonzero(owner == i)) for i, middle in enumerate(middles)]


def angular_bounds(centre: np.ndarray, members: np.ndarray, length: np.ndarray, units: np.ndarray) -> np.ndarray:
    """For each candidate, the largest product it can have with a unit vector of the cluster."""
    width = np.arccos(np.clip(members @ centre, -1, 1)).max()
    away = np.arccos(np.clip(units @ centre, -1, 1))
    return length * np.cos(np.maximum(away - width, 0)) + 1e-6 * (1 + length)


def walk(anchors: pd.DataFrame, candidates: pd.DataFrame, width: int, k: int, same_label: bool) -> pd.DataFrame:
    """The ``k`` best candidates in each window of every anchor: ``anchor, slot, vec_id, score``.

    ``lows`` and ``highs`` hold the windows of an anchor, one for each slot.
    """
    rows, others = scaled_rows(anchors["embedding"], width), scaled_rows(candidates["embedding"], width)
    (length, units), (other_length, other_units) = directions(rows), directions(others)
    low, high = (np.array(anchors[name].tolist(), dtype=float) for name in ("lows", "highs"))
    low[low > high] = np.inf
    slots = low.shape[1]
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    other_ids, other_labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
    results = []
    for centre, cluster in clusters_of(units):
        bounds = angular_bounds(centre, units[cluster], other_length, other_units)
        order = np.argsort(-bounds)
        for part in range(0, len(cluster), SCORED_MEMBERS):
            members = cluster[part : part + SCORED_MEMBERS]
            place, score, found = np.zeros(0, dtype=int), np.zeros(0), np.zeros(0, dtype=np.int64)
            at, step = 0, FIRST_STEP
            while at < len(order):
                # The list is sorted, so a member whose need exceeds this bound has seen all it can use.
                members = members[length[members] * bounds[order[at]] + 1e-6 >= low[members].min(axis=1)]
                if not len(members):
                    break
                near = order[at : at + step]
                products = rows[members] @ others[near].T
                wanted = (labels[members][:, None] == other_labels[near]) == same_label
                wanted &= ids[members][:, None] != other_ids[near]
                for slot in range(slots):
                    fits = wanted & (products >= low[members, slot, None]) & (products <= high[members, slot, None])
                    member, hit = np.nonzero(fits)
                    place = np.concatenate([place, members[member] * slots + slot])
                    score = np.concatenate([score, products[member, hit]])
                    found = np.concatenate([found, other_ids[near[hit]]])
                best, rank = best_of(place, score, found, k)
                place, score, found = place[best], score[best], found[best]
                last = rank == k - 1
                low[place[last] // slots, place[last] % slots] = score[last]
                at, step = at + step, min(2 * step, LARGEST_STEP)
            results.append((place, score, found))
    place, score, found = (np.concatenate(x) for x in zip(*results))
    numbers = anchors["anchor"].to_numpy()[place // slots]
    return pd.DataFrame({"anchor": numbers, "slot": place % slots, "vec_id": found, "score": score.astype(np.int64)})


def best_in_windows(
    anchors: DataFrame, shelves: int, dealt: DataFrame, tiles: int, width: int, k: int, same_label: bool
) -> DataFrame:
    """``anchor, slot, vec_id, score, rank`` of the ``k`` best rows in every window of every anchor.

    ``anchors`` has ``anchor, shelf, vec_id, label, embedding, lows, highs``, with
    equally many windows in each row; ``dealt`` has ``wave, tile, vec_id, label,
    embedding``.
    """
    ranking = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    best = None
    for wave in range(1, (tiles - 1).bit_length() + 1 if tiles > 1 else 2):
        asked = anchors
        if best is not None:
            # A slot with k results needs no lower score than its last one.
            last = F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("last")
            floors = best.where(F.col("rank") == k).groupBy(F.col("anchor").alias("of")).agg(last)
            raised = F.transform("lows", lambda low, slot: F.greatest(low, F.try_element_at("last", slot)))
            asked = anchors.join(floors, F.col("anchor") == F.col("of"), "left").withColumn(
                "lows", F.when(F.col("last").isNull(), F.col("lows")).otherwise(raised)
            ).drop("of", "last")
        first = 0 if wave == 1 else 1 << (wave - 1)
        asked = asked.withColumn("tile", F.explode(F.sequence(F.lit(first), F.lit(min(tiles, 1 << wave) - 1))))
        searched = dealt.where(F.col("wave") == wave).withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))))

        def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            if queries.empty or rows.empty:
                return pd.DataFrame({"anchor": [], "slot": [], "vec_id": [], "score": []})
            return walk(queries, rows, width, k, same_label)

        found = asked.groupBy("tile", "shelf").cogroup(searched.groupBy("tile", "shelf")).applyInPandas(search, FOUND)
        merged = found if best is None else found.unionByName(best.drop("rank"))
        best = stored(merged.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k), "best-in-windows")
    return best


def hard_negatives(
    vectors: DataFrame,
    anchor_step: int = ANCHOR_STEP,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    shares: tuple[int, int] = (LEAST_SHARE, LARGEST_SHARE),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; rows whose id is divisible by
    ``anchor_step`` are the anchors.  A score is the inner product of the
    components scaled to whole numbers, exact up to 2^53.  The positives are the
    best rows of the anchor's label, the negatives of a positive the best rows of
    other labels that score between the two ``shares`` (in percent) of its score.
    Ties go to the smaller id; where there are fewer rows, all are returned, and a
    positive below zero has no negatives.

    Rows without an id or a label, and vectors that are null, empty or hold a null
    or non-finite component, take no part.  Identical rows count once.  Missing
    trailing components are zero.  A row under the anchor's own id is never its
    positive or negative.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(finite)
    rows = stored(usable.select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding").distinct(), "labelled-vectors")
    anchor = F.col("vec_id") % anchor_step == 0
    shape = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(anchor).alias("anchors"), F.max(F.size("embedding")).alias("width")).first()
    if not shape["anchors"]:
        return spark.createDataFrame(
            [],
            "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint",
        )
    tiles = max(-(-shape["n"] // TILE_ROWS), min(-(-shape["n"] // LEAST_TILE_ROWS), spark.sparkContext.defaultParallelism))
    spread = F.xxhash64("vec_id", "embedding")
    # Tiles 0 and 1 are the first wave, 2 and 3 the second, 4 to 7 the third.
    tiled = rows.withColumn("tile", F.pmod(spread, F.lit(tiles)).cast("int"))
    dealt = stored(tiled.withColumn("wave", F.length(F.bin("tile"))).repartition("tile"), "tiled-vectors")
    shelves = -(-shape["anchors"] // SHELF_ROWS)
    numbered = rows.where(anchor).select(
        F.monotonically_increasing_id().alias("anchor"), F.pmod(spread, F.lit(shelves)).cast("int").alias("shelf"), "*"
    )
    anchors = stored(numbered, "anchors")
    everything = anchors.withColumns({"lows": F.array(F.lit(-(2**62))), "highs": F.array(F.lit(2**62))})
    near = best_in_windows(everything, shelves, dealt, tiles, shape["width"], positives, True).select(
        "anchor", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # The whole scores s with least * p <= 100 * s <= largest * p; none if p is below zero.
    slots = F.sequence(F.lit(0), F.lit(positives - 1))
    scores = near.groupBy(F.col("anchor").alias("of")).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "positive_score"))).alias("scores")
    )

    def window(share: int, rounded_up: int, closed: int):
        def bound(slot):
            score = F.try_element_at("scores", slot)
            return F.when(score >= 0, F.floor((score * share + rounded_up) / 100)).otherwise(closed)

        return F.transform(slots, bound)

    windowed = anchors.join(scores, F.col("anchor") == F.col("of")).select(
        *anchors.columns, window(shares[0], 99, 1).alias("lows"), window(shares[1], 0, 0).alias("highs")
    )
    far = best_in_windows(windowed, shelves, dealt, tiles, shape["width"], negatives, False)
    named = far.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(near, ["anchor", "slot"])
    return named.join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
