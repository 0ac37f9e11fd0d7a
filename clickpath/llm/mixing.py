"""Interleaving sources at target weights with proportionate-fair schedules.

Every source has an exact share of all documents placed so far: its weight among
the sources that still have some.  The mixture is cut into rounds that are just
long enough for each source to run in every one.  At a round's ends the exact
shares are rounded to whole turns, so nothing adds up from round to round.  Within
a round a source with ``q`` turns of ``n`` slots releases its turn ``k`` at slot
``floor(k * n / q)`` and must have run it by ``ceil((k + 1) * n / q)``; the released
turn with the earliest deadline runs.

Rounding and order are each less than one turn off.  A turn is half a block, so
every source stays within one block of its exact share.  In a round in which a
source runs out, this holds at the round's ends.

Rounds don't depend on each other: tasks work them out in parallel from one number
per source, and documents find their slot by a join.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.common import attach, corpus_table, document_key, number_within, stored

BLOCK_DOCUMENTS = 16
# Without given weights a source weighs its number of documents to this power.
TEMPERATURE = 0.5
# Slots that a task holds before it passes them on.
HELD_SLOTS = 1 << 16

SLOT_SCHEMA = "of_source string, turn bigint, slot bigint, release bigint, deadline bigint, phase int"


def fair_slots(quota: list[int]) -> list[list[int]]:
    """The slots of one round that each source gets, by earliest deadline among released turns."""
    period = sum(quota)
    released = [[] for _ in range(period)]
    for i, q in enumerate(quota):
        for k in range(q):
            released[k * period // q].append((-(-(k + 1) * period // q), i))
    waiting, slots = [], [[] for _ in quota]
    for slot, new in enumerate(released):
        for turn in new:
            heapq.heappush(waiting, turn)
        slots[heapq.heappop(waiting)[1]].append(slot)
    return slots


class Shares(NamedTuple):
    """Exact shares of sources with ``turns`` to run at ``weights``, at any slot.

    A source takes ``weights`` turns per unit of time until it runs out at
    ``turns / weights``; ``ends`` are these times in order, ``slots`` the turns that
    all sources together have run by then.
    """

    turns: np.ndarray
    weights: np.ndarray
    ends: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, turns: list[int], weights: list[float]) -> Shares:
        n, w = np.array(turns, dtype=np.int64), np.array(weights, dtype=float)
        order = np.argsort(n / w, kind="stable")
        ends = (n / w)[order]
        active = np.cumsum(w[order][::-1])[::-1]
        return cls(n, w, ends, np.cumsum(np.diff(ends, prepend=0.0) * active))

    def round_slots(self) -> int:
        """The length of a round: every source that has turns left runs in each."""
        return int(np.ceil(self.weights.sum() / self.weights.min())) + 1

    def exact(self, slot: int) -> np.ndarray:
        """How many turns each source should have run before ``slot``."""
        time = np.interp(slot, np.append(0.0, self.slots), np.append(0.0, self.ends))
        return np.minimum(self.weights * time, self.turns)

    def whole(self, slot: int) -> np.ndarray:
        """``exact`` in whole turns that add up to ``slot``: the largest remainders are rounded up."""
        if slot >= self.turns.sum():
            return self.turns
        exact = self.exact(slot)
        down = np.floor(exact).astype(np.int64)
        up = np.argsort(down - exact, kind="stable")[: slot - down.sum()]
        down[up] += 1
        return down


def round_turns(shares: Shares, start: int, end: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``source, turn, slot, release, deadline`` of all slots from ``start`` to ``end``, one round."""
    before = shares.whole(start)
    quota = shares.whole(end) - before
    (running,) = np.nonzero(quota)
    quotas, period = quota[running].tolist(), end - start
    for i, q, own in zip(running.tolist(), quotas, fair_slots(quotas)):
        for k, slot in enumerate(own):
            release, deadline = k * period // q, -(-(k + 1) * period // q)
            yield i, int(before[i]) + k, start + slot, start + release, start + deadline


def schedule(spark: SparkSession, sources: list[str | None], shares: Shares) -> DataFrame:
    """One row per slot of the mixture: the source and its turn that runs there."""
    total, length = int(shares.turns.sum()), shares.round_slots()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def table(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=["of_source", "turn", "slot", "release", "deadline", "phase"])

        rows = []
        for batch in batches:
            for start in (batch["id"] * length).tolist():
                phase = int(np.searchsorted(shares.slots, start, side="right"))
                turns = round_turns(shares, start, min(start + length, total))
                rows += [(sources[i], *turn, phase) for i, *turn in turns]
                if len(rows) >= HELD_SLOTS:
                    yield table(rows)
                    rows = []
        yield table(rows)

    return spark.range(-(-total // length)).mapInPandas(run, SLOT_SCHEMA)


def mix_positions(
    docs: DataFrame, weights: dict[str, float] | None = None, block_documents: int = BLOCK_DOCUMENTS
) -> DataFrame:
    """Where each document of ``docs`` (``doc_id, text, source``) comes in the mixture.

    Returns ``doc_id, source, turn`` (of the source), ``slot`` (of the
    mixture), ``release, deadline`` (the slots between which the turn had to
    run), ``phase`` (how many sources had run out when the round began), ``position``
    and ``doc_key``.  No document is left out.  Within a source the order is
    pseudo-random but fixed.  Weights must be positive; a source missing from
    ``weights`` gets the smallest one.  Documents without a source are a source
    of their own; repeated rows are one
    document, under the smallest of their sources.

    One number per source passes through Spark's driver, and a round has about as many
    slots as the smallest weight goes into all of them.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    turn_documents = max(1, block_documents // 2)
    known = docs.groupBy("doc_id", document_key().alias("doc_key")).agg(F.min("source").alias("source"))
    numbered = stored(number_within(known, "source", ["doc_key", "doc_id"], "mixing"), "source-order")
    counted = numbered.groupBy("source").count().collect()
    sizes = {r["source"]: r["count"] for r in sorted(counted, key=lambda r: (r["source"] is not None, r["source"]))}
    if weights:
        target = [weights.get(s, min(weights.values())) for s in sizes]
    else:
        target = [n**TEMPERATURE for n in sizes.values()]
    placed = numbered.withColumn("turn", F.floor(F.col("row_no") / turn_documents))
    if sizes:
        shares = Shares.of([-(-n // turn_documents) for n in sizes.values()], target)
        slots = stored(schedule(docs.sparkSession, list(sizes), shares), "mixing-slots")
    else:
        slots = docs.sparkSession.createDataFrame([], SLOT_SCHEMA)
    return (
        placed.join(
            slots.withColumnRenamed("turn", "_turn"),
            F.col("source").eqNullSafe(F.col("of_source")) & (F.col("turn") == F.col("_turn")),
        )
        .withColumn("position", F.col("slot") * turn_documents + F.col("row_no") % turn_documents)
        .select("doc_id", "source", "turn", "slot", "release", "deadline", "phase", "position", "doc_key")
    )


def mixed(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """All rows and columns of ``docs`` in the order of the mixture."""
    places = mix_positions(docs, weights).select("doc_id", "doc_key", F.col("position").alias("_position"))
    return attach(docs, stored(places, "positions")).orderBy("_position").drop("_position")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixture positions of all ``documents`` at square-root weights."""
    return mix_positions(corpus_table(spark, data_dir, "documents")).drop("doc_key")
