"""Pages filled up to a message size, cut from an ordered table without a single long task.

Where a page ends depends on where it began, and so on all pages before it.  The
records are therefore cut into segments.  What a segment does to the page that is
open at its start is worked out for every size that page may have: which records
start new pages, and how full the last one is.  Few such cases differ, since pages
that began apart soon end at the same record.  Walking over these cases, one segment
after the other, gives the size and the number of the page open at each segment's
start, and with them all segments are cut at once.

Only sizes go through these steps.  The records themselves are shuffled once, at the end:
each goes to the segment in which its page starts, where the pages are put together.
"""

from __future__ import annotations

import json
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.export import BUSINESS_TYPE, ENRICHED_COLUMNS, MESSAGE_LIMIT_BYTES, PAGE_NO, wire_record
from clickpath.sources.workspace import new_folder

SEGMENT_ROWS = 1_000_000

CASES = "segment bigint, above bigint, fill bigint, n_pages bigint"
STARTS = "segment bigint, pos bigint, page bigint"


def _page_ends(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Running total of ``sizes`` from 0, and for each record the first one that a page begun there can't take."""
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    fitting = np.searchsorted(total, total[:-1] + room, side="right") - 1
    return total, np.maximum(fitting, np.arange(len(sizes)) + 1)


def segment_cases(sizes: np.ndarray, room: int) -> list[tuple[int, int, int]]:
    """What a segment does to an open page, as ``(above, fill, n_pages)`` by falling ``above``.

    The first case whose ``above`` is less than the open page's size holds: the
    segment starts ``n_pages`` pages and the last of them is filled to ``fill``.
    With no new page, ``fill`` comes on top of the open page's size.
    """
    total, ends = _page_ends(sizes, room)
    n = len(sizes)
    # The open page holds a record, so it takes at most as many of these as a new page would.
    first = np.arange(min(ends[0], n - 1) + 1)
    last, pages = first.copy(), np.ones(len(first), dtype=int)
    while (going := ends[last] < n).any():
        last[going] = ends[last[going]]
        pages += going
    cases = list(zip((room - total[first + 1]).tolist(), (total[n] - total[last]).tolist(), pages.tolist()))
    if total[n] < room:
        cases.append((-1, int(total[n]), 0))
    return [case for i, case in enumerate(cases) if i + 1 == len(cases) or case[1:] != cases[i + 1][1:]]


def page_starts(sizes: np.ndarray, room: int, filled: int) -> list[int]:
    """Records of a segment that start a page, if the page open before it is ``filled`` so far."""
    total, ends = _page_ends(sizes, room)
    at, starts = max(int(np.searchsorted(total, room - filled, side="right")) - 1, 0), []
    while at < len(sizes):
        starts.append(at)
        at = int(ends[at])
    return starts


def paginate_by_size(
    numbered: DataFrame,
    start_date: str | None,
    max_bytes: int = MESSAGE_LIMIT_BYTES,
    business_type: str = BUSINESS_TYPE,
    page_no: int = PAGE_NO,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """``page_index, data`` of pages whose envelopes are as long as ``max_bytes`` allows.

    ``numbered`` holds the records with their position ``pos``, without gaps from 0.
    Records join a page in order until the next one would make its envelope too
    long; a record that is too long by itself gets a page of its own.  The other
    parameters are those of :func:`clickpath.operators.export.envelopes`.
    """
    frame = {"businessType": business_type, "data": [], "startDate": start_date or "", "pageNo": page_no}
    # Every record brings a comma, except for one.
    room = max_bytes - len(json.dumps(frame, ensure_ascii=False, separators=(",", ":")).encode()) + 1
    segment = F.floor(F.col("pos") / segment_rows).alias("segment")
    sizes = numbered.select(segment, "pos", (F.octet_length(F.to_json(wire_record(ENRICHED_COLUMNS))) + 1).alias("size"))

    def cases(rows: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(segment_cases(rows.sort_values("pos")["size"].to_numpy(), room), columns=["above", "fill", "n_pages"])
        return found.assign(segment=rows["segment"].iloc[0])[["segment", "above", "fill", "n_pages"]]

    def starts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        entry = rows.iloc[0]
        begun = rows["pos"].to_numpy()[page_starts(rows["size"].to_numpy(), room, entry["filled"])]
        return pd.DataFrame({"segment": entry["segment"], "pos": begun, "page": entry["pages_before"] + np.arange(len(begun))})

    # One entry for each segment; the first has no open page, which counts as a full one.
    entries, filled, pages, open_since = [], room + 1, 0, 0
    ordered = sizes.groupBy("segment").applyInPandas(cases, CASES).orderBy("segment", F.desc("above"))
    for number, options in groupby(ordered.toLocalIterator(), key=lambda case: case["segment"]):
        entries.append((number, filled, pages, open_since))
        case = next(option for option in options if option["above"] < filled)
        filled = case["fill"] + (0 if case["n_pages"] else filled)
        pages += case["n_pages"]
        open_since = number if case["n_pages"] else open_since
    spark = numbered.sparkSession
    known = spark.createDataFrame(entries, "segment bigint, filled bigint, pages_before bigint, open_since bigint")
    stored = new_folder(spark, "page_starts")
    sizes.join(F.broadcast(known), "segment").groupBy("segment").applyInPandas(starts, STARTS).write.parquet(stored)
    begun = spark.read.schema(STARTS).parquet(stored)

    # Records before the first page start of their segment belong to the page that was open.
    first = begun.groupBy("segment").agg(F.min("pos").alias("first"))
    home = F.when(F.col("pos") >= F.col("first"), F.col("segment")).otherwise(F.col("open_since")).alias("home")
    records = (
        numbered.withColumn("segment", segment)
        .join(F.broadcast(known.join(first, "segment", "left")), "segment")
        .select(home, "pos", wire_record(ENRICHED_COLUMNS).alias("r"))
    )
    so_far = Window.partitionBy("home").orderBy("pos")
    placed = (
        records.unionByName(begun.withColumnRenamed("segment", "home"), allowMissingColumns=True)
        .withColumn("page_index", F.max("page").over(so_far))
        .where("r is not null")
    )
    # With "home" among the keys, the rows stay where the window has put them.
    pages_of = placed.groupBy("home", "page_index").agg(F.sort_array(F.collect_list(F.struct("pos", "r"))).alias("items"))
    return pages_of.select("page_index", F.transform("items", lambda x: x["r"]).alias("data"))
