"""Enriched events, exact pages and JSON envelopes.

The export joins every valid event with every identity row of its tracker id
(a left outer join: no identity gives one row with a null business id, two
give two rows), puts the result in one total order, cuts it into pages of
``page_size`` records and wraps each page in a JSON envelope::

    {"businessType": "CollectEvent", "data": [...], "startDate": ..., "pageNo": 1000}

Pages are exact (only the last one is short) without moving every row through
one task.  :func:`number_rows` range-partitions the records on the sort key,
sorts each partition, writes them to the shared folder with their partition
id and position inside the partition, and then adds the row counts of all
earlier partitions, taken from a table with one row per partition.  The
writes also cut the lineage, so a lost executor never re-runs the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.operators.events import EVENT_COLUMNS, valid_events
from clickpath.operators.messages import explode_envelopes
from clickpath.sources.workspace import new_folder

ENRICHED_COLUMNS = [*EVENT_COLUMNS, "biz_user_id"]
EXPORT_ORDER = [
    "event_time",
    "event_id",
    "biz_user_id",
    "device_id",
    "outer_user_id",
    "event_name",
    "event_day",
]
WIRE_NAMES = {
    "device_id": "deviceId",
    "outer_user_id": "outerUserId",
    "event_name": "eventName",
    "event_id": "eventId",
    "event_time": "eventTime",
    "event_day": "eventDay",
    "biz_user_id": "bizUserId",
}
BUSINESS_TYPE = "CollectEvent"
PAGE_SIZE = 1000
PAGE_NO = 1000
# A Kafka broker's default maximum message size.
MESSAGE_LIMIT_BYTES = 1_000_000

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


class MissingIdentityError(RuntimeError):
    """Raised in ``on_missing='error'`` mode when an event has no identity row."""


def enrich(events: DataFrame, identities: DataFrame, on_missing: str = "keep") -> DataFrame:
    """Events with the business id of every identity row of their user.

    ``on_missing='keep'`` leaves ``biz_user_id`` null for events without an
    identity; ``'error'`` raises :class:`MissingIdentityError` before anything
    is written.  A user that holds a large share of all events is split by
    adaptive execution's skew-join handling; the identity side is broadcast
    only when Spark measures it under the broadcast threshold.
    """
    if on_missing not in ("keep", "error"):
        raise ValueError(f"on_missing must be 'keep' or 'error', not {on_missing!r}")
    ids = identities.select("outer_user_id", "biz_user_id")
    if on_missing == "error":
        known = ids.select("outer_user_id").distinct()
        if not events.join(known, "outer_user_id", "left_anti").isEmpty():
            raise MissingIdentityError("some events have no identity; nothing was written")
    return events.join(ids, "outer_user_id", "left").select(*ENRICHED_COLUMNS)


def sort_columns(order: list[str]) -> list[Column]:
    """Ascending, nulls first, in binary string order."""
    return [F.col(c).asc_nulls_first() for c in order]


# Records per range partition when numbering rows: compact enriched records
# are around 150 bytes, so a partition holds a few hundred megabytes.
ROWS_PER_PARTITION = 2_000_000


def number_rows(
    spark: SparkSession,
    df: DataFrame,
    order: list[str],
    folder: str | None = None,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """``df`` with ``pos``, its 0-based position in ``order``, computed without a global window.

    ``df`` is first stored as is, so that the range partitioner's sampling pass
    and the shuffle read these compact rows instead of re-running the upstream
    plan (at scale: parsing raw export text and joining) twice.  Ties in
    ``order`` get consecutive positions in an unspecified order; rows that tie
    on every column are identical, so the result does not depend on it.
    Returns a DataFrame read back from the shared folder.
    """
    folder = folder or new_folder(spark, "numbered")
    df.write.parquet(f"{folder}/records")
    # A row id taken from the stored files is the same in the sampling pass and
    # in the shuffle; as the last sort key it splits runs of identical copies,
    # which would otherwise all fall into one range partition.
    records = spark.read.parquet(f"{folder}/records").withColumn("_row", F.monotonically_increasing_id())
    keys = [*sort_columns(order), F.col("_row")]
    partitions = max(spark.sparkContext.defaultParallelism, -(-records.count() // rows_per_partition))
    staged = (
        records.repartitionByRange(partitions, *keys)
        .sortWithinPartitions(*keys)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    staged.write.parquet(f"{folder}/ranged")
    stored = spark.read.parquet(f"{folder}/ranged")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _LOCAL_BITS)
    # One row per written partition: the bound on what is broadcast.
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        stored.join(F.broadcast(offsets), "_pid")
        .withColumn("pos", F.col("_offset") + local)
        .drop("_pid", "_mid", "_offset")
    )


def wire_record(columns: list[str] = ENRICHED_COLUMNS) -> Column:
    """The record as a struct with the camelCase names of the JSON format."""
    return F.struct(*[F.col(c).alias(WIRE_NAMES[c]) for c in columns])


def paginate(numbered: DataFrame, page_size: int = PAGE_SIZE, columns: list[str] = ENRICHED_COLUMNS) -> DataFrame:
    """Pack numbered records into pages: ``page_index`` and ``data`` (records in order).

    A page holds at most ``page_size`` records, so every group is bounded.
    """
    if page_size < 1:
        raise ValueError("page_size must be positive")
    item = F.struct(F.col("pos"), wire_record(columns).alias("r"))
    return (
        numbered.groupBy((F.col("pos") / F.lit(page_size)).cast("bigint").alias("page_index"))
        .agg(F.sort_array(F.collect_list(item)).alias("_items"))
        .select("page_index", F.transform("_items", lambda x: x["r"]).alias("data"))
    )


def envelopes(
    pages: DataFrame,
    start_date: str | None,
    business_type: str = BUSINESS_TYPE,
    page_no: int = PAGE_NO,
) -> DataFrame:
    """One JSON envelope per page: ``page_index, n_records, value``.

    ``startDate`` is passed in (``''`` when None) so reruns agree; ``pageNo`` is
    a constant of the format, not a page index.  Null record fields, such as a
    missing ``bizUserId``, are left out of the JSON.
    """
    envelope = F.struct(
        F.lit(business_type).alias("businessType"),
        F.col("data"),
        F.lit(start_date if start_date is not None else "").alias("startDate"),
        F.lit(page_no).cast("int").alias("pageNo"),
    )
    return pages.select(
        "page_index",
        F.size("data").cast("int").alias("n_records"),
        F.to_json(envelope).alias("value"),
    )


def unpublished_events(event_lines: DataFrame, messages: DataFrame) -> DataFrame:
    """The distinct valid events whose id no ``CollectEvent`` message carries.

    Both sides are reduced to distinct rows of their few columns first, so no line
    or message payload is shuffled and copies cost nothing.  Only the id decides.
    """
    sent = explode_envelopes(messages).where(F.col("business_type") == BUSINESS_TYPE).select("event_id")
    events = valid_events(event_lines).select(*EVENT_COLUMNS).distinct()
    return events.join(sent.where("event_id is not null").distinct(), "event_id", "left_anti").select(*EVENT_COLUMNS)


def envelope_sizes(env: DataFrame, limit: int = MESSAGE_LIMIT_BYTES) -> DataFrame:
    """Payload size of each envelope in UTF-8 bytes and whether it exceeds ``limit``."""
    n_bytes = F.octet_length("value").cast("bigint")
    return env.select(
        "page_index", "n_records", n_bytes.alias("n_bytes"), (n_bytes > limit).alias("over_limit")
    )


def preview(enriched: DataFrame, n: int = 10, order: list[str] = EXPORT_ORDER) -> DataFrame:
    """The first ``n`` records in export order with ``pos`` 0..n-1.

    Planned as a per-partition top-n and a merge of ``n`` rows per partition.
    """
    keys = sort_columns(order)
    head = enriched.orderBy(*keys).limit(n)
    pos = F.row_number().over(Window.orderBy(*keys)) - 1
    return head.select(pos.cast("int").alias("pos"), *ENRICHED_COLUMNS)
