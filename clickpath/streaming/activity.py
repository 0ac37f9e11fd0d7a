"""An activity table per business user, kept up to date from the events on the topics.

A micro-batch writes one row for each user whose figures it changes, in a folder of
its own that it overwrites if it is run again.  The table is the stored base with
all later changes added; :func:`merge_changes` makes that the new base, so reads
stay short.  Run it between triggers, as often as suits the readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpath.operators.export import BUSINESS_TYPE
from clickpath.operators.messages import explode_envelopes
from clickpath.operators.profiles import identity_pairs
from clickpath.sources.messages import MESSAGE_COLUMNS
from clickpath.streaming.messages import MESSAGE_KEY, _trigger, read_output
from clickpath.streaming.offsets import take_new

ACTIVITY = "biz_user_id string, n_events bigint, last_time timestamp"


def added_up(rows: DataFrame) -> DataFrame:
    """One row per user from several, null included."""
    return rows.groupBy("biz_user_id").agg(F.sum("n_events").alias("n_events"), F.max("last_time").alias("last_time"))


def carried_activity(messages: DataFrame, pairs: DataFrame) -> DataFrame:
    """``biz_user_id, n_events, last_time`` of the events that distinct message records carry.

    Events are counted per record and tracker user before they meet the business
    ids, so a long envelope of one user is one row.
    """
    sent = explode_envelopes(messages).where(F.col("business_type") == BUSINESS_TYPE)
    counts = sent.groupBy(*MESSAGE_KEY, "outer_user_id").agg(F.count(F.lit(1)).alias("n_events"))
    timed = counts.join(messages.select(*MESSAGE_KEY, F.col("timestamp").alias("last_time")), MESSAGE_KEY)
    per_tracker = timed.groupBy("outer_user_id").agg(F.sum("n_events").alias("n_events"), F.max("last_time").alias("last_time"))
    return added_up(per_tracker.join(pairs, "outer_user_id", "left"))


def keep_activity(
    stream: DataFrame, identities: DataFrame, checkpoint: str, output: str, trigger: dict | None = None
) -> StreamingQuery:
    """Add the events of each new message record to their business users; copies of a record count once."""
    pairs = identity_pairs(identities)

    def write(batch: DataFrame, batch_id: int) -> None:
        records = take_new(batch, batch_id, output).persist()
        carried_activity(records, pairs).write.mode("overwrite").parquet(f"{output}/changes/batch={batch_id}")
        records.unpersist()

    writer = (
        stream.select(*MESSAGE_COLUMNS)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .queryName("keep_activity")
    )
    return _trigger(writer, trigger).start()


def _base_and_changes(spark: SparkSession, output: str) -> DataFrame:
    bases = read_output(spark, f"{output}/base", f"{ACTIVITY}, upto bigint")
    newest = bases.select(F.coalesce(F.max("upto"), F.lit(-1))).scalar()
    changes = read_output(spark, f"{output}/changes", f"{ACTIVITY}, batch bigint")
    return bases.where(F.col("upto") == newest).unionByName(
        changes.where(F.col("batch") > newest).withColumnRenamed("batch", "upto")
    )


def user_activity(spark: SparkSession, output: str) -> DataFrame:
    """The activity table as of the last finished micro-batch."""
    return added_up(_base_and_changes(spark, output)).select("biz_user_id", "n_events", "last_time")


def merge_changes(spark: SparkSession, output: str) -> None:
    """Store the table as it is now as the new base; later changes are added to that."""
    rows = _base_and_changes(spark, output)
    upto = rows.agg(F.max("upto")).first()[0]
    if upto is not None:
        added_up(rows.where(F.col("upto") <= upto)).write.mode("overwrite").parquet(f"{output}/base/upto={upto}")
