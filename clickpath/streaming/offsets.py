"""Which offsets of a topic have arrived, kept as unbroken runs.

A partition without gaps takes one row however many records it has had, so what a
job must remember grows with the gaps and not with the records.  Each micro-batch
writes the runs as a new version named by its id, and reads the newest version
before its own: a batch that is run again finds what it found the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpath.sources.messages import MESSAGE_COLUMNS
from clickpath.streaming.messages import _trigger, read_output

RUNS = "topic string, partition int, first_offset bigint, last_offset bigint, n_records bigint"
PARTITION = ["topic", "partition"]
# Offsets that are looked at together; a busy partition is spread over many tasks.
BLOCK_OFFSETS = 1 << 16


def merged_runs(runs: DataFrame, within: list[str] = PARTITION) -> DataFrame:
    """``runs`` with those that touch or overlap made one, adding up ``n_records``."""
    order = Window.partitionBy(*within).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    numbered = runs.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order))
    return numbered.groupBy(*within, "_run").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("n_records").alias("n_records"),
    ).drop("_run")


def runs_of(messages: DataFrame) -> DataFrame:
    """The unbroken runs of offsets in ``messages``; copies count in ``n_records``."""
    counts = messages.groupBy(*PARTITION, "offset").agg(F.count(F.lit(1)).alias("n_records"))
    single = counts.select(
        *PARTITION,
        F.floor(F.col("offset") / BLOCK_OFFSETS).alias("block"),
        F.col("offset").alias("first_offset"),
        F.col("offset").alias("last_offset"),
        "n_records",
    )
    return merged_runs(merged_runs(single, [*PARTITION, "block"]).drop("block"))


def first_arrivals(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """One record for each offset of ``messages`` that lies in none of the ``seen`` runs."""
    block = F.floor(F.col("offset") / BLOCK_OFFSETS)
    records = messages.withColumns({"_block": block, "_at": F.col("offset"), "_until": F.lit(None).cast("bigint")})
    # Only the blocks between a partition's smallest and largest new offset matter.
    span = messages.groupBy(*PARTITION).agg(F.min(block).alias("_from"), F.max(block).alias("_to"))
    first, last = (F.floor(F.col(name) / BLOCK_OFFSETS) for name in ("first_offset", "last_offset"))
    blocks = F.sequence(F.greatest(first, F.col("_from")), F.least(last, F.col("_to")))
    known = seen.join(span, PARTITION).where((last >= F.col("_from")) & (first <= F.col("_to")))
    runs = known.withColumn("_block", F.explode(blocks)).select(
        *PARTITION, "_block", F.greatest("first_offset", F.col("_block") * BLOCK_OFFSETS).alias("_at"), F.col("last_offset").alias("_until")
    )
    order = Window.partitionBy(*PARTITION, "_block").orderBy("_at", F.col("_until").desc_nulls_last())
    both = records.unionByName(runs, allowMissingColumns=True).withColumns(
        {
            "_reached": F.max("_until").over(order.rowsBetween(Window.unboundedPreceding, 0)),
            "_before": F.lag("offset").over(order),
        }
    )
    new = F.coalesce(F.col("_reached") < F.col("offset"), F.lit(True)) & ~F.col("_before").eqNullSafe(F.col("offset"))
    return both.where(F.col("offset").isNotNull() & new).select(*messages.columns)


def seen_before(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    """The runs as they stood before a micro-batch."""
    versions = read_output(spark, f"{output}/runs", f"{RUNS}, version bigint").where(F.col("version") < batch_id)
    return versions.where(F.col("version") == versions.select(F.max("version")).scalar()).drop("version")


def take_new(batch: DataFrame, batch_id: int, output: str) -> DataFrame:
    """The first arrivals of a micro-batch; its offsets are recorded as seen.

    Call it once in each micro-batch of a ``foreachBatch`` function.
    """
    spark = batch.sparkSession
    seen = seen_before(spark, output, batch_id)
    now = merged_runs(seen.unionByName(runs_of(batch)))
    now.write.mode("overwrite").parquet(f"{output}/runs/version={batch_id}")
    return first_arrivals(batch, seen)


def track_offsets(stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Record the offsets that have arrived, and pass each record on to ``output/records`` at its first arrival."""

    def write(batch: DataFrame, batch_id: int) -> None:
        take_new(batch, batch_id, output).write.mode("overwrite").parquet(f"{output}/records/batch={batch_id}")

    writer = (
        stream.select(*MESSAGE_COLUMNS)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .queryName("track_offsets")
    )
    return _trigger(writer, trigger).start()


def arrived_offsets(spark: SparkSession, output: str) -> DataFrame:
    """``topic, partition, first_offset, last_offset, n_redelivered`` of all runs so far."""
    runs = seen_before(spark, output, 2**62)
    repeated = F.col("n_records") - (F.col("last_offset") - F.col("first_offset") + 1)
    return runs.select(*PARTITION, "first_offset", "last_offset", repeated.alias("n_redelivered"))
