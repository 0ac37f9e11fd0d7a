"""Streaming and scheduled event exports.

:func:`stream_enrich` joins newly arriving event lines with the (static)
identity table and appends the enriched events; short lines go to a
quarantine table.  Both are written per micro-batch into a folder named by the
batch id, so a batch replayed after a failure overwrites its own output and
never appends twice.

:func:`export_new_files` is the scheduled batch form: it exports only the
lines of export files that no earlier run has exported, then records those
files.  The record is what makes a run count: one that stops earlier is redone
as a new run, and :func:`exported_messages` never shows what it had published.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpath.operators.events import parse_event_lines
from clickpath.operators.export import ENRICHED_COLUMNS, enrich
from clickpath.sources.tables import LINE_SCHEMA
from clickpath.sources.workspace import read_if_present


def event_line_stream(spark: SparkSession, path: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A stream of line-table files (``src_file, line_no, line``) from a folder."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_enrich(
    lines: DataFrame,
    identities: DataFrame,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append enriched events to ``output/enriched`` and short lines to ``output/rejected``."""
    ids = identities.select("outer_user_id", "biz_user_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_event_lines(batch, keep_line=True).persist()
        try:
            events = parsed.where("valid")
            enrich(events, ids).write.mode("overwrite").parquet(f"{output}/enriched/batch={batch_id}")
            parsed.where(~F.col("valid")).select("src_file", "line_no", "line", "n_fields").write.mode(
                "overwrite"
            ).parquet(f"{output}/rejected/batch={batch_id}")
        finally:
            parsed.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).queryName(
        "stream_export_events"
    )
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    """All enriched events a :func:`stream_enrich` job has appended; none where no lines have arrived."""
    schema = ", ".join(f"{name} string" for name in ENRICHED_COLUMNS)
    stored = read_if_present(spark, f"{output}/enriched", schema)
    return (spark.createDataFrame([], schema) if stored is None else stored).select(*ENRICHED_COLUMNS)


def published_path(state_dir: str, run_id: str) -> str:
    """Where a scheduled run publishes its messages as text."""
    return f"{state_dir}/published/run_id={run_id}"


def exported_messages(spark: SparkSession, state_dir: str) -> DataFrame:
    """``value, run_id`` of every message of the recorded runs, each once."""
    runs = spark.read.parquet(f"{state_dir}/exported_files").select("run_id")
    return spark.read.text(f"{state_dir}/published").join(runs, "run_id", "left_semi").select("value", "run_id")


def export_new_files(
    spark: SparkSession,
    event_lines: DataFrame,
    state_dir: str,
    export: Callable[[DataFrame, str], DataFrame],
) -> tuple[str, DataFrame]:
    """Run ``export`` on the lines of files not exported before, then record those files.

    ``export(lines, run_id)`` must publish and return the run's pages.  The
    file log under ``state_dir`` holds one row per exported file with its run.
    Returns the run id and its pages.
    """
    log_path = f"{state_dir}/exported_files"
    done = read_if_present(spark, log_path)
    # The log has one row per file, far fewer than lines; Spark broadcasts it
    # only when its measured size is under the broadcast threshold.
    new_lines = event_lines if done is None else event_lines.join(done.select("src_file"), "src_file", "left_anti")
    run_id = f"run-{uuid.uuid4().hex[:12]}"
    pages = export(new_lines, run_id)
    files = new_lines.select("src_file").distinct().withColumn("run_id", F.lit(run_id))
    files.write.mode("append").parquet(log_path)
    return run_id, pages
