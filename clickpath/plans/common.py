"""Shared set-up for the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.crypto import check_key, hide_key
from clickpath.functions.times import use_utc
from clickpath.sources.tables import read_table
from clickpath.sources.workspace import new_folder

# The key the tracker export uses for app_user_id values: 16 ASCII bytes, AES-128 ECB.
TRACKER_ID_KEY = "tb7Qm2xWc9Lp4Rz8"
# The replacement key of the key-rotation job: 16 ASCII bytes.
ROTATION_KEY = "N3w-K3y-2024-rot"


def prepare(spark: SparkSession, *keys: str | bytes) -> None:
    """Pin the session to UTC and validate and redact every key before planning."""
    use_utc(spark)
    for key in keys:
        check_key(key)
        hide_key(spark, key)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one exported table of ``data_dir`` with its declared schema."""
    return read_table(spark, data_dir, name)


def folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the shared checkpoint folder."""
    return new_folder(spark, purpose)


def with_bool_valid(stored: DataFrame) -> DataFrame:
    """A table stored with ``partitionBy('valid')`` reads the folder names back as text."""
    return stored.withColumn("valid", F.col("valid").cast("boolean"))
