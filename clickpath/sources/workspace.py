"""The shared work folder.

Jobs that write intermediate or final tables (key-ordered stores, stream
checkpoints, published messages, lineage cuts) put them under the folder that
the cluster names in ``spark.checkpoint.dir``.  That folder must be visible to
every executor (HDFS, S3, a shared mount); a machine-local temporary folder
would lose data when an executor goes away.  Each call gets a fresh sub-folder,
so runs never overwrite each other and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session names none.

    A folder given to ``SparkContext.setCheckpointDir`` counts where the
    setting is absent.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a folder that every executor can reach"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path under the shared folder for ``purpose``."""
    return f"{shared_root(spark)}/clickpath/{purpose}-{uuid.uuid4().hex[:12]}"


# Spark's conditions for a folder that is missing and for one without any data file.
NOTHING_STORED = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was stored yet; other errors are raised.

    With ``schema``, a table that exists but has no data file yet is an empty one.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_STORED:
            raise
        return None
