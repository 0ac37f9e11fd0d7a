"""Readers for the exported tables.

Export files arrive as text; the jobs read them as *line tables* with the
columns ``src_file`` (path of the export file), ``line_no`` (1-based line number
in that file) and ``line`` (the line without its newline).  Line tables are
usually Parquet (``<name>.parquet``).  Where that is missing, the jobs read the
raw text files below ``<name>/``; Spark's file splitting gives those no line
numbers.

Every reader declares its schema: nothing is inferred.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "src_file string, line_no bigint, line string"
MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
)
AUTH_SCHEMA = (
    "row_key string, user_id string, name string, id_card string, gender string, "
    "birthday string, province string, city string, auth_time string"
)
SCORE_SCHEMA = "dimension_id int, ts timestamp, user_id bigint, attr_val_id string"
REGION_SCHEMA = "region_code string, province string, city string"
ATTR_DEF_SCHEMA = "def_id int, doc string"

SCHEMAS = {
    "event_lines": LINE_SCHEMA,
    "event_attr_lines": LINE_SCHEMA,
    "property_lines": LINE_SCHEMA,
    "messages": MESSAGE_SCHEMA,
    "auth_records": AUTH_SCHEMA,
    "score_details": SCORE_SCHEMA,
    "attr_defs": ATTR_DEF_SCHEMA,
    "region_codes": REGION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """Table ``name`` as a path pattern for streams, which can't be given the path of a single file.

    It matches the table whether it is one file or a folder of part files.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, or a line table's raw text files."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if SCHEMAS[name] != LINE_SCHEMA or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_text_export(spark, f"{data_dir.rstrip('/')}/{name}")


def read_text_export(spark: SparkSession, path: str) -> DataFrame:
    """Raw export text files as a line table; ``line_no`` is null.

    Lines are split on ``\\n`` only, so a trailing ``\\r`` stays part of the
    line, as the export format requires (Spark's default would also split on
    ``\\r\\n``).
    """
    return spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(path).select(
        F.col("_metadata.file_path").alias("src_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
