"""Tables, stored intermediates and row identity shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.export import number_rows
from clickpath.sources.tables import table_path
from clickpath.sources.workspace import new_folder

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"

# Characters of scripts that put no spaces between words, for use in a regular expression's brackets:
# Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SCHEMAS = {"documents": DOCUMENT_SCHEMA, "labels": LABEL_SCHEMA, "embeddings": EMBEDDING_SCHEMA}


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    This cuts the lineage (a lost executor re-reads the table instead of
    re-running the plan) and lets adaptive execution split skewed joins of
    the table, which it can't do for a side computed in the same stage.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``stored``, whose tables are emptied at the end of the ``with`` block."""
    made = []

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        made.append((path := new_folder(spark, purpose), df.schema))
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        for path, schema in made:
            spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within the ``with`` block, Spark deletes the shuffle files of each query as soon as it ends.

    Otherwise they stay until the garbage collector of Spark's driver finds them unused.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def document_key() -> Column:
    """A 64-bit hash of a row's ``doc_id`` and text.

    Together with ``doc_id`` it names a row even where an id is missing or
    carried by different texts; rows equal in both are copies of one document.
    """
    return F.xxhash64("doc_id", "text")


def attach(docs: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``docs`` joined with ``found``, a stored table with one row per ``doc_id`` and ``doc_key``."""
    keys = found.withColumnsRenamed({"doc_id": "_id", "doc_key": "_key"})
    return (
        docs.withColumn("doc_key", document_key())
        .join(keys, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("doc_key") == F.col("_key")), how)
        .drop("_id", "_key", "doc_key")
    )


def number_within(df: DataFrame, group: str, order: list[str], purpose: str) -> DataFrame:
    """``df`` with ``row_no``, the 0-based position of a row within its ``group`` by ``order``.

    Rows are numbered over range partitions of ``(group, order)``, so a group
    of any size is spread over tasks; the start of each group is subtracted
    afterwards.
    """
    numbered = number_rows(df.sparkSession, df, [group, *order], new_folder(df.sparkSession, purpose))
    starts = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("pos").alias("_start"))
    return (
        numbered.join(stored(starts, "group-starts"), F.col(group).eqNullSafe(F.col("_group")))
        .withColumn("row_no", F.col("pos") - F.col("_start"))
        .drop("pos", "_start", "_group")
    )
