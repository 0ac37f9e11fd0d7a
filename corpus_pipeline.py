"""From raw documents to training batches, one stored table per stage.

Each stage takes all documents that the one before kept and returns them in the
columns of ``documents``; the last returns the batches.  Columns that only the
input has are carried along unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.common import stored
from clickpath.llm.language import UNDETERMINED, is_held_out, predict_languages, train
from clickpath.llm.lines import remove_repeated_lines
from clickpath.llm.mixing import mixed
from clickpath.llm.packing import pack_batches
from clickpath.llm.simhash import near_duplicates
from clickpath.llm.tokens import default_tokenizer, with_token_counts
from clickpath.sources.tables import table_path


DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carrying_other_columns(stage: Stage) -> Stage:
    """``stage`` with all columns but those of ``documents`` packed into one while it runs."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        own = [c for c in docs.columns if c in DOCUMENT_COLUMNS]
        others = [c for c in docs.columns if c not in DOCUMENT_COLUMNS]
        if not others:
            return stage(spark, docs, sf_dir)
        packed = F.struct(*[F.col(f"`{c}`") for c in others]).alias("carried_columns")
        done = stage(spark, docs.select(*own, packed), sf_dir)
        return done.select(*[c if c in own else F.col("carried_columns")[c].alias(c) for c in docs.columns])

    return run_stage


@carrying_other_columns
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language; those without any letter go.

    A missing ``lang`` is filled in with the prediction, a given one stays.
    """
    model = train(docs.where(~is_held_out()))
    if not model:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = predict_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


@carrying_other_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group.

    Repeated rows stay once.  Documents without an id can't stand for a group;
    they stay, identical ones once.
    """
    groups = near_duplicates(docs)
    copies = stored(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "copies")
    text = F.xxhash64("text")
    repeats = Window.partitionBy("doc_id", "_nameless").orderBy("_text")
    return (
        docs.join(copies, "doc_id", "left_anti")
        .withColumns({"_text": text, "_nameless": F.when(F.col("doc_id").isNull(), text)})
        .withColumn("_copy", F.row_number().over(repeats))
        .where("_copy = 1")
        .select(*docs.columns)
    )


@carrying_other_columns
def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier one holds; ``n_chars`` follows the text."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


@carrying_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, stored in the order in which training should see their sources."""
    return mixed(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Batches of similar length, filled in the stored order of the documents."""
    name = F.col("_metadata.file_name")
    # Part numbers beyond 99,999 have more digits, so names alone don't sort in order.
    part = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("bigint")
    place = F.struct(part.alias("part"), name.alias("name"), F.col("_metadata.row_index").alias("row"))
    placed = docs.select("doc_id", "text", place.alias("place"))
    counted = with_token_counts(placed, default_tokenizer())
    return pack_batches(stored(counted.select("doc_id", "n_tokens", "place"), "token-counts"), order="place")


STAGES = [
    ("language ID", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated lines", cut_repeated_lines),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
