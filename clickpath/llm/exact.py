"""Exact duplicates by progressive refinement: length, then the text's beginning, then all of it.

Texts are compared after every run of white space became one space.  A first
pass reduces each text to two numbers, its length and a hash of its beginning.
Only texts that share both with another one are hashed in full; the text itself
is never shuffled.

What is repeated is told to the next step by marks: each repeated length, and then
each repeated pair of length and beginning, sets one of ``MARK_ROWS * 64`` bits, so
the broadcast tables have a fixed largest size.  A text that shares a bit by chance
is hashed in full for nothing, which costs time and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.common import corpus_table, stored

# Runs of white space other than a single space, which can stay as it is.
WHITE_SPACE = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"
# Characters that the second step compares.
PREFIX_CHARS = 256
# The marks are 64 bits a row: at most 4 MB of rows, for 16.8 million bits.
MARK_ROWS = 1 << 18


def normalised(text: str = "text") -> Column:
    """The text with one space for every run of white space; empty for null."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


def _mark(columns: tuple[str, ...]) -> tuple[Column, Column]:
    """Row and bit of the mark of a row's ``columns``."""
    place = F.pmod(F.xxhash64(*columns), F.lit(MARK_ROWS * 64))
    return F.shiftrightunsigned(place, 6).alias("mark_row"), place.bitwiseAND(63).cast("int").alias("bit")


def marks_of(rows: DataFrame, *columns: str) -> DataFrame:
    """Marks (``mark_row, bits``) of the values that ``columns`` have in ``rows``."""
    marks = rows.select(*_mark(columns))
    return marks.groupBy("mark_row").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))


def repeated(texts: DataFrame, *columns: str) -> DataFrame:
    """Marks of the values that ``columns`` have in two rows or more."""
    return marks_of(texts.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), *columns)


def with_suspects(texts: DataFrame, marks: DataFrame, *columns: str) -> DataFrame:
    """``texts`` with ``suspect``: whether the values of ``columns`` are marked."""
    return (
        texts.select("*", *_mark(columns))
        .join(F.broadcast(marks), "mark_row", "left")
        .select(*texts.columns, F.expr("coalesce(getbit(bits, bit), 0) = 1").alias("suspect"))
    )


def exact_copies(docs: DataFrame, with_digests: bool = False) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts: ``doc_id, keep_id, group_size, kept``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  With
    ``with_digests`` the result also has ``text_sha256``, the lower-case hex
    SHA-256 of the normalised text, for which every text is hashed in full.

    ``keep_id`` is the smallest ``doc_id`` of the group.  Exactly one row of a
    group is kept, also where the row is repeated; a row without an id is kept
    only if its whole group has none, and ``keep_id`` is null then.  A null text
    equals an empty one.
    """
    texts = docs.select("doc_id", normalised().alias("norm")).select(
        "*", F.length("norm").alias("length"), F.xxhash64(F.substring("norm", 1, PREFIX_CHARS)).alias("prefix")
    )
    beginnings = stored(texts.select("length", "prefix"), "text-beginnings")
    same_length = with_suspects(beginnings, repeated(beginnings, "length"), "length").where("suspect")
    marks = stored(repeated(same_length, "length", "prefix"), "repeated-beginnings")
    digest = F.unhex(F.sha2(F.col("norm").cast("binary"), 256))
    hashed = with_suspects(texts, marks, "length", "prefix").select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        "suspect",
        (digest if with_digests else F.when(F.col("suspect"), digest)).alias("digest"),
    )
    rows = stored(hashed, "text-digests")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row"))
    groups = rows.where("suspect").groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    large = groups.where("group_size > 1").select(
        F.col("digest").alias("of"), F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size"
    )
    # The groups come from a table, so that adaptive execution can split a very large one.
    copies = rows.where("suspect").join(stored(large, "copy-groups"), F.col("digest") == F.col("of"), "left")
    alone = rows.where("not suspect").withColumn("group_size", F.lit(None).cast("bigint"))
    both = copies.drop("of").unionByName(alone, allowMissingColumns=True)
    single = F.col("group_size").isNull()
    return both.select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (single | (F.col("row") == F.col("keep_row"))).alias("kept"),
        *([F.lower(F.hex("digest")).alias("text_sha256")] if with_digests else []),
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` with the one that stays of their equal texts, and the digest of each text."""
    return exact_copies(corpus_table(spark, data_dir, "documents"), with_digests=True)
