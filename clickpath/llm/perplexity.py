"""Text quality by the perplexity of modified Kneser-Ney models.

One model knows words and their order and grows with the text (``wordmodel``).
The other knows sequences of characters, which tell odd spellings from rare words.  It is trained on all text labelled as
trusted: the counts of the longest sequences are added up in Spark, sharded by
sequence, and joined with the counts of their contexts and continuations to
interpolated probabilities.  Characters fall into 64 classes, so a sequence of
four is a 24-bit number, and the finished model has a fixed size however much
text it saw: one probability for each number, broadcast as a 32 MB table.

Texts fall into two folds, and each is scored by a model of the other one, so
trusted documents get no advantage from having been learned.  A document is kept
unless its perplexity by either model exceeds a high quantile of the trusted
documents of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.common import attach, corpus_table, shuffles_freed, stored
from clickpath.llm.exact import marks_of, with_suspects
from clickpath.llm.wordmodel import FOLDS, pair_counts, text_fold, word_surprise

ORDER = 4
CLASS_BITS = 6
SLICE = 1 << 20

# A document is rejected beyond this quantile of the trusted documents' log
# perplexity in its language.
QUANTILE = 0.99
# Languages with fewer trusted documents use the quantile of all of them.
MIN_TRUSTED = 100

# Character classes: 0 is the start of a text, letters of either case have their
# own, and all other characters share eleven by kind.
SPACE, NEWLINE, DIGIT, STOP, QUOTE, SYMBOL, ACCENTED = 53, 54, 55, 56, 57, 58, 59
OTHER_CLASSES = 64 - ACCENTED


def _class_table() -> np.ndarray:
    """The class of every character up to U+FFFF; those beyond count as the last."""
    table = (ACCENTED + np.arange(1 << 16) % OTHER_CLASSES).astype(np.uint8)
    table[:128] = SYMBOL
    for i in range(26):
        table[ord("a") + i], table[ord("A") + i] = 1 + i, 27 + i
    for characters, kind in ((" \t\r", SPACE), ("\n", NEWLINE), ("0123456789", DIGIT), (".,;:!?", STOP), ("'\"()-", QUOTE)):
        table[[ord(c) for c in characters]] = kind
    return table


CLASSES = _class_table()


def sequences(text: str) -> Iterator[np.ndarray]:
    """The number of the ``ORDER`` characters that end at each character of ``text``."""
    before = np.zeros(ORDER - 1, dtype=np.uint32)
    for i in range(0, len(text), SLICE):
        codes = np.frombuffer(text[i : i + SLICE].encode("utf-32-le", "surrogatepass"), dtype="<u4")
        kinds = np.concatenate((before, CLASSES[np.minimum(codes, 0xFFFF)]))
        numbers = np.zeros(len(codes), dtype=np.uint32)
        for k in range(ORDER):
            numbers = numbers << CLASS_BITS | kinds[k : k + len(codes)]
        before = kinds[len(kinds) - ORDER + 1 :]
        yield numbers


def sequence_counts(texts: DataFrame) -> DataFrame:
    """``seq, n``: how often each sequence of ``ORDER`` characters ends in the texts of ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(1 << ORDER * CLASS_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                for numbers in sequences(text or ""):
                    np.add.at(totals, numbers, 1)
        (seen,) = np.nonzero(totals)
        yield pd.DataFrame({"seq": seen, "n": totals[seen]})

    return texts.select("text").mapInPandas(count, "seq bigint, n bigint").groupBy("seq").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """The discounts of sequences seen once, twice and more often."""
    ones = counts.agg(*[F.coalesce(F.sum((F.col("n") == i).cast("int")), F.lit(0)) for i in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = ones
    if not n1 or not n2:
        return [0.5, 0.5, 0.5]
    share = n1 / (n1 + 2 * n2)
    follow = [n2 / n1, n3 / n2, n4 / n3 if n3 else 1.0]
    return [min(max(i + 1 - (i + 2) * share * f, 0.05), i + 0.95) for i, f in enumerate(follow)]


def probabilities(counts: DataFrame) -> list[DataFrame]:
    """For each order from 1, ``seq, p`` of seen sequences and ``seq, rest`` of their contexts.

    ``p`` is the interpolated probability of the last character after the
    others, ``rest`` the share that a context leaves to the order below.
    Orders below the highest count the different characters in front of a
    sequence instead of its occurrences.
    """
    by_order = [counts]
    for order in range(ORDER - 1, 0, -1):
        low = F.col("seq").bitwiseAND((1 << order * CLASS_BITS) - 1)
        by_order.append(stored(by_order[-1].groupBy(low.alias("seq")).agg(F.count(F.lit(1)).alias("n")), "continuations"))
    tables, lower = [], None
    for order, table in enumerate(reversed(by_order), 1):
        discounts = _discounts(table)
        discount = F.get(F.array(*map(F.lit, discounts)), F.least(F.col("n"), F.lit(3)).cast("int") - 1)
        shares = table.select(
            "seq", "n", F.shiftright("seq", CLASS_BITS).alias("context"), discount.alias("discount")
        )
        contexts = stored(
            shares.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("rest")),
            "contexts",
        )
        joined = shares.join(contexts, "context")
        if lower is None:
            below = F.lit(1 / (1 << CLASS_BITS))
        else:
            tail = F.col("seq").bitwiseAND((1 << (order - 1) * CLASS_BITS) - 1)
            joined = joined.withColumn("tail", tail).join(
                lower.select(F.col("seq").alias("tail"), F.col("p").alias("below")), "tail"
            )
            below = F.col("below")
        p = (F.col("n") - F.col("discount")) / F.col("total") + F.col("rest") * below
        lower = stored(joined.select("seq", p.alias("p")), "probabilities")
        tables += [lower, contexts.select(F.col("context").alias("seq"), "rest")]
    return tables


def model_table(counts: DataFrame) -> np.ndarray:
    """The log probability of the last character of every sequence, seen or not."""
    tables = probabilities(counts)
    known = np.full(1, 1 / (1 << CLASS_BITS), dtype=np.float32)
    for order in range(1, ORDER + 1):
        seen, contexts = (t.toPandas() for t in tables[2 * order - 2 : 2 * order])
        rest = np.ones(1 << (order - 1) * CLASS_BITS, dtype=np.float32)
        rest[contexts["seq"]] = contexts["rest"]
        if order == 1:
            known = np.repeat(known, 1 << CLASS_BITS) * rest
        else:
            tails = known.reshape(-1, 1 << CLASS_BITS)
            known = (np.tile(tails, (1 << CLASS_BITS, 1)) * rest[:, None]).ravel()
        known[seen["seq"]] = seen["p"]
    return np.log(known)


def with_surprise(docs: DataFrame, tables: list[np.ndarray]) -> DataFrame:
    """``docs`` with ``surprise``, the mean negative log probability of the characters of ``text``.

    ``tables`` has the model for the texts of each fold.  ``surprise`` is null
    for null and empty texts.
    """
    # Half precision is off by less than a thousandth of each value.
    shared = [docs.sparkSession.sparkContext.broadcast(t.astype(np.float16)) for t in tables]

    @F.pandas_udf("double")
    def surprise(texts: pd.Series, folds: pd.Series) -> pd.Series:
        known = [s.value for s in shared]
        sums = [sum(known[f][n].sum(dtype=float) for n in sequences(t or "")) for t, f in zip(texts, folds)]
        return pd.Series([-total / len(t) if t else None for total, t in zip(sums, texts)], dtype="float64")

    return docs.withColumn("surprise", surprise("text", text_fold()))


def texts_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents whose id is in ``chosen``, a stored table that may be of any size.

    Marks of fixed size drop nearly all other texts where they are read, so that
    these are never shuffled; the join then drops the rest.
    """
    # Marks are told by a hash, in which an int differs from a bigint.
    key = F.col("doc_id").cast("bigint").alias("doc_id")
    marks = marks_of(chosen.select(key), "doc_id")
    likely = with_suspects(docs.select(key, "text"), marks, "doc_id").where("suspect").drop("suspect")
    return likely.join(chosen.hint("merge"), "doc_id", "left_semi")


def with_both_surprises(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id, lang, surprise, word_surprise`` of ``docs``, by models of the texts whose id is in ``trusted``."""
    learned = stored(texts_of(docs, trusted), "trusted-texts")
    # Words come first: the tables of characters take disk on every executor once they are shared.
    by_words = word_surprise(docs, pair_counts(learned))
    others = [learned.where(text_fold() != fold) for fold in range(FOLDS)]
    tables = [model_table(stored(sequence_counts(texts), "sequence-counts")) for texts in others]
    scored = with_surprise(docs.select("doc_id", "lang", "text"), tables)
    return stored(attach(scored, by_words.hint("merge"), "left").drop("text"), "surprise")


def rate_by_perplexity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexities, thresholds and ``kept`` for every row of ``docs`` (``doc_id, text, lang``).

    Returns ``doc_id, lang, perplexity, threshold`` (of characters),
    ``word_perplexity, word_threshold`` and ``kept``.

    Texts whose ``labels`` (``doc_id, quality, toxic``) say quality 1 and not
    toxic are trusted.  Documents without text have no perplexity and aren't
    kept; without any trusted text there is no threshold and all others are.
    Null languages share a threshold.
    """
    trusted = stored(
        labels.where((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id").distinct(), "trusted-documents"
    )
    with shuffles_freed(docs.sparkSession):
        scored = with_both_surprises(docs, trusted)
    sample = scored.where(F.col("surprise").isNotNull()).join(trusted, "doc_id", "left_semi")
    measures = ["surprise", "word_surprise"]
    high = [F.percentile_approx(m, QUANTILE).alias(f"{m}_limit") for m in measures]
    by_language = sample.groupBy(F.col("lang").alias("_lang")).agg(F.count(F.lit(1)).alias("n"), *high)
    overall = sample.agg(*high).first()
    limits = {
        f"{m}_limit": F.when(F.col("n") >= MIN_TRUSTED, F.col(f"{m}_limit")).otherwise(F.lit(overall[f"{m}_limit"]).cast("double"))
        for m in measures
    }
    within = [F.coalesce(F.col(m) <= F.col(f"{m}_limit"), F.lit(True)) for m in measures]
    return (
        scored.join(stored(by_language, "thresholds"), F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumns(limits)
        .select(
            "doc_id",
            "lang",
            F.exp("surprise").alias("perplexity"),
            F.exp("surprise_limit").alias("threshold"),
            F.exp("word_surprise").alias("word_perplexity"),
            F.exp("word_surprise_limit").alias("word_threshold"),
            (F.col("surprise").isNotNull() & within[0] & within[1]).alias("kept"),
        )
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of all ``documents``, by a model of the trusted ones."""
    return rate_by_perplexity(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
