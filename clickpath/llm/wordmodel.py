"""A modified Kneser-Ney model of words and pairs of words, kept and applied as joined tables.

Pairs are counted in Spark and joined with the counts of their first
words and with the number of words their second word follows.  Nothing but sums
over the whole table leaves the executors, so the model grows with the text.

The log probability of a text is a sum over its words and pairs: a word adds its
own probability and the share it leaves to pairs not seen, a pair that was seen
adds what it gains over that.  So documents are scored by looking up their words
and pairs in the model, both dealt to shards by number and packed into arrays.

Texts fall into two folds, and each is scored by a model of the other fold, so a
text gets no advantage from having been learned.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.common import UNSPACED, document_key, short_lived, stored

FOLDS = 2
# Letters and digits in a row, a character of a script without spaces, or a mark.
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]|[^\w\s]")
DIGIT = re.compile(r"\d")
# Stands before the first and behind the last word of a text.
BOUNDARY = 0
# Words whose numbers a task remembers, and rows that it holds before it passes them on.
HELD_WORDS = 1 << 18
HELD_ROWS = 1 << 18
# The model is looked up in shards of about so many pairs, but in so many shards at least.
SHARD_PAIRS = 1 << 20
MIN_SHARDS = 64
# Parts in which the pairs of a fold's model are joined, and then its documents scored.
TURNS = 4
# How a block names its documents: ``named`` is false where the id is null.
DOCUMENT = np.dtype([("doc_id", "<i8"), ("named", "?"), ("doc_key", "<i8"), ("words", "<i8")])


def text_fold() -> Column:
    """The fold of a row's ``text``; copies are in the same one."""
    return F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")


class WordNumbers(dict):
    """A 64-bit number for each word; case and the digits of numbers don't matter."""

    def __missing__(self, word: str) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        plain = DIGIT.sub("0", word.casefold()).encode("utf-8", "surrogatepass")
        number = self[word] = xxhash.xxh3_64_intdigest(plain)
        return number


def text_words(text: str, numbers: WordNumbers) -> np.ndarray:
    """The numbers of the words of ``text`` in order; its end counts as a word."""
    found = map(numbers.__getitem__, WORD.findall(text))
    return np.append(np.fromiter(found, dtype=np.uint64), np.uint64(BOUNDARY))


def pair_numbers(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit number for each pair of words."""
    pairs = (first ^ first >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + second
    return (pairs ^ pairs >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``first, second, n`` of the pairs in ``text``, added up over many texts at a time."""
    numbers = WordNumbers()

    def table(held: list[np.ndarray]) -> pd.DataFrame:
        second = np.concatenate(held)
        # Every text ends with the boundary, which so also stands before the next one.
        first = np.roll(second, 1)
        _, at, n = np.unique(pair_numbers(first, second), return_index=True, return_counts=True)
        return pd.DataFrame({"first": first[at].astype(np.int64), "second": second[at].astype(np.int64), "n": n})

    held, size = [], 0
    for batch in batches:
        for text in batch["text"]:
            held.append(text_words(text, numbers))
            size += len(held[-1])
            if size >= HELD_ROWS:
                yield table(held)
                held, size = [], 0
    if held:
        yield table(held)


def pair_counts(texts: DataFrame) -> DataFrame:
    """``fold, first, second, n``: how often each pair stands in texts outside ``fold``.

    The folds are counted apart, so a query for one of them reads the texts of the other only.
    """
    filled = texts.where(F.length("text") > 0)
    by_fold = [
        filled.where(text_fold() != fold)
        .select("text")
        .mapInPandas(_count_pairs, "first bigint, second bigint, n bigint")
        .groupBy("first", "second")
        .agg(F.sum("n").alias("n"))
        .select(F.lit(fold).alias("fold"), "first", "second", "n")
        for fold in range(FOLDS)
    ]
    return reduce(DataFrame.unionByName, by_fold)


def _discount(counts: DataFrame) -> Column:
    """The discount of ``n``, for entries seen once, twice and more often in the fold."""
    seen = [F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4)]
    table = [[0.5] * 3 for _ in range(FOLDS)]
    for fold, n1, n2, n3, n4 in counts.groupBy("fold").agg(*seen).collect():
        if n1 and n2:
            share = n1 / (n1 + 2 * n2)
            follow = [n2 / n1, n3 / n2, n4 / n3 if n3 else 1.0]
            table[fold] = [min(max(i + 1 - (i + 2) * share * f, 0.05), i + 0.95) for i, f in enumerate(follow)]
    return F.get(_by_fold([F.array(*map(F.lit, row)) for row in table]), F.least("n", F.lit(3)).cast("int") - 1)


def _by_fold(values: list) -> Column:
    return F.get(F.array(*[v if isinstance(v, Column) else F.lit(v) for v in values]), F.col("fold"))


def word_model(counts: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = stored) -> tuple[DataFrame, DataFrame, list[float]]:
    """Words, pairs and the probability of an unknown word per fold, from stored ``pair_counts``.

    Words have ``p``, their probability after a word they never followed before
    that one's share ``rest`` is applied.  Pairs have ``p``, the interpolated
    probability of the second word after the first, and ``gain``, the log of its
    ratio to ``rest * p`` of their words.  ``keep`` stores what is used repeatedly.
    """
    followed = keep(counts.groupBy("fold", F.col("second").alias("word")).agg(F.count(F.lit(1)).alias("n")), "followed")
    discounted = followed.withColumn("discount", _discount(followed))
    totals, unknown = [1] * FOLDS, [1.0] * FOLDS
    sums = discounted.groupBy("fold").agg(F.sum("n"), F.sum("discount"), F.count(F.lit(1)))
    for fold, total, discount, words in sums.collect():
        totals[fold], unknown[fold] = total, discount / total / (words + 1)
    p = (F.col("n") - F.col("discount")) / _by_fold(totals) + _by_fold(unknown)
    pairs = counts.withColumn("discount", _discount(counts))
    contexts = pairs.groupBy("fold", F.col("first").alias("word")).agg(
        F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("rest")
    )
    # Every word stands before another or the end, so all of them are contexts too.
    words = keep(discounted.select("fold", "word", p.alias("p")).join(contexts, ["fold", "word"]), "words")
    before = words.select("fold", F.col("word").alias("first"), "total", "rest")
    after = words.select("fold", F.col("word").alias("second"), F.col("p").alias("below"))
    own = (F.col("n") - F.col("discount")) / F.col("total")
    lower = F.col("rest") * F.col("below")
    joined = pairs.join(before.hint("merge"), ["fold", "first"]).join(after.hint("merge"), ["fold", "second"])
    scored = joined.select("fold", "first", "second", (own + lower).alias("p"), F.log1p(own / lower).alias("gain"))
    return words, scored, unknown


def _by_shard(numbers: np.ndarray, shards: int, *columns: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each shard, its part of ``numbers`` and of ``columns``, in their order."""
    shard = (numbers % np.uint64(shards)).astype(np.uint16)
    order, ends = np.argsort(shard, kind="stable"), np.cumsum(np.bincount(shard, minlength=shards))[:-1]
    return zip(*(np.split(c[order], ends) for c in (numbers, *columns)), strict=True)


def packed_model(values: DataFrame, shards: int) -> DataFrame:
    """``shard, numbers, gains``: arrays of the model's ``first, second, is_word, value``, dealt by number."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, second = (batch[c].to_numpy().astype(np.uint64) for c in ("first", "second"))
            numbers = np.where(batch["is_word"].to_numpy(dtype=bool), second, pair_numbers(first, second))
            parts = enumerate(_by_shard(numbers, shards, batch["value"].to_numpy(dtype=float)))
            rows = [(i, n.tobytes(), v.tobytes()) for i, (n, v) in parts if len(n)]
            yield pd.DataFrame(rows, columns=["shard", "numbers", "gains"])

    return values.select("first", "second", "is_word", "value").mapInPandas(pack, "shard int, numbers binary, gains binary")


def packed_documents(docs: DataFrame, shards: int) -> DataFrame:
    """The different words and pairs of many documents at a time, as arrays dealt by number.

    Of the documents of a ``block``, a row has the ``numbers`` that are in ``shard``, how many each
    document has of them (``sizes``) and how often (``times``).  The row of the first shard also
    names the ``documents``.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, task, blocks = WordNumbers(), TaskContext.get().partitionId(), count()

        def table(names: list[tuple], found: list[np.ndarray], times: list[np.ndarray]) -> pd.DataFrame:
            document = np.repeat(np.arange(len(names), dtype=np.uint32), [len(f) for f in found])
            block, rows = task << 32 | next(blocks), []
            parts = _by_shard(np.concatenate(found), shards, np.concatenate(times).astype(np.uint32), document)
            for shard, (part, often, of) in enumerate(parts):
                sizes = np.bincount(of, minlength=len(names)).astype(np.uint32)
                named = None if shard else np.array(names, dtype=DOCUMENT).tobytes()
                rows.append((shard, block, named, sizes.tobytes(), part.tobytes(), often.tobytes()))
            return pd.DataFrame(rows, columns=["shard", "block", "documents", "sizes", "numbers", "times"])

        names, found, times, held = [], [], [], 0
        for batch in batches:
            for doc_id, named, key, text in batch.itertuples(index=False, name=None):
                words = text_words(text, numbers)
                names.append((doc_id, named, key, len(words)))
                for seen in (words, pair_numbers(np.roll(words, 1), words)):
                    different, often = np.unique(seen, return_counts=True)
                    found.append(different)
                    times.append(often)
                    held += len(different)
                # Words and pairs of a document stand together.
                found[-2:], times[-2:] = [np.concatenate(found[-2:])], [np.concatenate(times[-2:])]
                if held >= HELD_ROWS:
                    yield table(names, found, times)
                    names, found, times, held = [], [], [], 0
        if names:
            yield table(names, found, times)

    # Without nulls, pandas keeps all digits of the ids.
    texts = docs.where(F.length("text") > 0).select(
        F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("doc_id"),
        F.col("doc_id").isNotNull().alias("named"),
        document_key().alias("doc_key"),
        "text",
    )
    return texts.mapInPandas(
        pack, "shard int, block bigint, documents binary, sizes binary, numbers binary, times binary"
    )


def _joined(parts: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts), dtype=kind)


def _look_up(model: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
    """What the words and pairs of one shard add to each document of every block."""
    known, gains = _joined(model["numbers"], np.uint64), _joined(model["gains"], np.float64)
    order = np.argsort(known)
    # The last entry stands for all that the model doesn't know.
    known, gains = np.append(known[order], np.uint64(0)), np.append(gains[order], 0.0)
    sums = []
    for sizes, numbers, times in zip(texts["sizes"], texts["numbers"], texts["times"], strict=True):
        sizes, numbers = np.frombuffer(sizes, dtype=np.uint32), np.frombuffer(numbers, dtype=np.uint64)
        at = np.searchsorted(known[:-1], numbers)
        found = np.where(known[at] == numbers, gains[at], 0.0) if len(known) > 1 else np.zeros(len(numbers))
        found *= np.frombuffer(times, dtype=np.uint32)
        sums.append(np.bincount(np.repeat(np.arange(len(sizes)), sizes), found, len(sizes)).tobytes())
    return texts[["shard", "block", "documents"]].assign(sums=sums)


def _add_up(parts: pd.DataFrame) -> pd.DataFrame:
    """``doc_id, doc_key, words, total`` of the documents of one block."""
    parts = parts.sort_values("shard")
    total = np.sum([np.frombuffer(s, dtype=np.float64) for s in parts["sums"]], axis=0)
    names = np.frombuffer(parts["documents"].iloc[0], dtype=DOCUMENT)
    ids = pd.arrays.IntegerArray(names["doc_id"].copy(), ~names["named"])
    return pd.DataFrame({"doc_id": ids, "doc_key": names["doc_key"], "words": names["words"], "total": total})


def _fold_model(
    counts: DataFrame, fold: int, keep: Callable[[DataFrame, str], DataFrame]
) -> tuple[DataFrame, int, float]:
    """The packed model for the texts in ``fold``, its number of shards, and the log probability of an unknown word."""
    with short_lived(counts.sparkSession) as briefly:
        counts = briefly(counts.where(F.col("fold") == fold), "pair-counts")
        shards = max(MIN_SHARDS, counts.count() // SHARD_PAIRS)
        words, pairs, unknown = word_model(counts, briefly)
        # All words get the log probability of an unknown one in the end.
        missing = float(np.log(unknown[fold]))
        own = (F.log("p") + F.log("rest") - F.lit(missing)).alias("value")
        single = words.select(F.lit(0).alias("first"), F.col("word").alias("second"), F.lit(True).alias("is_word"), own)
        double = pairs.select("first", "second", F.lit(False).alias("is_word"), F.col("gain").alias("value"))
        parts = [single, *(double.where(F.pmod("first", F.lit(TURNS)) == turn) for turn in range(TURNS))]
        model = reduce(DataFrame.unionByName, [keep(packed_model(part, shards), "word-model") for part in parts])
    return model, shards, missing


def _fold_surprise(docs: DataFrame, counts: DataFrame, fold: int) -> list[DataFrame]:
    """Stored tables ``doc_id, doc_key, words, total`` of the texts in ``fold``; ``total`` is their log probability."""
    scores = []
    with short_lived(docs.sparkSession) as keep:
        model, shards, missing = _fold_model(counts, fold, keep)
        for turn in range(TURNS):
            part = docs.where((text_fold() == fold) & (F.pmod(document_key(), F.lit(TURNS)) == turn))
            sums = (
                model.groupBy("shard")
                .cogroup(packed_documents(part, shards).groupBy("shard"))
                .applyInPandas(_look_up, "shard int, block bigint, documents binary, sums binary")
                .groupBy("block")
                .applyInPandas(_add_up, "doc_id bigint, doc_key bigint, words bigint, total double")
            )
            scores.append(stored(sums.withColumn("total", F.col("total") + F.col("words") * missing), "text-scores"))
    return scores


def word_surprise(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id, doc_key, word_surprise``: the mean negative log probability of the words of each ``text``.

    ``counts`` are the ``pair_counts`` of the texts to learn from.  Null and empty texts have no row.
    The model of one fold is made and used at a time, and a part of its documents is scored at a
    time, so that only that part's words and pairs are on disk.
    """
    scores = [part for fold in range(FOLDS) for part in _fold_surprise(docs, counts, fold)]
    # Repeated rows add to both sums alike.
    mean = (-F.sum("total") / F.sum("words")).alias("word_surprise")
    return stored(reduce(DataFrame.unionByName, scores).groupBy("doc_id", "doc_key").agg(mean), "text-scores")
