"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of the labelled texts per language and hash
bucket; Spark adds the counts up, and only the finished matrices, languages by
buckets, reach the Spark driver and are broadcast, one for each 64 languages.
Scoring looks the n-grams of a batch of whole texts up in a matrix with numpy and
adds the log probabilities per text; the best language of all matrices wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.common import corpus_table, stored

BUCKET_BITS = 16
MAX_GRAM = 4
# Languages of a matrix: at most 64 x 65,536 doubles, 32 MB.  More languages take more matrices.
MATRIX_LANGUAGES = 64
SMOOTHING = 0.1
# Characters turned into n-grams at a time.
SLICE = 1 << 18
UNDETERMINED = "und"

_WORD_CHARACTERS = re.compile(r"[^\W\d_]+")


def has_letter(text: str | None) -> bool:
    return any(any(map(str.isalpha, m.group())) for m in _WORD_CHARACTERS.finditer(text or ""))


def _slices(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Code points of consecutive texts with the text number and start of each piece.

    Each text is followed by ``MAX_GRAM - 1`` zeros, so its n-grams never
    reach into the next one; a text longer than a slice is cut into pieces
    that overlap by as much.
    """
    pieces, owners, size = [], [], 0
    for number, text in enumerate(texts):
        padded = text + "\0" * (MAX_GRAM - 1)
        for i in range(0, len(text), SLICE):
            piece = padded[i : i + SLICE + MAX_GRAM - 1]
            if size and size + len(piece) > SLICE:
                yield _codes(pieces), *_bounds(pieces, owners)
                pieces, owners, size = [], [], 0
            pieces.append(piece)
            owners.append(number)
            size += len(piece)
    if pieces:
        yield _codes(pieces), *_bounds(pieces, owners)


def _codes(pieces: list[str]) -> np.ndarray:
    return np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), dtype="<u4")


def _bounds(pieces: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *map(len, pieces[:-1])])
    return np.array(owners), starts


def gram_buckets(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram length, the hash bucket of the n-gram starting at every position."""
    h = np.full(len(codes), 2166136261, dtype=np.uint32)
    for n in range(1, MAX_GRAM + 1):
        h = (h[: len(codes) - n + 1] ^ codes[n - 1 :]) * np.uint32(2654435761)
        h ^= h >> np.uint32(15)
        yield n, h >> np.uint32(32 - BUCKET_BITS)


def gram_counts(labelled: DataFrame) -> DataFrame:
    """``lang, bucket, n`` over all rows of ``labelled`` (``text, lang``); bucket -1 counts documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                if lang not in totals and len(totals) == MATRIX_LANGUAGES:
                    yield from rows(totals)
                    totals = {}
                total = totals.setdefault(lang, np.zeros((1 << BUCKET_BITS) + 1, dtype=np.int64))
                total[-1] += len(texts)
                for codes, _, _ in _slices(texts.tolist()):
                    for _, buckets in gram_buckets(codes):
                        total[:-1] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        yield from rows(totals)

    def rows(totals: dict[str, np.ndarray]) -> Iterator[pd.DataFrame]:
        for lang, total in totals.items():
            (seen,) = np.nonzero(total)
            buckets = np.where(seen == 1 << BUCKET_BITS, -1, seen)
            yield pd.DataFrame({"lang": lang, "bucket": buckets.astype(np.int32), "n": total[seen]})

    counted = labelled.select("lang", "text").mapInPandas(count, "lang string, bucket int, n bigint")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log probabilities of hash buckets for up to ``MATRIX_LANGUAGES`` languages."""

    def __init__(self, languages: list[str], prior: np.ndarray, weights: np.ndarray):
        self.languages, self.prior, self.weights = languages, prior, weights

    @classmethod
    def from_counts(cls, counts: pd.DataFrame, documents: int) -> LanguageModel:
        """``documents`` is the number of documents of all languages, also those of other matrices."""
        languages = sorted(counts["lang"].unique())
        table = np.zeros((len(languages), (1 << BUCKET_BITS) + 1))
        table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] = counts["n"]
        docs, grams = table[:, -1], table[:, :-1] + SMOOTHING
        return cls(languages, np.log(docs / documents), np.log(grams / grams.sum(axis=1, keepdims=True)))

    def rate(self, texts: list[str | None]) -> pd.DataFrame:
        """The likeliest language of each text, its log probability and that of all languages together.

        ``lang`` is null for a text without a letter.
        """
        whole = [t or "" for t in texts]
        scores = np.tile(self.prior, (len(whole), 1))
        for codes, owners, starts in _slices(whole):
            for _, buckets in gram_buckets(codes):
                for k, weights in enumerate(self.weights):
                    np.add.at(scores[:, k], owners, np.add.reduceat(weights[buckets], starts))
        best = scores.max(axis=1)
        together = best + np.log(np.exp(scores - best[:, None]).sum(axis=1))
        names = [self.languages[k] if has_letter(t) else None for k, t in zip(scores.argmax(axis=1), whole)]
        return pd.DataFrame({"lang": names, "best": best, "together": together})


def train(labelled: DataFrame) -> list[LanguageModel] | None:
    """Models of the rows of ``labelled`` that have a text and a ``lang``; None if there are none."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = stored(gram_counts(known), "gram-counts")
    documents = {r["lang"]: r["n"] for r in counts.where("bucket = -1").orderBy("lang").collect()}
    languages, total = list(documents), sum(documents.values())
    models = []
    for i in range(0, len(languages), MATRIX_LANGUAGES):
        own = counts.where(F.col("lang").between(languages[i], languages[i : i + MATRIX_LANGUAGES][-1]))
        models.append(LanguageModel.from_counts(own.toPandas(), total))
    return models or None


def predict_languages(docs: DataFrame, models: list[LanguageModel] | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the text alone.

    Null texts and texts without a letter get ``und`` and score 0, as does
    every text when there is no model.
    """
    if models is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def rating(model: LanguageModel) -> Column:
        shared = docs.sparkSession.sparkContext.broadcast(model)

        @F.pandas_udf("lang string, best double, together double")
        def rate(texts: pd.Series) -> pd.DataFrame:
            return shared.value.rate(texts.tolist())

        # Not deterministic to Spark, or a filter on the result would predict a second time.
        return rate.asNondeterministic()("text")

    names = [f"_rated_{i}" for i in range(len(models))]
    result = docs.withColumns({name: rating(model) for name, model in zip(names, models)})
    # Equal scores go to the language that sorts first, which is in the earlier model.
    options = [F.struct(F.col(name)["best"].alias("best"), F.lit(-i).alias("order"), F.col(name)["lang"].alias("lang")) for i, name in enumerate(names)]
    result = result.withColumn("_best", F.greatest(*options) if len(options) > 1 else options[0])
    shares = sum(F.exp(F.col(name)["together"] - F.col("_best.best")) for name in names)
    return result.withColumns(
        {
            "lang_pred": F.coalesce("_best.lang", F.lit(UNDETERMINED)),
            "score": F.when(F.col("_best.lang").isNull(), 0.0).otherwise(1 / shares),
        }
    ).drop("_best", *names)


def is_held_out() -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs`` (``doc_id, text, lang``).

    The model learns from the rows that aren't held out and have a ``lang``.
    Rows without a ``doc_id`` are not learned from and count as not held out.
    """
    model = train(docs.where(~is_held_out()))
    rows = docs.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "text")
    return predict_languages(rows, model).select("doc_id", "held_out", "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all ``documents``."""
    return identify_languages(corpus_table(spark, data_dir, "documents"))
