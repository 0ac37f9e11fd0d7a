"""Batches of similar length with the least padding.

Texts are cut to the context length and every piece is padded to the upper
bound of its length bucket.  The bounds come from dynamic programming over the
exact histogram of all piece lengths, which has at most one row per possible
length: for each number of buckets, the least padding of all lengths up to a
bound follows from the best split before it.  Inside a bucket, pieces in order
fill batches up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.common import corpus_table, number_within, stored
from clickpath.llm.tokens import default_tokenizer, with_token_counts

CONTEXT_TOKENS = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding.

    ``lengths`` are distinct and ascending, ``counts`` how many pieces have each.
    """
    n = len(lengths)
    pieces = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
    tokens = np.concatenate(([0], np.cumsum(lengths * counts, dtype=np.int64)))
    least = np.full(n + 1, np.inf)
    least[0] = 0
    splits = []
    for _ in range(min(buckets, n)):
        now, split = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        now[0] = 0
        for j in range(1, n + 1):
            padding = lengths[j - 1] * (pieces[j] - pieces[:j]) - (tokens[j] - tokens[:j])
            total = least[:j] + padding
            split[j] = total.argmin()
            now[j] = total[split[j]]
        least = now
        splits.append(split)
    bounds, j = [], n
    for split in reversed(splits):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = split[j]
    return bounds[::-1]


def pack_batches(
    docs: DataFrame,
    order: str = "doc_id",
    context_tokens: int = CONTEXT_TOKENS,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """One row per piece of every document of ``docs`` (``doc_id, n_tokens`` and ``order``).

    Returns ``doc_id, piece, first_token, length, padded_length`` (the
    bucket), ``batch`` (of the bucket) and ``slot`` (in the batch).  Every token
    of every document is in exactly one piece; a document without tokens has
    none.  A batch holds at least one piece.
    """
    count = F.ceil(F.col("n_tokens") / context_tokens)
    pieces = stored(
        docs.where(F.col("n_tokens") > 0)
        .select("doc_id", F.col(order).alias("_order"), "n_tokens", F.explode(F.sequence(F.lit(0), count - 1)).alias("piece"))
        .withColumn("first_token", F.col("piece") * context_tokens)
        .withColumn("length", F.least(F.lit(context_tokens), F.col("n_tokens") - F.col("first_token")))
        .drop("n_tokens"),
        "pieces",
    )
    histogram = sorted((r["length"], r["count"]) for r in pieces.groupBy("length").count().collect())
    lengths, counts = np.array(histogram, dtype=np.int64).reshape(-1, 2).T
    bounds = F.array(*[F.lit(b).cast("bigint") for b in best_bounds(lengths, counts, buckets)]).cast("array<bigint>")
    padded = F.get(F.filter(bounds, lambda b: b >= F.col("length")), F.lit(0))
    numbered = number_within(
        pieces.withColumn("padded_length", padded), "padded_length", ["_order", "doc_id", "piece"], "packing"
    )
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length")))
    return numbered.select(
        "doc_id",
        "piece",
        "first_token",
        "length",
        "padded_length",
        F.floor(F.col("row_no") / room).alias("batch"),
        (F.col("row_no") % room).alias("slot"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of the token ids of all ``documents``."""
    counted = with_token_counts(corpus_table(spark, data_dir, "documents"), default_tokenizer())
    return pack_batches(stored(counted.select("doc_id", "n_tokens"), "token-counts"))
