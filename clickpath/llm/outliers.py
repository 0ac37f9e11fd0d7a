"""Quality rules and robust multivariate outliers, in Spark's own functions only.

Fixed rules reject documents that are very short or repeat themselves.  The
others are described by a vector of transformed statistics and judged against
the documents of their own language and source: a minimum-covariance-determinant
estimate gives the centre and covariance of the most concentrated part of each
group, so junk can't shift them, and documents at too large a Mahalanobis
distance are rejected.

The estimate starts at the medians and repeats concentration steps: keep the
documents nearest to the centre, then take their mean and covariance.  Each
step is a pair of map-side combined aggregations over all documents, so a
group of any size costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import textstats as ts
from clickpath.llm.common import corpus_table, stored

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Share of a group that an estimate is taken from, and the factor that makes the
# covariance of that part consistent with the whole under a normal distribution
# in four dimensions.
CORE_SHARE = 0.75
CORE_FACTOR = 1.48
STEPS = 4
# A (language, source) group with fewer documents is judged with the other small
# groups of its language, or of all languages where those are few as well.
MIN_GROUP = 200
# Squared Mahalanobis distance beyond which a document is rejected: a normal
# vector in four dimensions exceeds it once in 20 million draws.
MAX_DISTANCE = 40.0

# The statistics and the spread below which a difference is never remarkable.
# Ratios count PRIOR_WORDS more words of average length, so short texts don't
# scatter more than long ones.
PRIOR_WORDS, PRIOR_LENGTH = 50, 5
VECTOR = {
    "x0": (f"ln((word_chars + {PRIOR_WORDS * PRIOR_LENGTH}) / (n_words + {PRIOR_WORDS}))", 0.05),
    "x1": (f"ln(1 + 100 * n_symbols / (n_words + {PRIOR_WORDS}))", 0.5),
    "x2": ("ln(1 + n_dup_lines)", 0.5),
    "x3": (f"n_repeat_words / (n_words + {PRIOR_WORDS})", 0.1),
}
AXES = list(VECTOR)
PAIRS = [(i, j) for i in range(len(AXES)) for j in range(i + 1)]
GROUP = ["level", "of_lang", "of_source"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` with the word, symbol and repetition counts of each whole text."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "lang", "source", text.alias("text"), ts.words(text).alias("words"))
    return split.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(ts.without(F.col("text"), ts.WHITE_SPACE)).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(ts.without(F.col("text"), ts.SYMBOLS))).cast("bigint").alias("n_symbols"),
        ts.repeated_lines(F.col("text")).alias("n_dup_lines"),
        ts.repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """The fixed rules: too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def with_group(vectors: DataFrame) -> DataFrame:
    """``vectors`` with the group each document is judged in: ``level, of_lang, of_source``."""
    sizes = vectors.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(
        F.count(F.lit(1)).alias("n")
    )
    small = sizes.where(F.col("n") < MIN_GROUP).groupBy(F.col("_lang").alias("_small")).agg(F.sum("n").alias("n_lang"))
    sizes = sizes.join(small, F.col("_lang").eqNullSafe(F.col("_small")), "left").drop("_small")
    level = F.when(F.col("n") >= MIN_GROUP, 2).when(F.col("n_lang") >= MIN_GROUP, 1).otherwise(0)
    return (
        vectors.join(
            stored(sizes, "group-sizes"),
            F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
        )
        .withColumn("level", level)
        .withColumn("of_lang", F.when(F.col("level") >= 1, F.col("lang")))
        .withColumn("of_source", F.when(F.col("level") == 2, F.col("source")))
        .drop("_lang", "_source", "n", "n_lang")
    )


def _factored(moments: DataFrame) -> DataFrame:
    """Centres ``m<i>`` with the Cholesky factor ``l<i><j>`` of the covariances ``c<i><j>``.

    The smallest remarkable spread is added to the variances first, so
    statistics that hardly vary in a group leave no singular matrix.
    """
    for i, j in PAIRS:
        rest = F.col(f"c{i}{j}") + (VECTOR[AXES[i]][1] ** 2 if i == j else 0)
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        moments = moments.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return moments.select(
        *[F.col(g).alias(f"_{g}") for g in GROUP],
        *[f"m{i}" for i in range(len(AXES))],
        *[f"l{i}{j}" for i, j in PAIRS],
    )


def with_distance(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """``vectors`` with ``distance``, the squared Mahalanobis distance to the group's estimate."""
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in GROUP]
    joined = vectors.join(estimates, same)
    for i, axis in enumerate(AXES):
        rest = F.col(axis) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"z{k}")
        joined = joined.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    distance = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(AXES))), F.lit(0.0))
    return joined.withColumn("distance", distance).select(*vectors.columns, "distance")


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Centre and factored covariance of the most concentrated part of every group."""
    medians = vectors.groupBy(*GROUP).agg(
        *[F.percentile_approx(x, 0.5).alias(f"m{i}") for i, x in enumerate(AXES)]
    )
    start = medians.withColumns({f"c{i}{j}": F.lit(0.0) for i, j in PAIRS})
    estimates = stored(_factored(start), "estimates")
    for _ in range(STEPS):
        near = with_distance(vectors, estimates)
        cuts = near.groupBy(*[F.col(g).alias(f"_{g}") for g in GROUP]).agg(
            F.percentile_approx("distance", CORE_SHARE).alias("cut")
        )
        core = near.join(
            stored(cuts, "cuts"),
            [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in GROUP] + [F.col("distance") <= F.col("cut")],
        )
        moments = core.groupBy(*GROUP).agg(
            *[F.avg(x).alias(f"m{i}") for i, x in enumerate(AXES)],
            *[(F.covar_pop(AXES[i], AXES[j]) * CORE_FACTOR).alias(f"c{i}{j}") for i, j in PAIRS],
        )
        estimates = stored(_factored(moments), "estimates")
    return estimates


def judge_quality(docs: DataFrame) -> DataFrame:
    """The counts and verdict of every row of ``docs`` (``doc_id, text, lang, source``).

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, distance``; ``distance`` is null for
    documents that fail the fixed rules.  Null texts have no words and fail.
    Null languages and sources form groups of their own; repeated rows are
    judged alike.
    """
    statistics = stored(text_statistics(docs).withColumn("base_failed", base_failed()), "statistics")
    passed = statistics.where(~F.col("base_failed")).withColumns({x: F.expr(how) for x, (how, _) in VECTOR.items()})
    vectors = stored(with_group(passed), "vectors")
    judged = with_distance(vectors, robust_estimates(vectors))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    failed = statistics.where("base_failed").select(
        *columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")
    )
    return judged.select(*columns, (F.col("distance") <= MAX_DISTANCE).alias("kept"), "distance").unionByName(failed)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts of all ``documents``."""
    return judge_quality(corpus_table(spark, data_dir, "documents"))
