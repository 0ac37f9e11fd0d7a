"""The pipeline on small documents: what goes, what stays, and that it all gets packed."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages(spark, scratch):
    shared = "this line of more than ten words stands in two of the documents"
    rows = [
        (1, f"First document about one thing.\n{shared}", "en", "a", 0),
        (2, f"Quite another text with its own words in it.\n{shared}", None, "b", 0),
        (3, f"First document about one thing.\n{shared}", "en", "a", 0),
        (4, "12 34 !!", "en", "a", 0),
        (5, None, None, None, None),
        (2, f"Quite another text with its own words in it.\n{shared}", None, "b", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = docs
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, spark.read.parquet(f"{scratch}/{i}" if i else f"{scratch}/documents.parquet"), scratch).write.parquet(
            f"{scratch}/{i + 1}"
        )
        got = spark.read.parquet(f"{scratch}/{i + 1}")
        if i == 3:
            texts = {r.doc_id: r.text for r in got.collect()}
            assert got.columns == docs.columns
            assert texts == {1: rows[0][1], 2: "Quite another text with its own words in it.\n"}
    assert {r.doc_id for r in got.collect()} == {1, 2}


def test_other_columns_are_carried_along(spark, scratch):
    # Columns with names that the stages use themselves, a repeated row and a text without letters.
    names = ["score", "lang_pred", "_text", "doc_key", "removed", "position", "row_no", "a.b"]
    rows = [(i, f"Made-up text number {i} about {w} and {w}s only.", None, "s", 0) for i, w in enumerate(["cat", "dog", "tree"])]
    rows += [rows[0], (9, "12 !", None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        assert docs.columns[5:] == names
    got = docs.collect()
    assert sorted(r.doc_id for r in got) == [0, 1, 2]
    assert all(r[name] == f"{name}{r.doc_id}" for r in got for name in names)
    last = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert sorted(r.doc_id for r in last.collect()) == [0, 1, 2]
    assert corpus_pipeline.STAGES[0][1](spark, docs.limit(0), scratch).count() == 0
