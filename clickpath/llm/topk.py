"""Exact top-k search by inner product with cover trees over queries and data.

All vectors are dealt to cells around centres from a bounded sample, and each
cell to blocks of bounded size, so that a cell with a large share of the
vectors fills many blocks.  Every block of data and of queries becomes a cover
tree.  A first search of one near block gives every query a score that its
results must reach; then each query block meets the blocks whose cover allows
such a score, and the tree pairs are searched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.common import corpus_table, stored
from clickpath.llm.covertree import CoverTree, top_products

NEIGHBOURS = 20
QUERY_STEP = 20
SCALE = 64
BLOCK_ROWS = 4096
# Cells are fitted on at most this many vectors; every vector is indexed.
SAMPLE_ROWS = 4096
MAX_CELLS = 64

TREE_SCHEMA = "cell int, block bigint, reach double, tree binary"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and finite components only; identical rows once."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select("vec_id", "embedding").distinct()


def whole_components(embeddings: pd.Series, width: int) -> np.ndarray:
    """``floor(SCALE * x)`` of every component, padded with zeros to ``width``."""
    rows = np.zeros((len(embeddings), width))
    for row, values in zip(rows, embeddings):
        row[: len(values)] = values
    return np.floor(SCALE * rows)


def cell_centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Rows of ``sample`` picked farthest first."""
    chosen = [0]
    nearest = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < cells and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def tree_blocks(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """One cover tree for each bounded block of a cell of ``rows`` (``vec_id, embedding, cell``).

    ``reach`` is the largest distance of a row of the block from the cell's centre.
    """

    def build(block: pd.DataFrame) -> pd.DataFrame:
        values = whole_components(block["embedding"], centres.shape[1])
        cell = int(block["cell"].iloc[0])
        # Up to this norm every product and partial sum is a whole number that 32 bits hold.
        small = np.linalg.norm(values, axis=1).max() <= 4096
        tree = CoverTree.build(values.astype(np.float32) if small else values, block["vec_id"].to_numpy())
        reach = np.linalg.norm(values - centres[cell], axis=1).max()
        return pd.DataFrame({"cell": cell, "block": block["block"].iloc[:1], "reach": reach, "tree": [tree.dump()]})

    sizes = rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    dealt = rows.join(F.broadcast(sizes), "cell").select(
        "vec_id", "embedding", "cell", F.pmod(F.xxhash64("vec_id", "embedding"), "blocks").alias("block")
    )
    return dealt.groupBy("cell", "block").applyInPandas(build, TREE_SCHEMA)


def with_floors(queries: DataFrame, blocks: DataFrame, centres: np.ndarray, k: int) -> DataFrame:
    """Query trees with the kth score each row finds nearby, and the cells that may hold as good ones."""
    covers = [(r["cell"], r["reach"]) for r in blocks.groupBy("cell").agg(F.max("reach").alias("reach")).collect()]
    cells, reach = np.array([c for c, _ in covers], dtype=int), np.array([r for _, r in covers])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, dump, near in batch.itertuples(index=False, name=None):
                tree = CoverTree.load(dump)
                *_, floors = top_products(tree, CoverTree.load(near), k)
                rows = tree.rows.astype(float)
                limits = rows @ centres[cells].T + np.outer(np.linalg.norm(rows, axis=1), reach)
                worth = (limits + 1e-9 * np.abs(limits) + 1e-6 >= floors[:, None]).any(axis=0)
                yield pd.DataFrame(
                    {"number": [number], "queries": [dump], "floors": [floors.tobytes()], "cells": [cells[worth]]}
                )

    first = blocks.groupBy("cell").agg(F.min("block").alias("block")).join(blocks, ["cell", "block"])
    near = queries.join(first.select("cell", F.col("tree").alias("near")), "cell")
    return near.select("number", "tree", "near").mapInPandas(
        search, "number bigint, queries binary, floors binary, cells array<int>"
    )


def search_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """The top ``k`` of every query row in each pair of trees (``number, queries, floors, tree``)."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, queries, floors, data in batch.itertuples(index=False, name=None):
                tree = CoverTree.load(queries)
                row, score, ids, _ = top_products(tree, CoverTree.load(data), k, np.frombuffer(floors))
                yield pd.DataFrame(
                    {
                        "number": number,
                        "row": row,
                        "query_id": tree.ids[row],
                        "vec_id": ids,
                        "score": score.astype(np.int64),
                    }
                )

    schema = "number bigint, row bigint, query_id bigint, vec_id bigint, score bigint"
    return pairs.select("number", "queries", "floors", "tree").mapInPandas(search, schema)


def nearest_by_product(vectors: DataFrame, k: int = NEIGHBOURS, query_step: int = QUERY_STEP) -> DataFrame:
    """The ``k`` highest-scoring vectors of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id, embedding``; those whose id is divisible by
    ``query_step`` are the queries, and all but the query's own are candidates.
    The score is the inner product of the components scaled to whole numbers,
    exact up to 2^53; ties go to the smaller id, and a query with fewer
    candidates has fewer rows.

    Vectors that are null, empty or hold a null or non-finite component take no
    part, nor do rows without an id.  Identical rows count once; different
    vectors under one id are ranked apart.  Missing trailing components are
    zero.
    """
    spark = vectors.sparkSession
    rows = stored(usable_vectors(vectors), "vectors")
    shape = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("embedding")).alias("width")).first()
    if not shape["n"]:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    cells = min(MAX_CELLS, -(-shape["n"] // (2 * BLOCK_ROWS)))
    centres = cell_centres(whole_components(sample["embedding"], shape["width"]), cells)

    @F.pandas_udf("int")
    def nearest_cell(embeddings: pd.Series) -> pd.Series:
        values = whole_components(embeddings, centres.shape[1])
        away = (centres**2).sum(axis=1) - 2 * values @ centres.T
        return pd.Series(away.argmin(axis=1))

    dealt = stored(rows.withColumn("cell", nearest_cell("embedding")), "dealt-vectors")
    blocks = stored(tree_blocks(dealt, centres), "vector-trees")
    queries = tree_blocks(dealt.where(F.col("vec_id") % query_step == 0), centres)
    queries = stored(queries.withColumn("number", F.monotonically_increasing_id()), "query-trees")
    floored = stored(with_floors(queries, blocks, centres, k), "query-floors")
    # Pairs are found on numbers alone; the trees join them afterwards, spread by data block.
    wanted = floored.select("number", F.explode("cells").alias("cell"))
    pairs = stored(wanted.join(blocks.select("cell", "block"), "cell"), "tree-pairs")
    found = search_pairs(pairs.join(floored.drop("cells"), "number").join(blocks, ["cell", "block"]), k)
    best = Window.partitionBy("query_id", "number", "row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one."""
    return nearest_by_product(corpus_table(spark, data_dir, "embeddings"))
