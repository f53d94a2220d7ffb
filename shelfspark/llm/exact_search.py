"""Exact search for the largest inner products, by tiled matrix products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.vectors import best, copied, dealt, matrix, merge_lists, tiles
from shelfspark.session import materialize, ship_package

# Scores that a task holds at once.
_SCORES = 1 << 21
# Whole numbers below this are exact as doubles.
_EXACT = 1 << 53
_LIST = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64(), "block": pa.int32()})


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers; those beyond 64 bits stay at the bound."""
    largest = lambda x: float(np.abs(x.astype(float)).max(initial=0))
    if largest(queries) * largest(vectors) * queries.shape[1] < _EXACT:
        return queries.astype(float) @ vectors.astype(float).T
    scores = queries.astype(object) @ vectors.astype(object).T
    return np.clip(scores, -(1 << 63) + 1, (1 << 63) - 1).astype(np.int64)


def _tile_tops(k: int):
    def run(key, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return _LIST.empty_table()
        order = np.argsort(vectors["vec_id"].to_numpy())
        width = max(matrix(queries["query"]).shape[1], matrix(vectors["vector"]).shape[1])
        a, b = matrix(queries["query"], width), matrix(vectors["vector"], width)[order]
        own, ids = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy()[order]
        out = []
        step = max(1, _SCORES // len(b))
        for at in range(0, len(a), step):
            scores = _products(a[at : at + step], b)
            query = own[at : at + step]
            # One more than asked for, as a query may find itself.
            rows, columns = best(-scores, k + 1)
            other = query[rows] != ids[columns]
            rows, columns = rows[other], columns[other]
            out.append(np.stack([query[rows], ids[columns], scores[rows, columns].astype(np.int64)]))
        query_id, vec_id, score = np.concatenate(out, axis=1)
        block = np.full(len(score), key[0].as_py(), np.int32)
        return pa.table([query_id, vec_id, score, block], schema=_LIST)

    return run


def largest_inner_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, its own id left out.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers, with no
    nulls and no repeated id; ``usable_vectors`` prepares them.  Vectors of unequal
    length are compared as if the shorter ended in zeros.  Both sides are dealt into
    tiles.  A task multiplies one tile of queries by one of vectors and keeps a top
    list per query; the lists are merged in a tree.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query
    with fewer than ``k`` others gets them all.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    queries, vectors = materialize(queries.select("vec_id", "vector")), materialize(vectors.select("vec_id", "vector"))
    cores = spark.sparkContext.defaultParallelism
    shards, blocks = tiles(vectors.count(), cores), tiles(queries.count(), 1)
    left = queries.select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
        copied(shards).alias("query_shard"), dealt(blocks).alias("query_tile"),
    )
    right = vectors.select("vec_id", "vector", dealt(shards).alias("shard"), copied(blocks).alias("tile"))
    lists = (
        left.groupBy("query_shard", "query_tile").cogroup(right.groupBy("shard", "tile"))
        .applyInArrow(_tile_tops(k), "query_id long, vec_id long, score long, block int")
    )
    return merge_lists(lists, shards, k, F.desc("score")).select("query_id", "rank", "vec_id", "score")
