"""Shared parts of vector search: usable vectors, tiles of both sides, and top lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of either side that one tile holds at most, on average.
TILE_ROWS = 1 << 16
# Below that, tables are cut finer, so that every core has tiles to work on.
SMALL_TILE_ROWS = 2048
# Top lists that one step of the merging tree joins into one.
FAN_IN = 16


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can take part in a search.

    Left out are null ids and vectors, and vectors with null or non-finite
    components.  Of rows that repeat an id, the one with the largest vector counts.
    """
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~odd)
        .groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )


def tiles(rows: int, cores: int) -> int:
    """Number of tiles for a side with so many rows."""
    return max(1, -(-rows // TILE_ROWS), min(4 * cores, rows // SMALL_TILE_ROWS))


def dealt(number: int) -> Column:
    """Even tile of a vector by its id."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")


def copied(number: int) -> Column:
    """One row for each tile of the other side."""
    return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = max([width, *lengths[:1], lengths.max(initial=0)])
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` lowest scores of each row; of equal ones, those further left."""
    if scores.shape[1] <= k:
        return np.nonzero(scores < np.inf)
    last = np.partition(scores, k - 1, axis=1)[:, k - 1 : k]
    lower, equal = scores < last, (scores == last) & (scores < np.inf)
    room = k - lower.sum(1, keepdims=True)
    return np.nonzero(lower | equal & (np.cumsum(equal, axis=1, dtype=np.int32) <= room))


def merge_lists(lists: DataFrame, blocks: int, k: int, score: Column) -> DataFrame:
    """Merge the top lists of each query up a tree, and rank what is left from 1.

    ``lists`` has ``query_id``, ``vec_id`` and the number ``block`` of its list, below
    ``blocks``.  Lower scores come first, ties go to the smaller ``vec_id``.
    """
    while True:
        blocks = -(-blocks // FAN_IN)
        lists = lists.withColumn("block", F.floor(F.col("block") / FAN_IN))
        order = Window.partitionBy("query_id", "block").orderBy(score, "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if blocks <= 1:
            return lists.drop("block")
