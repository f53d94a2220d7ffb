"""Approximate nearest neighbours by stable projections in a kd-tree.

Vectors are projected to a few dimensions with Gaussian weights.  The square of a
projected distance over the square of the true one then follows a chi-square
distribution, so projected neighbours can be checked from the nearest on until it
is unlikely that a true neighbour is still to come.

A kd-tree over the projections is fitted on a bounded sample and deals all vectors
into leaves.  A query first searches its own leaf.  The distance of the last
neighbour found there bounds, by the same test, which other leaves it visits.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.vectors import TILE_ROWS, copied, matrix, merge_lists, tiles
from shelfspark.session import materialize, ship_package

DIMENSIONS = 8
# Chance that a neighbour is found before the search for it stops.
CONFIDENCE = 0.97
SAMPLE_ROWS = 8192
LEAF_ROWS = 4096
# Sampled points that each leaf has at least.
_LEAF_SAMPLE = 16
_STEP = 256
_LIST = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64(), "block": pa.int64()})


def chi_square(x: float, dimensions: int) -> float:
    """Chance that a chi-square variable with an even number of dimensions is at most ``x``."""
    half, term, total = x / 2, 1.0, 1.0
    for i in range(1, dimensions // 2):
        term *= half / i
        total += term
    return 1 - math.exp(-half) * total


def stopping_ratio(confidence: float, dimensions: int) -> float:
    """Squared projected over squared true distance from which on the test says stop."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, dimensions) < confidence else (low, middle)
    return high


class Tree:
    """Median splits of sampled points: ``splits`` by heap order, and the box of each leaf."""

    def __init__(self, points: np.ndarray, depth: int):
        size = points.shape[1]
        self.depth, self.splits = depth, []
        level = [(points, np.full(size, -np.inf), np.full(size, np.inf))]
        for _ in range(depth):
            below = []
            for part, low, high in level:
                axis = int(np.argmax(part.var(axis=0)))
                at = float(np.median(part[:, axis]))
                self.splits.append((axis, at))
                right = part[:, axis] > at
                middle_high, middle_low = high.copy(), low.copy()
                middle_high[axis] = middle_low[axis] = at
                # Of equal points all go left; an empty right half keeps a point to go on with.
                below += [(part[~right], low, middle_high), (part[right] if right.any() else part[:1], middle_low, high)]
            level = below
        self.low, self.high = (np.array([box[i] for box in level]) for i in (1, 2))

    def leaves(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        if self.splits:
            axes, ats = np.array([s[0] for s in self.splits]), np.array([s[1] for s in self.splits])
            for _ in range(self.depth):
                node = 2 * node + 1 + (points[np.arange(len(points)), axes[node]] > ats[node])
        return node - (2**self.depth - 1)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from each point to each leaf's box."""
        gap = np.maximum(np.maximum(self.low - points[:, None], points[:, None] - self.high), 0)
        return (gap**2).sum(2)


def _search(query: np.ndarray, point: np.ndarray, vectors: np.ndarray, points: np.ndarray, ids: np.ndarray,
            k: int, bound: float, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """Check projected neighbours from the nearest on until the test holds; ids and distances."""
    projected = ((points - point) ** 2).sum(1)
    near = np.flatnonzero(projected <= ratio * bound**2)
    near = near[np.argsort(projected[near], kind="stable")]
    found, distances = ids[:0], np.zeros(0)
    for at in range(0, len(near), _STEP):
        if projected[near[at]] > ratio * bound**2:
            break
        part = near[at : at + _STEP]
        found = np.concatenate([found, ids[part]])
        distances = np.concatenate([distances, np.sqrt(((vectors[part] - query) ** 2).sum(1))])
        keep = np.lexsort((found, distances))[:k]
        found, distances = found[keep], distances[keep]
        if len(found) == k:
            bound = min(bound, float(distances[-1]))
    return found, distances


def _leaf_tops(k: int, ratio: float):
    def run(key, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return _LIST.empty_table()
        width = max(matrix(queries["query"]).shape[1], matrix(vectors["vector"]).shape[1])
        a, b = matrix(queries["query"], width), matrix(vectors["vector"], width)
        p, q = matrix(queries["query_point"]), matrix(vectors["point"])
        own, ids, bounds = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy(), queries["bound"].to_numpy()
        out = []
        for i in range(len(a)):
            # One more than asked for, as a query may find itself.
            found, distances = _search(a[i], p[i], b, q, ids, k + 1, bounds[i], ratio)
            other = np.flatnonzero(found != own[i])[:k]
            out.append((np.full(len(other), own[i]), found[other], distances[other]))
        query_id, vec_id, score = (np.concatenate(x) for x in zip(*out, strict=True))
        block = np.full(len(score), key[0].as_py(), np.int64)
        return pa.table([query_id, vec_id, score, block], schema=_LIST)

    return run


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int, dimensions: int = DIMENSIONS,
                       confidence: float = CONFIDENCE, seed: int = 5) -> DataFrame:
    """About the ``k`` nearest vectors of each query by Euclidean distance, its own id left out.

    Both tables have ``vec_id`` and ``vector`` (doubles), with no nulls and no repeated
    id; ``usable_vectors`` prepares them.  Vectors of unequal length are compared as if
    the shorter ended in zeros.  Each true neighbour is found with a chance of about
    ``confidence``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    exact distance; ties go to the smaller ``vec_id``, and a query with fewer than ``k``
    others gets them all.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ratio = stopping_ratio(confidence, dimensions)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    weights = np.random.Generator(np.random.PCG64(seed)).standard_normal((width, dimensions))

    def project(batches):
        for batch in batches:
            points = matrix(batch["vector"], width)[:, :width] @ weights
            yield batch.append_column("point", pa.array(list(points), pa.list_(pa.float64())))

    schema = "vec_id long, vector array<double>, point array<double>"
    placed = materialize(vectors.select("vec_id", "vector").mapInArrow(project, schema))
    asked = materialize(queries.select("vec_id", "vector").mapInArrow(project, schema))
    total, query_tiles = placed.count(), tiles(asked.count(), 1)
    sample = placed.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("point").collect()
    leaves = min(total / LEAF_ROWS, len(sample) / _LEAF_SAMPLE)
    tree = Tree(np.array([r[0] for r in sample]).reshape(-1, dimensions), max(0, math.ceil(math.log2(max(leaves, 1)))))

    def leaf_of(batches):
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaves(matrix(batch["point"]))))

    def leaves_near(batches):
        for batch in batches:
            reach = ratio * batch["bound"].to_numpy()[:, None] ** 2
            row, leaf = np.nonzero(tree.distances(matrix(batch["point"])) <= reach)
            yield batch.take(pa.array(row)).append_column("leaf", pa.array(leaf))

    # A leaf with too many vectors, such as a third of all in one place, is cut into slices.
    in_leaf = placed.mapInArrow(leaf_of, schema + ", leaf long")
    slices = materialize(in_leaf.groupBy("leaf").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("slices")))
    mark = F.xxhash64("vec_id")
    right = in_leaf.join(F.broadcast(slices), "leaf").select(
        "leaf", F.pmod(mark, "slices").cast("int").alias("slice"), copied(query_tiles).alias("tile"), "vec_id", "vector", "point"
    )
    tile = F.pmod(mark, F.lit(query_tiles)).cast("int")

    def search(asking: DataFrame, which) -> DataFrame:
        left = asking.join(F.broadcast(slices), "leaf").select(
            F.col("leaf").alias("query_leaf"), which.alias("query_slice"), tile.alias("query_tile"), "bound",
            F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("point").alias("query_point"),
        )
        groups = left.groupBy("query_leaf", "query_slice", "query_tile")
        return groups.cogroup(right.groupBy("leaf", "slice", "tile")).applyInArrow(
            _leaf_tops(k, ratio), "query_id long, vec_id long, score double, block long"
        )

    home = asked.withColumn("bound", F.lit(float("inf"))).mapInArrow(leaf_of, schema + ", bound double, leaf long")
    first = search(home, F.pmod(mark, "slices").cast("int"))
    bounds = first.groupBy("query_id").agg(F.count("*").alias("n"), F.max("score").alias("bound")).where(F.col("n") >= k)
    bounded = asked.join(bounds.select(F.col("query_id").alias("vec_id"), "bound"), "vec_id", "left")
    visits = bounded.select("vec_id", "vector", "point", F.coalesce("bound", F.lit(float("inf"))).alias("bound"))
    visits = visits.mapInArrow(leaves_near, schema + ", bound double, leaf long")
    lists = search(visits, F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return merge_lists(lists, 2**tree.depth, k, F.asc("score")).select("query_id", "rank", "vec_id", "score")
