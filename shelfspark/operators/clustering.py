"""Leader clustering in id order over vectors, without a table of similar pairs.

Walking rows in ascending id, one that is similar to no leader becomes a leader; any
other joins the similar leader with the smallest id.  The rows are halved by id: the
leaders of the first half claim rows of the second half in all tasks at once, and only
rows that nobody claimed are left of the second half, which is halved in turn.  A part of
at most ``HEAD_ROWS`` rows is walked in one task.  So a group of near-identical rows is
claimed in few passes, each vector takes part in as many passes as there are halvings,
and vectors travel between tasks only, never through the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import canonical_string
from shelfspark.operators.similarity import HELD_ROWS, held_first, side_by_side, unit_rows, usable_vectors
from shelfspark.session import materialize, ship_package

# Rows that one task walks.
HEAD_ROWS = 16_384
# Fewer rows than these aren't worth a task of their own that compares them with all leaders.
_TASK_ROWS = 8_192
_STRIP = 256
_CLAIMED = "id long, vec array<float>, leader_id long, cosine double"


def _claim(rows: np.ndarray, ids: np.ndarray, leaders: np.ndarray, leader_ids: np.ndarray, threshold: float,
           earlier: bool) -> tuple[np.ndarray, np.ndarray]:
    """The first similar leader of each row, or -1, and the cosine; ``earlier`` leaves out leaders after the row."""
    chosen, cosines = np.full(len(rows), -1, np.int64), np.zeros(len(rows))
    for start in range(0, len(rows) if len(leaders) else 0, _STRIP):
        cosine = rows[start : start + _STRIP] @ leaders.T
        similar = cosine >= threshold
        if earlier:
            similar &= leader_ids < ids[start : start + _STRIP, None]
        first = similar.argmax(axis=1)
        hit = np.flatnonzero(similar[np.arange(len(first)), first])
        chosen[start + hit], cosines[start + hit] = leader_ids[first[hit]], cosine[hit, first[hit]]
    return chosen, cosines


def _walk(rows: np.ndarray, ids: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Leader and cosine of each row, walked in order."""
    chosen, cosines = np.full(len(rows), -1, np.int64), np.ones(len(rows))
    leads = np.zeros(len(rows), bool)
    for start in range(0, len(rows), _STRIP):
        part = slice(start, start + _STRIP)
        chosen[part], cosines[part] = _claim(rows[part], ids[part], rows[leads], ids[leads], threshold, False)
        within = rows[part] @ rows[part].T
        for i in range(len(within)):
            if chosen[start + i] < 0:
                leads[start + i], chosen[start + i], cosines[start + i] = True, ids[start + i], 1.0
                follow = start + np.flatnonzero((within[i] >= threshold) & (chosen[part] < 0))
                chosen[follow], cosines[follow] = ids[start + i], within[i, follow - start]
    return chosen, cosines


def claim_by_leaders(rows: DataFrame, leaders: DataFrame, threshold: float, earlier: bool = False) -> DataFrame:
    """``rows`` (id, vec) with ``leader_id``, the similar leader with the smallest id, and ``cosine``; NULL without one.

    Each task holds a bounded part of the rows while all leaders (id, vec) pass by.  With
    ``earlier`` only leaders with a smaller id than the row count.
    """
    ship_package(rows.sparkSession)
    size = rows.count()
    tasks = min(-(-size // _TASK_ROWS), max(rows.sparkSession.sparkContext.defaultParallelism, -(-size // HELD_ROWS)))

    def run(batches):
        held, passing = held_first(batches)
        if held is None:
            return
        ids, vectors = held["id"].to_numpy(), held["vec"].combine_chunks()
        found, cosine = np.full(len(ids), -1, np.int64), np.zeros(len(ids))
        for batch in passing:
            leader_ids, matrix = batch["id"].to_numpy(), unit_rows(batch["vec"])
            open_rows = np.flatnonzero(found < 0)
            for start in range(0, len(open_rows), 4096):
                part = open_rows[start : start + 4096]
                found[part], cosine[part] = _claim(
                    unit_rows(vectors.take(pa.array(part))), ids[part], matrix, leader_ids, threshold, earlier)
        none = found < 0
        yield from pa.table(
            [held["id"], vectors, pa.array(found, mask=none), pa.array(cosine, mask=none)], _CLAIMED_NAMES).to_batches(1024)

    return materialize(side_by_side(rows, leaders, max(1, tasks)).mapInArrow(run, _CLAIMED))


def _lead(rows: DataFrame, threshold: float) -> list[DataFrame]:
    """Parts that together are ``rows`` (id, vec) with ``leader_id`` and ``cosine``."""
    size, first, last = rows.agg(F.count("id"), F.min("id"), F.max("id")).first()
    if not size:
        return []
    if size <= HEAD_ROWS or first == last:
        return [materialize(rows.repartition(1).sortWithinPartitions("id").mapInArrow(_walk_task(threshold), _CLAIMED))]
    # Both parts hold about as many parts to walk.  The percentile is not exact, so these are a little smaller than they may be.
    walks = size // HEAD_ROWS + 1
    share = walks // 2 / walks
    middle = min(rows.agg(F.percentile_approx("id", share)).first()[0], last - 1)
    led = _lead(rows.where(F.col("id") <= middle), threshold)
    leaders = reduce(DataFrame.unionByName, [part.where("leader_id = id") for part in led])
    claimed = claim_by_leaders(rows.where(F.col("id") > middle), leaders, threshold)
    return [*led, claimed.where("leader_id is not null"), *_lead(claimed.where("leader_id is null").select("id", "vec"), threshold)]


def _walk_task(threshold: float):
    def walk(batches):
        # At most HEAD_ROWS rows.
        parts = list(batches)
        if parts:
            table = pa.Table.from_batches(parts)
            chosen, cosines = _walk(unit_rows(table["vec"]), table["id"].to_numpy(), threshold)
            yield from pa.table([table["id"], table["vec"], pa.array(chosen), pa.array(cosines)], _CLAIMED_NAMES).to_batches(1024)

    return walk


def lead_in_order(vectors: DataFrame, threshold: float) -> DataFrame:
    """``leader_id`` and ``cosine`` for every row of ``vectors`` (id, vec), which leads itself or joins a leader."""
    ship_package(vectors.sparkSession)
    rows = materialize(vectors.where("id is not null").select("id", F.col("vec").cast("array<float>").alias("vec")))
    none = rows.limit(0).select("id", F.col("id").alias("leader_id"), F.lit(1.0).alias("cosine"))
    parts = [part.select("id", "leader_id", "cosine") for part in _lead(rows, threshold)]
    return reduce(DataFrame.unionByName, parts) if parts else none


_CLAIMED_NAMES = ["id", "vec", "leader_id", "cosine"]


def cluster_by_leader(listings: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """(id, leader_id, hash_key): hash_key is the MD5 of the leader's canonical string.

    ``listings`` holds the clustered listings (id, brand, title, size), ``vectors`` their
    ``listing_id`` and ``embedding``.  A listing without a usable vector leads itself.
    """
    usable = usable_vectors(vectors, "listing_id", "embedding").join(listings.select("id"), "id", "left_semi")
    led = lead_in_order(usable, threshold)
    assigned = listings.select("id").join(led, "id", "left").select("id", F.coalesce("leader_id", "id").alias("leader_id"))
    keys = listings.select(
        F.col("id").alias("leader_id"),
        F.md5(canonical_string(F.col("brand"), F.col("title"), F.col("size"))).alias("hash_key"),
    )
    return assigned.join(keys, "leader_id").select("id", "leader_id", "hash_key")


def match_to_leaders(new: DataFrame, known: DataFrame, threshold: float) -> DataFrame:
    """Match new rows (id, vec) to known leaders (id, vec), and what is left to leaders of its own.

    Each new row joins the similar leader with the smallest id, among all known ones and
    the new ones before it.  Returns ``id``, ``leader_id``, ``is_known`` and ``cosine``.
    """
    tried = materialize(claim_by_leaders(new, known, threshold))
    own = materialize(lead_in_order(tried.where("leader_id is null"), threshold).withColumn("is_known", F.lit(False)))
    fresh = own.where("leader_id = id").select("id").join(tried.select("id", "vec"), "id")
    taken = tried.where("leader_id is not null")
    # A new leader may have a smaller id than the known one.
    again = claim_by_leaders(taken, materialize(fresh), threshold, earlier=True).select(
        "id", F.col("leader_id").alias("new_id"), F.col("cosine").alias("new_cosine"))
    nearer = F.coalesce(F.col("new_id") < F.col("leader_id"), F.lit(False))
    joined = taken.join(again, "id").select(
        "id", F.when(nearer, F.col("new_id")).otherwise(F.col("leader_id")).alias("leader_id"),
        F.when(nearer, F.col("new_cosine")).otherwise(F.col("cosine")).alias("cosine"), (~nearer).alias("is_known"))
    return joined.unionByName(own).select("id", "leader_id", "is_known", "cosine")
