"""Vector similarity: exact and banded (LSH) self-joins, and exact and approximate top-k search.

Exact work is quadratic by nature, but the vectors that travel are not: each task holds a
bounded part of the rows while others pass by in batches, and multiplies small matrices with
NumPy in float64.  A row is copied to as many tasks as run at once, not to as many as there
are blocks of some fixed size, until the parts would exceed what a task may hold.

The approximate self-join hashes vectors with seeded random hyperplanes
(Charikar, STOC 2002) into bands; vectors sharing a band bucket are compared
exactly with the same block machinery, and a pair is reported only by the
first band it collides in, so no pair repeats and no shuffle is needed to
remove copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from shelfspark.session import materialize, ship_package

PAIR_SCHEMA = "a bigint, b bigint, cosine double"


def vector_norm(col: str):
    return F.sqrt(F.aggregate(col, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def usable_vectors(vectors: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """(id, vec) rows whose vector has a non-zero norm; zero vectors pair with nothing."""
    return vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec")).filter(
        F.col("vec").isNotNull() & (vector_norm("vec") > 0)
    )


# Rows that a task holds while others pass by.
HELD_ROWS = 65_536
# Held rows that are compared at once with a batch of the passing ones.
_STRIP_ROWS = 256


def side_by_side(held: DataFrame, passing: DataFrame, tasks: int, parts: int = 1) -> DataFrame:
    """Deal ``held`` (id, vec) over tasks and copy ``passing`` (id, vec) to each of them.

    With ``parts`` the passing rows are dealt over so many tasks for each part of the held ones.  In each
    task the held rows come first (``side`` 0), then the passing ones (``side`` 1), each by ascending id.
    """
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = held.select("id", "vec", F.lit(0).alias("side"), deal(tasks).alias("h"), every(parts).alias("p"))
    copies = passing.select("id", "vec", F.lit(1).alias("side"), every(tasks).alias("h"), deal(parts).alias("p"))
    dealt = own.unionByName(copies).repartitionById(tasks * parts, F.col("h") * parts + F.col("p"))
    return dealt.sortWithinPartitions("side", "id").select("id", "vec", "side")


def held_first(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table | None, Iterator[pa.RecordBatch]]:
    """The held rows of a task of :func:`side_by_side`, None without any, and batches of those that pass by."""
    held, rest = [], None
    for batch in batches:
        own = int(np.searchsorted(batch["side"].to_numpy(), 1))
        if own:
            held.append(batch.slice(0, own))
        if own < len(batch):
            rest = batch.slice(own)
            break

    def passing():
        if rest is not None:
            yield rest
            yield from batches

    return pa.Table.from_batches(held).combine_chunks() if held else None, passing()


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors scaled to length 1, one per row."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows


def _as_matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    m = np.stack([np.asarray(v, dtype=np.float64) for v in series])
    norms = np.linalg.norm(m, axis=1)
    norms[norms == 0] = 1.0
    return m / norms[:, None]


def _pairs_task(threshold: float, bands: int):
    """Pandas function scoring one block pair of one group."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lo = int(pdf["lo"].iloc[0])
        hi = int(pdf["hi"].iloc[0])
        left = pdf[pdf["blk"] == lo]
        right = left if lo == hi else pdf[pdf["blk"] == hi]
        out_a, out_b, out_c = [], [], []
        ids_l = left["id"].to_numpy(dtype=np.int64)
        ids_r = right["id"].to_numpy(dtype=np.int64)
        ml = _as_matrix(left["vec"])
        mr = ml if lo == hi else _as_matrix(right["vec"])
        if bands:
            band = int(pdf["band"].iloc[0])
            sig_l = np.stack(left["sig"].to_numpy()) if band else None
            sig_r = (sig_l if lo == hi else np.stack(right["sig"].to_numpy())) if band else None
        step = 1024
        for s in range(0, len(ids_l), step):
            sims = ml[s:s + step] @ mr.T
            ii, jj = np.nonzero(sims >= threshold)
            if lo == hi:
                keep = (jj > ii + s)
                ii, jj = ii[keep], jj[keep]
            if bands and band and len(ii):
                earlier = (sig_l[s:s + step][ii, :band] == sig_r[jj, :band]).any(axis=1)
                ii, jj = ii[~earlier], jj[~earlier]
            a = ids_l[s:s + step][ii]
            b = ids_r[jj]
            out_a.append(np.minimum(a, b))
            out_b.append(np.maximum(a, b))
            out_c.append(sims[ii, jj])
        if not out_a:
            return pd.DataFrame({"a": pd.Series([], dtype="int64"), "b": pd.Series([], dtype="int64"),
                                 "cosine": pd.Series([], dtype="float64")})
        res = pd.DataFrame({"a": np.concatenate(out_a), "b": np.concatenate(out_b), "cosine": np.concatenate(out_c)})
        return res[res["a"] != res["b"]]

    return run


def pairs_within_groups(rows: DataFrame, threshold: float, block_size: int = 1024, bands: int = 0) -> DataFrame:
    """All pairs inside each ``grp`` whose cosine reaches ``threshold``, as (a < b, cosine).

    Groups larger than ``block_size`` are split into blocks by a hash of the id;
    each row is copied to every block pair of its group, so each task scores at
    most two blocks.
    """
    ship_package(rows.sparkSession)
    sizes = rows.groupBy("grp").agg(F.count(F.lit(1)).alias("_n"))
    nb = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size))).cast("int")
    blocked = rows.join(sizes.select("grp", nb.alias("_nb")), "grp")
    blocked = blocked.withColumn("blk", F.pmod(F.xxhash64("id"), F.col("_nb")).cast("int"))
    spread = blocked.withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))).select(
        "*", F.least("blk", "_j").alias("lo"), F.greatest("blk", "_j").alias("hi")
    )
    cols = ["grp", "lo", "hi", "blk", "id", "vec"] + (["band", "sig"] if bands else [])
    return spread.select(*cols).groupBy("grp", "lo", "hi").applyInPandas(_pairs_task(threshold, bands), PAIR_SCHEMA)


def similar_pairs(vectors: DataFrame, threshold: float = 0.8, id_col: str = "listing_id",
                  vec_col: str = "embedding", block_size: int = HELD_ROWS) -> DataFrame:
    """Exact theta self-join: every pair a < b with cosine >= threshold (float64 from stored floats).

    The rows are cut into a fixed number of blocks, or more if one would exceed ``block_size``
    rows.  One task compares each two blocks: it holds the first while the second passes by.
    """
    ship_package(vectors.sparkSession)
    rows = materialize(usable_vectors(vectors, id_col, vec_col).where("id is not null"))
    size, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    # Two or more tasks per core, if there are rows enough.
    blocks = max(1, min(-(-size // 512), int(np.ceil(2 * np.sqrt(cores)))), -(-size // block_size))
    # Tasks are numbered by the larger block, then the smaller.
    own, other = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    high, low = F.greatest("own", "other"), F.least("own", "other")
    # Side 0 is a block that is compared with itself; -1 is held and 1 passes by.
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(-1).alias("side")
    copies = rows.select("id", "vec", own, other).select("id", "vec", side, (high * (high + 1) / 2 + low).cast("int").alias("task"))
    dealt = copies.repartitionById(blocks * (blocks + 1) // 2, F.col("task")).sortWithinPartitions("side", "id").drop("task")

    def hits(ids, left, other_ids, right, within):
        cosine = left @ right.T
        i, j = np.nonzero(np.triu(cosine >= threshold, 1 + within) if within is not None else cosine >= threshold)
        a, b, keep = ids[i], other_ids[j], ids[i] != other_ids[j]
        return pa.record_batch([np.minimum(a, b)[keep], np.maximum(a, b)[keep], cosine[i, j][keep]], ["a", "b", "cosine"])

    def run(batches):
        held, passing = held_first(batches)
        if held is None:
            return
        ids, vectors, alone = held["id"].to_numpy(), held["vec"].combine_chunks(), held["side"][0].as_py() == 0
        starts = range(0, len(ids), _STRIP_ROWS)
        for batch in passing:
            other_ids, right = batch["id"].to_numpy(), unit_rows(batch["vec"])
            for start in starts:
                part = slice(start, start + _STRIP_ROWS)
                yield hits(ids[part], unit_rows(vectors[part]), other_ids, right, None)
        for first in range(0, len(ids) if alone else 0, 8192):
            right = unit_rows(vectors[first : first + 8192])
            for start in range(0, min(first + 8192, len(ids)), _STRIP_ROWS):
                part = slice(start, start + _STRIP_ROWS)
                yield hits(ids[part], unit_rows(vectors[part]), ids[first : first + 8192], right, start - first)

    return dealt.mapInArrow(run, PAIR_SCHEMA)


def hyperplanes(dim: int, bits: int, seed: int) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    return rng.standard_normal((bits, dim)).tolist()


def band_signatures(rows: DataFrame, dim: int, bands: int, bits: int, seed: int) -> DataFrame:
    """Add ``sig``: one integer code per band from the signs of ``bits`` hyperplane projections."""
    ship_package(rows.sparkSession)
    planes = hyperplanes(dim, bands * bits, seed)

    def codes(pdf_iter):
        p = np.asarray(planes, dtype=np.float64)
        for pdf in pdf_iter:
            if len(pdf) == 0:
                pdf["sig"] = pd.Series([], dtype=object)
                yield pdf
                continue
            m = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["vec"]])
            signs = (m @ p.T) >= 0
            weights = (1 << np.arange(bits)).astype(np.int64)
            sig = (signs.reshape(len(pdf), bands, bits) * weights).sum(axis=2).astype(np.int64)
            pdf = pdf.copy()
            pdf["sig"] = list(sig)
            yield pdf

    schema = StructType(rows.schema.fields + [StructField("sig", ArrayType(LongType()))])
    return rows.mapInPandas(codes, schema)


def similar_pairs_approx(vectors: DataFrame, threshold: float = 0.8, id_col: str = "listing_id",
                         vec_col: str = "embedding", bands: int = 24, bits: int = 8, seed: int = 17,
                         block_size: int = 1024) -> DataFrame:
    """Banded random-hyperplane self-join with an exact recheck: no false pairs, high recall.

    Candidate buckets are (band, code); a pair is emitted only by the first band
    it shares, so it appears once.  Big buckets are split into blocks like the
    exact join, so a large group of near-identical vectors stays bounded per task.
    """
    rows = usable_vectors(vectors, id_col, vec_col)
    first = rows.select(F.size("vec").alias("d")).head(1)
    if not first:
        return rows.sparkSession.createDataFrame([], PAIR_SCHEMA)
    dim = int(first[0]["d"])
    signed = band_signatures(rows, dim, bands, bits, seed)
    per_band = signed.select(
        "id", "vec", "sig", F.posexplode("sig").alias("band", "code")
    ).withColumn("grp", F.concat_ws(":", F.col("band").cast("string"), F.col("code").cast("string")))
    return pairs_within_groups(per_band.select("grp", "id", "vec", "band", "sig"), threshold, block_size, bands=bands)


TOPK_SCHEMA = "query_id bigint, listing_id bigint, cosine double"


def _best_of_each_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` largest values of each row, largest first, ties to the smaller column.

    Only values that reach the row's k-th largest are sorted.
    """
    last = values.shape[1] - k
    rows, cols = np.nonzero(values >= np.partition(values, last, axis=1)[:, last, None])
    order = np.lexsort((cols, -values[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    first = np.searchsorted(rows, np.arange(len(values)))
    keep = np.arange(len(rows)) - first[rows] < k
    return rows[keep], cols[keep]


def _topk_task(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["side"] == 0]
        c = pdf[pdf["side"] == 1]
        if len(q) == 0 or len(c) == 0:
            return pd.DataFrame({"query_id": pd.Series([], dtype="int64"), "listing_id": pd.Series([], dtype="int64"),
                                 "cosine": pd.Series([], dtype="float64")})
        mq = _as_matrix(q["vec"])
        mc = _as_matrix(c["vec"])
        qids = q["id"].to_numpy(dtype=np.int64)
        cids = c["id"].to_numpy(dtype=np.int64)
        order_c = np.argsort(cids, kind="stable")
        mc, cids = mc[order_c], cids[order_c]
        kk = min(k, len(cids))
        out_q, out_c, out_s = [], [], []
        for s in range(0, len(qids), 512):
            sims = mq[s:s + 512] @ mc.T
            rows, cols = _best_of_each_row(sims, kk)
            out_q.append(qids[s:s + 512][rows])
            out_c.append(cids[cols])
            out_s.append(sims[rows, cols])
        return pd.DataFrame({"query_id": np.concatenate(out_q), "listing_id": np.concatenate(out_c),
                             "cosine": np.concatenate(out_s)})

    return run


def blocked_top_k(rows: DataFrame, k: int, block_size: int) -> DataFrame:
    """Per-group partial top-k: (query_id, listing_id, cosine), at most k per query and candidate block.

    ``rows`` holds (grp, side, id, vec) with side 0 for queries and 1 for
    candidates.  Each group's queries and candidates are cut into hash blocks
    of at most ``block_size`` rows (block counts come from the group's own
    sizes); every query block meets every candidate block of its group in one
    task, so no task holds more than two blocks however large a group is.
    """
    ship_package(rows.sparkSession)
    sizes = rows.groupBy("grp").agg(
        F.count_if(F.col("side") == 0).alias("_nq"), F.count_if(F.col("side") == 1).alias("_nc"))
    blocks = sizes.select(
        "grp",
        F.greatest(F.lit(1), F.ceil(F.col("_nq") / F.lit(block_size))).cast("int").alias("_qbs"),
        F.greatest(F.lit(1), F.ceil(F.col("_nc") / F.lit(block_size))).cast("int").alias("_cbs"),
    )
    sized = rows.join(blocks, "grp")
    own_block = F.pmod(F.xxhash64("id"), F.when(F.col("side") == 0, F.col("_qbs")).otherwise(F.col("_cbs")))
    other_blocks = F.sequence(F.lit(0), F.when(F.col("side") == 0, F.col("_cbs")).otherwise(F.col("_qbs")) - 1)
    spread = sized.select("grp", "side", "id", "vec", own_block.alias("_own"), F.explode(other_blocks).alias("_other"))
    placed = spread.select(
        "grp", "side", "id", "vec",
        F.when(F.col("side") == 0, F.col("_own")).otherwise(F.col("_other")).alias("qb"),
        F.when(F.col("side") == 0, F.col("_other")).otherwise(F.col("_own")).alias("cb"),
    )
    return placed.groupBy("grp", "qb", "cb").applyInPandas(_topk_task(k), TOPK_SCHEMA)


def _rank(partial: DataFrame, k: int) -> DataFrame:
    """Top k per query over partial lists, by cosine desc then smaller listing id, ranked 1..k."""
    w = Window.partitionBy("query_id").orderBy(F.col("cosine").desc(), F.col("listing_id").asc())
    ranked = partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "listing_id", "cosine")


def top_k_exact(queries: DataFrame, candidates: DataFrame, k: int = 10, block_size: int = HELD_ROWS) -> DataFrame:
    """Exact top-k candidates per query by cosine, ties to the smaller candidate id.

    A task holds at most about ``block_size`` queries and the best candidates they have met so far,
    while the candidates pass by.  Few queries meet parts of the candidates in several tasks, whose
    best are ranked together.  Returns (query_id, rank, listing_id, cosine).
    """
    ship_package(queries.sparkSession)
    queries, candidates = materialize(queries.select("id", "vec")), materialize(candidates.select("id", "vec"))
    size, cores = queries.count(), queries.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(-(-size // 1024), cores), -(-size // block_size))

    def run(batches):
        held, passing = held_first(batches)
        if held is None:
            return
        ids, vectors = held["id"].to_numpy(), held["vec"].combine_chunks()
        cosines, found = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), np.int64)
        for batch in passing:
            names, right = batch["id"].to_numpy(), unit_rows(batch["vec"])
            for start in range(0, len(ids), _STRIP_ROWS):
                part = slice(start, start + _STRIP_ROWS)
                cosine = unit_rows(vectors[part]) @ right.T
                better = np.flatnonzero(cosine.max(axis=1) > cosines[part, -1])
                if not len(better):
                    continue
                # Candidates pass by in ascending id, so earlier columns win ties.
                every = np.hstack([cosines[part][better], cosine[better]])
                rows, cols = _best_of_each_row(every, k)
                known = np.where(cols < k, found[part][better][rows, np.minimum(cols, k - 1)], names[np.maximum(cols - k, 0)])
                cosines[start + better], found[start + better] = every[rows, cols].reshape(-1, k), known.reshape(-1, k)
        rows, cols = np.nonzero(cosines > -np.inf)
        yield from pa.table([ids[rows], found[rows, cols], cosines[rows, cols]], ["query_id", "listing_id", "cosine"]).to_batches(65_536)

    return _rank(side_by_side(queries, candidates, tasks, -(-cores // tasks)).mapInArrow(run, TOPK_SCHEMA), k)


def top_k_approx(queries: DataFrame, candidates: DataFrame, k: int = 10, bands: int = 32, bits: int = 4,
                 seed: int = 29, block_size: int = 2048) -> DataFrame:
    """Approximate top-k: candidates sharing a hyperplane band bucket with the query, scored exactly.

    Each (band, code) bucket is a group of :func:`blocked_top_k`, so a bucket
    holding a large share of all vectors is still scored in bounded blocks.  A
    candidate met in several bands is counted once.  Queries with fewer than k
    bucket candidates fall back to the exact blocked search, so every query
    still gets min(k, candidates) listings.
    """
    first = candidates.select(F.size("vec").alias("d")).head(1)
    if not first:
        return top_k_exact(queries, candidates, k)
    dim = int(first[0]["d"])
    qsig = band_signatures(queries, dim, bands, bits, seed)
    csig = band_signatures(candidates, dim, bands, bits, seed)

    def banded(df: DataFrame, side: int) -> DataFrame:
        exploded = df.select("id", "vec", F.posexplode("sig").alias("band", "code"))
        return exploded.select(F.concat_ws(":", "band", "code").alias("grp"), F.lit(side).alias("side"), "id", "vec")

    partial = blocked_top_k(banded(qsig, 0).unionByName(banded(csig, 1)), k, block_size)
    best = partial.groupBy("query_id", "listing_id").agg(F.max("cosine").alias("cosine"))
    ranked = materialize(_rank(best, k))
    total = candidates.count()
    counts = ranked.groupBy("query_id").agg(F.count(F.lit(1)).alias("_got"))
    short = queries.join(counts, queries["id"] == counts["query_id"], "left").filter(
        F.coalesce(F.col("_got"), F.lit(0)) < min(k, total)).select(queries["id"], queries["vec"])
    full = ranked.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti")
    fallback = top_k_exact(short, candidates, k)
    return full.unionByName(fallback)
