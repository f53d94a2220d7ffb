"""Near-duplicate documents by SimHash fingerprints, linked through vantage-point trees.

A fingerprint holds the majority bits of the hashes of all word shingles of a
text.  To find every pair of fingerprints within a few bits, the 64 bits are cut
into so many segments that such a pair differs by one bit at most in one of them.
Each segment has a vantage-point tree: a level of the tree has one vantage point,
and a fingerprint goes down the branch of its Hamming distance from that point.
So a fingerprint rests in its own leaf and visits just the leaves that a change
of one bit leads to, where distances are computed.  These are never more than the
segment has bits, however deep the tree is, so trees grow deeper with the data
and their leaves stay small.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.components import connected_components
from shelfspark.llm.texts import NO_ID, free_names, slices
from shelfspark.operators.util import small_side
from shelfspark.session import materialize, ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Levels of a tree for few fingerprints, and the most that leaf numbers have room for.
VANTAGE_POINTS = 6
MOST_POINTS = 9
# Fingerprints of one leaf that a task compares with as many others at once.
LEAF_ROWS = 4096
# Rows of leaves that one call of the comparing function gets on average.
GROUP_ROWS = 40_000
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of a text's shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    while part := [digest(joined[a:b], SEED) for a, b in itertools.islice(spans, _CHUNK)]:
        ones += np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and signed 64-bit ``print`` of every row."""
    ship_package(documents.sparkSession)

    def run(batches):
        for batch in slices(batches):
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(prints.view(np.int64))], ["doc_id", "text_hash", "print"]
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, print long")


def _segments(max_bits: int) -> list[int]:
    """Masks of segments such that ``max_bits`` changes leave one segment with at most one."""
    bounds = np.linspace(0, 64, max_bits // 2 + 2).astype(int).tolist()
    return [(1 << b) - (1 << a) for a, b in itertools.pairwise(bounds)]


def _leaves(max_bits: int, vantage_points: int):
    points = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, vantage_points, dtype=np.uint64, endpoint=False)
    scale = 65 ** np.arange(vantage_points)

    def leaf(part, mask, k):
        code = np.full(len(part), k * 65**vantage_points)
        for point, factor in zip(points & np.uint64(mask), scale, strict=True):
            code += np.bitwise_count(part ^ point) * factor
        return code

    def run(batches):
        for batch in batches:
            prints = batch["print"].to_numpy().view(np.uint64)
            for k, mask in enumerate(_segments(max_bits)):
                part = prints & np.uint64(mask)
                yield _rows(leaf(part, mask, k), prints, False)
                # One changed bit flips the parity of the segment, so only one of the two needs to visit.
                even = np.bitwise_count(part) % 2 == 0
                bits = np.array([1 << b for b in range(64) if mask >> b & 1], np.uint64)
                visits = np.sort(np.column_stack([leaf(part[even] ^ bit, mask, k) for bit in bits]), axis=1)
                first = np.diff(visits, axis=1, prepend=-1) != 0
                yield _rows(visits[first], np.repeat(prints[even], first.sum(1)), True)

    def _rows(leaf, prints, visits):
        return pa.RecordBatch.from_arrays(
            [pa.array(leaf), pa.array(prints.view(np.int64)), pa.array(np.full(len(leaf), visits))],
            ["leaf", "print", "visits"],
        )

    return run


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that join what the given links join: each node with the smallest it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v, low = ends[: len(a)], ends[len(a) :], np.arange(len(nodes))
    while True:
        least, new = np.minimum(low[u], low[v]), low.copy()
        for at in (u, v, low[u], low[v]):
            np.minimum.at(new, at, least)
        new = new[new]
        if (new == low).all():
            moved = low != np.arange(len(nodes))
            return nodes[moved], nodes[low[moved]]
        low = new


def _near(max_bits: int):
    def run(table: pa.Table) -> pa.Table:
        columns = [table[c].to_numpy() for c in ("leaf", "tile", "other", "guest", "print")]
        order = np.lexsort(columns[3::-1])
        leaf, tile, other, guest, prints = (c[order] for c in columns)
        prints = prints.view(np.uint64)
        cut = np.flatnonzero((leaf[1:] != leaf[:-1]) | (tile[1:] != tile[:-1]) | (other[1:] != other[:-1])) + 1
        found = [(prints[:0], prints[:0])]
        for start, end in itertools.pairwise([0, *cut.tolist(), len(leaf)]):
            middle = start + int(np.searchsorted(guest[start:end], True))
            rest = prints[start:middle]
            for k in range(middle, end if len(rest) else middle, 256):
                guests = prints[k : min(k + 256, end)]
                i, j = np.nonzero(np.bitwise_count(guests[:, None] ^ rest) <= max_bits)
                if (apart := guests[i] != rest[j]).any():
                    found.append(spanning_links(guests[i[apart]], rest[j[apart]]))
        a, b = spanning_links(*(np.concatenate(x) for x in zip(*found, strict=True)))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, vantage_points: int = VANTAGE_POINTS) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct values of ``print`` within ``max_bits`` of each other.

    Where many values of a leaf are close to each other, links that add nothing to
    what is joined are left out.  A leaf with more than ``LEAF_ROWS`` values is cut
    into tiles, and each pair of tiles is compared by itself.
    """
    total = prints.count()
    # Another vantage point at least halves the large leaves.
    points = max(vantage_points, min(MOST_POINTS, (total // LEAF_ROWS).bit_length()))
    placed = prints.mapInArrow(_leaves(max_bits, points), "leaf long, print long, visits boolean")
    crowded = (
        placed.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") > LEAF_ROWS)
        .select("leaf", F.ceil(F.col("n") / LEAF_ROWS).cast("int").alias("tiles"))
    )
    placed = placed.join(small_side(crowded), "leaf", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    resting = placed.where("not visits").select("leaf", own.alias("tile"), each.alias("other"), F.lit(False).alias("guest"), "print")
    guests = placed.select("leaf", each.alias("tile"), own.alias("other"), F.lit(True).alias("guest"), "print")
    # A value has fewer than 48 rows on average, in all trees together.
    groups = max(1, total * 48 // GROUP_ROWS)
    return (
        resting.unionByName(guests)
        .groupBy(F.pmod(F.xxhash64("leaf", "tile", "other"), F.lit(groups)).alias("g"))
        .applyInArrow(_near(max_bits), "a long, b long")
    )


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Fingerprints with ``root``, which all rows of a group share."""
    prints = materialize(fingerprints(documents, shingle_words))
    distinct = materialize(prints.select("print").distinct())
    roots = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "print")
    return prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of near pairs.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns for every
    row its ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` of its group.  Texts without words, null ones too, have
    fingerprint zero and are linked like any other.  Rows with equal fingerprints
    are one node, so copies never meet as pairs.  A null id is kept, but names a
    group only if all of its ids are null.
    """
    rows = _grouped(documents, shingle_words, max_bits)
    groups = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(groups, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, unchanged: that with the smallest ``doc_id``.

    A null id counts as the largest.  Of rows that repeat both id and text one stays.
    Null and empty texts are near duplicates of each other.
    """
    key = free_names(documents, "id", "hash")
    own = F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias(key[0]), F.col("text_hash").alias(key[1]))
    kept = _grouped(documents, shingle_words, max_bits).groupBy("root").agg(F.min(own).alias("kept")).select("kept.*")
    keyed = documents.withColumns({key[0]: F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), key[1]: F.xxhash64("text")})
    return keyed.join(kept, key, "left_semi").dropDuplicates(key).select(documents.columns)
