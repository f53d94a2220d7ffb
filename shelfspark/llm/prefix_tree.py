"""The tree of turn sequences that conversations start with, as a table of its nodes.

Conversations that begin alike share nodes, so the tree shows which tokens need
processing only once.  A count-min sketch over digests of all prefixes comes first: a
prefix that it counts once belongs to one conversation alone, and so do all longer ones,
so that tail of the tree comes straight from its conversation.  Only prefixes that may be
shared are shuffled and grouped exactly.

Sums over subtrees need no walk through the tree: each node belongs to its smallest
member, which owns all its nodes from some depth on, so every conversation knows what it
adds to each of its prefixes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.session import materialize, ship_package

# Counters of each of the sketch's two rows, for each prefix, and at most.  A fuller sketch
# sends more prefixes through the shuffle; the result stays exact.
COUNTERS_PER_PREFIX = 8
MOST_COUNTERS = 1 << 27
# Nodes whose smallest member is looked up by broadcast at most; they are the most shared ones.
HOT_NODES = 50_000
_DIGEST = 16
_BUCKET = 1 << 15


@dataclass
class PrefixTree:
    """The nodes of a prefix tree, and where each conversation ends.

    A node is named by ``conv_id``, its smallest member, and ``depth``.  ``nodes`` also has
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``;
    ``ends`` has ``member``, ``conv_id`` and ``depth``.
    """

    nodes: DataFrame
    ends: DataFrame


def _prefixes(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``digests`` of all prefixes from the empty one on, and ``sizes``, their texts' bytes."""
    ship_package(conversations.sparkSession)

    def run(batches):
        for batch in batches:
            turns = batch["turns"]
            turns = turns.take(pa.array(range(len(turns)))) if turns.offset else turns
            flat = turns.flatten()
            role, text = (pc.fill_null(pc.struct_field(flat, i), "").cast(pa.binary()) for i in (0, 1))
            lengths = turns.value_lengths().fill_null(0).to_pylist()
            pairs = zip(role.to_pylist(), text.to_pylist(), strict=True)
            digests, sizes = [], []
            for length in lengths:
                chain, total = [bytes(_DIGEST)], [0]
                for _ in range(length):
                    said_by, said = next(pairs)
                    state = hashlib.blake2b(chain[-1] + len(said_by).to_bytes(8, "big") + said_by, digest_size=_DIGEST)
                    state.update(said)
                    chain.append(state.digest())
                    total.append(total[-1] + len(said))
                digests.append(chain)
                sizes.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(digests, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))],
                ["conv_id", "digests", "sizes"],
            )

    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform("turns", lambda t: F.struct(t["role"].cast("string"), t["text"].cast("string"))).alias("turns"),
    )
    found = rows.mapInArrow(run, "conv_id long, digests array<binary>, sizes array<long>")
    return found.groupBy("conv_id").agg(F.max(F.struct("digests", "sizes")).alias("x")).select("conv_id", "x.*")


def _cells(column: pa.Array, counters: int) -> np.ndarray:
    """The two counters of each prefix but the empty ones, one row per prefix."""
    flat = column.flatten()
    halves = np.frombuffer(b"".join(flat.to_pylist()), "<u8").reshape(-1, 2)
    return (halves % np.uint64(counters)).astype(np.int64) + [0, counters]


def _mark_shared(prefixes: DataFrame) -> DataFrame:
    """Add ``shared``: the greatest depth down to which the sketch counts every prefix more than once."""
    total = prefixes.agg(F.sum(F.size("digests") - 1)).first()[0] or 1
    counters = min(1 << (COUNTERS_PER_PREFIX * total - 1).bit_length(), MOST_COUNTERS)

    def count(batches):
        for batch in batches:
            cells, times = np.unique(_cells(batch["digests"], counters), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(times)], ["cell", "times"])

    crowded = (
        prefixes.select(F.slice("digests", 2, F.size("digests")).alias("digests")).mapInArrow(count, "cell long, times long")
        .groupBy("cell").agg(F.sum("times").alias("times")).where("times > 1").select((F.col("cell") + 1).alias("cell"))
    )
    buckets = crowded.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    bits = np.zeros((-(-2 * counters // _BUCKET), _BUCKET // 8), np.uint8)
    for row in buckets.toLocalIterator():
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    bits = bits.ravel()

    def mark(batches):
        for batch in batches:
            cells = _cells(batch["digests"], counters)
            hit = ((bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1).all(axis=1)
            sizes = batch["digests"].value_lengths().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            hit[starts] = True
            # Prefixes before the first one that stands alone.
            misses = np.append(np.flatnonzero(~hit), len(hit))
            first = np.minimum(misses[np.searchsorted(misses, starts)], starts + sizes)
            shared = pa.array((first - starts - 1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, shared], [*batch.schema.names, "shared"])

    return prefixes.mapInArrow(mark, "conv_id long, digests array<binary>, sizes array<long>, shared int")


def _each_shared(rows: DataFrame, *columns: str) -> DataFrame:
    """One row for each prefix that may be shared: its ``depth`` and ``digest``."""
    return rows.select(*columns, F.posexplode(F.slice("digests", 1, F.col("shared") + 1)).alias("depth", "digest"))


def _smallest_members(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``up``, the smallest member of the prefix ``digest``; the most shared prefixes are joined by broadcast."""
    total = groups.agg(F.sum("n_convs")).first()[0] or 0
    names = groups.select("digest", F.col("first").alias("up"))
    # The prefixes' members add up to the total, so this many of them can't be in more groups.
    often = groups.where(F.col("n_convs") > total // HOT_NODES).select("digest", F.col("first").alias("up"))
    tried = rows.join(F.broadcast(often), "digest", "left")
    rest = tried.where("up is null").drop("up").join(names, "digest")
    return tried.where("up is not null").unionByName(rest)


def prefix_tree(conversations: DataFrame) -> PrefixTree:
    """Build the tree of all turn sequences that ``conversations`` start with.

    Needs ``conv_id`` and ``turns``, an array of ``role`` and ``text`` in order; other
    columns don't matter.  Null roles and texts are empty, a null array has no turns and
    ends at the root.  Rows without an id are left out; of rows that repeat an id one
    counts.  Without any row there are no nodes.
    """
    prefixes = materialize(_prefixes(conversations))
    marked = materialize(_mark_shared(prefixes))
    length = F.size("digests") - 1
    rows = marked.withColumn("length", length)
    groups = materialize(
        _each_shared(rows, "conv_id", "length").groupBy("digest").agg(
            F.min("depth").alias("depth"), F.min("conv_id").alias("first"), F.count("*").alias("n_convs"),
            F.count_if(F.col("length") == F.col("depth")).alias("n_ends"),
        )
    )
    owned = groups.groupBy(F.col("first").alias("conv_id")).agg(
        F.min("depth").alias("owned"), F.max(F.col("n_ends") == F.col("n_convs")).alias("leaf"))
    rows = rows.join(owned, "conv_id", "left").withColumns({
        # Depth from which on the conversation is the smallest member; beyond its length if it never is.
        "owned": F.coalesce("owned", F.col("shared") + 1),
        "leaf": (F.col("length") > F.col("shared")) | F.coalesce("leaf", F.lit(False)),
    })
    # The prefix above the first owned node, or the one that the conversation ends with.
    above = F.greatest(F.least(F.col("owned") - 1, "length"), F.lit(0))
    rows = materialize(_smallest_members(rows.withColumn("digest", F.get("digests", above)), groups).drop("digest"))

    saved = F.get("sizes", above) - F.coalesce(F.get("sizes", F.col("depth") - 1), F.lit(0))
    counted = _each_shared(rows, "conv_id", "length", "owned", "leaf", "sizes").select(
        "digest", "depth", "conv_id", F.greatest(saved, F.lit(0)).alias("saved"), "leaf",
        ((F.col("owned") <= F.col("depth") + 1) & (F.col("length") > F.col("depth"))).alias("child"),
    )
    shared = counted.groupBy("digest").agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.count_if("child").alias("n_children"), F.count_if("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
    ).drop("digest")
    tails = rows.where("length > shared").select(
        F.explode(F.sequence(F.col("shared") + 1, "length")).alias("depth"), "conv_id", F.lit(1).alias("n_convs"),
        (F.col("depth") < F.col("length")).cast("int").alias("n_children"), F.lit(1).alias("n_leaves"),
        F.lit(0).alias("saved_tokens"), _parent().alias("parent_conv_id"),
    )
    shared = shared.join(rows.select("conv_id", "owned", "up"), "conv_id").withColumn("parent_conv_id", _parent())
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = shared.select(names).unionByName(tails.select(names)).select(*[F.col(c).cast("long").alias(c) for c in names])
    last = F.when(F.col("owned") <= F.col("length"), F.col("conv_id")).otherwise(F.col("up"))
    ends = rows.select(F.col("conv_id").alias("member"), last.alias("conv_id"), F.col("length").cast("long").alias("depth"))
    return PrefixTree(nodes, ends)


def _parent() -> Column:
    return F.when(F.col("depth") == 0, F.lit(None)).when(F.col("depth") == F.col("owned"), F.col("up")).otherwise(F.col("conv_id"))


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of all conversations that end at a node: ``conv_id``, ``depth`` and ``ends_sha256``.

    Ids are decimal, in ascending order and joined by commas.  Long lists are joined piece
    by piece in many tasks, and one task then digests the pieces in a stream.
    """
    keys = ["conv_id", "depth"]
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def runs(batch):
        """Bounds of the runs of rows with the same node."""
        node = np.column_stack([batch[k].to_numpy() for k in keys])
        cuts = np.flatnonzero((node[1:] != node[:-1]).any(axis=1)) + 1
        return zip(np.concatenate([[0], cuts]).tolist(), np.append(cuts, len(node)).tolist(), strict=True)

    def join(batches):
        for batch in batches:
            if batch.num_rows:
                bounds = list(runs(batch))
                members = batch["member"].to_pylist()
                starts = [a for a, _ in bounds]
                pieces = pa.array([",".join(map(str, members[a:b])) for a, b in bounds])
                yield pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(starts)) for c in [*keys, "member"]), pieces], [*keys, "member", "piece"])

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for *key, piece in zip(*(batch[c].to_pylist() for c in [*keys, "piece"]), strict=True):
                if key == node:
                    state.update(b"," + piece.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(piece.encode())
            yield _digest_rows(done)
        yield _digest_rows([(*node, state.hexdigest())] if node else [])

    order = [*keys, "member"]
    pieces = ends.select(order).repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(
        join, "conv_id long, depth long, member long, piece string")
    return pieces.repartition(*keys).sortWithinPartitions(*order).select(*keys, "piece").mapInArrow(
        digest, "conv_id long, depth long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    kinds = [pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", "depth", "ends_sha256"])
