"""Mix the sources of a corpus to target weights, in blocks of words.

The documents of a source, in a shuffled order, form one stream of words that is
cut into blocks of equal length.  For each output shard the number of blocks from
each source is drawn from a multinomial distribution.  The n-th block drawn from a
source is found by a pseudorandom permutation of the source's block indexes, so a
source is used up evenly before any of it repeats, and the blocks come back by a
join on their index.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from shelfspark.llm.texts import WORD, find_words, free_names, mix
from shelfspark.session import materialize, ship_package

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2.0
BLOCK_WORDS = 32
SHARD_BLOCKS = 1 << 16
SEED = 11
# Rows of one source that are summed up in a row when its stream is laid out.
BUCKET_ROWS = 5_000
# Rounds in which a permutation scrambles the halves of an index.
ROUNDS = 4


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Words to take from each source: ``source``, ``source_no``, ``source_size``, ``target``.

    Sources weigh ``weights``, repeating, in the order of their names, null last.
    They share ``share`` times all words; none gives more than ``most`` times its
    own, and what it can't give goes to the others by weight.
    """
    every = Window.partitionBy()
    named = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    filling = Window.partitionBy().orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    parts = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(named) - 1)
        .withColumn("weight", F.element_at(parts, F.col("source_no") % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        # The level at which the sources not yet full share the rest peaks where it is right.
        .withColumn("level", (F.sum("source_size").over(every) * F.lit(float(share)) - before) / left)
        .withColumn("target", F.least("cap", F.max("level").over(every) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def _laid_out(sizes: DataFrame) -> DataFrame:
    """Give each document its first word's place in the stream of its source."""
    buckets = max(1, sizes.count() // BUCKET_ROWS)
    dealt = sizes.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(buckets)))
    order = Window.partitionBy("source_no", "bucket").orderBy(F.xxhash64("text_hash", "doc_id"), "doc_id", "text_hash")
    ahead = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
        .select("source_no", "bucket", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("offset"))
    )
    within = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return (
        dealt.withColumn("within", within).join(offsets, ["source_no", "bucket"])
        .withColumn("start", F.col("offset") + F.col("within")).drop("bucket", "within", "offset")
    )


def draw_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> DataFrame:
    """Blocks that fill the mix: ``shard``, ``source_no``, ``draw`` (0, 1, ... in the source) and ``block``.

    Draws beyond what a source owes are left out, and blocks still owed after the
    last shard fill one closing shard per source, so each source gives its target.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    whole = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round((F.col("target") - whole * F.col("source_size")) / block_words)
    owed = materialize(
        targets.where("source_size > 0")
        .select("source_no", blocks.alias("blocks"), (whole * blocks + F.least(rest, blocks)).cast("long").alias("owed"))
        .withColumn("shards", F.ceil(F.sum("owed").over(Window.partitionBy()) / shard_blocks))
    )
    lots = F.array_sort(F.collect_list(F.struct("source_no", "owed")))
    shards = (
        owed.groupBy("shards").agg(lots.alias("lots"), F.sum("owed").alias("total")).where("total > 0")
        .select("total", F.col("lots.source_no").alias("sources"), F.col("lots.owed").alias("owes"),
                F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    )

    def draw(frames):
        for frame in frames:
            out = []
            for total, sources, owes, shard in frame.itertuples(index=False):
                size = min(shard_blocks, total - shard * shard_blocks)
                shares = np.asarray(owes, float) / np.sum(owes)
                counts = np.random.Generator(np.random.PCG64([seed, shard])).multinomial(size, shares)
                out += [(shard, source, n) for source, n in zip(sources, counts.tolist(), strict=True) if n]
            yield pd.DataFrame(out, columns=["shard", "source_no", "n"])

    drawn = materialize(shards.mapInPandas(draw, "shard long, source_no int, n long"))
    so_far = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    regular = (
        drawn.withColumn("end", F.sum("n").over(so_far)).join(owed, "source_no")
        .select("shard", "source_no", "blocks", (F.col("end") - F.col("n")).alias("begin"), F.least("end", "owed").alias("end"))
    )
    closing = owed.join(drawn.groupBy("source_no").agg(F.sum("n").alias("n")), "source_no", "left").select(
        (F.col("shards") + F.col("source_no")).alias("shard"), "source_no", "blocks",
        F.coalesce("n", F.lit(0)).alias("begin"), F.col("owed").alias("end"),
    )
    # The few rows that become all blocks are dealt to as many tasks as a shuffle has.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = _permutation(seed)(F.col("draw") % F.col("blocks"), "blocks", "source_no")
    return (
        regular.unionByName(closing).where("begin < end").repartition(tasks, "shard", "source_no")
        .select("shard", "source_no", "blocks", F.explode(F.sequence("begin", F.col("end") - 1)).alias("draw"))
        # A block is never null.  A join on a column that could be null would run the function a second time to
        # filter by it, in another Python worker that stays for all later tasks.
        .select("shard", "source_no", "draw", F.coalesce(block, F.lit(0)).alias("block"))
    )


def permuted(index: np.ndarray, count: np.ndarray, source: np.ndarray, seed: int = SEED) -> np.ndarray:
    """Each index below its ``count`` mapped to another one, in an order of the source's own.

    A Feistel network permutes the smallest range of an even number of bits that holds all
    indexes; what falls outside ``count`` goes through it again until it is inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(count, 2) + 1.0) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(source.astype(np.uint64) + np.uint64(seed << 32))
    out, open_rows = index.astype(np.uint64), np.arange(len(index))
    while len(open_rows):
        low = mask[open_rows]
        left, right = out[open_rows] >> half[open_rows], out[open_rows] & low
        for number in range(ROUNDS):
            left, right = right, left ^ (mix(right + keys[open_rows] + np.uint64(number << 48)) & low)
        out[open_rows] = left << half[open_rows] | right
        open_rows = open_rows[out[open_rows] >= count[open_rows].astype(np.uint64)]
    return out.astype(np.int64)


def _permutation(seed: int):
    @F.pandas_udf("long")
    def run(index: pd.Series, count: pd.Series, source: pd.Series) -> pd.Series:
        return pd.Series(permuted(*(c.to_numpy(np.int64) for c in (index, count, source)), seed))

    return run


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, a hash of the text and its ``size`` in words, for every row."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), size.alias("size"))


def mix_pieces(documents: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST,
               block_words: int = BLOCK_WORDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Where the mix takes its words from.

    The first table has a row per document: ``doc_id``, ``source``, ``text_hash``,
    ``size``, ``source_no``, ``source_size``, ``target`` and ``start``, its place in
    the stream of its source.  The second has the pieces of documents that drawn
    blocks hold: ``source_no``, ``start``, ``first`` and ``last`` (word numbers, the
    latter exclusive) and ``times``, how often the mix takes them.
    """
    ship_package(documents.sparkSession)
    sizes = materialize(measured(documents))
    targets = materialize(source_targets(sizes, weights, share, most))
    laid = materialize(_laid_out(
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    ))
    times = draw_blocks(targets, block_words, seed=seed).groupBy("source_no", "block").agg(F.count("*").alias("times"))
    end = F.col("start") + F.col("size")
    block_start = F.col("block") * block_words
    pieces = (
        laid.where("size > 0")
        .select("source_no", "start", end.alias("end"), F.explode(F.sequence(
            F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"))
        .join(times, ["source_no", "block"])
        .select("source_no", "start", (F.greatest(block_start, "start") - F.col("start")).alias("first"),
                (F.least(block_start + block_words, "end") - F.col("start")).alias("last"), "times")
    )
    return laid, pieces


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Needs ``doc_id``, ``source`` and ``text``; other columns are ignored, and options
    are those of ``mix_pieces``.  Returns for every row ``doc_id``, ``size``,
    ``source_size``, ``target`` (of its source) and ``taken``.  Null and empty texts
    have size 0 and give nothing.  The same rows give the same mix in any order.
    """
    laid, pieces = mix_pieces(documents, **options)
    taken = pieces.groupBy("source_no", "start").agg(F.sum((F.col("last") - F.col("first")) * F.col("times")).alias("taken"))
    return laid.join(taken, ["source_no", "start"], "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"),
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix as documents: all columns of the input, with the taken words as ``text``.

    Each run of words that follow each other in a document has a row of its own, so no
    text joins words from different places.  Words that are taken twice come again in
    further rows.  White space between words is kept.  Documents that give no word are left
    out.  Rows that repeat id, source and text all give what the first of them gives.
    """
    laid, pieces = mix_pieces(documents, **options)
    columns = documents.columns
    key, cut, turn = free_names(documents, "key", "cuts", "turn")
    cuts = pieces.groupBy("source_no", "start").agg(F.array_sort(F.collect_list(F.struct("first", "last", "times"))).alias("cuts"))
    taken = (
        laid.where("size > 0").join(cuts, ["source_no", "start"])
        .groupBy("doc_id", "source", "text_hash").agg(F.min_by("cuts", "start").alias("cuts"))
        .select(F.xxhash64("doc_id", "source", "text_hash").alias(key), F.col("cuts").alias(cut))
    )
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "source", F.xxhash64("text")))
    turns = F.sequence(F.lit(1), F.array_max(F.col(cut)["times"]).cast("int"))
    drawn = keyed.join(taken.hint("shuffle_hash"), key).withColumn(turn, F.explode(turns))
    in_turn = F.filter(cut, lambda c: c["times"] >= F.col(turn))
    parts = F.transform(in_turn, lambda c: F.struct(c["first"].cast("int").alias("first"), c["last"].cast("int").alias("last")))
    return drawn.withColumn("text", F.explode(F.pandas_udf(_cut_texts, ArrayType(StringType()))("text", parts))).select(columns)


def _cut_texts(texts: pd.Series, parts: pd.Series) -> pd.Series:
    return pd.Series([_cut(text, part) for text, part in zip(texts, parts, strict=True)], dtype=object)


def _cut(text: str, parts) -> list[str]:
    """The text of each run of adjacent parts."""
    words = find_words(pa.array([text]))
    runs = []
    for part in parts:
        if runs and runs[-1][1] == part["first"]:
            runs[-1][1] = part["last"]
        else:
            runs.append([part["first"], part["last"]])
    data = words.data.tobytes()
    return [data[words.starts[first] : words.ends[last - 1]].decode() for first, last in runs]
