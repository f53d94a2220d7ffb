"""Shared plan pieces: size-checked broadcasts and distributed dense numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows a side may hold and still be broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only if it provably holds at most ``max_rows`` rows.

    The side is computed once and checkpointed, so the size check and the join
    read the same rows and the side's own plan never runs twice.  A side over
    the bound joins by shuffle as usual.
    """
    from shelfspark.session import materialize

    side = materialize(df)
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side


def dense_number(df: DataFrame, order: list[Column | str], start: Column | int = 1, name: str = "n",
                 partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without a single-partition window.

    Rows are range-partitioned on the order, sorted inside each partition and
    numbered by position; a table with one row per partition (bounded by the
    partition count) gives each partition its offset.  The order must be total
    (end it with a unique column) for the numbering to be deterministic.
    """
    from shelfspark.session import materialize

    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n_parts, *cols).sortWithinPartitions(*cols)
    tagged = materialize(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (start_col + F.col("_offset") + F.col("_pos")).cast("bigint")
    )
    return numbered.drop("_mid", "_part", "_pos", "_offset")
