"""Connected components of a table of links, in rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import materialize


def _large_stars(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lows = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(lows, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_stars(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of these."""
    lows = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(lows, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionByName(lows.withColumnRenamed("low", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that it can reach.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and loops don't
    matter, rows with a null are no links.  Returns ``node`` and ``root`` for every
    node that is not its own root.  Large and small stars alternate until nothing
    changes, which takes a number of rounds that grows with the logarithm of the
    longest chain; a node with very many links is only ever summed or joined.
    """
    stars = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = _mark(stars)
    while mark[0]:
        stars = materialize(_small_stars(_large_stars(stars)))
        last, mark = mark, _mark(stars)
        if mark == last:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _mark(stars: DataFrame) -> tuple:
    """Number of links and a sum over them that changes when any link does."""
    pair = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(stars.agg(F.count("*"), F.sum(pair)).first())
