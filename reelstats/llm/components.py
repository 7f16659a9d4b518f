"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import checkpoint_root


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest node in sight: the larger ones, or a node with its smaller ones."""
    if larger:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    else:
        both = links
    least = both.groupBy(F.col("node").alias("centre")).agg(F.min("root").alias("least"))
    seen = both.join(least, F.col("node") == F.col("centre"))
    smallest = F.least("least", "centre")
    if larger:
        moved = seen.filter(F.col("root") > F.col("node")).select(F.col("root").alias("node"), smallest.alias("root"))
    else:
        moved = seen.select(F.col("root").alias("node"), smallest.alias("root")).unionByName(
            least.select(F.col("centre").alias("node"), smallest.alias("root"))
        )
    return moved.filter(F.col("node") != F.col("root")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that is not a root.

    ``links`` has two columns of the same ordered type, in any order and with
    repeats. Each round makes the paths between linked nodes much shorter, and
    the links never grow in number; it ends when a round changes nothing.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter("node != root").distinct()
    before = None
    while True:
        stars = stars.checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return stars
        before = now
        stars = _star(_star(stars, larger=True), larger=False)
