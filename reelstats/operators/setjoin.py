"""Similar sets: all pairs whose overlap reaches a share of their union, without comparing every two.

Two sets that similar share one of their rarest elements: with sizes and
threshold known, so many of the rarest need to be looked at that no pair is
missed. Only sets that meet at such an element, and whose sizes allow the
similarity, are compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import checkpoint_root


def similar_sets(sets: DataFrame, threshold: float, within: str | None = None) -> DataFrame:
    """``a``, ``b`` and ``similarity`` for every two rows with ``a < b`` and a similarity of at least ``threshold``.

    ``sets`` has a unique ``id`` and an array ``elements`` without repeats or
    NULLs; empty sets are similar to none. With ``within``, only rows that are
    equal in that column are compared. ``threshold`` is above 0.
    """
    checkpoint_root(sets.sparkSession)
    group = F.col(within) if within else F.lit(0)
    rows = sets.select("id", group.alias("group"), "elements", F.size("elements").alias("size")).checkpoint()
    each = rows.select("id", "group", "size", F.explode("elements").alias("element"))
    frequency = each.groupBy("group", "element").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")  # others are in no pair
    rarest_first = F.array_sort(F.collect_list(F.struct("n", "element")))
    # Elements that no other set has come first of all, so they use up a part of the prefix.
    own = F.col("size") - F.size("shared")
    least_common = F.ceil(threshold * F.col("size") - 1e-9)
    prefix = F.greatest(F.col("size") - least_common + 1 - own, F.lit(0)).cast("int")
    shared = each.join(frequency, ["group", "element"]).groupBy("id", "group", "size").agg(rarest_first.alias("shared"))
    keys = shared.select("id", "group", "size", F.explode(F.slice("shared", F.lit(1), prefix)).alias("key")).select("id", "group", "size", "key.element")
    other = keys.select(F.col("id").alias("b"), "group", F.col("size").alias("size_b"), "element")
    near = (F.col("a") < F.col("b")) & (F.least("size", "size_b") >= threshold * F.greatest("size", "size_b") - 1e-9)
    met = keys.withColumnRenamed("id", "a").join(other, ["group", "element"]).filter(near).select("a", "b").distinct()
    whole = [rows.select(F.col("id").alias(side), F.col("elements").alias(f"of_{side}")) for side in "ab"]
    both = met.join(whole[0], "a").join(whole[1], "b").withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
    similarity = F.col("common") / (F.size("of_a") + F.size("of_b") - F.col("common"))
    return both.select("a", "b", similarity.alias("similarity")).filter(F.col("similarity") >= threshold)
