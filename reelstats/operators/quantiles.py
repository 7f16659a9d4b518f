"""Exact quantiles by linear interpolation, computed without gathering a
column in one place.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not scale to high-cardinality columns such
as ids or epochs. Here the values are first counted per distinct value
(map-side combined). The distinct values are sorted over many partitions, and
a running total of the counts gives each value's range of ranks. The values
at the wanted ranks are then picked with a broadcast join against the small
table of target ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.numbering import running_total
from reelstats.session import checkpoint_root

def distinct_value_counts(long_df: DataFrame, group: str = "column_name", value: str = "value") -> DataFrame:
    """``group, value, _cnt``: rows per distinct non-NULL value, checkpointed.

    The counts feed several branches (ranks, tail counts); writing them once to the shared checkpoint folder keeps
    the input to a single scan.
    """
    counts = long_df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_cnt"))
    checkpoint_root(long_df.sparkSession)
    return counts.checkpoint(eager=True)


def exact_quantiles(
    long_df: DataFrame,
    probabilities: Sequence[float],
    group: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Per group, the ``probabilities`` quantiles of ``value`` as columns
    ``q0, q1, ...``, by linear interpolation between closest ranks (the
    rule of pandas and ``quantile_cont``). NULL values are ignored; groups
    without values are absent.
    """
    counts = distinct_value_counts(long_df, group, value)
    return quantiles_from_counts(counts, probabilities, group, value)


def quantiles_from_counts(
    counts: DataFrame, probabilities: Sequence[float], group: str = "column_name", value: str = "value"
) -> DataFrame:
    """``exact_quantiles`` from the result of ``distinct_value_counts``."""
    summed = running_total(counts, [F.col(group), F.col(value)], "_cnt", "_upto")
    groups = summed.groupBy(group).agg(F.sum("_cnt").alias("_n"), F.max("_upto").alias("_end"))
    n_per_group = groups.select(group, "_n", (F.col("_end") - F.col("_n")).alias("_start"))

    # Target ranks: floor and ceiling of (n - 1) * p for every probability.
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    targets = n_per_group.select(group, "_n", "_start", F.posexplode(probs).alias("_q", "_p"))
    targets = targets.withColumn("_h", (F.col("_n") - 1).cast("double") * F.col("_p"))
    targets = targets.select(
        group,
        "_q",
        "_h",
        "_start",
        F.explode(F.array(F.floor("_h").cast("long"), F.ceil("_h").cast("long"))).alias("_rank"),
    ).distinct()
    targets = targets.select(F.col(group).alias("_of"), "_q", "_h", "_rank", (F.col("_start") + F.col("_rank")).alias("_at"))

    reached = (F.col("_at") < F.col("_upto")) & (F.col("_at") >= F.col("_upto") - F.col("_cnt"))
    picked = summed.join(F.broadcast(targets), (F.col(group) == F.col("_of")) & reached)
    picked = picked.select(group, "_q", "_h", "_rank", F.col(value).cast("double").alias("_v"))

    per_q = picked.groupBy(group, "_q").agg(
        F.first("_h").alias("_h"),
        F.min_by("_v", "_rank").alias("_v_lo"),
        F.max_by("_v", "_rank").alias("_v_hi"),
    )
    frac = F.col("_h") - F.floor("_h")
    per_q = per_q.withColumn("_quantile", F.col("_v_lo") + frac * (F.col("_v_hi") - F.col("_v_lo")))
    return per_q.groupBy(group).agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_quantile"))).alias(f"q{i}") for i in range(len(probabilities))]
    )
