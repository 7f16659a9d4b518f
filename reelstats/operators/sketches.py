"""The heaviest keys of a column from a sketch of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, column: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent non-NULL values as ``<column>, n_est``.

    One pass over the data keeps ``tracked`` counters at most, whatever the
    number of distinct values; counts are exact while there are no more.
    """
    top = df.filter(F.col(column).isNotNull()).agg(F.expr(f"approx_top_k(`{column}`, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias(column), F.col("count").alias("n_est"))
