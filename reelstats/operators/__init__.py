"""Relational operators: aggregation, ranking, profiling, sketches."""

from reelstats.operators.aggregates import group_mean, rating_summary, rating_totals, row_counts, value_counts
from reelstats.operators.numbering import row_number_within
from reelstats.operators.profiling import (
    describe_numeric,
    histogram,
    null_counts,
    outliers,
    profile_columns,
    with_zscores,
)
from reelstats.operators.quantiles import exact_quantiles
from reelstats.operators.ranking import preview, top_k, top_n_per_group, with_row_number
from reelstats.operators.sketches import frequent_items

__all__ = [
    "describe_numeric",
    "exact_quantiles",
    "frequent_items",
    "group_mean",
    "histogram",
    "null_counts",
    "outliers",
    "preview",
    "profile_columns",
    "rating_summary",
    "rating_totals",
    "row_counts",
    "row_number_within",
    "top_k",
    "top_n_per_group",
    "value_counts",
    "with_row_number",
    "with_zscores",
]
