"""Column-level building blocks: conversions, parsing and exact rounding."""

from reelstats.functions.columns import (
    epoch_to_date,
    epoch_to_hour_of_day,
    epoch_to_hour_start,
    epoch_to_month,
    epoch_to_timestamp,
    epoch_to_year,
    exact_mean,
    exact_rounded_mean,
    exact_sum,
    extract_year,
    genre_tokens,
    is_blank,
    round_half_up,
    strict_int,
    timestamp_to_epoch,
    trim_whitespace,
)

__all__ = [
    "epoch_to_date",
    "epoch_to_hour_of_day",
    "epoch_to_hour_start",
    "epoch_to_month",
    "epoch_to_timestamp",
    "epoch_to_year",
    "exact_mean",
    "exact_rounded_mean",
    "exact_sum",
    "extract_year",
    "genre_tokens",
    "is_blank",
    "round_half_up",
    "strict_int",
    "timestamp_to_epoch",
    "trim_whitespace",
]
