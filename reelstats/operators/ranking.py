"""Ranking, per-group top-n, top-k and previews.

``top_n_per_group`` filters a ``row_number`` with a literal bound, which
Catalyst plans as a ``WindowGroupLimit`` on both sides of the shuffle: each
map task keeps at most ``n`` rows per group before the exchange, so even a
key holding a third of all rows ships only ``n`` rows per input partition.
``top_k`` is ``orderBy().limit()``, planned as ``TakeOrderedAndProject``
without a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column | str]


def _order(spec: OrderSpec) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in spec]


def free_column_name(df: DataFrame, base: str) -> str:
    """A column name not used by ``df`` (case-insensitively)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_number(df: DataFrame, group: Sequence[str], order_by: OrderSpec, name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order_by`` order.

    Ties get distinct numbers; a NULL group key is one group.
    """
    window = Window.partitionBy(*group).orderBy(*_order(order_by))
    return df.withColumn(name, F.row_number().over(window))


def top_n_per_group(df: DataFrame, group: Sequence[str], order_by: OrderSpec, n: int = 3) -> DataFrame:
    """The first ``n`` rows of each group in ``order_by`` order, schema unchanged.

    Smaller groups keep every row. The helper rank column gets a name that
    cannot collide with the input's columns and is dropped again.
    """
    rank = free_column_name(df, "_place")
    ranked = with_row_number(df, group, order_by, rank)
    return ranked.filter(F.col(rank) <= F.lit(n)).drop(rank)


def top_k(df: DataFrame, order_by: OrderSpec, k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order; a tie at the cut adds no rows."""
    return df.orderBy(*_order(order_by)).limit(k)


def preview(df: DataFrame, n: int = 10, order_by: OrderSpec = ()) -> DataFrame:
    """First ``n`` rows; repeatable when sort keys are given."""
    if order_by:
        return top_k(df, order_by, n)
    return df.limit(n)


def rating_order(*tiebreak: Column | str) -> list[Column]:
    """Rating descending, then the tie-breakers ascending, NULLs last."""
    return [F.col("Rating").desc_nulls_last(), *_order(tiebreak)]
