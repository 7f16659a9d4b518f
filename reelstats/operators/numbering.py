"""Positions and running totals that stay parallel when one group is huge.

A window over a group, or over a whole table, runs inside one task. Here rows
are range-partitioned and sorted instead, so that equal groups may span many
partitions. Every row keeps the number of its partition and its place in it
as ordinary columns of a checkpointed table, and what earlier partitions hold
is added from a table with one row per partition. All of it runs on Spark
built-ins, so values of every column pass through unchanged, and the numbers
do not depend on how later steps arrange the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.session import checkpoint_root

PART, PLACE = "_range_part", "_range_place"
_PLACE_BITS = 33


def in_order(df: DataFrame, order_by: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``df`` spread in ``order_by`` order and written to the checkpoint folder.

    Adds ``_range_part``, the partition a row was sorted into, and
    ``_range_place``, its 0-based place there. Partitions follow one another
    in ``order_by`` order.
    """
    checkpoint_root(df.sparkSession)
    # Without a fixed count, adaptive execution may merge adjacent small ranges.
    ranged = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    place = F.monotonically_increasing_id()  # the partition in the upper bits, the row in the lower ones
    placed = ranged.sortWithinPartitions(*order_by).withColumn(PLACE, place).checkpoint(eager=True)
    row_mask = F.lit((1 << _PLACE_BITS) - 1)
    return placed.withColumn(PART, F.shiftright(PLACE, _PLACE_BITS)).withColumn(PLACE, F.col(PLACE).bitwiseAND(row_mask))


def _earlier_parts(per_part: DataFrame, value: str, name: str) -> DataFrame:
    """Sum of ``value`` over all earlier partitions; one row per partition."""
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(PART, F.coalesce(F.sum(value).over(before), F.lit(0)).alias(name))


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 0, 1, 2, ... over the whole table in ``order_by`` order."""
    placed = in_order(df, order_by, partitions)
    counts = _earlier_parts(placed.groupBy(PART).agg(F.count(F.lit(1)).alias("_n")), "_n", "_before")
    numbered = placed.join(F.broadcast(counts), PART)  # one row per partition
    return numbered.withColumn(name, F.col("_before") + F.col(PLACE)).drop(PART, PLACE, "_before")


def running_total(
    df: DataFrame, order_by: Sequence[Column], value: str, name: str, partitions: int | None = None
) -> DataFrame:
    """``df`` with ``name`` = the sum of ``value`` over all rows up to and including this one."""
    placed = in_order(df, order_by, partitions)
    sums = _earlier_parts(placed.groupBy(PART).agg(F.sum(value).alias("_n")), "_n", "_before")
    within = Window.partitionBy(PART).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn(name, F.sum(value).over(within)).join(F.broadcast(sums), PART)  # one row per partition
    return summed.withColumn(name, F.col("_before") + F.col(name)).drop(PART, PLACE, "_before")


def row_number_within(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... within each group in ``order_by`` order.

    Ties get distinct numbers and a NULL group key is one group, as with a
    ``row_number`` window, but no group is confined to one task.
    """
    placed = in_order(df, [F.col(g).asc_nulls_first() for g in group] + list(order_by), partitions)
    local = F.row_number().over(Window.partitionBy(PART, *group).orderBy(PLACE))
    earlier = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        placed.groupBy(PART, *group)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(PLACE).alias("_first"))
        .withColumn("_before", F.sum("_n").over(earlier))
        # Only the group a partition begins with can have rows in earlier ones: at most one row per partition.
        .filter((F.col("_first") == 0) & F.col("_before").isNotNull())
        .select(F.col(PART).alias("_of"), *[F.col(g).alias(f"_key_{i}") for i, g in enumerate(group)], "_before")
    )
    same = F.col(PART) == F.col("_of")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_key_{i}"))
    joined = placed.withColumn(name, local).join(F.broadcast(carried), same, "left")
    return joined.withColumn(name, (F.col(name) + F.coalesce("_before", F.lit(0))).cast("int")).select(*df.columns, name)
