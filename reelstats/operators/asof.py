"""As-of join: each event with the state of its key that was current at the time.

Events and states are sorted together by key and time, and the last state is
carried forward over the events that follow it. Rows are range-partitioned for
that, so the events of one key may lie in many partitions: what earlier ones
end with is added from a table with one row per partition. No range join, and
no window over a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.operators.numbering import PART, PLACE, in_order


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str, partitions: int | None = None
) -> DataFrame:
    """Every row of ``events`` with the latest state of its ``key`` not after ``event_time``.

    Adds the columns of ``states`` other than ``key`` and ``state_time``, which
    must not occur in ``events``. They are NULL if the key or the time of an
    event is NULL or there was no state yet. A state with a NULL ``state_time``
    was there before every event; a key has one state at a time.
    """
    added = [c for c in states.columns if c not in (key, state_time)]
    state = F.struct(F.col(key).alias("key"), *added).alias("_state")
    nothing = F.lit(None)
    sides = [
        # A state begins before the events of the same instant.
        states.filter(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(state_time).alias("_time"), F.lit(0).alias("_side"), nothing.alias("_event"), state),
        events.select(F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.lit(1).alias("_side"), F.struct(*events.columns).alias("_event"), nothing.alias("_state")),
    ]
    # The last key spreads events that are equal in all others.
    rows = sides[0].unionByName(sides[1]).withColumn("_spread", F.monotonically_increasing_id())
    placed = in_order(rows, [F.col("_key"), F.col("_time").asc_nulls_first(), F.col("_side"), F.col("_spread")], partitions)
    so_far = Window.partitionBy(PART).orderBy(PLACE)
    carried = placed.withColumn("_here", F.last("_state", ignorenulls=True).over(so_far))
    ends = placed.filter("_side = 0").groupBy(PART).agg(F.max_by("_state", PLACE).alias("_end"))
    every = placed.select(PART).distinct().join(ends, PART, "left")
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    earlier = every.select(PART, F.last("_end", ignorenulls=True).over(before).alias("_earlier"))  # one row per partition
    joined = carried.filter("_side = 1").join(F.broadcast(earlier), PART)
    current = F.coalesce("_here", "_earlier")
    applies = (current["key"] == F.col("_key")) & F.col("_time").isNotNull()
    return joined.select("_event.*", *[F.when(applies, current[c]).alias(c) for c in added])
