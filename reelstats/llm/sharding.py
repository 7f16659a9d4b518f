"""Sharding on a consistent-hash ring with bounded loads.

Shards stand at many points of a ring, and a document belongs to the first
shard clockwise from the hash of its id. A full shard sends what is left over
on to the next one clockwise. As a shard's capacity is its fair share of the
rows, counts differ by one at most, while most documents stay where their
hash puts them when shards are added.

Which documents flow on is worked out from the number of rows on each arc
between two points, a table whose size depends on the ring alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.text import or_empty
from reelstats.operators.numbering import number_rows
from reelstats.operators.ranking import free_column_name
from reelstats.session import load

SHARDS = 16
VIRTUAL_NODES = 64


class Stretch(NamedTuple):
    """Consecutive rows in ring order that go to one shard."""

    start: int
    shard: int
    slot: int


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """Sorted (position, shard) points; a shard's points are the same whatever the number of shards."""
    return sorted(
        (int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest(), "big", signed=True), s)
        for s in range(shards)
        for v in range(virtual_nodes)
    )


def spill_over(arcs: Sequence[int], points: Sequence[tuple[int, int]], shards: int) -> list[Stretch]:
    """Where the rows of every arc go, given how many each has.

    Arc ``i`` ends at point ``i``; one more holds what lies beyond the last
    point and belongs to the first. Every arc offers its rows to the nearest
    shard clockwise, then what is left to the next, until all are placed.
    """
    total = sum(arcs)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    left, parts = list(arcs), [[] for _ in arcs]
    clockwise = [list(dict.fromkeys(points[(i + j) % len(points)][1] for j in range(len(points)))) for i in range(len(arcs))]
    for turn in range(shards):
        for i, order in enumerate(clockwise):
            if n := min(left[i], room[order[turn]]):
                parts[i].append((order[turn], n))
                left[i] -= n
                room[order[turn]] -= n
    stretches, start, slots = [], 0, [0] * shards
    for part in parts:
        for shard, n in part:
            stretches.append(Stretch(start, shard, slots[shard]))
            start, slots[shard] = start + n, slots[shard] + n
    return stretches


def ring_shards(docs: DataFrame, shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES, order: str | None = None) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, a document's place in its shard, from 0 without gaps.

    Numbers of rows per shard differ by one at most, however many rows share
    an id or have none. All columns of ``docs`` are kept but for former ones
    named ``shard`` or ``slot``. No rows give no rows.

    Slots follow the ring, or the column ``order`` if given: a stored number
    that differs in every row.
    """
    if order:
        return _in_given_order(docs.drop("shard", "slot"), shards, virtual_nodes, order)
    points = ring(shards, virtual_nodes)
    kept = docs.drop("shard", "slot")
    at, row, where = (free_column_name(kept, name) for name in ("_at", "_row", "_place"))
    numbered = number_rows(kept.withColumn(at, F.xxhash64("doc_id")), [F.col(at), F.col("doc_id")], row)

    places = np.array([p for p, _ in points], dtype=np.int64)

    @F.pandas_udf("int")
    def arc_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, at.to_numpy()).astype("int32"))

    arcs = [0] * (len(points) + 1)
    for arc in numbered.groupBy(arc_of(at).alias("arc")).count().collect():  # one row per arc of the ring
        arcs[arc["arc"]] = arc["count"]
    stretches = spill_over(arcs, points, shards)
    starts = np.array([s.start for s in stretches], dtype=np.int64)
    shard_of = np.array([s.shard for s in stretches], dtype=np.int64)
    first_slot = np.array([s.slot for s in stretches], dtype=np.int64)

    @F.pandas_udf("shard int, slot long")
    def place(rows: pd.Series) -> pd.DataFrame:
        numbers = rows.to_numpy()
        i = np.searchsorted(starts, numbers, side="right") - 1
        return pd.DataFrame({"shard": shard_of[i].astype("int32"), "slot": first_slot[i] + numbers - starts[i]})

    placed = numbered.withColumn(where, place(row))
    return placed.select(*kept.columns, f"{where}.shard", f"{where}.slot")


def _in_given_order(docs: DataFrame, shards: int, virtual_nodes: int, order: str) -> DataFrame:
    """The rows of ``docs`` in the ring's shards, their slots by ``order``; only ids and numbers are sorted."""
    of = free_column_name(docs, "_of")
    placed = ring_shards(docs.select("doc_id", order), shards, virtual_nodes).select("shard", F.col(order).alias(of))
    numbered = number_rows(placed, [F.col("shard"), F.col(of)], "_row")
    starts = numbered.groupBy(F.col("shard").alias("_shard")).agg(F.min("_row").alias("_start"))  # one row per shard
    slots = numbered.join(F.broadcast(starts), F.col("shard") == F.col("_shard"))
    slots = slots.select(of, "shard", (F.col("_row") - F.col("_start")).alias("slot"))
    return docs.join(slots, F.col(order) == F.col(of)).select(*docs.columns, "shard", "slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with its size in bytes plus 1 and the checksum of its text."""
    text = or_empty("text")
    docs = load(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return ring_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
