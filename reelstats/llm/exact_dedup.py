"""Exact deduplication by deterministic block naming.

Each text is cut into blocks of a fixed size. All blocks are sorted, and a
block's place among the distinct ones is its name, an integer. Then adjacent
names are paired and the pairs sorted and named the same way, which halves
the length of every document until one name is left. Two texts of the same
length in blocks have the same last name exactly if they are equal; no hash
decides, so none can collide.

The sort spreads equal blocks over many partitions, so a text that a third of
all documents share is no single task's work. After the first naming only
integers move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.llm.text import lower_ascii, or_empty
from reelstats.session import checkpoint_root, load

BLOCK_BYTES = 2048
_DOC = ["doc_id", "digest"]


def named(rows: DataFrame, key: Sequence[str], spread: Sequence[str], name: str) -> DataFrame:
    """``rows`` with ``key`` replaced by ``name``, its place among the sorted distinct keys.

    ``spread`` are columns that tell equal keys apart, by which they spread
    over partitions. Names count from 1 without gaps.
    """
    checkpoint_root(rows.sparkSession)
    ranged = rows.repartitionByRange(*key, *spread).withColumn("_part", F.spark_partition_id())
    in_part = Window.partitionBy("_part").orderBy(*key)
    at_edge = (F.row_number().over(in_part) == 1) | F.lead(F.lit(1)).over(in_part).isNull()
    ranked = (
        ranged.withColumn("_rank", F.dense_rank().over(in_part).cast("long"))
        .withColumn("_edge", F.when(at_edge, F.struct(*key)))
        .drop(*key)
        .checkpoint()
    )
    # One row per partition. A key that goes on from the partition before keeps its name.
    in_order = Window.orderBy("_part")
    edges = ranked.filter(F.col("_edge").isNotNull()).groupBy("_part")
    edges = edges.agg(F.min("_edge").alias("first"), F.max("_edge").alias("last"), F.max("_rank").alias("n"))
    goes_on = F.coalesce(F.col("first") == F.lag("last").over(in_order), F.lit(False)).cast("long")
    new = edges.select("_part", "n", goes_on.alias("goes_on"))
    before = F.coalesce(F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shared = F.sum("goes_on").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    offsets = new.select("_part", (before - shared).alias("_offset"))
    return ranked.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_rank")).drop(
        "_part", "_rank", "_edge", "_offset"
    )


def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``digest``, ``copies``, ``level`` and ``name`` of every document.

    Equal texts, and no others, have the same ``level`` and ``name``. Rows
    that repeat both the id and the text come out as one row with their
    number as ``copies``.
    """
    text = lower_ascii(or_empty("text")).cast("binary")
    blocks = F.greatest(F.ceil(F.octet_length("text") / block_bytes), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.substring("text", i * block_bytes + 1, F.lit(block_bytes)))
    rows = (
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), blocks.alias("blocks"), "text")
        .select(*_DOC, "blocks", F.lit(1).cast("long").alias("copies"), F.posexplode(cut).alias("pos", "block"))
    )
    rows = named(rows, ["block"], [*_DOC, "pos"], "name")
    longest = rows.agg(F.max("blocks")).first()[0] or 1
    done = []
    for level in range(longest.bit_length() + 1):
        done.append(rows.filter(F.col("blocks") == 1).select(*_DOC, "copies", F.lit(level).alias("level"), "name"))
        if longest == 1:
            break
        longest = -(-longest // 2)
        left = F.col("pos") % 2 == 0
        pairs = (
            rows.filter(F.col("blocks") > 1)
            .groupBy(*_DOC, F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"), F.shiftright("pos", 1).alias("pos"))
            .agg(
                F.max(F.when(left, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(~left, F.col("name"))), F.lit(0)).alias("right"),
                F.sum(F.when(left, F.col("copies"))).alias("copies"),
            )
        )
        rows = named(pairs, ["left", "right"], [*_DOC, "pos"], "name")
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found.groupBy(*_DOC, "level", "name").agg(F.sum("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: which document of its group of equal texts stays.

    Texts are equal when the same but for the case of A-Z; NULL counts as
    empty. The largest ``doc_id`` of a group stays, and of rows that repeat it
    one. A row without an id never stays beside one that has one. Columns of
    ``docs`` other than ``doc_id`` and ``text`` play no part. Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``; no
    rows for no documents.
    """
    members = text_identities(docs, block_bytes)
    groups = members.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    rows = members.join(groups, ["level", "name"]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates of the ``documents`` table."""
    return exact_duplicates(load(spark, tables_dir, "documents"))
