"""Removal of lines that many documents share, without joining lines.

The digests of all shared lines go into a minimal perfect hash in shards: a
few bits per line that give each its own slot in compact arrays, which hold
the line's fingerprint, its number of documents and the document that keeps
it. Documents look their lines up in these arrays, so the text never moves,
and a line that every document has costs no task more than another.

One pass over the documents takes as many shards as fit a fixed amount of
memory. A larger index takes more passes.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.text import or_empty
from reelstats.session import checkpoint_root, load

MIN_CHARS = 40
MIN_DOCUMENTS = 5
KEYS_PER_SHARD = 500_000
SHARDS_PER_PASS = 8
_SPACE = " \t\n\x0b\x0c\r"
_MIX = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """Gives each of n known 128-bit digests its own number from 0 to n - 1.

    Every level is a bit array in which the digests that fall on a bit alone
    set it; the others go on to the next level. A digest's number is that of
    set bits before its own.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        before = 0
        while len(low):
            size = -(-len(low) * 3 // 128) * 64 + 64
            at = self._at(low, high, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            ones = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.levels.append((words, before + np.append(0, ones[:-1])))
            before += int(ones[-1])
            rest = ~alone[at]
            low, high = low[rest], high[rest]

    @staticmethod
    def _at(low: np.ndarray, high: np.ndarray, level: int, size: int) -> np.ndarray:
        """The bit on which each digest falls at a level."""
        odd = np.uint64((2 * level + 1) * int(_MIX) % 2**64 | 1)
        x = (low ^ (high * odd)) * _MIX
        return (((x ^ (x >> np.uint64(32))) * _MIX) >> np.uint64(20)) % np.uint64(size)

    def numbers(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The number of each digest, -1 or any number for one that is not known."""
        found = np.full(len(low), -1, dtype=np.int64)
        left = np.arange(len(low))
        for i, (words, before) in enumerate(self.levels):
            at = self._at(low[left], high[left], i, len(words) * 64)
            word, bit = words[at >> np.uint64(6)], np.uint64(1) << (at & np.uint64(63))
            hit = (word & bit) != 0
            found[left[hit]] = (before[at >> np.uint64(6)] + np.bitwise_count(word & (bit - np.uint64(1))))[hit]
            left = left[~hit]
        return found


class Shard(NamedTuple):
    """The arrays that a line's number leads to."""

    hash: PerfectHash
    fingerprints: np.ndarray
    documents: np.ndarray
    keepers: np.ndarray

    @classmethod
    def of(cls, low: np.ndarray, high: np.ndarray, documents: np.ndarray, keepers: np.ndarray) -> Shard:
        numbers = (known := PerfectHash(low, high)).numbers(low, high)
        order = np.argsort(numbers)
        return cls(known, low[order], np.minimum(documents, 2**32 - 1).astype(np.uint32)[order], keepers[order])

    def find(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 where the line is not in the shard."""
        slot = self.hash.numbers(low, high)
        return np.where((slot >= 0) & (self.fingerprints[slot] == low), slot, -1)


def line_digests(lines: list[str], min_chars: int) -> tuple[list[int], np.ndarray]:
    """Which lines are long enough to be dropped, and their digests in two columns."""
    where, digests = [], []
    for i, line in enumerate(lines):
        if len(line) >= min_chars and len(key := line.strip(_SPACE)) >= min_chars:
            where.append(i)
            digests.append(xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower()))
    return where, np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)


def shared_lines(docs: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """``low`` and ``high`` of each digest found in enough documents, with their number and the largest id."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, found = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                own = np.unique(line_digests(text.split("\n"), min_chars)[1], axis=0)
                owners.append(np.full(len(own), i))
                found.append(own)
            both = np.concatenate([np.empty((0, 2), "<u8"), *found]).view("<i8")
            ids = batch.column("doc_id").take(pa.array(np.concatenate([np.empty(0, int), *owners]).astype("int64")))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.ascontiguousarray(both[:, 0])), pa.array(np.ascontiguousarray(both[:, 1]))], names=["doc_id", "low", "high"]
            )

    found = docs.mapInArrow(digests, "doc_id long, low long, high long").groupBy("low", "high")
    counted = found.agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
    return counted.filter(F.col("documents") >= min_documents)


def build_shards(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard with its pickled arrays."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = (rows[c].to_numpy().view("<u8") for c in ("low", "high"))
        built = Shard.of(low, high, rows["documents"].to_numpy(), rows["keeper"].fillna(-1).to_numpy(dtype="int64"))
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "arrays": [pickle.dumps(tuple(built))]})

    sharded = lines.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int"))
    return sharded.groupBy("shard").applyInPandas(build, "shard int, arrays binary")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every document without the lines that other documents share and keep.

    Lines end at ``\\n``. They are the same if equal but for the case of A-Z
    and ASCII white space at both ends. One of at least ``min_chars``
    characters found in at least ``min_documents`` rows stays only where
    ``doc_id`` is the largest that has it, with all its repeats there. NULL
    and empty texts are one empty line. Rows that share an id keep or lose a
    line together; one without an id keeps it only if no row with it has an id.
    Returns ``doc_id``, ``text``, ``n_lines`` before, ``n_dropped`` and
    ``most_shared``, the largest number of documents that share a dropped line.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), or_empty("text").alias("text"))
    lines = shared_lines(texts, min_chars, min_documents).checkpoint()
    shards = -(-lines.count() // KEYS_PER_SHARD) or 1
    built = build_shards(lines, shards).checkpoint()
    left = texts.select("*", *[F.lit(0).cast("long").alias(c) for c in ("n_lines", "n_dropped", "most_shared")])

    for first in range(0, shards, SHARDS_PER_PASS):
        # At most SHARDS_PER_PASS shards, each of about KEYS_PER_SHARD lines, are sent at a time.
        some = built.filter(F.col("shard").between(first, first + SHARDS_PER_PASS - 1)).collect()
        sent = spark.sparkContext.broadcast({r["shard"]: bytes(r["arrays"]) for r in some})
        left = left.mapInArrow(_without_lines(sent, shards, min_chars), left.schema)
        if first + SHARDS_PER_PASS < shards:
            left = left.checkpoint()
    return left


def _without_lines(sent, shards: int, min_chars: int):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {shard: Shard(*pickle.loads(arrays)) for shard, arrays in sent.value.items()}
        for batch in batches:
            rows = batch.to_pydict()
            for i, text in enumerate(rows["text"]):
                lines = text.split("\n")
                rows["n_lines"][i] = rows["n_lines"][i] or len(lines)
                where, digests = line_digests(lines, min_chars)
                if not where:
                    continue
                owner = -1 if rows["doc_id"][i] is None else rows["doc_id"][i]
                of_shard = digests[:, 1].view("<i8") % shards
                dropped = set()
                for shard in np.unique(of_shard):
                    if (arrays := index.get(int(shard))) is None:
                        continue
                    mine = np.flatnonzero(of_shard == shard)
                    slots = arrays.find(digests[mine, 0], digests[mine, 1])
                    gone = (slots >= 0) & (arrays.keepers[slots] != owner)
                    if gone.any():
                        dropped.update(where[j] for j in mine[gone])
                        rows["most_shared"][i] = max(rows["most_shared"][i], int(arrays.documents[slots[gone]].max()))
                if dropped:
                    rows["n_dropped"][i] += len(dropped)
                    rows["text"][i] = "\n".join(line for j, line in enumerate(lines) if j not in dropped)
            yield pa.RecordBatch.from_pydict(rows, schema=batch.schema)

    return drop


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table without shared lines; the checksum stands for the text that stays."""
    left = drop_shared_lines(load(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "most_shared")
