"""Near-duplicates by SimHash: fingerprints that differ in a few bits, met in the middle.

Two fingerprints at most 2h+1 bits apart have a word between them that is at
most h flips from one and h+1 from the other. So every fingerprint sends out
the words around it and the rows are shuffled by word: near fingerprints meet
there, and nothing is compared with anything else.

Most words that are h+1 flips away need not be sent. Fingerprints an odd
number of bits apart differ in parity, so only those of even parity send them;
and as one half of the word holds h+1 of the 2h+1 differing bits, only flips
within one half are needed. No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.components import components
from reelstats.llm.text import or_empty, partitions_for, row_key
from reelstats.operators.ranking import free_column_name
from reelstats.session import checkpoint_root, load

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
_CHUNK = 1 << 16
_VARIANTS_PER_PARTITION = 4_000_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 bits that are set in over half of the hashes of all shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones, left = np.zeros(64, dtype=np.int64), len(words) - width + 1
    total = left
    while left:
        n = min(left, _CHUNK)
        some = np.fromiter(islice(hashes, n), dtype="<u8", count=n)
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        left -= n
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of every row of ``docs``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of(or_empty("text").cast("binary")).alias("fingerprint"))


def flips(bits: range, most: int, least: int = 0) -> list[int]:
    """Words, as signed numbers, with ``least`` to ``most`` of ``bits`` set."""
    words = (sum(1 << b for b in chosen) for n in range(least, most + 1) for chosen in combinations(bits, n))
    return [w - (1 << 64) if w >> 63 else w for w in words]


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed number it would count the magnitude's bits


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links between distinct fingerprints that connect all within ``max_distance`` bits of each other.

    Where several meet at a word, each is linked to one that is near it, not
    to all others: a large group gives as many links as it has members at the
    word, and stays connected.
    """
    half = max_distance // 2
    near = flips(range(64), half)
    far = [w for bits in (range(32), range(32, 64)) for w in flips(bits, half + 1, half + 1)] if max_distance % 2 else []
    even = F.bit_count("fingerprint") % 2 == 0
    sent = F.explode(F.when(even, F.lit(near + far)).otherwise(F.lit(near))).alias("flip")
    variants = prints.select("fingerprint", sent)
    variants = variants.select(F.col("flip").bitwiseXOR(F.col("fingerprint")).alias("word"), "fingerprint")
    parts = partitions_for(prints.count() * (len(near) + len(far) // 2), _VARIANTS_PER_PARTITION, prints)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not read:
            return
        word, own = (np.concatenate(c) for c in zip(*read))
        del read
        order = np.argsort(word)
        word, own = word[order], own[order]
        same = word[1:] == word[:-1]
        shared = np.append(same, False) | np.append(False, same)
        word, own = word[shared], own[shared]
        if not len(word):
            return
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        is_near = _distance(word, own) <= half
        hub = np.minimum.reduceat(np.where(is_near, own, np.iinfo(np.int64).max), starts)
        hub = np.repeat(hub, np.diff(np.append(starts, len(word))))
        linked = (hub != own) & (_distance(hub, own) <= max_distance)
        linked &= np.repeat(np.logical_or.reduceat(is_near, starts), np.diff(np.append(starts, len(word))))
        pairs = np.unique(np.stack([own[linked], hub[linked]], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return variants.repartition(parts, "word").mapInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in ``max_distance`` bits or fewer are
    linked; ``component_id`` is the smallest id that links lead to. Texts
    without words, NULL included, share the fingerprint 0. Repeated rows come
    out repeated. A missing id is never the smallest unless all are missing.
    """
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, shingle_words).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    found = components(links(prints, max_distance))
    roots = prints.join(found, F.col("fingerprint") == F.col("node"), "left")
    roots = roots.select(F.col("fingerprint").alias("print"), "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = roots.groupBy(F.col("root").alias("of")).agg(F.min("least").alias("component_id"))
    named = roots.join(groups, F.col("root") == F.col("of")).select("print", "component_id")
    return rows.join(named, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, **settings) -> DataFrame:
    """The first row of each group of near-duplicates, by id and without one last.

    Rows that share an id or have none are documents of their own.
    """
    keyed = docs.select(row_key(docs).alias("doc_id"), "text")
    found = near_duplicates(keyed, **settings).filter(F.col("doc_id") == F.col("component_id"))
    key, kept = free_column_name(docs, "_key"), free_column_name(docs, "_kept")
    first = found.select(F.col("doc_id").alias(kept)).distinct()
    rows = docs.withColumn(key, row_key(docs))
    return rows.join(first, F.col(key) == F.col(kept), "left_semi").dropDuplicates([key]).drop(key)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, fingerprints in hexadecimal."""
    found = near_duplicates(load(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
