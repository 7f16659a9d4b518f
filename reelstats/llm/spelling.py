"""Spelling variants: words one edit apart, found by comparing blocks of words as matrices of code points.

Two words differ by one inserted, deleted or replaced character exactly if
their common prefix and suffix together reach the longer one's length minus
one. So at least half of that lies at one end, which both share: only words
that share such an end and have nearly the same length are compared, block by
block, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.text import lower_ascii, or_empty, partitions_for
from reelstats.session import checkpoint_root

#: A word is a run of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 6, 5
#: A form is so many times as frequent as its variant, at least.
FORM_RATIO = 5
#: Rows and columns of one comparison, words that share an end in one task, and words in a partition.
_TILE, _BLOCK, _PER_PARTITION = 512, 8192, 200_000


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``run``, one row for each word of each text, with A-Z in lower case."""
    runs = F.regexp_extract_all(lower_ascii(or_empty("text")), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run"))


def word_counts(runs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences, for all words of enough characters and occurrences."""
    words = runs.select(F.col("run").alias("word")).filter(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' characters from the start and from the end, padded with 0, and the words' lengths."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    flat = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    flat = flat.astype(np.min_scalar_type(int(flat.max(initial=0))))
    inside = np.arange(lengths.max(initial=0)) < lengths[:, None]
    forward, backward = np.zeros(inside.shape, flat.dtype), np.zeros(inside.shape, flat.dtype)
    forward[inside] = flat
    row, place = np.nonzero(inside)
    backward[row, lengths[row] - 1 - place] = flat
    return forward, backward, lengths


def _shared(a: np.ndarray, b: np.ndarray, among: np.ndarray) -> np.ndarray:
    """How many characters each row of ``a`` begins with in common with each row of ``b``, where ``among`` says so."""
    alive, length = among.copy(), np.zeros(among.shape, np.int16)
    for mine, theirs in zip(a.T, b.T):
        alive &= mine[:, None] == theirs
        if not alive.any():
            break
        length += alive
    return length


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among rows that are sorted by group; both directions of each pair."""
    if not (own_rows := list(batches)):
        return
    read = pa.Table.from_batches(own_rows)
    words, counts = (pa.concat_arrays(read[c].chunks) for c in ("word", "n"))
    longest, at_end, own, mixed = (read[c].to_numpy() for c in ("longest", "at_end", "own", "mixed"))
    keys = [read[c].to_numpy(zero_copy_only=False) for c in ("longest", "at_end", "piece", "low", "high")]
    group = np.cumsum(np.append(False, np.logical_or.reduce([k[1:] != k[:-1] for k in keys])))
    forward, backward, lengths = _code_points(words)
    for i in range(0, len(words), _TILE):
        rows = slice(i, i + _TILE)
        last = np.searchsorted(group, group[rows][-1], "right")
        for j in range(i, last, _TILE):
            columns = slice(j, min(j + _TILE, last))
            among = group[rows, None] == group[columns]
            among &= np.maximum(lengths[rows, None], lengths[columns]) == longest[rows, None]
            # Words of two blocks of a large group meet here; those of one block meet elsewhere.
            among &= (own[rows, None] != own[columns]) | ~mixed[rows, None]
            if i == j:
                among = np.triu(among, 1)
            start = _shared(forward[rows], forward[columns], among)
            end = _shared(backward[rows], backward[columns], among)
            among &= start + end >= longest[rows, None] - 1
            among &= ~at_end[rows, None] | (start < longest[rows, None] // 2)  # else the two also meet by their start
            a, b = (pa.array(x) for x in np.nonzero(among))
            a, b = pc.add(a, i), pc.add(b, j)
            for one, other in ((a, b), (b, a)):
                yield pa.RecordBatch.from_arrays([words.take(one), words.take(other), counts.take(other)], names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words of ``words`` that are one edit apart, in both orders.

    ``words`` has distinct words and their counts ``n``. Words that share an
    end with very many others are split into blocks, and each two blocks are
    compared in a task of their own.
    """
    size = F.length("word")
    either = F.explode(F.array(size, size + 1)).alias("longest")
    ends = words.select("word", "n", either).withColumn("at_end", F.explode(F.array(F.lit(False), F.lit(True))))
    piece = F.when(F.col("at_end"), F.expr("right(word, longest div 2)")).otherwise(F.expr("left(word, longest div 2)"))
    key = ["longest", "at_end", "piece"]
    ends = ends.withColumn("piece", piece)
    large = ends.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > _BLOCK)
    blocks = F.coalesce(F.ceil(F.col("size") / _BLOCK), F.lit(1)).cast("int")
    sent = ends.join(large, key, "left").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    sent = sent.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1, F.lit(1))))
    sent = sent.select("word", "n", *key, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    sent = sent.withColumn("mixed", F.col("low") != F.col("high"))
    task = [*key, "low", "high"]
    parts = partitions_for(4 * words.count(), _PER_PARTITION, words)
    return sent.repartition(parts, *task).sortWithinPartitions(*task).mapInArrow(_near, "word string, near string, near_n long")


def _roots(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms lead; each round doubles the steps that are followed."""
    found = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if found.filter("next is not null").isEmpty():
            return found.select("word", "root")
        found = found.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Every word of ``words`` with the far more frequent word it is a variant of.

    ``words`` has distinct words and their counts ``n``, as ``word_counts``
    gives them. ``form`` is the most frequent word one edit away, the first in
    code-point order among equals, if it occurs ``ratio`` times as often at
    least, else NULL; ``form_n`` is its count. ``root`` is where forms of forms
    end, the word itself without one, and ``n_near`` counts the words one edit
    away. Without words the result is empty.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))

    def if_form(value: Column) -> Column:
        return F.when(-F.col("best.less") >= ratio * F.col("n"), value)

    found = words.join(near, "word", "left").select(
        "word", if_form(F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), if_form(-F.col("best.less")).alias("form_n")
    ).checkpoint()
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
