"""Removal of passages that repeat across documents, by sliding runs of sentences.

From every sentence a run of consecutive sentences starts. Runs are hashed
and counted over all documents; where a run is found again, the document with
the smallest id keeps it, and the others lose the sentences it covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.text import or_empty
from reelstats.session import checkpoint_root, load

MIN_SENTENCES = 2
MIN_WORDS = 12
#: Marks that end a sentence without white space after them: CJK, Indic, Arabic, Armenian, Ethiopic, Khmer and Burmese ones.
_ENDS = "\u3002\uff01\uff1f\uff61\u0964\u0965\u061f\u06d4\u0589\u1362\u17d4\u104b"
_CLOSING = "\u300d\u300f\u201d\u2019\uff09\u300b\u3011"
_SENTENCE = re.compile(
    rf"[^.!?\n{_ENDS}]*(?:[.!?]+(?!\s)[^.!?\n{_ENDS}]*)*(?:[{_ENDS}][.!?{_ENDS}{_CLOSING}]*\s*|[.!?]+\s*|\n\s*|$)"
)
#: Characters of scripts written without spaces: Thai to Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def sentences(text: str) -> list[str]:
    """The text cut after each ``.``, ``!`` or ``?`` before white space, each such mark of other scripts and each line, nothing left out."""
    return [s for s in _SENTENCE.findall(text) if s]


def _length(part: str, words: int) -> int:
    """The number of words; two characters of a script without spaces count as one."""
    return words if part.isascii() else max(words, len(_UNSPACED.findall(part)) // 2)


def runs(parts: list[str], min_sentences: int, min_words: int) -> list[tuple[int, int, bytes]]:
    """(start, end, digest) of the shortest run from each sentence that is long enough.

    A run has at least ``min_sentences`` sentences with words and
    ``min_words`` words, or twice as many characters in scripts that don't
    put spaces between words. White space and the case of A-Z make no difference.
    """
    words = [p.encode("utf-8", "surrogatepass").lower().split() for p in parts]
    lengths = [_length(p, len(w)) for p, w in zip(parts, words)]
    found, end, n_words, n_parts = [], 0, 0, 0
    for start, own in enumerate(words):
        while end < len(words) and (n_words < min_words or n_parts < min_sentences):
            n_words, n_parts, end = n_words + lengths[end], n_parts + bool(words[end]), end + 1
        if n_words < min_words or n_parts < min_sentences:
            break
        if own:
            found.append((start, end, xxhash.xxh3_128_digest(b" ".join(w for part in words[start:end] for w in part))))
        n_words, n_parts = n_words - lengths[start], n_parts - bool(own)
    return found


def drop_repeated_spans(docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document without the sentences of runs that another document keeps.

    A run's first place stays: in the document with the smallest ``doc_id``,
    the first time it occurs there. Rows that share an id count as one
    document. Those without an id lose a run to any document with one, and
    keep it otherwise. NULL counts as the empty text. Returns ``doc_id``,
    ``text``, ``n_sentences`` before and ``n_removed``.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), or_empty("text").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, digests = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                own = {digest for _, _, digest in runs(sentences(text), min_sentences, min_words)}
                owner.extend([i] * len(own))
                digests.extend(own)
            ids = batch.column("doc_id").take(pa.array(owner, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(digests, pa.binary())], names=["doc_id", "run"])

    spans = texts.mapInArrow(hashed, "doc_id long, run binary").checkpoint()
    counted = spans.groupBy("run").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = counted.filter("n > 1 and first is not null").select(F.col("run").alias("repeated"), "first")
    again = spans.join(repeated, F.col("run") == F.col("repeated")).filter(~F.col("doc_id").eqNullSafe(F.col("first")))
    lost = again.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("run").alias("lost"))  # a document's own runs at most
    rows = texts.join(lost, F.col("doc_id").eqNullSafe(F.col("of")), "left").select("doc_id", "text", "lost")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            lost_runs = rows.pop("lost")
            rows["n_sentences"], rows["n_removed"] = [], []
            for i, text in enumerate(rows["text"]):
                parts, covered, seen = sentences(text), set(), set(lost_runs[i] or ())
                for start, end, digest in runs(parts, min_sentences, min_words):
                    if digest in seen:
                        covered.update(range(start, end))
                    elif covered.isdisjoint(range(start, end)):
                        seen.add(digest)
                rows["text"][i] = "".join(p for j, p in enumerate(parts) if j not in covered)
                rows["n_sentences"].append(len(parts))
                rows["n_removed"].append(len(covered))
            yield pa.RecordBatch.from_pydict(rows)

    return rows.mapInArrow(cut, "doc_id long, text string, n_sentences long, n_removed long")


def documents_without_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table without passages that an earlier document has."""
    return drop_repeated_spans(load(spark, tables_dir, "documents"))
