"""Documents that contain a benchmark's test items, with a few characters changed.

If an item occurs with at most k edits and is cut into k+1 pieces, one piece
occurs unchanged. All pieces are searched at once in a single pass over each
text, and around every hit the distance of the whole item is computed with
Myers' bit-parallel algorithm, which handles a whole column of the edit matrix
in a few integer operations.

Items are taken in blocks of bounded size, each with a pass of its own, so
neither side has to be small.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.text import or_empty, row_key
from reelstats.operators.numbering import running_total
from reelstats.operators.ranking import free_column_name
from reelstats.session import load

CHARS_PER_EDIT = 16
BLOCK_CHARS = 4_000_000


def plain(text: str) -> str:
    """Lower case, with one space around every word."""
    return f" {' '.join(text.lower().split())} "


class Pattern:
    """A text to find with up to ``budget`` edits."""

    def __init__(self, text: str, budget: int) -> None:
        self.text, self.budget = text, budget
        self.masks: dict[str, int] = defaultdict(int)
        for i, char in enumerate(text):
            self.masks[char] |= 1 << i
        self.masks.default_factory = None

    def pieces(self) -> Iterator[tuple[int, str]]:
        """(offset, piece) of ``budget`` + 1 pieces of nearly equal length."""
        n = self.budget + 1
        cuts = [len(self.text) * i // n for i in range(n + 1)]
        return ((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:]))

    def distance(self, text: str) -> int:
        """Fewest edits that turn the pattern into some part of ``text``."""
        full = (1 << len(self.text)) - 1
        last = 1 << (len(self.text) - 1)
        up, down, score, best = full, 0, len(self.text), len(self.text)
        for char in text:
            equal = self.masks.get(char, 0)
            vertical = equal | down
            horizontal = (((equal & up) + up) ^ up) | equal
            more, less = down | (full & ~(horizontal | up)), up & horizontal
            score += bool(more & last) - bool(less & last)
            best = min(best, score)
            more, less = (more << 1) & full, (less << 1) & full
            up, down = less | (full & ~(vertical | more)), more & vertical
        return best


class Finder:
    """Finds any of several items in a text."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int) -> None:
        self.items = [(item_id, Pattern(text, len(text) // chars_per_edit)) for item_id, text in items]
        places = defaultdict(list)
        for i, (_, pattern) in enumerate(self.items):
            for offset, piece in pattern.pieces():
                places[piece].append((i, offset))
        self.search = ahocorasick.Automaton()
        for piece, found in places.items():
            self.search.add_word(piece, (len(piece), found))
        self.search.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """(item id, distance) of each item in the text, at the first place where it is close enough."""
        done, tried = set(), set()
        for end, (length, places) in self.search.iter(text):
            for i, offset in places:
                start = end + 1 - length - offset
                if i in done or (i, start) in tried:
                    continue
                tried.add((i, start))
                item_id, pattern = self.items[i]
                around = text[max(0, start - pattern.budget) : start + len(pattern.text) + pattern.budget]
                if (distance := pattern.distance(around)) <= pattern.budget:
                    done.add(i)
                    yield item_id, distance


def contaminated(docs: DataFrame, items: DataFrame, chars_per_edit: int = CHARS_PER_EDIT, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``distance`` for each item of ``items`` that a document contains.

    Case and white space make no difference, and one edit is allowed for every
    ``chars_per_edit`` characters; shorter items must occur as whole words.
    Items without words, NULL included, are in no document. Repeated rows on
    either side give repeated results.
    """
    spark = docs.sparkSession
    sized = items.select("item_id", "text", F.length("text").cast("long").alias("chars")).filter(F.col("text").rlike(r"\S"))
    sized = running_total(sized, [F.col("item_id"), F.col("text")], "chars", "end")
    sized = sized.withColumn("block", F.floor(F.col("end") / block_chars)).checkpoint()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), or_empty("text").alias("text"))
    schema = "doc_id long, item_id long, distance int"
    found = spark.createDataFrame([], schema)
    for block in range((sized.agg(F.max("block")).first()[0] or 0) + 1):
        # A block has block_chars characters at most, but for one longer item.
        some = [(r["item_id"], plain(r["text"])) for r in sized.filter(F.col("block") == block).collect()]
        sent = spark.sparkContext.broadcast([(i, t) for i, t in some if t.strip()])
        found = found.unionByName(texts.mapInArrow(_search(sent, chars_per_edit), schema))
    return found


def _search(sent, chars_per_edit: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(sent.value, chars_per_edit) if sent.value else None
        for batch in batches if finder else ():
            ids = batch.column("doc_id").to_pylist()
            hits = [(i, *hit) for i, t in zip(ids, batch.column("text").to_pylist()) for hit in finder.find(plain(t))]
            columns = list(zip(*hits)) or [(), (), ()]
            types = (pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item_id", "distance"])

    return search


def decontaminated(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` in which no item was found; rows that share an id are judged each on its own."""
    content, hit = row_key(docs)["content"], free_column_name(docs, "_hit")
    found = contaminated(docs.select(content.alias("doc_id"), "text"), items, **settings).select(F.col("doc_id").alias(hit)).distinct()
    return docs.join(found, content == F.col(hit), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in ``documents``."""
    return contaminated(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
