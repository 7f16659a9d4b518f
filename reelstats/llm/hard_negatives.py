"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Every task packs its share of the rows into an R-tree by sorting and cutting
along the widest coordinates (STR). The corners of a node's bounding box give
the least and greatest inner product that a row below it can have with an
anchor. Nodes are searched best first; those outside of the wanted scores, or
strictly below the last place still open, are never entered.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.ranking import with_row_number
from reelstats.session import checkpoint_root

#: Components are counted in steps of 1/256, so that scores are whole numbers.
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these percentages of the positive's.
SCORE_RANGE = (50, 95)
_LEAF, _FAN_OUT = 256, 16
#: Rows in one tree: at most, and at least where there are machines for more trees.
_MOST_ROWS, _LEAST_ROWS = 131_072, 4_096
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_WINDOWS = "array<struct<positive:long,score:long,low:long,high:long>>"


class Tree:
    """Vectors packed into nested boxes of at most ``_LEAF`` rows at the bottom."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        spans, children = [(0, len(ids))], []
        for start, end in spans:  # grows while it is read
            some = order[start:end]
            if len(some) <= _LEAF:
                children.append(None)
                continue
            widest = np.argmax(np.ptp(vectors[some], axis=0))
            order[start:end] = some[np.argsort(vectors[some, widest], kind="stable")]
            cuts = np.linspace(start, end, min(_FAN_OUT, -(-len(some) // _LEAF)) + 1).astype(int)
            children.append(slice(len(spans), len(spans) + len(cuts) - 1))
            spans += zip(cuts[:-1], cuts[1:])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.spans, self.children = spans, children
        self.lows = np.array([self.vectors[a:b].min(axis=0) for a, b in spans])
        self.highs = np.array([self.vectors[a:b].max(axis=0) for a, b in spans])

    def search(self, query: np.ndarray, allowed: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window from ``lows`` to ``highs``, the ids and scores of its first ``k`` rows, ties by smaller id."""
        best = [(self.ids[:0], lows[:0])] * len(lows)
        least = lows.copy()  # what a score must reach to count in each window
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        heap = [(-np.inf, -np.inf, 0)]
        while heap:
            upper, lower, node = heapq.heappop(heap)
            if -upper < least.min():
                break
            wanted = (-upper >= least) & (lower <= highs)
            if not wanted.any():
                continue
            below = self.children[node]
            if below:
                most = self.highs[below] @ up + self.lows[below] @ down
                fewest = self.lows[below] @ up + self.highs[below] @ down
                for entry in zip((-most).tolist(), fewest.tolist(), range(below.start, below.stop)):
                    heapq.heappush(heap, entry)
                continue
            rows = slice(*self.spans[node])
            scores = self.vectors[rows] @ query
            for i in np.flatnonzero(wanted):
                found = np.flatnonzero(allowed[rows] & (scores >= least[i]) & (scores <= highs[i]))
                if len(found):
                    ids = np.concatenate([best[i][0], self.ids[rows][found]])
                    values = np.concatenate([best[i][1], scores[found]])
                    first = np.lexsort((ids, -values))[:k]
                    best[i] = ids[first], values[first]
                    if len(first) == k:
                        least[i] = values[first[-1]]
        return best


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _search(slabs: DataFrame, queries: DataFrame, parts: int, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows of each query's windows in each slab, among rows of its label or of all others."""
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    asked = queries.select(every, F.lit(True).alias("is_query"), "id", "label", "vector", "windows")
    rows = slabs.select("part", F.lit(False).alias("is_query"), "id", "label", "vector", F.lit(None).cast(_WINDOWS).alias("windows"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        tree = None
        for batch in batches:
            own = batch.filter(pc.invert(batch["is_query"]))
            held += [own] if len(own) else []
            asked = batch.filter(batch["is_query"])
            if not len(asked) or not held and tree is None:
                continue
            if tree is None:  # the rows come before the queries
                all_rows = pa.Table.from_batches(held).combine_chunks()
                vectors = _matrix(pa.concat_arrays(all_rows["vector"].chunks))
                tree = Tree(all_rows["id"].to_numpy(), all_rows["label"].to_numpy(), vectors)
                held.clear()
                largest = float(np.abs(vectors.astype(float)).max(initial=0))
            queries = _matrix(asked["vector"])
            # Products of whole numbers below 2**53 are exact as floating-point numbers, which are much faster.
            exact = largest * float(np.abs(queries.astype(float)).max(initial=0)) * max(1, queries.shape[1]) < 2**53
            kind = np.float64 if exact else np.int64
            tree.vectors, tree.lows, tree.highs = (m.astype(kind, copy=False) for m in (tree.vectors, tree.lows, tree.highs))
            out: list[tuple] = []
            for id_, label, query, windows in zip(asked["id"].to_pylist(), asked["label"].to_pylist(), queries.astype(kind), asked["windows"].to_pylist()):
                allowed = (tree.labels == label) == same_label
                allowed &= tree.ids != id_
                lows, highs = (np.array([w[side] for w in windows], kind) for side in ("low", "high"))
                for w, (ids, scores) in zip(windows, tree.search(query, allowed, lows, highs, k)):
                    out += [(id_, w["positive"], w["score"], i, int(s)) for i, s in zip(ids.tolist(), scores.tolist())]
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "positive", "positive_score", "found", "score"])

    dealt = rows.unionByName(asked).repartitionById(parts, F.col("part")).sortWithinPartitions("is_query")
    each = dealt.mapInArrow(search, "anchor long, positive long, positive_score long, found long, score long")
    ranked = with_row_number(each, ["anchor", "positive"], [F.col("score").desc(), F.col("found")], "rank")
    return ranked.filter(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, score_range: tuple[int, int] = SCORE_RANGE) -> DataFrame:
    """``anchor``, ``positive``, ``rank``, ``negative``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``id``, a whole-number ``label`` and ``vector``. The score
    of two rows is the inner product of their vectors in steps of 1/256, which
    must fit in 64 bits; higher scores come first, then smaller ids. Each row
    that ``is_anchor`` selects has as positives its first ``positives`` other
    rows of the same label, and for each of them the first ``negatives`` rows
    of other labels that score within ``score_range``, in percent of the
    positive's score. Rows with a NULL id, label, vector or component, or one
    that isn't finite, take no part. Of rows that share an id, the one with the
    smallest label and vector counts. Shorter vectors count as followed by zeros.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE))
    good = vectors.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~odd)
    rows = good.select(F.col("id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), steps.alias("vector")).alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(max(1, width)) - F.size("vector")))
    parts = max(1, -(-n // _MOST_ROWS), min(n // _LEAST_ROWS, spark.sparkContext.defaultParallelism))
    ordered = rows.withColumn("vector", padded).repartitionByRange(parts, F.col("vector")[0], "id")
    slabs = ordered.withColumn("part", F.spark_partition_id()).checkpoint()

    def window(positive: Column, score: Column, low: Column, high: Column) -> Column:
        fields = {"positive": positive, "score": score, "low": low, "high": high}
        return F.struct(*[value.cast("long").alias(name) for name, value in fields.items()])

    anchors = slabs.filter(is_anchor)
    everything = F.array(window(F.lit(None), F.lit(None), F.lit(_LOWEST), F.lit(_HIGHEST)))
    best = _search(slabs, anchors.withColumn("windows", everything), parts, same_label=True, k=positives)
    score, (least, most) = F.col("score"), score_range

    def percent(of: int, round_up: int = 0) -> Column:
        """In whole numbers, and by hundreds so that large scores don't overflow."""
        return F.expr(f"(score div 100) * {of} + ((score % 100) * {of} + {round_up}) div 100")

    own = window(F.col("found"), score, percent(least, 99), percent(most))
    # Percentages of a score below 0 leave no room between them.
    wanted = best.filter(score >= 0).groupBy(F.col("anchor").alias("id")).agg(F.collect_list(own).alias("windows"))
    found = _search(slabs, anchors.join(wanted, "id"), parts, same_label=False, k=negatives)
    return found.select("anchor", "positive", "rank", F.col("found").alias("negative"), "positive_score", F.col("score").alias("negative_score"))
