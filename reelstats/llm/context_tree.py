"""Language-model scores by context-tree weighting.

A byte is eight binary decisions, and each is predicted from the last bytes
before it: none, one, and so on up to ``DEPTH``. Every context keeps a
Krichevsky-Trofimov estimate for every decision, and the tree of contexts mixes
the estimates of all depths, each weighed by how well it codes the corpus
compared with the longer contexts below it. The negative logarithm of the
probability of a text is its code length.

The corpus is gathered as counts of byte sequences of ``DEPTH`` + 1. Contexts
that end in the same byte form a subtree, built in one task; the subtrees meet
in the root alone, which has 255 decisions. The result is one probability for
each sequence that occurs, and a text's score is the sum over its sequences.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.text import or_empty, partitions_for
from reelstats.session import checkpoint_root, load

DEPTH = 5
END = b"\n"
#: Sequences sent to the tasks at a time, and in one row. A larger model takes more passes.
SEQUENCES_PER_PASS, _SEQUENCES_PER_ROW = 8_000_000, 500_000
#: Words that make up at least this part of the corpus are sent to the tasks, so at most so many; others are joined.
FREQUENT = 1 << 22
_HELD = 1 << 20
#: Short texts are looked up together, about so many sequences or words at a time.
_TOGETHER = 1 << 16


def tokens(text: str) -> list[bytes]:
    """Words, A-Z in lower case, and the end."""
    return [*text.encode("utf-8", "surrogatepass").lower().split(), END]


def sequences(words: list[bytes]) -> Iterator[np.ndarray]:
    """For each byte of a text, it and the ``DEPTH`` bytes before it as one number.

    The latest context byte stands highest and the byte itself lowest. The
    words are separated by spaces, and ends stand before the first one.
    """
    text = np.frombuffer(END * DEPTH + b" ".join(words[:-1]) + END, dtype=np.uint8)
    for start in range(DEPTH, len(text), _HELD):
        end = min(start + _HELD, len(text))
        found = text[start:end].astype(np.uint64)
        for back in range(1, DEPTH + 1):
            found |= text[start - back : end - back].astype(np.uint64) << np.uint64(8 * (DEPTH + 1 - back))
        yield found


def word_ids(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words)).view(np.int64)


def corpus_counts(docs: DataFrame) -> DataFrame:
    """How often each word and each byte sequence occurs: ``word`` (or sequence), ``key``, ``learnt`` and ``n``.

    ``docs`` has ``text`` and ``learn``, which tells whether a document counts in ``learnt``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[bool, Counter] = {True: Counter(), False: Counter()}
        held: dict[bool, list[np.ndarray]] = {True: [], False: []}

        def rows(word: bool, learn: bool, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            learnt = n if learn else np.zeros_like(n)
            columns = [np.full(len(n), word), keys.view(np.int64), learnt, n]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "key", "learnt", "n"])

        def settle(learn: bool) -> Iterator[pa.RecordBatch]:
            if words[learn]:
                yield rows(True, learn, word_ids(list(words[learn])), np.fromiter(words[learn].values(), np.int64))
                words[learn].clear()
            if held[learn]:
                # Merging what was counted before with what is new keeps memory near the number of distinct sequences.
                keys, at = np.unique(np.concatenate([k for k, _ in held[learn]]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n for _, n in held[learn]])).astype(np.int64)
                yield rows(False, learn, keys, n)
                held[learn].clear()

        raw: dict[bool, list[np.ndarray]] = {True: [], False: []}

        def fold(learn: bool) -> None:
            if raw[learn]:
                held[learn].append(np.unique(np.concatenate(raw[learn]), return_counts=True))
                raw[learn].clear()

        for batch in batches:
            for text, learn in zip(batch.column("text"), batch.column("learn").to_pylist()):
                found = tokens(text.as_py())
                words[learn].update(found)
                for some in sequences(found):
                    raw[learn].append(some)
                    if sum(map(len, raw[learn])) > _HELD:
                        fold(learn)
                if len(words[learn]) > _HELD or sum(len(k) for k, _ in held[learn]) > 4 * _HELD:
                    yield from settle(learn)
        for learn in (True, False):
            fold(learn)
            yield from settle(learn)

    counted = docs.select("text", "learn").mapInArrow(count, "word boolean, key long, learnt long, n long")
    return counted.groupBy("word", "key").agg(F.sum("learnt").alias("learnt"), F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after raising x by 8, for x > 0."""
    raised = np.log(x)
    for i in range(1, 8):
        raised += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - raised


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of any sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class Depth:
    """The decisions of all contexts of one length, with each estimate's weight against longer contexts."""

    def __init__(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.keys, self.n = keys, n
        self.node, self.first, self.zeros, self.ones = [], [], [], []
        for bit in range(8):
            prefix = keys >> np.uint64(8 - bit)
            new = np.append(True, prefix[1:] != prefix[:-1])
            first = np.flatnonzero(new)
            one = (keys >> np.uint64(7 - bit)) & np.uint64(1) == 1
            total, ones = np.add.reduceat(n, first), np.add.reduceat(np.where(one, n, 0), first)
            self.node.append(np.cumsum(new) - 1)
            self.first.append(first)
            self.ones.append(ones.astype(float))
            self.zeros.append((total - ones).astype(float))

    def weigh(self, longer: Depth | None, to_here: np.ndarray | None) -> None:
        """``to_here`` maps rows of ``longer`` to rows of this depth."""
        self.weight, self.log_mix = [], []
        for bit in range(8):
            own = _log_estimate(self.zeros[bit], self.ones[bit])
            if longer is None:
                self.weight.append(np.ones(len(own)))
                self.log_mix.append(own)
                continue
            parent = self.node[bit][to_here[longer.first[bit]]]
            below = np.bincount(parent, longer.log_mix[bit], minlength=len(own))
            both = np.logaddexp(own, below)
            self.weight.append(np.exp(own - both))
            self.log_mix.append(both - math.log(2))

    def mix(self, bit: int, row: np.ndarray, one: np.ndarray, longer: np.ndarray | None) -> np.ndarray:
        """Probability of each row's decision, given that by longer contexts."""
        node = self.node[bit][row]
        zeros, ones, weight = self.zeros[bit][node], self.ones[bit][node], self.weight[bit][node]
        own = (np.where(one, ones, zeros) + 0.5) / (zeros + ones + 1)
        return own if longer is None else weight * own + (1 - weight) * longer


class Subtree:
    """The contexts that end in the same byte or bytes, down from length 1."""

    def __init__(self, keys: np.ndarray, n: np.ndarray) -> None:
        order = np.argsort(keys)
        self.depths, self.rows = [Depth(keys[order], n[order])], [np.arange(len(keys))]
        self.depths[0].weigh(None, None)
        for length in range(DEPTH - 1, 0, -1):
            longer = self.depths[-1]
            # The earliest context byte goes; it is the one above the byte itself.
            shorter = ((longer.keys >> np.uint64(16)) << np.uint64(8)) | (longer.keys & np.uint64(255))
            keys, to_here = np.unique(shorter, return_inverse=True)
            depth = Depth(keys, np.bincount(to_here, longer.n, minlength=len(keys)).astype(np.int64))
            depth.weigh(longer, to_here)
            self.depths.append(depth)
            self.rows.append(to_here[self.rows[-1]])

    def for_root(self) -> Iterator[tuple[int, int, float, float, float]]:
        """(decision, bit, zeros, ones, log probability below) that this subtree adds to the root's decisions."""
        top = self.depths[-1]
        for bit in range(8):
            prefix = ((top.keys[top.first[bit]] & np.uint64(255)) >> np.uint64(8 - bit)).astype(np.int64) + (1 << bit)
            sums = [np.bincount(prefix, c, minlength=256) for c in (top.zeros[bit], top.ones[bit], top.log_mix[bit])]
            for at in np.unique(prefix):
                yield int(at), *(float(s[at]) for s in sums)

    def log_probabilities(self, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted sequences and log10 of the probability of each one's last byte.

        ``root`` has each root decision's weight and its estimate of a one.
        """
        keys = self.depths[0].keys
        total = np.zeros(len(keys))
        for bit in range(8):
            one = (keys >> np.uint64(7 - bit)) & np.uint64(1) == 1
            chance = None
            for depth, row in zip(self.depths, self.rows):
                chance = depth.mix(bit, row, one, chance)
            weight, ones = root[((keys & np.uint64(255)) >> np.uint64(8 - bit)).astype(np.int64) + (1 << bit)].T
            total += np.log10(weight * np.where(one, ones, 1 - ones) + (1 - weight) * chance)
        return keys, total


def _subtree(batches: Iterator[pa.RecordBatch]) -> Subtree | None:
    read = [(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy()) for b in batches if b.num_rows]
    return Subtree(*(np.concatenate(c) for c in zip(*read))) if read else None


def train(counts: DataFrame) -> DataFrame:
    """The model as rows of ``n`` ``sequences`` and their ``scores``, both packed as numbers in binary."""
    ends = (F.shiftright("key", 8 * DEPTH)).alias("ends")
    by_end = counts.filter("not word").select("key", "learnt", ends)
    # The alphabet bounds the number of subtrees, so more partitions would stay empty.
    by_end = by_end.repartition(min(256, partitions_for(0, 1, counts)), "ends").select("key", "learnt")

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tree := _subtree(batches):
            columns = zip(*tree.for_root())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["at", "zeros", "ones", "below"])

    sums = by_end.mapInArrow(tops, "at long, zeros double, ones double, below double").groupBy("at")
    root = np.zeros((256, 2))
    for at, zeros, ones, below in sums.agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).collect():  # 255 rows at most
        own = _log_estimate(np.array([zeros]), np.array([ones]))[0]
        root[at] = np.exp(own - np.logaddexp(own, below)), (ones + 0.5) / (zeros + ones + 1)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tree := _subtree(batches):
            keys, logs = tree.log_probabilities(root)
            for i in range(0, len(keys), _SEQUENCES_PER_ROW):
                some, own = keys[i : i + _SEQUENCES_PER_ROW], logs[i : i + _SEQUENCES_PER_ROW].astype(np.float32)
                columns = [[int(some[0])], [len(some)], [some.tobytes()], [own.tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["first", "n", "sequences", "scores"])

    return by_end.mapInArrow(scores, "first long, n long, sequences binary, scores binary")


def _passes(model: DataFrame) -> list[list[int]]:
    """The model's rows, by their first sequence, in groups of bounded size."""
    groups: list[list[int]] = [[]]
    held = 0
    for first, n in sorted(model.select("first", "n").collect()):
        if held + n > SEQUENCES_PER_PASS and held:
            groups.append([])
            held = 0
        groups[-1].append(first)
        held += n
    return groups


def score(docs: DataFrame, learn: str) -> DataFrame:
    """Log10 probabilities of every text under the context tree and, to compare, by its words alone.

    Only rows of ``docs`` where the column ``learn`` is true are learnt from.
    A-Z count as lower case and white space as one space; NULL is the empty
    text, which has an end alone. Returns for each row ``doc_id``, ``learn``,
    ``n_tokens`` and ``n_known`` (words and the end; those learnt),
    ``train_tokens``, ``base_score`` from word counts and ``score``. Repeated
    rows are scored each; without rows to learn from, all chances are even.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select("doc_id", or_empty("text").alias("text"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"))
    counts = corpus_counts(texts).checkpoint()
    words = counts.filter("word").select("key", "learnt", "n")
    corpus, learnt, distinct = words.agg(F.sum("n"), F.sum("learnt"), F.sum((F.col("learnt") > 0).cast("long"))).first()
    corpus, learnt, distinct = corpus or 0, learnt or 0, distinct or 0
    often = F.col("n") * FREQUENT >= corpus
    frequent = words.filter(often).select("key", "learnt").toArrow()  # FREQUENT rows at most
    known = spark.sparkContext.broadcast(Lookup(frequent["key"].to_numpy(), frequent["learnt"].to_numpy()))

    model = train(counts).checkpoint()
    rows = texts.select(
        "*", *[F.lit(0).cast(t).alias(c) for c, t in (("n_tokens", "long"), ("n_known", "long"), ("logs", "double"), ("score", "double"))],
        F.lit(None).cast("array<long>").alias("rare"), F.lit(None).cast("array<long>").alias("times"),
    )
    passes = _passes(model)
    for i, group in enumerate(passes):
        some = model.filter(F.col("first").isin(group)).select("sequences", "scores").collect()
        keys, logs = (np.frombuffer(b"".join(c), t) for c, t in zip(list(zip(*some)) or [(), ()], (np.uint64, np.float32)))
        sent = spark.sparkContext.broadcast(Lookup(keys, logs))
        rows = rows.mapInArrow(_scored(sent, known if i == 0 else None, last=i == len(passes) - 1), rows.schema)
        if i < len(passes) - 1:
            rows = rows.checkpoint()
    rows = rows.drop("text").withColumn("row", F.monotonically_increasing_id()).checkpoint()

    rare = rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", "w.rare", "w.times")
    rare = rare.join(words.filter(~often), F.col("rare") == F.col("key"))
    more = rare.groupBy(F.col("row").alias("of")).agg(
        F.sum(F.log10(F.col("learnt") + 0.5) * F.col("times")).alias("more_logs"),
        F.sum(F.when(F.col("learnt") > 0, F.col("times")).otherwise(0)).alias("more_known"),
    )
    space = math.log10(learnt + 0.5 * (distinct + 1))
    return rows.join(more, F.col("row") == F.col("of"), "left").select(
        "doc_id",
        "learn",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(learnt).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * space).alias("base_score"),
        "score",
    )


class Lookup:
    """The value of each key, found by a hash of it.

    Every key has one place in a table; those whose place another one took are
    in the next, smaller table. The tables are made where they are first used,
    so that only keys and values travel.
    """

    _FACTOR, _EMPTY = 0x9E3779B97F4A7C15, np.uint64(2**64 - 1)

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.rows, self.dtype, self.tables = (keys.view(np.uint64), values), values.dtype, None

    def _build(self) -> None:
        (keys, values), self.rows, self.tables = self.rows, None, []
        while len(keys):
            bits = len(keys).bit_length()
            factor, shift = np.uint64(self._FACTOR * (2 * len(self.tables) + 1) % 2**64), np.uint64(64 - bits)
            at = (keys * factor) >> shift
            held, own = np.full(1 << bits, self._EMPTY), np.zeros(1 << bits, self.dtype)
            held[at] = keys
            stays = held[at] == keys
            own[at[stays]] = values[stays]
            self.tables.append((factor, shift, held, own))
            keys, values = keys[~stays], values[~stays]

    def find(self, keys: np.ndarray, missing: int = 0) -> np.ndarray:
        """The value of each key, and ``missing`` for unknown ones."""
        if self.tables is None:
            self._build()
        result, places = np.full(len(keys), missing, self.dtype), np.arange(len(keys))
        for factor, shift, held, own in self.tables:
            at = (keys * factor) >> shift
            found = held[at]
            hit = found == keys
            result[places[hit]] = own[at[hit]]
            # Where nothing has the place, the key is in no later table either.
            later = ~hit & (found != self._EMPTY)
            places, keys = places[later], keys[later]
            if not len(places):
                break
        return result


def _starts(parts: list[np.ndarray]) -> np.ndarray:
    return np.cumsum([0, *map(len, parts[:-1])])


def _scored(sent, known, last: bool):
    """Adds what the sent part of the model gives each text, and with ``known`` what frequent words do."""

    def add_sequences(rows: dict[str, list], of: list[int], parts: list[np.ndarray]) -> None:
        totals = np.add.reduceat(sent.value.find(np.concatenate(parts)), _starts(parts), dtype=float)
        for row, total in zip(of, totals.tolist()):
            rows["score"][row] += total

    def add_words(rows: dict[str, list], of: list[int], words: list[np.ndarray], times: list[np.ndarray]) -> None:
        ids, n, starts = np.concatenate(words), np.concatenate(times), _starts(words)
        learnt = known.value.find(ids.view(np.uint64), missing=-1)
        rare = learnt < 0
        logs = np.add.reduceat(np.where(rare, 0, np.log10(np.maximum(learnt, 0) + 0.5) * n), starts)
        sums = [np.add.reduceat(c, starts).tolist() for c in (n, np.where(learnt > 0, n, 0))]
        for row, start, end, log, n_tokens, n_known in zip(of, starts, [*starts[1:], len(ids)], logs.tolist(), *sums):
            rows["n_tokens"][row], rows["n_known"][row], rows["logs"][row] = n_tokens, n_known, log
            own = start + np.flatnonzero(rare[start:end])
            rows["rare"][row], rows["times"][row] = ids[own], n[own]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            parts, size, words, n_words = [], 0, [], 0
            for i, text in enumerate(rows["text"]):
                found = tokens(text)
                for own in sequences(found):
                    parts.append((i, own))
                    size += len(own)
                    if size >= _TOGETHER:
                        add_sequences(rows, *zip(*parts))
                        parts, size = [], 0
                if known:
                    times = Counter(found)
                    words.append((i, word_ids(list(times)), np.fromiter(times.values(), np.int64, len(times))))
                    n_words += len(times)
                    if n_words >= _TOGETHER:
                        add_words(rows, *zip(*words))
                        words, n_words = [], 0
                if last:
                    rows["text"][i] = ""
            if parts:
                add_sequences(rows, *zip(*parts))
            if words:
                add_words(rows, *zip(*words))
            yield pa.RecordBatch.from_pydict(rows, schema=batch.schema)

    return add


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of ``documents`` from a model that a fifth of them, by checksum of the id, is held out from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    found = score(load(spark, tables_dir, "documents").withColumn("learn", ~held_out), "learn")
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), *found.columns[2:])
