"""Language identification with a small convolutional network over bytes.

Texts are read as windows of a fixed number of bytes. Each byte has a learnt
vector, filters of several widths slide over the window, the largest response
of each filter is kept, and a softmax over the languages follows. The network
is trained here, in numpy, on a bounded sample of labelled documents; its
weights are a few kilobytes that travel with the task. Every window of a text
counts in its prediction.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.text import or_empty
from reelstats.operators.ranking import free_column_name
from reelstats.session import load

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
VECTOR = 8
#: About so many documents of each language are learnt from, with up to so many windows of each.
DOCUMENTS_PER_LANGUAGE = 1500
WINDOWS_PER_DOCUMENT = 4
UNKNOWN = "und"
_BATCH = 16


def windows(text: bytes) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` bytes, the last one filled up with zeros."""
    rows = max(-(-len(text) // WINDOW), 1)
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), dtype=np.uint8).reshape(rows, WINDOW)


class ByteNetwork:
    """Byte vectors, filters of several widths, max pooling and a softmax."""

    def __init__(self, languages: Sequence[str], seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.languages = list(languages)
        n = FILTERS * len(WIDTHS)

        def drawn(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        # All filters span the largest width; those of a smaller one are zero beyond it.
        self.used = np.repeat(np.arange(max(WIDTHS) * VECTOR)[:, None] < np.array(WIDTHS) * VECTOR, FILTERS, axis=1)
        self.weights = {
            "bytes": drawn(256, VECTOR) * 8,
            "filters": drawn(max(WIDTHS) * VECTOR, n) * self.used,
            "bias": np.zeros(n, np.float32),
            "out": drawn(n, len(self.languages)),
            "out_bias": np.zeros(len(self.languages), np.float32),
        }

    def _responses(self, x: np.ndarray) -> np.ndarray:
        """What each filter makes of each place in rows of bytes."""
        vectors, places = self.weights["bytes"][x], WINDOW - max(WIDTHS) + 1
        spans = np.concatenate([vectors[:, i : places + i] for i in range(max(WIDTHS))], axis=2)
        return (spans.reshape(len(x) * places, -1) @ self.weights["filters"]).reshape(len(x), places, -1)

    def _odds(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights["out"] + self.weights["out_bias"]
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        responses = self._responses(x)
        features = np.maximum(responses.max(axis=1) + self.weights["bias"], 0)
        off = self._odds(features)
        off[np.arange(len(y)), y] -= 1
        off /= len(y)
        back = (off @ self.weights["out"].T) * (features > 0)
        # Only the window's strongest place of each filter takes part.
        seen = x[np.arange(len(x))[:, None, None], responses.argmax(axis=1)[:, :, None] + np.arange(max(WIDTHS))]
        spans = self.weights["bytes"][seen].reshape(*back.shape, -1)
        to_bytes = np.zeros_like(self.weights["bytes"])
        np.add.at(to_bytes, seen, (back[:, :, None] * self.weights["filters"].T).reshape(*seen.shape, VECTOR))
        return {
            "bytes": to_bytes,
            "filters": np.einsum("bf,bfd->df", back, spans) * self.used,
            "bias": back.sum(axis=0),
            "out": features.T @ off,
            "out_bias": off.sum(axis=0),
        }

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 600, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
        """Train with Adam on batches drawn evenly from the languages."""
        rng = np.random.default_rng(seed)
        of = [np.flatnonzero(y == k) for k in range(len(self.languages))]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            batch = rng.choice(len(of), 128)
            chosen = np.array([rng.choice(of[k]) for k in batch])
            for k, g in self._gradients(x[chosen], y[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                pace = rate * (1 - step / (steps + 1))
                self.weights[k] -= pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        """Mean probabilities of each text's windows."""
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        pending, owners, held = [], [], 0

        def settle() -> None:
            strongest = np.maximum.reduce(self._responses(np.concatenate(pending)), axis=1)
            odds, own = self._odds(np.maximum(strongest + self.weights["bias"], 0)), np.concatenate(owners)
            np.add.at(total, own, odds)
            np.add.at(count, own, 1)

        for i, text in enumerate(texts):
            rows = windows(text)
            for start in range(0, len(rows), _BATCH):
                pending.append(rows[start : start + _BATCH])
                owners.append(np.full(len(pending[-1]), i))
                held += len(pending[-1])
                if held >= _BATCH:
                    settle()
                    pending, owners, held = [], [], 0
        if held:
            settle()
        return total / np.maximum(count, 1)[:, None]


def _bytes(text: Column | str) -> Column:
    return or_empty(text).cast("binary")


def train(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> ByteNetwork | None:
    """A network for the languages of ``labelled`` (``doc_id``, ``text``, ``lang``); None without any."""
    known = labelled.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(per_language / n)).otherwise(share)
    drawn = known.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share * 1_000_000)
    spread = F.transform(
        F.sequence(F.lit(0), F.lit(WINDOWS_PER_DOCUMENT - 1)),
        lambda i: F.substring("raw", (i * F.octet_length("raw") / WINDOWS_PER_DOCUMENT).cast("int") + 1, F.lit(WINDOW)),
    )
    sample = drawn.select("lang", _bytes("text").alias("raw")).select("lang", spread.alias("parts")).collect()
    sample.sort(key=lambda r: (r["lang"], [bytes(p) for p in r["parts"]]))
    pairs = [(windows(bytes(p).lower())[0], languages.index(r["lang"])) for r in sample for p in r["parts"] if len(p) >= 16]
    if not pairs or len({k for _, k in pairs}) < len(languages):
        pairs += [(windows(b"")[0], k) for k in range(len(languages))]
    x, y = (np.array(c) for c in zip(*pairs))
    return ByteNetwork(languages).fit(x, y)


def has_letter(text: str) -> Column:
    """Whether the text has a letter of any script; NULL has none."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def in_languages(docs: DataFrame, network: ByteNetwork | None, languages: Collection[str] | None = None) -> DataFrame:
    """The rows of ``docs`` mostly written in ``languages``, all known ones by default, with ``lang`` filled in.

    The windows of a text are judged each, so one in several of the languages
    stays. Texts without a letter go. A missing ``lang`` becomes the most
    likely language; without a network all texts with a letter stay as they are.
    """
    if network is None:
        return docs.filter(has_letter("text"))
    wanted = [k for k, language in enumerate(network.languages) if languages is None or language in languages]

    @F.pandas_udf("lang string, share double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            odds = network.predict([t.lower() for t in texts])
            yield pd.DataFrame({"lang": [network.languages[k] for k in odds.argmax(axis=1)], "share": odds[:, wanted].sum(axis=1)})

    found = free_column_name(docs, "_found")
    rows = docs.filter(has_letter("text")).withColumn(found, judge(_bytes("text"))).filter(F.col(f"{found}.share") >= 0.5)
    return rows.select(*[F.coalesce("lang", f"{found}.lang").alias("lang") if name == "lang" else name for name in docs.columns])


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability from 0 to 1.

    Texts that are NULL or have no letter are ``und`` with score 0, as are all
    without a network. Only ``text`` is read; columns of ``docs`` that have the
    new names are replaced.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            odds = network.predict([t.lower() for t in texts])
            best = odds.argmax(axis=1)
            yield pd.DataFrame({"lang": [network.languages[k] for k in best], "score": odds.max(axis=1).clip(0, 1)})

    kept = docs.drop("lang_pred", "score")
    if network is None:
        return kept.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    found = kept.withColumn("_found", predict(_bytes("text")))
    written = has_letter("text")
    return found.select(
        *kept.columns,
        F.when(written, F.col("_found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(written, F.col("_found.score")).otherwise(0.0).alias("score"),
    )


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A quarter of all documents, by checksum of the id, from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every row of ``documents``."""
    docs = load(spark, tables_dir, "documents")
    network = train(docs.filter(~held_out()))
    return identify(docs.select("doc_id", "text"), network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
