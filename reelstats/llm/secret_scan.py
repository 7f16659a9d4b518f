"""Credentials in texts: known forms by pattern, others because their characters follow one another at random.

Two Markov models of characters, one of random strings and one of ordinary
identifiers, say how likely each character is after the one before. A string
that the first finds far more likely than the second is taken for a key or a
token. Both learn from labelled strings; everything runs on Spark's built-in
functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.text import or_empty
from reelstats.session import load


class Form(NamedTuple):
    """A known form of secret: group ``group`` of a match has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


FORMS = (
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Form("access", "AKIA[A-Z0-9]+", 0, 16),
    Form("hex", "[0-9a-f]{32,}", 0, 32),
)
#: Strings that the models judge, and the kind of span they give.
RANDOM = Form("random", "[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20)
#: A string counts as random from this log-likelihood ratio on, in natural units a character.
MIN_LOG_RATIO = 2.0
#: Ordinary strings are learnt from so many different documents at most.
SAMPLE_DOCUMENTS = 200

# Characters from "+" to "z" are numbered from 1; 0 stands before the first one.
_BASE, _CODES = ord("+") - 1, ord("z") - ord("+") + 2
_CHUNK = 500
_SPAN = "struct<start:int,end:int,value:string>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, form: Form) -> Column:
    """Start, end and value of all matches from left to right, in code points.

    The text between matches gives their places. Sums run over chunks of
    matches, so that a text full of them takes time in proportion.
    """
    whole = F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(form.pattern), F.lit(form.group)) if form.group else whole
    parts = F.arrays_zip(F.split(text, form.pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def add_chunk(chunks: Column, some: Column) -> Column:
        at = F.when(F.size(chunks) > 0, F.element_at(chunks, -1)["at"]).otherwise(0)
        first = F.struct(at.alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
        return F.concat(chunks, F.array(F.aggregate(some, first, add)))

    def spans(parts: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(_CHUNK)), lambda i: F.slice(parts, i, _CHUNK))
        none = F.array().cast(f"array<struct<at:int,spans:array<{_SPAN}>>>")
        return F.flatten(F.transform(F.aggregate(chunks, none, add_chunk), lambda chunk: chunk["spans"]))

    long_enough = F.filter(_let(parts, spans), lambda span: F.length(span["value"]) >= form.least)
    return F.when(text.rlike(form.pattern), long_enough).otherwise(F.array().cast(f"array<{_SPAN}>"))


def labelled_strings(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``string`` and ``is_random``: words of some documents, written as identifiers are, and random strings.

    The documents are ``documents`` different texts, the same ones at every
    run; what a known form of secret covers in them is left out. Each word
    also gives a long number, which is ordinary, and a digest in hexadecimal
    and in base 64, which are random.
    """
    texts = docs.select(or_empty("text").alias("text")).withColumn("hash", F.xxhash64("text"))
    chosen = texts.select("hash").distinct().orderBy("hash").limit(documents)
    text = F.col("text")
    for form in FORMS:
        text = F.regexp_replace(text, form.pattern, " ")
    some = texts.join(F.broadcast(chosen), "hash", "left_semi").dropDuplicates(["hash"])
    ordinary = some.select(F.explode(F.regexp_extract_all(text, F.lit("[A-Za-z0-9+/_-]{6,}"), F.lit(0))).alias("string"))
    word, name = F.col("string"), F.initcap("string")
    written = [word, F.upper(word), F.concat(name, name), *(F.concat(word, F.lit(mark), word) for mark in "_-/")]
    number = F.abs(F.xxhash64(word)).cast("string")
    rules = [F.lit(6 * mark) for mark in "_-/"]
    digest = F.sha2(word, 256)
    random = [digest, *(F.translate(F.base64(F.unhex(digest)), *marks) for marks in (("=", ""), ("+/=", "-_")))]
    labelled = [(s, False) for s in (*written, *rules, number)] + [(s, True) for s in random]
    return ordinary.select(F.inline(F.array(*[F.struct(s.alias("string"), F.lit(r).alias("is_random")) for s, r in labelled])))


def _codes(string: Column) -> Column:
    return F.transform(F.split(string, ""), lambda c: F.ascii(c) - _BASE)


def train(strings: DataFrame) -> list[float]:
    """The log-likelihood ratio of each character after each other one, random against ordinary.

    ``strings`` has the columns ``string`` and ``is_random``. Both models add
    half an occurrence to each pair of characters, so without any strings all
    ratios are 0. Strings with characters outside of "+" to "z" are left out.
    """
    known = strings.filter(F.col("string").rlike("^[+-z]+$")).select("is_random", _codes(F.col("string")).alias("codes"))
    pairs = F.arrays_zip(F.concat(F.array(F.lit(0)), "codes").alias("before"), F.col("codes").alias("code"))
    each = known.select("is_random", F.explode(pairs).alias("pair")).filter("pair.code is not null")
    counted = each.groupBy("is_random", "pair.before", "pair.code").count().collect()  # at most two for each pair of characters
    counts = {(r["is_random"], r["before"], r["code"]): r["count"] for r in counted}
    totals: dict[tuple[bool, int], int] = {}
    for (is_random, before, _), n in counts.items():
        totals[is_random, before] = totals.get((is_random, before), 0) + n

    def log_chance(is_random: bool, before: int, code: int) -> float:
        return math.log((counts.get((is_random, before, code), 0) + 0.5) / (totals.get((is_random, before), 0) + 0.5 * _CODES))

    return [log_chance(True, b, c) - log_chance(False, b, c) for b in range(_CODES) for c in range(_CODES)]


def log_ratio(string: Column, model: list[float]) -> Column:
    """How much likelier a character of ``string`` is in a random string than in an identifier: the mean natural logarithm."""
    table = F.split(F.lit(",".join(map(repr, model))), ",").cast("array<double>")
    first = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("sum"))

    def add(done: Column, code: Column) -> Column:
        return F.struct(code.alias("before"), (done["sum"] + table[done["before"] * _CODES + code]).alias("sum"))

    bare = F.regexp_replace(string, "=+$", "")
    return F.aggregate(_codes(bare), first, add)["sum"] / F.length(bare)


def find_secrets(docs: DataFrame, model: list[float]) -> DataFrame:
    """``doc_id`` and ``secrets`` for every row of ``docs``.

    ``secrets`` holds ``start``, ``rank``, ``end`` (exclusive) and ``kind`` of
    each span, in code points and in this order. Spans of known forms may
    overlap each other; a random string counts only beside them. A NULL text
    is an empty one; repeated rows come out repeated.
    """

    def of_kind(spans: Column, rank: int, kind: str) -> Column:
        fields = {"start": lambda s: s["start"], "rank": lambda s: F.lit(rank), "end": lambda s: s["end"], "kind": lambda s: F.lit(kind)}
        return F.transform(spans, lambda s: F.struct(*[value(s).alias(name) for name, value in fields.items()]))

    text = or_empty("text")
    known = F.concat(*[of_kind(_matches(text, form), rank, form.kind) for rank, form in enumerate(FORMS)])

    def with_random(known: Column) -> Column:
        def is_new(span: Column) -> Column:
            apart = ~F.exists(known, lambda k: (k["start"] < span["end"]) & (k["end"] > span["start"]))
            return apart & (log_ratio(span["value"], model) >= MIN_LOG_RATIO)

        return F.concat(known, of_kind(F.filter(_matches(text, RANDOM), is_new), len(FORMS), RANDOM.kind))

    return docs.select("doc_id", F.array_sort(_let(known, with_random)).alias("secrets"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every row of ``documents``: counts by known form, a digest of those spans, and all spans."""
    docs = load(spark, tables_dir, "documents")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(docs, train(labelled_strings(docs)))
    ranks = F.transform("secrets", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{form.kind}") for rank, form in enumerate(FORMS)]
    base = F.filter("secrets", lambda s: s["rank"] < len(FORMS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
