"""Words one edit apart against the comparison of every two words, on made-up words."""

from __future__ import annotations

import random

import pytest

from reelstats.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words: dict[str, int], ratio: int = 5) -> dict[str, tuple]:
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    first = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in first.items() if words[v] >= ratio * words[w]}

    def root(word: str) -> str:
        while word in form:
            word = form[word]
        return word

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def made_up_words() -> dict[str, int]:
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(400)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "ab" * 40, "ab" * 40 + "a", "日本語日本語", "日本語日本誤"}
    return {w: rng.choice([5, 5, 6, 30, 200, 2000, 9000]) for w in sorted(words)}


@pytest.mark.parametrize("block", [spelling._BLOCK, 7])
def test_variants_equal_comparing_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "_BLOCK", block)  # the small one splits every group of words
    monkeypatch.setattr(spelling, "_TILE", 16)
    words = made_up_words()
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = spelling.spelling_variants(table).collect()
    assert len(found) == len(words)
    assert {r[0]: tuple(r)[1:] for r in found} == expected(words)


def test_words_of_texts(spark):
    texts = [None, "", "123 !!", "Straße straSSE, ÀÉxyzw o'clock" + " COLOUR" * 5, "colour", "colour x " * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = spelling.word_runs(docs)
    assert [r["run"] for r in runs.filter("doc_id = 3").collect()][:5] == ["straße", "strasse", "ÀÉxyzw", "o", "clock"]
    assert {tuple(r) for r in spelling.word_counts(runs).collect()} == {("colour", 8)}
    assert {r["word"] for r in spelling.word_counts(runs, 6, 1).collect()} == {"straße", "strasse", "ÀÉxyzw", "colour"}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
