"""Similar sets and film candidates against comparing every two."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from reelstats.operators.setjoin import similar_sets
from reelstats.plans.same_film import same_film_candidates
from reelstats.session import load


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 0.0


@pytest.mark.parametrize("threshold", [0.2, 0.6, 0.8, 1.0])
def test_similar_sets_equal_comparing_all(spark, threshold):
    rng = random.Random(6)
    sets = [set(rng.sample("abcdefghijkl", rng.randint(0, 9))) for _ in range(90)] + [set("abc")] * 3 + [{"own"}]
    table = spark.createDataFrame([(i, i % 2, sorted(s)) for i, s in enumerate(sets)], "id long, side int, elements array<string>")
    for within in (None, "side"):
        pairs = [(a, b) for a, b in combinations(range(len(sets)), 2) if within is None or a % 2 == b % 2]
        expected = {(a, b): jaccard(sets[a], sets[b]) for a, b in pairs if jaccard(sets[a], sets[b]) >= threshold}
        found = similar_sets(table, threshold, within).collect()
        assert len(found) == len(expected)
        assert {(r["a"], r["b"]): r["similarity"] for r in found} == pytest.approx(expected)


def expected_pairs(titles: list[tuple]) -> set[tuple]:
    known = set()
    for movie, title in titles:
        text = re.sub(r"\s+", " ", (title or "").lower()).strip()
        year = re.search(r"\(([0-9]{4})\)\Z", text)
        text = text[: year.start()].strip() if year else text
        if text and movie is not None:
            known.add((movie, title, year and year[1], frozenset(text[i : i + 3] for i in range(max(1, len(text) - 2)))))
    best: dict = {}
    for a in known:
        for b in known:
            if a[0] < b[0] and a[2] == b[2] and (share := jaccard(a[3], b[3])) >= 0.6:
                best[a[0], b[0]] = min(best.get((a[0], b[0]), (0,)), (-share, a[1], b[1]))
    return {(*pair, a, b, -less) for pair, (less, a, b) in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_candidates_equal_comparing_all_titles(spark, data_root, folder):
    movies = load(spark, str(data_root / folder), "movies")
    expected = expected_pairs([tuple(r) for r in movies.select("MovieId", "Title").collect()])
    assert expected
    assert {tuple(r) for r in same_film_candidates(movies).collect()} == expected


def test_titles_are_evened_out(spark):
    titles = [
        (1, "The  Café\t(1999) "), (2, "the café (1999)"), (3, "The Cafe (1999)"), (4, "The Café (1998)"), (5, "Up"), (6, " UP "),
        (7, "(1999)"), (8, " (1999)"), (9, None), (1, "THE CAFÉ (1999)"), (2, "the café (1999)"), (10, "The Café"), (None, "Up"),
    ]
    found = same_film_candidates(spark.createDataFrame([(*t, None) for t in titles], "MovieId long, Title string, Genres string"))
    assert {tuple(r) for r in found.collect()} == expected_pairs(titles)
    assert (5, 6, "Up", " UP ", 1.0) in expected_pairs(titles)
