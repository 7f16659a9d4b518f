"""Hard negatives against scoring every two rows, on made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from reelstats.llm import hard_negatives

SCHEMA = "id long, label int, vector array<double>"


def expected(rows: list[tuple], positives: int = 5, negatives: int = 3) -> set[tuple]:
    good: dict = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            good[i] = min(good.get(i, (math.inf,)), (label, [math.floor(256 * x) for x in vector]))
    found = set()
    for anchor, (label, vector) in good.items():
        if anchor % 10 == 0:
            scores = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in good.items() if i != anchor}
            order = sorted(scores, key=lambda i: (-scores[i], i))
            for p in [i for i in order if good[i][0] == label][:positives]:
                fit = [i for i in order if good[i][0] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
                found |= {(anchor, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(fit[:negatives], 1)}
    return found


def made_up_rows() -> list[tuple]:
    rng = random.Random(11)
    rows = [(i, rng.randrange(4), [rng.gauss(0.2, 1) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, i % 3, [1.0, 0.5, 0.0, 0.0, 0.0, 0.0]) for i in range(90)]  # equal vectors
    rows += [(400, None, [1.0] * 6), (410, 1, None), (420, 1, [1.0, None]), (430, 1, [math.nan] * 6), (440, 1, [math.inf] * 6), (None, 1, [1.0] * 6)]
    return rows + [(450, 1, []), (460, 2, [2.0, 1.0]), rows[10], (20, 0, [0.0] * 6)]  # short vectors, a repeated row and a repeated id


@pytest.mark.parametrize("leaf", [hard_negatives._LEAF, 4])
def test_negatives_equal_scoring_all_rows(spark, monkeypatch, leaf):
    monkeypatch.setattr(hard_negatives, "_LEAF", leaf)
    monkeypatch.setattr(hard_negatives, "_LEAST_ROWS", 100)
    rows = made_up_rows()
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0).collect()
    assert len(found) == len(expected(rows)) > 100
    assert {tuple(r) for r in found} == expected(rows)


def test_scores_beyond_exact_floating_point(spark):
    rows = [(i, i % 2, [float(2**20 + i), 2.0**21]) for i in range(0, 60, 3)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0, score_range=(50, 100)).collect()
    assert found and all(r["negative_score"] == sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(dict((i, v) for i, _, v in rows)[r["anchor"]], dict((i, v) for i, _, v in rows)[r["negative"]])) for r in found)


def test_no_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).collect() == []
