"""Delimited text files of any schema, and tables that stay where they are."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from reelstats import jobs
from reelstats.session import lake_dir
from reelstats.sources import read_delimited


def test_a_file_of_another_schema(spark, tmp_path):
    lines = ["7|Café|2.5|2001-02-03|extra", "x7||a.b|2001-02-31", "", "-1|short", " 8|a.b|1e1|2001-1-1\r"]
    (tmp_path / "shops.txt").write_bytes("\n".join(lines).encode("latin-1"))
    schema = spark.createDataFrame([], "id long, name string, price double, since date").schema
    found = read_delimited(spark, str(tmp_path), schema, separator="|", charset="ISO-8859-1")
    assert [tuple(r) for r in found.collect()] == [
        (7, "Café", 2.5, date(2001, 2, 3)), (None, None, None, None), (-1, "short", None, None), (None, "a.b", 10.0, date(2001, 1, 1)),
    ]


def test_a_second_run_replaces_the_table(spark, sf_dir):
    for job, name in ((jobs.clean_movies, "clean_movies"), (jobs.movie_statistics, "movies_statistics"), (jobs.user_top_movies, "users_top_three_movies")):
        runs = [(job(spark, sf_dir).count(), sorted(Path(lake_dir(spark, sf_dir, name).removeprefix("file:")).glob("*/part-*"))) for _ in range(2)]
        (n, first), (again, second) = runs
        assert n == again > 0 and second
        assert not {p.name for p in first} & {p.name for p in second}
        assert {p.parent for p in first} == {p.parent for p in second}
