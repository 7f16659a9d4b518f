"""Line parsing edge cases and the lake jobs: refresh, reruns, failures, exports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from reelstats.schemas import MOVIE_LINES_SCHEMA, RATING_LINES_SCHEMA
from reelstats.sources.lines import parse_movie_lines, parse_rating_lines
from reelstats.sources.tables import write_table

ARRIVAL = dt.datetime(2003, 3, 1, 12, 0)


def movie_lines(spark, raw: list[bytes]):
    rows = [("m.dat", ARRIVAL, i + 1, bytearray(b)) for i, b in enumerate(raw)]
    return spark.createDataFrame(rows, MOVIE_LINES_SCHEMA)


def rating_lines(spark, raw: list[str], name: str = "r.dat"):
    rows = [(name, ARRIVAL, i + 1, t) for i, t in enumerate(raw)]
    return spark.createDataFrame(rows, RATING_LINES_SCHEMA)


def test_movie_line_edge_cases(spark):
    raw = [
        b"2::Caf\xe9::x",
        b"3::short",
        b"4::a::b::extra",
        b"6::::x",
        b"zz::bad::x",
        b"4.5::f::x",
        b"3000000000::big::x",
        b"",
        b"   \t",
        b'7::"Q" tail::x',
        b"11::t:::x",
        b"12::tab\there::y\r",
        b" 13::space::z",
        b"-5::neg::w",
    ]
    rows = [tuple(r) for r in parse_movie_lines(movie_lines(spark, raw)).collect()]
    assert rows == [
        (2, "Café", "x"),
        (3, "short", None),
        (4, "a", "b"),
        (6, None, "x"),
        (None, "bad", "x"),
        (None, "f", "x"),
        (None, "big", "x"),
        (7, '"Q" tail', "x"),
        (11, "t", ":x"),
        (12, "tab\there", "y"),
        (None, "space", "z"),
        (-5, "neg", "w"),
    ]


def test_rating_line_edge_cases(spark):
    # Made-up feed lines with the usual kinds of damage.
    raw = [
        "\ufeff1::2::3::972801000",
        "1::2::3::972801000\r",
        "1::2::3::972801000\r\r",
        "UserID::MovieID::Rating::Timestamp",
        "user123::2::3::4",
        "1::2::4.5::4",
        "1::2::NaN::4",
        "1::2::-1::4",
        "1:: 2::3::4",
        "1::2::3::",
        "1::2::3",
        "1::2::3::4::5",
        "1::2::3::4###########",
        "",
        " ",
        "1::2::3::1047181653000",
    ]
    df = parse_rating_lines(rating_lines(spark, raw)).select(
        "UserID", "MovieID", "Rating", F.unix_seconds("Timestamp").alias("epoch")
    )
    assert [tuple(r) for r in df.collect()] == [
        (1, 2, 3, 972801000),
        (1, 2, 3, 972801000),
        (1, 2, 3, None),
        (None, None, None, None),
        (None, 2, 3, 4),
        (1, 2, None, 4),
        (1, 2, None, 4),
        (1, 2, -1, 4),
        (1, None, 3, 4),
        (1, 2, 3, None),
        (1, 2, 3, None),
        (1, 2, 3, 4),
        (1, 2, 3, None),
        (1, 2, 3, 1047181653000),
    ]


#: Made-up deliveries with everything that must not end or change a line.
RAW_FILES = {
    "movies": {"a.dat": b'1::"Quoted, (1999)::Drama\r\n\n 2::Caf\xe9\rBar\t::x::\n', "b.dat": b"3::No end (2001)::Crime", "c.dat": b""},
    "ratings": {"r.dat": "\ufeff7::1::5::1\n7::1::5::1\n\r\n".encode() + b"".join(b"8::%d::4::9\n" % i for i in range(500))},
}


def _write_raw_files(root):
    for feed, files in RAW_FILES.items():
        (root / feed).mkdir()
        for name, content in files.items():
            (root / feed / name).write_bytes(content)
    return str(root / "movies"), str(root / "ratings")


def _stage_raw(spark, root):
    movies = movie_lines(spark, [b"1::A (1999)::Drama", b"2::B (2000)::Comedy", b"2::B (2000)::Comedy", b"x::C::D"])
    ratings = rating_lines(spark, ["7::1::5::972801000", "7::2::4::972801001", "8::3::2::972801002", "", "8::1::1::5"])
    write_table(movies, f"{root}/movie_lines.parquet")
    write_table(ratings, f"{root}/rating_lines.parquet")


def test_command_line_exits_non_zero_on_missing_input(spark, tmp_path):
    import subprocess
    import sys
    from pathlib import Path

    root = str(tmp_path)
    _stage_raw(spark, root)
    repo = str(Path(__file__).resolve().parents[1])
    base = [sys.executable, "-m", "reelstats.cli", "lake-refresh", "--lake", f"{root}/lake"]
    ok = subprocess.run(
        base + ["--movie-lines", f"{root}/movie_lines.parquet", "--rating-lines", f"{root}/rating_lines.parquet"],
        cwd=repo, capture_output=True, timeout=600,
    )
    assert ok.returncode == 0
    before = sorted(os.listdir(f"{root}/lake/transformed/movies_statistics.parquet"))
    failed = subprocess.run(
        base + ["--movie-lines", f"{root}/movie_lines.parquet", "--rating-lines", f"{root}/missing.parquet"],
        cwd=repo, capture_output=True, timeout=600,
    )
    assert failed.returncode == 1
    assert sorted(os.listdir(f"{root}/lake/transformed/movies_statistics.parquet")) == before
