"""Command-line entry points for the lake jobs.

    python -m reelstats.cli lake-refresh --movie-lines PATH --rating-lines PATH --lake PATH [--text-files]
    python -m reelstats.cli clean-movies --lines PATH --output PATH [--text-files]
    python -m reelstats.cli clean-ratings --lines PATH --output PATH [--text-files]
    python -m reelstats.cli movie-statistics --tables PATH --output PATH
    python -m reelstats.cli user-top-movies --tables PATH --output PATH

Each command runs in one Spark application, stops at the first failure and
exits with status 1, so a scheduler does not carry on over stale tables.
"""

from __future__ import annotations

import argparse
import logging
import sys

from reelstats.plans.lake import clean_movies, clean_ratings, publish_movie_statistics, refresh_lake
from reelstats.plans.movies import user_top_movies
from reelstats.session import build_session, load
from reelstats.sources import read_lines, write_table

log = logging.getLogger("reelstats")

CLEANING = {"clean-movies": clean_movies, "clean-ratings": clean_ratings}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelstats")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("lake-refresh", help="rebuild the cleaned and published lake tables")
    refresh.add_argument("--movie-lines", required=True)
    refresh.add_argument("--rating-lines", required=True)
    refresh.add_argument("--lake", required=True)
    refresh.add_argument("--text-files", action="store_true", help="the lines are delimited text files, not Parquet tables")
    for name, clean in CLEANING.items():
        cleaning = sub.add_parser(name, help=clean.__doc__)
        cleaning.add_argument("--lines", required=True)
        cleaning.add_argument("--text-files", action="store_true", help="the lines are delimited text files, not a Parquet table")
        cleaning.add_argument("--output", required=True, help="table to write, replacing any earlier copy")
    for name, text in (("movie-statistics", "per-movie statistics"), ("user-top-movies", "each user's three best-rated movies")):
        publish = sub.add_parser(name, help=f"publish {text} from a tables folder")
        publish.add_argument("--tables", required=True)
        publish.add_argument("--output", required=True, help="table to write, replacing any earlier copy")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session("reelstats-" + args.command)
    try:
        if args.command == "lake-refresh":
            counts = refresh_lake(spark, args.movie_lines, args.rating_lines, args.lake, args.text_files)
            for name, n in counts.items():
                log.info("%s: %d rows written", name, n)
        elif args.command in CLEANING:
            CLEANING[args.command](read_lines(spark, args.lines) if args.text_files else spark.read.parquet(args.lines), args.output)
        else:
            movies, ratings = load(spark, args.tables, "movies"), load(spark, args.tables, "ratings")
            if args.command == "movie-statistics":
                publish_movie_statistics(movies, ratings, args.output)
            else:
                write_table(user_top_movies(movies, ratings), args.output)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
