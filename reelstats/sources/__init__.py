"""Sources and sinks: lake tables, delimited text and raw delivery lines."""
from reelstats.sources.lines import (
    parse_delimited,
    parse_movie_lines,
    parse_rating_fields,
    parse_rating_lines,
    rating_line_status,
    read_delimited,
    strip_line,
)
from reelstats.sources.tables import read_table, row_count_frame, write_table

__all__ = [
    "parse_delimited",
    "parse_movie_lines",
    "parse_rating_fields",
    "parse_rating_lines",
    "rating_line_status",
    "read_delimited",
    "read_table",
    "row_count_frame",
    "strip_line",
    "write_table",
]
