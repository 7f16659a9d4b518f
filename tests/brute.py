"""Plain-Python restatements of the parsing rules, used as brute-force
answers on small inputs."""

from __future__ import annotations

import datetime as dt
import re

# Characters str.isspace() treats as white space.
WHITESPACE = {c for c in map(chr, range(0x3001)) if c.isspace()}

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)


def strip_line(text: str) -> str:
    if text.startswith("\ufeff"):
        text = text[1:]
    if text.endswith("\r"):
        text = text[:-1]
    return text


def is_blank(text: str) -> bool:
    return all(c in WHITESPACE for c in text)


def strict_int(field: str | None, bounds: tuple[int, int]) -> int | None:
    if field is None or not re.fullmatch(r"-?[0-9]+", field):
        return None
    value = int(field)
    return value if bounds[0] <= value <= bounds[1] else None


def fields(text: str, n: int) -> list[str | None]:
    parts = text.split("::")
    out = []
    for i in range(n):
        f = parts[i] if i < len(parts) else None
        out.append(None if f == "" else f)
    return out


def parse_movie_line(raw: bytes) -> tuple | None:
    text = strip_line(raw.decode("latin-1"))
    if is_blank(text):
        return None
    movie_id, title, genres = fields(text, 3)
    return (strict_int(movie_id, INT32), title, genres)


def parse_rating_line(text: str) -> tuple | None:
    text = strip_line(text)
    if is_blank(text):
        return None
    user, movie, rating, epoch = fields(text, 4)
    return (strict_int(user, INT32), strict_int(movie, INT32), strict_int(rating, INT32), strict_int(epoch, INT64))


def epoch_instant(epoch: int | None) -> dt.datetime | None:
    if epoch is None:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=epoch)


def line_is_ok(text: str) -> bool:
    parts = strip_line(text).split("::")
    if len(parts) != 4:
        return False
    bounds = [INT32, INT32, INT32, INT64]
    return all(strict_int(p, b) is not None for p, b in zip(parts, bounds))
