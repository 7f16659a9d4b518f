"""Column expressions shared by the jobs: epoch conversions, year parsing,
strict integer parsing and exact rounding.

Every function returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and never depends on the session time
zone unless the name says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space, as a Java regex
# character class: \t \n \v \f \r, the separators \x1c-\x1f, space, NEL,
# no-break space and the Unicode space separators.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Largest epoch (in seconds) whose microsecond count fits in 64 bits, and the largest whose day number fits in 32.
_MAX_EPOCH_SECONDS = 9_223_372_036_854
_MAX_DATE_SECONDS = (2**31 - 1) * 86400

_INT_TEXT = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(epoch: Column | str) -> Column:
    """Epoch seconds to the exact UTC instant (``TIMESTAMP``).

    ``timestamp_seconds`` is exact in every time zone; an epoch too large
    to represent becomes NULL instead of failing the whole job.
    """
    e = _col(epoch).cast("long")
    return F.when(e.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(e))


def _floor_div(e: Column, unit: int) -> Column:
    return (e - F.pmod(e, F.lit(unit))) / F.lit(unit)


def epoch_to_date(epoch: Column | str) -> Column:
    """Epoch seconds to the UTC calendar day, by floor division by 86400.

    NULL for an epoch beyond the days that a date can hold.
    """
    e = _col(epoch).cast("long")
    e = F.when(e.between(-_MAX_DATE_SECONDS, _MAX_DATE_SECONDS), e)
    return F.date_from_unix_date(_floor_div(e, 86400).cast("int"))


def epoch_to_month(epoch: Column | str) -> Column:
    """First day of the UTC calendar month containing the epoch seconds."""
    return F.trunc(epoch_to_date(epoch), "month")


def epoch_to_year(epoch: Column | str) -> Column:
    """UTC calendar year of the epoch seconds."""
    return F.year(epoch_to_date(epoch))


def epoch_to_hour_of_day(epoch: Column | str) -> Column:
    """UTC hour of day, 0 to 23, of the epoch seconds."""
    e = _col(epoch).cast("long")
    return (F.pmod(e, F.lit(86400)) / F.lit(3600)).cast("int")


def epoch_to_hour_start(epoch: Column | str) -> Column:
    """Start of the UTC hour containing the epoch seconds, as a timestamp."""
    e = _col(epoch).cast("long")
    e = F.when(e.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), e)
    return epoch_to_timestamp(e - F.pmod(e, F.lit(3600)))


def timestamp_to_epoch(ts: Column | str) -> Column:
    """Timestamp back to whole epoch seconds."""
    return F.unix_seconds(_col(ts))


def extract_year(title: Column | str) -> Column:
    """The four digits in parentheses at the very end of a title, else NULL.

    No trimming: a title that ends in a space after the year has no year.
    With two parenthesised years the last one counts.
    """
    digits = F.regexp_extract(_col(title), r"\(([0-9]{4})\)\z", 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def strict_int(field: Column | str, dtype: str = "int") -> Column:
    """Text to an integer only if it is an optional '-' and digits that fit
    ``dtype``; spaces, signs, decimals or anything else give NULL."""
    f = _col(field)
    return F.when(f.rlike(_INT_TEXT), f.try_cast(dtype))


def round_half_up(value: Column | str, scale: int = 2) -> Column:
    """Round half away from zero on the decimal form, as a double."""
    return F.round(_col(value), scale).cast("double")


def exact_rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean of integers rounded half away from zero, from their exact sum.

    ``total`` is the exact integer sum and ``count`` the number of values.
    Integer arithmetic avoids the double-rounding a floating mean can make
    on huge groups; the quotient is exact because ``a - pmod(a, b)`` is a
    multiple of ``b``.
    """
    factor = 10**scale
    a = F.abs(total) * F.lit(2 * factor) + count
    b = count * F.lit(2)
    units = (a - F.pmod(a, b)) / b
    return F.when(count > 0, F.signum(total) * units / F.lit(float(factor)))


def exact_mean(total: Column, count: Column) -> Column:
    """Mean from an exact sum and a count, NULL for an empty group."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def exact_sum(value: Column | str) -> Column:
    """Sum without overflow or order-dependent rounding, of numbers with up to four decimals."""
    return F.sum(_col(value).cast("decimal(38,4)"))


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    pattern = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"
    return F.regexp_replace(_col(text), pattern, "")


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only white space."""
    return _col(text).rlike(rf"\A{WHITESPACE_CLASS}*\z")


def genre_tokens(genres: Column | str) -> Column:
    """Distinct genre names of a pipe-separated field, trimmed, empties dropped."""
    parts = F.transform(F.split(_col(genres), r"\|"), trim_whitespace)
    return F.array_distinct(F.filter(parts, lambda g: g != F.lit("")))
