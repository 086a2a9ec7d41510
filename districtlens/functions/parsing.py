"""Column expressions that coerce raw text into typed values.

All of them are built-in Spark expressions (no Python UDFs), so they stay in
whole-stage codegen and never throw under ANSI mode: bad text becomes null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, TimestampNTZType

# A plain decimal: optional sign, digits with an optional point, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Characters a plain decimal may use (sign, digits, point, exponent).
DECIMAL_CHARS = "0123456789+-.eE"
# A whole number: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# An ISO date, optionally followed by a space or T and a time of day.
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?$"

_BLANKS = " \t"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (Spark's `trim` keeps tabs)."""
    return F.btrim(_as_col(c), F.lit(_BLANKS))


def parse_number(c: Column | str) -> Column:
    """Text to double; only a plain decimal parses.

    Commas, currency signs, dashes, empty text, `nan`, `inf` and suffixes such
    as `1d` (which Spark's own cast accepts) all give null. A plain decimal is
    exactly a string Spark can cast that uses only the characters of
    `DECIMAL_CHARS`, so the check is a character `translate` rather than a
    regular expression, which keeps the per-row cost low when Catalyst copies
    the expression into pushed-down filters.
    """
    s = strip_blanks(c)
    v = s.try_cast(DoubleType())
    plain = F.translate(s, DECIMAL_CHARS, "") == F.lit("")
    # The bound drops overflow such as `1e999`.
    return F.when(plain & (F.abs(v) < F.lit(float("inf"))), v)


def parse_integer(c: Column | str, to_type=LongType()) -> Column:
    """Text to an integer type; trimmed digits with an optional sign, else null."""
    s = strip_blanks(c)
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast(to_type))


def parse_int32(c: Column | str) -> Column:
    return parse_integer(c, IntegerType())


def parse_date(c: Column | str, formats: Sequence[str] = ()) -> Column:
    """Text to a timestamp (no zone) at midnight of the given date.

    The text is trimmed of spaces and tabs; `yyyy-MM-dd`, optionally followed
    by a space or `T` and a time of day, gives that date. Where it doesn't, the
    further `formats` are tried in order: datetime patterns of a fixed width
    such as `MM/dd/yyyy`, which the whole text must match. Anything else
    (`unknown`, `0000-00-00`, empty) is null.
    """
    s = strip_blanks(c)
    day = F.substring(s, 1, 10).try_cast(DateType())
    dates = [F.when(s.rlike(ISO_DATE_PREFIX), day)]
    for pattern in formats:
        dates.append(F.when(F.length(s) == len(pattern), F.try_to_timestamp(s, F.lit(pattern)).cast(DateType())))
    return F.coalesce(*dates).cast(TimestampNTZType())


def null_non_finite(c: Column | str) -> Column:
    """NaN and both infinities become null."""
    c = _as_col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def whole_number(c: Column | str) -> Column:
    """A double that holds a whole number, as a long; otherwise null."""
    c = _as_col(c)
    return F.when(c == F.floor(c), c.try_cast(LongType()))
