"""Normalisation, labelling and arithmetic helpers as Spark column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from districtlens.functions.parsing import parse_number, strip_blanks, whole_number


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _map_literal(mapping: Mapping) -> Column:
    items: list[Column] = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def normalize_alias(c: Column | str, aliases: Mapping[str, str]) -> Column:
    """Upper-case and strip the text, look it up among the aliases.

    A miss keeps the original text exactly as given (case, spaces and tabs).
    """
    c = _as_col(c)
    key = F.upper(strip_blanks(c))
    return F.coalesce(F.try_element_at(_map_literal(aliases), key), c)


def digit_name(c: Column | str, digits: Mapping[int, str]) -> Column:
    """Numeric code text (`3`, `3.0`, ` 03 `) to a name; null for anything else."""
    code = whole_number(parse_number(_as_col(c)))
    return F.try_element_at(_map_literal(digits), code.try_cast(IntegerType()))


def decode_digit(c: Column | str, digits: Mapping[int, str]) -> Column:
    """Numeric code text to a name; a miss keeps the text."""
    return F.coalesce(digit_name(c, digits), _as_col(c))


def label_code(c: Column | str, labels: Mapping[int, str], other: str = "Other") -> Column:
    """A whole-number code (`5`, `05`, `5.0`) to its label, otherwise `other`."""
    code = whole_number(parse_number(c))
    return F.coalesce(F.try_element_at(_map_literal(labels), code.try_cast(IntegerType())), F.lit(other))


def code_is(c: Column | str, value: int) -> Column:
    """1 when the text reads as the whole number `value`, else 0 (null gives 0)."""
    code = whole_number(parse_number(c))
    return F.when(code == F.lit(value), 1).otherwise(0).cast(IntegerType())


def pad_key(c: Column | str, width: int = 3) -> Column:
    """Whole number to zero-padded text; longer values are kept whole."""
    s = _as_col(c).cast("long").cast(StringType())
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)


def indicator(predicate: Column) -> Column:
    """Predicate to 0/1; null counts as 0."""
    return F.when(predicate, 1).otherwise(0).cast(IntegerType())


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """a / b when b > 0, else null."""
    a, b = _as_col(a), _as_col(b)
    return F.when(b > 0, a / b).cast(DoubleType())


def clip_lower(c: Column | str, lower: float | int) -> Column:
    """Raise values below `lower` to it; null stays null (unlike `greatest`)."""
    c = _as_col(c)
    return F.when(c < F.lit(lower), F.lit(lower)).otherwise(c)


def clip_upper(c: Column | str, upper: Column) -> Column:
    """Cap values above `upper`; nulls stay null and a null cap leaves values alone."""
    c = _as_col(c)
    return F.when(c > upper, upper).otherwise(c)


def round_half_even(c: Column | str, places: int) -> Column:
    """Round to `places` decimals, halves to even (0.125 -> 0.12)."""
    return F.bround(_as_col(c), places)
