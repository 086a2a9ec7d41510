"""Small helpers for building column expressions over texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, evaluating ``value`` once per row.

    A column used inside a higher-order function is evaluated again for every element; as a lambda
    variable it is a plain reference.
    """
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def words_of(text: Column) -> Column:
    """Runs of characters between ASCII white space; an empty array for a null text."""
    return F.coalesce(F.filter(F.split(text, WHITE_SPACE), lambda word: word != ""), F.array().cast("array<string>"))


def spare_name(table: DataFrame, purpose: str) -> str:
    """Name for a temporary column that no column of the table has, whatever its case."""
    taken, name = {column.lower() for column in table.columns}, purpose
    while name in taken:
        name += "_"
    return name
