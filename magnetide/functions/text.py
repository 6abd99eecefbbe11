"""Strict parsers for fields in hand-edited text.

Spark's built-in casts accept ``NaN``, ``1.5D`` and surrounding whitespace, so every cast is guarded
by a regex. In these patterns ``\\d`` and ``\\s`` match only ASCII digits and ASCII whitespace.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, ltrim, nanvl, split, when

from magnetide.functions.columns import ColumnOrName, as_column

UNSIGNED_NUMBER = r"(?:\d+(?:\.\d*)?|\.\d+)"
DECIMAL_NUMBER = rf"[+-]?{UNSIGNED_NUMBER}(?:[eE][+-]?\d+)?"


def null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return ``text`` if it fully matches ``pattern``, otherwise null."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def has_fields(line: ColumnOrName, min_fields: int) -> Column:
    """Return whether the line has at least ``min_fields`` whitespace-separated fields."""
    return as_column(line).rlike(rf"\A(?:\s*+\S++){{{min_fields}}}")


def split_leading_fields(line: ColumnOrName, num_fields: int) -> Column:
    """Split off the first ``num_fields`` whitespace-separated fields.

    The array may have one extra trailing element: the unsplit remainder, or an empty string if the
    line ends in whitespace.
    """
    return split(ltrim(line, lit(string.whitespace)), r"\s+", num_fields + 1)


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    # Infinity minus itself is NaN. Unlike a conditional, arithmetic lets Spark evaluate ``number`` only once.
    return nanvl(number - (number - number), lit(None))


def unsigned_number(text: ColumnOrName) -> Column:
    """Parse an unsigned decimal. Values with signs, exponents or annotations such as ``450*`` become null."""
    return finite_or_null(null_unless_matches(text, UNSIGNED_NUMBER).cast("double"))
