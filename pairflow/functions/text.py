"""Text pieces as built-in Column expressions.

Spark strings are UTF-8 and its ``length``, ``substring`` and regular
expressions work on Unicode code points, so every function here counts a
character outside the Basic Multilingual Plane once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = "0123456789"
# Any Unicode letter (general category L), any script.
LETTER_PATTERN = r"\p{L}"
# Any single code point, line breaks included.
CHARACTER_PATTERN = r"(?s)."


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_char(col: Column | str) -> Column:
    """First code point; '' for '', null for null."""
    return F.substring(_c(col), 1, 1)


def last_char(col: Column | str) -> Column:
    """Last code point; '' for '', null for null."""
    return F.substring(_c(col), -1, 1)


def characters(col: Column | str) -> Column:
    """Array of the code points of a string, in order; null for null."""
    return F.regexp_extract_all(_c(col), F.lit(CHARACTER_PATTERN), 0)


def letters(col: Column | str) -> Column:
    """Array of the letters (any script) of a string, in order."""
    return F.regexp_extract_all(_c(col), F.lit(LETTER_PATTERN), 0)


def terms(col: Column | str, sep: str = " ") -> Column:
    """Pieces of a string split at every ``sep``, empty pieces dropped."""
    parts = F.split(_c(col), sep, -1)
    return F.filter(parts, lambda p: p != F.lit(""))
