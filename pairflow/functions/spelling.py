"""English names of integers as Column expressions (no UDF).

Two styles:

``plain``
    Tens and units joined by a hyphen ('seventy-one'), no 'and' after
    'hundred', names for 0..999,999 only; anything else, null included,
    gives ''.
``documented``
    Tens and units joined by a space ('seventy one'), 'and' after 'hundred'
    when tens or units follow ('five hundred and thirteen'), names for
    0..999,999,999 with 'million'; anything else gives ''.

'zero' appears only for 0 itself.  Both styles are built block by block from
the names of 0..999, so the expression stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English names of 0..19, in order.
UNITS = [
    "zero", "one", "two", "three", "four", "five", "six", "seven", "eight",
    "nine", "ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen",
    "sixteen", "seventeen", "eighteen", "nineteen",
]
# English names of the tens 20, 30, ..., 90, indexed by the tens digit.
TENS = ["", "", "twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]

STYLES = ("plain", "documented")
# Largest integer each style names.
UPPER = {"plain": 999_999, "documented": 999_999_999}


def _lookup(words: list[str], idx: Column) -> Column:
    return F.get(F.array(*[F.lit(w) for w in words]), idx.cast("int"))


def _below_hundred(x: Column, style: str) -> Column:
    joiner = "-" if style == "plain" else " "
    unit = x % 10
    tens = F.concat(
        _lookup(TENS, F.floor(x / 10)),
        F.when(unit == 0, F.lit("")).otherwise(F.concat(F.lit(joiner), _lookup(UNITS, unit))),
    )
    return F.when(x < 20, _lookup(UNITS, x)).otherwise(tens)


def below_thousand(x: Column, style: str = "plain") -> Column:
    """Name of an integer 0..999 in the given style."""
    _check_style(style)
    x = x.cast("bigint")
    rest = x % 100
    glue = " " if style == "plain" else " and "
    hundreds = F.concat(
        _lookup(UNITS, F.floor(x / 100)),
        F.lit(" hundred"),
        F.when(rest == 0, F.lit("")).otherwise(F.concat(F.lit(glue), _below_hundred(rest, style))),
    )
    return F.when(x < 100, _below_hundred(x, style)).otherwise(hundreds)


def spell(col: Column | str, style: str = "plain") -> Column:
    """English name of an integer column; '' outside the style's range."""
    _check_style(style)
    n = (F.col(col) if isinstance(col, str) else col).cast("bigint")
    in_range = n.between(0, UPPER[style])
    millions = F.floor(n / 1_000_000) % 1000
    thousands = F.floor(n / 1000) % 1000
    last = n % 1000
    parts = []
    if style == "documented":
        parts.append(F.when(millions > 0, F.concat(below_thousand(millions, style), F.lit(" million"))))
    parts.append(F.when(thousands > 0, F.concat(below_thousand(thousands, style), F.lit(" thousand"))))
    parts.append(F.when((last > 0) | (n == 0), below_thousand(last, style)))
    name = F.concat_ws(" ", *parts)
    return F.when(in_range, name).otherwise(F.lit(""))


def blocks(col: Column | str, style: str = "plain") -> list[Column]:
    """Codes of the named blocks of each integer, for letter counting.

    A name is the concatenation of block names; block code ``kind * 1000 +
    value`` says which: kind 0 is the last block (named alone), kind 1 the
    thousands block (named with ' thousand') and kind 2 the millions block
    (' million').  Blocks that do not appear in the name are null.
    """
    _check_style(style)
    n = (F.col(col) if isinstance(col, str) else col).cast("bigint")
    in_range = n.between(0, UPPER[style])
    last = n % 1000
    thousands = F.floor(n / 1000) % 1000
    codes = [
        F.when(in_range & ((last > 0) | (n == 0)), last),
        F.when(in_range & (thousands > 0), thousands + 1000),
    ]
    if style == "documented":
        millions = F.floor(n / 1_000_000) % 1000
        codes.append(F.when(in_range & (millions > 0), millions + 2000))
    return codes


def block_name(code: Column, style: str = "plain") -> Column:
    """Name of the block a ``blocks`` code stands for."""
    _check_style(style)
    kind = F.floor(code / 1000)
    name = below_thousand(code % 1000, style)
    suffix = F.when(kind == 1, F.lit(" thousand")).when(kind == 2, F.lit(" million")).otherwise(F.lit(""))
    return F.concat(name, suffix)


def _check_style(style: str) -> None:
    if style not in STYLES:
        raise ValueError(f"unknown spelling style {style!r}; expected one of {STYLES}")
