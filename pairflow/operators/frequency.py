"""Frequency tables and their extremes.

Digit frequencies never explode rows or print numbers: each row contributes
ten per-digit counts looked up by three-digit blocks, and the aggregate is
ten ``long`` sums, partially aggregated before the shuffle.  Letter frequencies of
spelled-out numbers never spell a row: a name is the concatenation of block
names (see ``functions.spelling.blocks``), so we count rows per block code
(at most 3,000 groups after partial aggregation) and multiply by the letter
counts of the 3,000 block names, a table of fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairflow.functions import spelling
from pairflow.functions.exact import literal_array
from pairflow.functions.text import DIGITS, characters, letters

EXTREME_COLUMNS = ["most_item", "most_freq", "least_item", "least_freq"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --- plain frequency tables -------------------------------------------------

def count_by(df: DataFrame, key: Column | str, name: str = "key") -> DataFrame:
    """Rows per key, null key included as one group: (name, freq)."""
    return df.groupBy(_c(key).alias(name)).agg(F.count(F.lit(1)).alias("freq"))


def item_frequencies(df: DataFrame, items: Column, group_cols: list[str] | None = None) -> DataFrame:
    """Frequency of each element of the array ``items`` over all rows: (item, freq)."""
    group_cols = group_cols or []
    exploded = df.select(*group_cols, F.explode(items).alias("item"))
    return exploded.where(F.col("item").isNotNull()).groupBy(*group_cols, "item").agg(
        F.count(F.lit(1)).alias("freq")
    )


def character_frequencies(df: DataFrame, text: Column | str, group_cols: list[str] | None = None) -> DataFrame:
    """Every code point of every non-null text, counted: (item, freq)."""
    return item_frequencies(df, characters(text), group_cols)


def letter_frequencies(df: DataFrame, text: Column | str, group_cols: list[str] | None = None) -> DataFrame:
    """Every letter (any script, case kept) of every non-null text: (item, freq)."""
    return item_frequencies(df, letters(text), group_cols)


# --- extremes ---------------------------------------------------------------

def extremes(freqs: DataFrame, item: str = "item", freq: str = "freq", group_cols: list[str] | None = None) -> DataFrame:
    """Most and least frequent item; ties go to the smallest item at both ends.

    Items with a null name or a non-positive count are never candidates.
    Without group columns the result is one row, all null when nothing counts.
    """
    group_cols = group_cols or []
    live = freqs.where(F.col(item).isNotNull() & (F.col(freq) > 0))
    aggs = [
        F.min_by(F.col(item), F.struct((-F.col(freq)).alias("f"), F.col(item).alias("i"))).alias("most_item"),
        F.max(freq).alias("most_freq"),
        F.min_by(F.col(item), F.struct(F.col(freq).alias("f"), F.col(item).alias("i"))).alias("least_item"),
        F.min(freq).alias("least_freq"),
    ]
    if group_cols:
        return live.groupBy(*group_cols).agg(*aggs)
    return live.agg(*aggs)


# --- digits -----------------------------------------------------------------

# Digit counts per row come from three-digit blocks.  For a block value b
# (0..999) a lookup table holds its ten digit counts packed into one long,
# six bits per digit (a row has at most 19 digits, so fields never carry):
# one table counts all three places (inner blocks), the other only the
# significant digits (the leading block).  A row adds up to seven table
# entries and unpacks ten counts: integer arithmetic only, inside codegen.
_FIELD_BITS = 6
_MIN_LONG = -(2 ** 63)


def _packed_counts(text: str) -> int:
    return sum(text.count(d) << (_FIELD_BITS * int(d)) for d in DIGITS)


def _block_table(leading: bool) -> Column:
    return literal_array([_packed_counts(str(b) if leading else f"{b:03d}") for b in range(1000)])


def _packed_digits(name: str, inner: Column, leading: Column) -> Column:
    """All ten digit counts of integer column ``name``, packed in one long.

    ``inner`` and ``leading`` are the two block tables, passed as column
    references so each 1,000-entry literal appears once in the plan.
    """
    n = f"`{name}`"
    total = None
    for k in range(7):
        high = F.expr(f"abs({n}) div {10 ** (3 * k)}")
        block = F.pmod(high, F.lit(1000)).cast("int")
        if k == 6:
            term = F.get(leading, block)
        else:
            is_leading = F.expr(f"abs({n}) div {10 ** (3 * k + 3)}") == 0
            term = F.when(is_leading, F.get(leading, block)).otherwise(F.get(inner, block))
        if k > 0:
            term = F.when(high > 0, term).otherwise(F.lit(0))
        total = term if total is None else total + term
    # abs() of the most negative long overflows; its digits are a constant.
    minimum = F.lit(_packed_counts(str(_MIN_LONG)[1:]))
    return F.when(F.col(name) == F.lit(_MIN_LONG), minimum).otherwise(total)


def with_digit_counts(df: DataFrame, name: str, keep: list[str] | None = None, prefix: str = "d") -> DataFrame:
    """``keep`` columns plus ten per-row counts of the digits 0..9 of column ``name``.

    The minus sign is not a digit; a null gives null counts.  The packed
    value is computed in its own projection: Spark does not inline a costly
    expression that is used more than once, so it is built once per row.
    """
    keep = list(keep or [])
    cols = list(dict.fromkeys([*keep, name]))
    tables = df.select(*cols, _block_table(False).alias("__inner"), _block_table(True).alias("__leading"))
    packed = tables.select(*keep, _packed_digits(name, F.col("__inner"), F.col("__leading")).alias("__packed"))
    mask = (1 << _FIELD_BITS) - 1
    return packed.select(*keep, *[
        F.shiftright("__packed", _FIELD_BITS * int(d)).bitwiseAND(F.lit(mask)).alias(f"{prefix}{d}")
        for d in DIGITS
    ])


def digit_totals(df: DataFrame, col: Column | str, group_cols: list[str] | None = None, prefix: str = "d") -> DataFrame:
    """Wide table of digit totals: one ``long`` column per digit, per group."""
    group_cols = group_cols or []
    base = df.select(*group_cols, _c(col).cast("bigint").alias("__n"))
    per_row = with_digit_counts(base, "__n", group_cols, prefix)
    sums = [F.sum(f"{prefix}{d}").alias(f"{prefix}{d}") for d in DIGITS]
    if group_cols:
        return per_row.groupBy(*group_cols).agg(*sums)
    return per_row.agg(*sums)


def wide_to_frequencies(wide: DataFrame, prefix: str = "d", group_cols: list[str] | None = None) -> DataFrame:
    """Turn the ten digit columns into (item, freq) rows, dropping absent digits."""
    group_cols = group_cols or []
    entries = F.array(*[F.struct(F.lit(d).alias("item"), F.col(f"{prefix}{d}").alias("freq")) for d in DIGITS])
    rows = wide.select(*group_cols, F.inline(entries))
    return rows.where(F.col("freq") > 0)


def wide_extremes(prefix: str = "d", names: tuple[str, str, str, str] = tuple(EXTREME_COLUMNS)) -> list[Column]:
    """Extremes of the ten digit columns of one row, as four Columns.

    ``array_max`` / ``array_min`` over (count, tie-break, digit) structs pick
    the highest and lowest count with the smallest digit on ties; absent
    digits are null entries, which both functions skip.
    """
    def entries(tie_sign: int) -> Column:
        return F.array(*[
            F.when(
                F.col(f"{prefix}{d}") > 0,
                F.struct(
                    F.col(f"{prefix}{d}").alias("freq"),
                    F.lit(tie_sign * int(d)).alias("tie"),
                    F.lit(d).alias("item"),
                ),
            )
            for d in DIGITS
        ])

    most = F.array_max(entries(-1))
    least = F.array_min(entries(1))
    return [
        most["item"].alias(names[0]),
        most["freq"].alias(names[1]),
        least["item"].alias(names[2]),
        least["freq"].alias(names[3]),
    ]


def digit_frequencies(df: DataFrame, col: Column | str) -> DataFrame:
    """How often each digit occurs in the decimal forms of a column: (item, freq)."""
    return wide_to_frequencies(digit_totals(df, col))


def digit_extremes(df: DataFrame, col: Column | str, group_cols: list[str] | None = None) -> DataFrame:
    """Most and least common digit (ties to the smaller digit), per group or overall."""
    group_cols = group_cols or []
    wide = digit_totals(df, col, group_cols)
    return wide.select(*group_cols, *wide_extremes())


# --- letters of spelled-out numbers ----------------------------------------

def block_letter_table(spark, style: str = "plain") -> DataFrame:
    """(code, item, k): letter ``item`` occurs k times in the name of block ``code``.

    The table has at most 3,000 codes and 26 letters each, whatever the data.
    """
    kinds = 3 if style == "documented" else 2
    names = spark.range(0, kinds * 1000).select(
        F.col("id").alias("code"), spelling.block_name(F.col("id"), style).alias("name")
    )
    exploded = names.select("code", F.explode(F.regexp_extract_all("name", F.lit("[a-z]"), 0)).alias("item"))
    return exploded.groupBy("code", "item").agg(F.count(F.lit(1)).alias("k"))


def spelled_letter_frequencies(df: DataFrame, col: Column | str, style: str = "plain",
                               group_cols: list[str] | None = None) -> DataFrame:
    """Letters a..z in the English names of an integer column: (item, freq), per group or overall."""
    group_cols = group_cols or []
    codes = df.select(*group_cols, F.explode(F.array(*spelling.blocks(col, style))).alias("code"))
    per_code = codes.where(F.col("code").isNotNull()).groupBy(*group_cols, "code").agg(F.count(F.lit(1)).alias("rows"))
    table = block_letter_table(df.sparkSession, style)
    # Without groups per_code has at most 3,000 rows by construction; the letter table always stays below 80,000.
    joined = per_code.join(F.broadcast(table), "code") if group_cols else table.join(F.broadcast(per_code), "code")
    return joined.groupBy(*group_cols, "item").agg(F.sum(F.col("rows") * F.col("k")).alias("freq"))


def letter_extremes(df: DataFrame, col: Column | str, style: str = "plain") -> DataFrame:
    """Most and least common letter of the names (ties to the first letter)."""
    return extremes(spelled_letter_frequencies(df, col, style))
