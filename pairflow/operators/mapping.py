"""Maps over key/value pairs: flat map, key, re-key, project, filter, sort, distinct.

A pair table is any DataFrame with a key and a value column.  Each operator
takes Column expressions (evaluated in the JVM, inside whole-stage codegen)
and returns a lazy DataFrame; the Python forms are in ``callables``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairflow.functions.text import terms


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flat_map(df: DataFrame, pairs: Column) -> DataFrame:
    """One output row per element of ``pairs``, an array of structs.

    Rows whose array is empty or null emit nothing (``inline``, never
    ``inline_outer``); the struct fields become the output columns.
    """
    return df.select(F.inline(pairs))


def term_pairs(df: DataFrame, text: Column | str, value: Column | str, sep: str = " ") -> DataFrame:
    """One pair per piece of ``text`` split at ``sep``: (piece, value)."""
    pairs = F.transform(terms(text, sep), lambda t: F.struct(t.alias("key"), _c(value).alias("value")))
    return flat_map(df, pairs)


def key_by(df: DataFrame, key: Column, value: Column | str, keep: list[str] | None = None) -> DataFrame:
    """Give every row a key; the value is kept, with any ``keep`` columns first."""
    cols = [F.col(c) for c in keep or []]
    return df.select(*cols, key.alias("key"), _c(value).alias("value"))


def map_values(df: DataFrame, fn: Column, keep: list[str] | None = None, key: str = "key") -> DataFrame:
    """Keep each pair's key and replace its value by ``fn``."""
    cols = [F.col(c) for c in keep or []]
    return df.select(*cols, F.col(key).alias("key"), fn.alias("value"))


def rekey(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Replace both key and value of every pair."""
    return df.select(key.alias("key"), value.alias("value"))


def project_values(df: DataFrame, value: str = "value") -> DataFrame:
    """Drop the key and keep only the value."""
    return df.select(F.col(value).alias("value"))


def filter_pairs(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep the pairs for which ``predicate`` is true (null counts as false)."""
    return df.where(predicate)


def sort_pairs(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """All pairs ascending by key, then value; nulls first; binary string order.

    A global sort range-partitions on (key, value) and, among equal pairs, on
    their place in the input, so neither a hot key nor a hot pair fills one task.
    """
    placed = df.withColumn("\0place", F.monotonically_increasing_id())
    return placed.orderBy(F.col(key).asc_nulls_first(), F.col(value).asc_nulls_first(), "\0place").drop("\0place")


def distinct_pairs(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Distinct (key, value) combinations; null equals null."""
    return df.select(F.col(key).alias("key"), F.col(value).alias("value")).distinct()
