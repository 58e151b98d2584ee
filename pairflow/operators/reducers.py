"""Reductions by key.

A reduce folds each key's values with a binary function and no initial
value: a key with one value keeps it untouched, and a key whose values are all
null gives no row.  Order-dependent folds take an explicit order so the result
is reproducible, whatever the partitioning.

Every reducer here is written as its algebra so that Spark can aggregate
partially before the shuffle and a hot key is never gathered in one task:

* sum, count, mean, first/last, marker: built-in aggregates with fixed state;
* subtraction: ``v1 - v2 - ... - vn == 2*v1 - sum(v)``;
* ``f(a, b) = (m*a + b) mod q``: the fold equals ``sum(v_i * m^(n-i)) mod q``,
  computed per contiguous order chunk and then across chunks;
* concatenation: associative, so chunks of the order range are joined first
  and the chunk strings joined after.

``merge_by_key`` takes any associative and commutative Column function,
combines each task's rows before the shuffle and merges partial results,
however large a key is.  ``merge_in_order_by_key`` does so for functions that
need the order, neighbours first.  ``fold_by_key`` takes any
Column function at all; it keeps a key's values in one sorted array, so it is
for keys of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pairflow.functions.exact import EXACT, chunk_index, exact_mean, exact_sum_of, exact_sum_parts, literal_array


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _order_struct(order_by: Sequence[str]) -> Column:
    return F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order_by)])


# --- fixed-state aggregates -------------------------------------------------

def count_by_key(df: DataFrame, key: str = "key") -> DataFrame:
    """Rows per key, copies and null values included: (key, freq)."""
    return df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("freq"))


def sum_by_key(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Exact sum of the non-null values per key, as decimal(38,0): (key, value)."""
    agg = df.groupBy(F.col(key).alias("key")).agg(*exact_sum_parts(value, "s"))
    return agg.where(F.col("s__0").isNotNull()).select("key", exact_sum_of("s").alias("value"))


def mean_by_key(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Count and mean (exact sum / count, rounded once) of the non-null values."""
    agg = df.groupBy(F.col(key).alias("key")).agg(
        F.count(value).alias("n_values"), *exact_sum_parts(value, "s")
    )
    return agg.where(F.col("n_values") > 0).select(
        "key", "n_values", exact_mean(exact_sum_of("s"), F.col("n_values")).alias("mean")
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row: n_rows, every row counted; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def global_sum(df: DataFrame, value: str = "value", name: str = "total") -> DataFrame:
    """One row: exact sum of the non-null values, null when there are none."""
    return df.agg(*exact_sum_parts(value, "s")).select(exact_sum_of("s").alias(name))


def global_mean(df: DataFrame, value: str = "value") -> DataFrame:
    """One row: exact sum / count of the non-null values, null when none."""
    agg = df.agg(F.count(value).alias("c"), *exact_sum_parts(value, "s"))
    return agg.select(exact_mean(exact_sum_of("s"), F.col("c")).alias("mean"))


def mark_collisions(df: DataFrame, key: str = "key", value: str = "value", marker: str = "hello") -> DataFrame:
    """A key with two or more rows gets ``marker``; a single row keeps its value."""
    return df.groupBy(F.col(key).alias("key")).agg(
        F.when(F.count(F.lit(1)) > 1, F.lit(marker)).otherwise(F.min(value)).alias("value")
    )


def last_by_key(df: DataFrame, key: str, value: str, order_by: Sequence[str]) -> DataFrame:
    """The value of each key's greatest row in ``order_by`` order."""
    return df.groupBy(F.col(key).alias("key")).agg(F.max_by(F.col(value), _order_struct(order_by)).alias("value"))


def first_by_key(df: DataFrame, key: str, value: str, order_by: Sequence[str]) -> DataFrame:
    """The value of each key's smallest row in ``order_by`` order."""
    return df.groupBy(F.col(key).alias("key")).agg(F.min_by(F.col(value), _order_struct(order_by)).alias("value"))


def empty_reduce(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """A map emitting nothing, then a sum by key: no rows, schema (key, value decimal)."""
    nothing = F.array().cast(f"array<struct<key:string,value:bigint>>")
    mapped = df.select(F.inline(nothing))
    return sum_by_key(mapped, "key", "value")


# --- subtraction ------------------------------------------------------------

def difference_by_key(df: DataFrame, key: Column, value: str) -> DataFrame:
    """Left fold by subtraction of each key's values in ascending value order.

    ``v1 - v2 - ... - vn`` equals ``2*min - sum``; both are partial
    aggregates, so even a key holding a third of the rows is combined
    map-side.  Exact as decimal(38,0).
    """
    live = df.where(F.col(value).isNotNull()).select(key.alias("key"), F.col(value).alias("v"))
    agg = live.groupBy("key").agg(F.min("v").alias("first"), *exact_sum_parts("v", "s"))
    result = F.lit(2).cast(EXACT) * F.col("first").cast(EXACT) - exact_sum_of("s")
    return agg.select("key", result.cast(EXACT).alias("value"))


def _with_chunks(df: DataFrame, order: str, counts: Sequence[int]) -> DataFrame:
    """Add (c, chunk) rows: chunk = floor((o - lo) * c / (hi - lo + 1)) for each c."""
    bounds = df.agg(F.struct(F.min(order).alias("lo"), F.max(order).alias("hi")).alias("b"))
    # A scalar subquery: computed once, then read by every row as a constant.
    range_of = bounds.scalar()
    with_bounds = df.select("*", range_of["lo"].alias("lo"), range_of["hi"].alias("hi"))
    per_c = [
        F.struct(F.lit(c).alias("c"), chunk_index(order, "lo", "hi", c).alias("chunk"))
        for c in counts
    ]
    return with_bounds.select("*", F.inline(F.array(*per_c))).drop("lo", "hi")


def _chunk_partials(df: DataFrame, key: Column, value: str, order: str | None, counts: Sequence[int]) -> DataFrame:
    """(key, c, chunk, limb sums) per chunk, for every chunk count c at once.

    Without ``order`` the values order themselves and ``first`` (the least
    value of the chunk) is added.
    """
    order_col = F.col(order) if order else F.col(value)
    live = df.where(F.col(value).isNotNull()).select(key.alias("key"), F.col(value).alias("v"), order_col.alias("o"))
    chunked = _with_chunks(live, "o", counts)
    first = [] if order else [F.min("v").alias("first")]
    return chunked.groupBy("key", "c", "chunk").agg(*first, *exact_sum_parts("v", "s"))


def chunked_difference(df: DataFrame, key: Column, value: str, counts: Sequence[int]) -> DataFrame:
    """Subtraction folded within contiguous value chunks, then across chunks.

    For each chunk count c: (key, c, value).  Chunks split the value range of
    the whole input, so a hot key is spread over c groups.
    """
    partial = _chunk_partials(df, key, value, None, counts)
    p = (F.lit(2).cast(EXACT) * F.col("first").cast(EXACT) - exact_sum_of("s")).cast(EXACT)
    partial = partial.select("key", "c", "chunk", p.alias("p"))
    folded = partial.groupBy("key", "c").agg(F.min_by("p", "chunk").alias("first"), F.sum("p").alias("total"))
    result = (F.lit(2).cast(EXACT) * F.col("first") - F.col("total")).cast(EXACT)
    return folded.select("key", "c", result.alias("value"))


def chunked_sum(df: DataFrame, key: str, value: str, order: str, counts: Sequence[int]) -> DataFrame:
    """Sums within contiguous ``order`` chunks, then across chunks: (key, c, value)."""
    partial = _chunk_partials(df, F.col(key), value, order, counts)
    partial = partial.select("key", "c", exact_sum_of("s").alias("p"))
    return partial.groupBy("key", "c").agg(F.sum("p").cast(EXACT).alias("value"))


def _sensitivity_of(per_key: DataFrame, counts: Sequence[int]) -> DataFrame:
    values = F.array(*[F.col(f"r{c}") for c in counts])
    return per_key.select(
        "key",
        F.array_min(values).alias("min_value"),
        F.array_max(values).alias("max_value"),
        F.size(F.array_distinct(values)).cast("bigint").alias("n_results"),
    ).withColumn("stable", F.col("n_results") == 1)


def difference_sensitivity(df: DataFrame, key: Column, value: str, counts: Sequence[int]) -> DataFrame:
    """Per key: least and greatest subtraction result over the chunk counts, and whether they agree.

    All chunk counts come from one pass: partial results per (key, c, chunk),
    then one aggregation per key folds each c's chunks with conditional
    aggregates, so the plan has one shuffle after the chunk partials.
    """
    partial = _chunk_partials(df, key, value, None, counts)
    p = (F.lit(2).cast(EXACT) * F.col("first").cast(EXACT) - exact_sum_of("s")).cast(EXACT)
    partial = partial.select("key", "c", "chunk", p.alias("p"))
    aggs = []
    for c in counts:
        mine = F.col("c") == c
        aggs.append(F.min_by(F.when(mine, F.col("p")), F.when(mine, F.col("chunk"))).alias(f"f{c}"))
        aggs.append(F.sum(F.when(mine, F.col("p"))).alias(f"t{c}"))
    per_key = partial.groupBy("key").agg(*aggs).select(
        "key", *[(F.lit(2).cast(EXACT) * F.col(f"f{c}") - F.col(f"t{c}")).cast(EXACT).alias(f"r{c}") for c in counts]
    )
    return _sensitivity_of(per_key, counts)


def sum_sensitivity(df: DataFrame, key: str, value: str, order: str, counts: Sequence[int]) -> DataFrame:
    """Per key: least and greatest chunked sum over the chunk counts, and whether they agree."""
    partial = _chunk_partials(df, F.col(key), value, order, counts)
    partial = partial.select("key", "c", exact_sum_of("s").alias("p"))
    per_key = partial.groupBy("key").agg(
        *[F.sum(F.when(F.col("c") == c, F.col("p"))).cast(EXACT).alias(f"r{c}") for c in counts]
    )
    return _sensitivity_of(per_key, counts)


def sensitivity(results: DataFrame) -> DataFrame:
    """Per key: least and greatest result over the chunk counts, and whether they agree."""
    agg = results.groupBy("key").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count_distinct("value").alias("n_results"),
    )
    return agg.withColumn("stable", F.col("n_results") == 1)


# --- the affine fold (m*a + b) mod q ----------------------------------------

@dataclass(frozen=True)
class AffineModFold:
    """The binary function ``f(a, b) = (multiplier * a + b) mod modulus``.

    ``mod`` gives 0..modulus-1 and is exact for any 64-bit input.  A left
    fold of v1..vn (n >= 2) equals ``sum(v_i * multiplier^(n-i)) mod modulus``.
    """

    multiplier: int = 31
    modulus: int = 1_000_003

    def __post_init__(self) -> None:
        if not 1 < self.modulus < (1 << 31):
            raise ValueError("modulus must lie in 2..2^31-1 so products fit in 64 bits")

    def __call__(self, a: int, b: int) -> int:
        return (self.multiplier * a + b) % self.modulus

    def _exponent_bits(self) -> tuple[int, int | None]:
        """Bits needed for exponents, and the period to reduce them by, if any."""
        q = self.modulus
        prime = q > 1 and all(q % d for d in range(2, int(q ** 0.5) + 1))
        if prime and self.multiplier % q != 0:
            return (q - 2).bit_length(), q - 1  # Fermat: m^(q-1) == 1 mod q
        return 44, None

    def power(self, exponent: Column) -> Column:
        """``multiplier ** exponent mod modulus`` by unrolled square-and-multiply."""
        bits, period = self._exponent_bits()
        e = exponent.cast("bigint")
        if period is not None:
            e = F.pmod(e, F.lit(period))
        q = self.modulus
        result = F.lit(1).cast("bigint")
        square = self.multiplier % q
        for bit in range(bits):
            factor = F.when(F.shiftright(e, bit).bitwiseAND(F.lit(1)) == 1, F.lit(square)).otherwise(F.lit(1))
            result = F.pmod(result * factor, F.lit(q))
            square = square * square % q
        return result


def affine_fold_by_key(
    df: DataFrame,
    key: str,
    value: str,
    order_by: Sequence[str],
    fold: AffineModFold,
    chunk_column: str | None = None,
    chunk_width: int = 1 << 16,
    fan_in: int = 1024,
) -> DataFrame:
    """Ordered left fold of ``fold`` per key, without gathering any key.

    Rows are cut into chunks of ``chunk_width`` consecutive values of
    ``chunk_column`` (default: the first order column, which must be
    integral).  Within a chunk a window ranks the rows; each row contributes
    ``v * m^(rows after it in the chunk)``; chunks then combine as
    ``h_c * m^(rows in later chunks)``.  All sums are taken mod q, so they fit
    in a long.  A key with a single value returns it unchanged.
    """
    chunk_column = chunk_column or order_by[0]
    q = fold.modulus
    live = df.where(F.col(value).isNotNull()).select(
        F.col(key).alias("key"),
        F.col(value).alias("v"),
        F.floor(F.col(chunk_column) / F.lit(chunk_width)).cast("bigint").alias("chunk"),
        *[F.col(o).alias(f"o{i}") for i, o in enumerate(order_by)],
    )
    in_chunk = Window.partitionBy("key", "chunk").orderBy(*[f"o{i}" for i in range(len(order_by))])
    ranked = live.select(
        "key", "chunk", "v",
        F.row_number().over(in_chunk).alias("r"),
        F.count(F.lit(1)).over(Window.partitionBy("key", "chunk")).alias("l"),
    )
    term = F.pmod(F.pmod(F.col("v"), F.lit(q)) * fold.power(F.col("l") - F.col("r")), F.lit(q))
    chunks = ranked.groupBy("key", "chunk").agg(
        F.pmod(F.sum(term), F.lit(q)).alias("h"),
        F.max("l").alias("l"),
        F.min("v").alias("only"),
    )
    # Chunks combine in two levels: within groups of ``fan_in`` consecutive
    # chunks, then across groups, so no window holds more than fan_in rows
    # of a key per group, nor more than one row per group per key.
    def combine(parts: DataFrame, group: list[str], position: str) -> DataFrame:
        later = Window.partitionBy(*group).orderBy(F.col(position).desc()).rowsBetween(Window.unboundedPreceding, -1)
        placed = parts.select(
            *group, "h", "l", "only",
            F.coalesce(F.sum("l").over(later), F.lit(0)).alias("after"),
        )
        return placed.groupBy(*group).agg(
            F.pmod(F.sum(F.pmod(F.col("h") * fold.power(F.col("after")), F.lit(q))), F.lit(q)).alias("h"),
            F.sum("l").alias("l"),
            F.min("only").alias("only"),
        )

    grouped = chunks.withColumn("group", F.floor(F.col("chunk") / F.lit(fan_in)).cast("bigint"))
    per_group = combine(grouped, ["key", "group"], "chunk")
    combined = combine(per_group, ["key"], "group").withColumnRenamed("l", "n")
    return combined.select("key", F.when(F.col("n") == 1, F.col("only")).otherwise(F.col("h")).alias("value"))


# --- concatenation ----------------------------------------------------------

def concat_by_key(
    df: DataFrame,
    key: str,
    value: str,
    order_by: Sequence[str],
    chunk_column: str | None = None,
    chunk_width: int = 1 << 16,
) -> DataFrame:
    """Each key's non-null strings joined in ``order_by`` order, no separator.

    Concatenation is associative, so the strings of each chunk of
    ``chunk_width`` consecutive ``chunk_column`` values are joined first and
    the chunk strings joined next: no task sorts more than one chunk of a key.
    """
    chunks = _joined_chunks(_chunked_strings(df, key, value, order_by, chunk_column, chunk_width))
    return chunks.groupBy("key").agg(
        _joined(F.collect_list(F.struct(F.col("chunk").alias("o"), F.col("part").alias("v")))).alias("value")
    )


def concat_parts_by_key(
    df: DataFrame,
    key: str,
    value: str,
    order_by: Sequence[str],
    part_chars: int = 1 << 20,
    chunk_column: str | None = None,
    chunk_width: int = 1 << 16,
) -> DataFrame:
    """``concat_by_key`` for keys of any length: the joined string in numbered parts, (key, part, start, value).

    Every part but a key's last has ``part_chars`` characters; ``start`` is
    the number of characters before it.  The length of each chunk of the order
    tells where its text falls, so no task holds more than a chunk or a part.
    """
    strings = _chunked_strings(df, key, value, order_by, chunk_column, chunk_width)
    earlier = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    lengths = strings.groupBy("key", "chunk").agg(F.sum(F.length("e.v")).alias("n"))
    lengths = lengths.select(
        F.col("key").alias("k"), F.col("chunk").alias("c"), "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("at"))
    chunks = _joined_chunks(strings)
    placed = chunks.join(lengths, chunks["key"].eqNullSafe(lengths["k"]) & chunks["chunk"].eqNullSafe(lengths["c"]))

    def part_of(place: Column) -> Column:
        return F.floor(F.greatest(place, F.lit(0)) / F.lit(part_chars)).cast("bigint")

    def piece(part: Column) -> Column:
        begin = F.greatest(part * part_chars - F.col("at"), F.lit(0))
        end = F.least((part + 1) * part_chars - F.col("at"), F.col("n"))
        text = F.substring(F.col("part"), (begin + 1).cast("int"), (end - begin).cast("int"))
        return F.struct(part.alias("number"), text.alias("v"))

    last = F.col("at") + F.col("n") - 1  # an empty chunk belongs to the part before it
    numbers = F.sequence(part_of(F.least("at", last)), part_of(last))
    pieces = placed.select("key", "chunk", F.inline(F.transform(numbers, piece)))
    parts = pieces.groupBy("key", F.col("number").alias("part")).agg(
        _joined(F.collect_list(F.struct(F.col("chunk").alias("o"), "v"))).alias("value"))
    return parts.select("key", "part", (F.col("part") * part_chars).alias("start"), "value")


def _joined(entries: Column) -> Column:
    return F.array_join(F.transform(F.sort_array(entries), lambda x: x["v"]), "")


def _chunked_strings(df: DataFrame, key: str, value: str, order_by: Sequence[str], chunk_column: str | None, chunk_width: int) -> DataFrame:
    """Non-null strings as (key, chunk, e), where e holds the order and the string."""
    return df.where(F.col(value).isNotNull()).select(
        F.col(key).alias("key"),
        F.floor(F.col(chunk_column or order_by[0]) / F.lit(chunk_width)).cast("bigint").alias("chunk"),
        F.struct(_order_struct(order_by).alias("o"), F.col(value).alias("v")).alias("e"),
    )


def _joined_chunks(strings: DataFrame) -> DataFrame:
    return strings.groupBy("key", "chunk").agg(_joined(F.collect_list("e")).alias("part"))


# --- any Column function ----------------------------------------------------

def fold_by_key(
    df: DataFrame,
    key: str,
    value: str,
    order_by: Sequence[str],
    fn: Callable[[Column, Column], Column],
    value_type: str | None = None,
) -> DataFrame:
    """Ordered left fold of any Column function ``fn(acc, v)``, seeded by the first value.

    The key's values are gathered into one sorted array, so each key must fit
    in a task's memory; prefer the algebraic forms above for large keys.
    """
    live = df.where(F.col(value).isNotNull())
    vt = value_type or dict(live.dtypes)[value]
    agg = live.groupBy(F.col(key).alias("key")).agg(
        F.sort_array(F.collect_list(F.struct(_order_struct(order_by).alias("o"), F.col(value).alias("v")))).alias("a")
    )
    values = F.transform(F.col("a"), lambda x: x["v"])
    rest = F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0)))
    seed = F.get(values, 0).cast(vt)
    folded = F.aggregate(rest, seed, lambda acc, v: fn(acc, v).cast(vt))
    return agg.select("key", folded.alias("value"))


def _merged(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    return F.reduce(F.slice(values, 2, F.size(values)), F.get(values, F.lit(0)), merge)


def _gathered(rows: DataFrame) -> DataFrame:
    """``rows`` (key, value) with the values of equal keys of each Arrow batch in one array, without a shuffle."""

    def run(batches):
        for batch in batches:
            places = pa.table({"key": batch.column(0), "place": pa.array(range(batch.num_rows), pa.int64())})
            groups = places.group_by("key", use_threads=False).aggregate([("place", "list")]).combine_chunks()
            lists = groups["place_list"].combine_chunks()
            values = pa.ListArray.from_arrays(lists.offsets, batch.column(1).take(lists.values))
            yield pa.RecordBatch.from_arrays([groups["key"].combine_chunks(), values], names=["key", "a"])

    key, value = (rows.schema[c].dataType for c in ("key", "value"))
    return rows.select("key", "value").mapInArrow(run, StructType().add("key", key).add("a", ArrayType(value)))


def merge_by_key(
    df: DataFrame,
    key: str,
    value: Column,
    merge: Callable[[Column, Column], Column],
    row_id: str,
    group_rows: int = 4096,
) -> DataFrame:
    """Each key's non-null values merged by an associative and commutative Column function: (key, value).

    Every task first merges the rows of a key that it reads together, so a hot
    key sends few rows through the shuffle.  These partial results are dealt
    into groups of about ``group_rows`` by a hash of ``row_id``, each group is
    merged, then groups of groups, until one is left: no task holds more than
    such a group of a key.
    """
    rows = df.select(F.col(key).alias("key"), F.struct(F.xxhash64(row_id).alias("part"), value.alias("value")).alias("value"))
    rows = _gathered(rows.where(F.col("value.value").isNotNull()))
    rows = rows.select("key", F.get("a", F.lit(0))["part"].alias("part"), _merged(F.transform("a", lambda x: x["value"]), merge).alias("value"))
    parts = df.count()
    while True:
        parts = -(-parts // group_rows) or 1
        grouped = rows.groupBy("key", F.pmod("part", F.lit(parts)).alias("part")).agg(F.collect_list("value").alias("a"))
        rows = grouped.select("key", "part", _merged(F.col("a"), merge).alias("value"))
        if parts == 1:
            return rows.drop("part")


def merge_in_order_by_key(
    df: DataFrame,
    key: str,
    value: Column,
    merge: Callable[[Column, Column], Column],
    order_by: Sequence[str],
    chunk_width: int = 4096,
) -> DataFrame:
    """Each key's non-null values merged in ``order_by`` order by an associative Column function: (key, value).

    The function needn't be commutative.  Values whose first order column (an
    integer; null comes first) lies in the same chunk of ``chunk_width`` are
    merged first, then ``chunk_width`` neighbouring chunks, and so on, so the
    rows of a hot key are shared by many tasks.
    """
    first = F.col(order_by[0])
    rows = df.select(F.col(key).alias("key"), first.cast("bigint").alias("place"), _order_struct(order_by).alias("o"), value.alias("value"))
    rows = rows.where(F.col("value").isNotNull())
    low, high = df.agg(F.min(first), F.max(first)).first()
    span = (high - low) if low is not None else 0
    rows = rows.withColumn("place", F.col("place") - F.lit(low or 0))
    while True:
        span //= chunk_width
        rows = rows.withColumn("place", F.floor(F.col("place") / F.lit(chunk_width)) if span else F.lit(0))
        grouped = rows.groupBy("key", "place").agg(F.sort_array(F.collect_list(F.struct("o", "value"))).alias("a"))
        merged = _merged(F.transform("a", lambda x: x["value"]), merge)
        rows = grouped.select("key", "place", F.get("a", F.lit(0))["o"].alias("o"), merged.alias("value"))
        if not span:
            return rows.select("key", "value")


# --- level-by-level subtraction ---------------------------------------------

def _block_sum(b: int) -> int:
    """U(b): the digit-by-digit sum below for the three digits of block b alone."""
    digits = f"{b:03d}"
    total, nonzero = 0, 0
    for pos, ch in enumerate(digits):
        d, j = int(ch), 2 - pos
        if d >= 1:
            total += (-1) ** nonzero * (-8) ** j * (2 - d)
        nonzero += d != 0
    return total


# Per three-digit block: U(b), and the parity of its nonzero digits.
_BLOCK_SUMS = [_block_sum(b) for b in range(1000)]
_BLOCK_PARITY = [sum(c != "0" for c in f"{b:03d}") % 2 for b in range(1000)]


def _with_block_tables(df: DataFrame) -> DataFrame:
    """Add the two block tables of ``_alternating_prefix`` as columns, once."""
    return df.select("*", literal_array(_BLOCK_SUMS).alias("__sums"), literal_array(_BLOCK_PARITY).alias("__parity"))


def _alternating_prefix(count: str) -> Column:
    """S(N) = sum over i in [0, N) of (-1)^(nonzero decimal digits of i), N in column ``count``.

    Digit by digit from the top, a prefix with p nonzero digits followed by a
    digit t < d and j free digits contributes (-1)^p * s(t) * (-8)^j, where
    s(0) = 1 and s(t) = -1 otherwise, since the j free digits sum to (1 - 9)^j.
    Grouped by three-digit blocks this is sum_k (-1)^(p_k) * (-512)^k * U(B_k),
    with U a 1,000-entry table and p_k the nonzero digits of the blocks above.
    The tables are read from columns added by ``_with_block_tables``.
    """
    sums, parity = F.col("__sums"), F.col("__parity")
    n = f"`{count}`"
    blocks = [F.expr(f"({n} div {10 ** (3 * k)}) % 1000").cast("int") for k in range(7)]
    total = F.lit(0).cast("bigint")
    above = F.lit(0)
    for k in range(6, -1, -1):
        sign = F.lit(1) - F.lit(2) * F.pmod(above, F.lit(2))
        total = total + sign.cast("bigint") * F.lit((-512) ** k) * F.get(sums, blocks[k]).cast("bigint")
        above = above + F.get(parity, blocks[k])
    return total


def tree_difference(df: DataFrame, key: Column, value: str, bits: int = 16) -> DataFrame:
    """Subtraction folded in runs of ten, level by level, until one value remains.

    The value at ascending position i ends up with sign (-1)^(nonzero digits
    of i): it keeps a plus only at levels where it heads its run.  Equal
    values are interchangeable, so we count each distinct value, find how many
    smaller values precede it and weight it by S(start + count) - S(start).

    Distinct values share a bucket when all but their lowest ``bits`` bits are
    equal, buckets share a larger one by the next bits, and so on.  Running
    counts inside each bucket add up to a value's start, and no task sorts
    more than 2^bits rows of a bucket.
    """
    live = df.where(F.col(value).isNotNull()).select(key.alias("key"), F.col(value).cast("bigint").alias("v"))
    levels = [live.groupBy("key", "v").agg(F.count(F.lit(1)).alias("cnt"))]
    shifts = list(range(bits, 64, bits))
    for _ in shifts:
        levels.append(levels[-1].groupBy("key", F.shiftright("v", bits).alias("v")).agg(F.sum("cnt").alias("cnt")))
    starts = None
    for rows in reversed(levels):
        parent = F.shiftright("v", bits) if starts is not None else F.lit(0).cast("bigint")
        rows = rows.withColumn("parent", parent)
        inside = Window.partitionBy("key", "parent").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("start", F.coalesce(F.sum("cnt").over(inside), F.lit(0)))
        if starts is not None:
            rows = rows.join(starts, ["key", "parent"]).withColumn("start", F.col("start") + F.col("earlier"))
        placed = rows.select("key", "v", "cnt", "start")
        starts = placed.select("key", F.col("v").alias("parent"), F.col("start").alias("earlier"))
    placed = _with_block_tables(placed.withColumn("end", F.col("start") + F.col("cnt")))
    weight = _alternating_prefix("end") - _alternating_prefix("start")
    contribution = F.col("v").cast(EXACT) * weight.cast(EXACT)
    agg = placed.groupBy("key").agg(F.sum(contribution).alias("value"), F.sum("cnt").alias("n"))
    levels = F.when(F.col("n") <= 1, F.lit(0)).otherwise(F.length((F.col("n") - 1).cast("string")))
    return agg.select("key", F.col("value").cast(EXACT).alias("value"), levels.cast("int").alias("levels"))
