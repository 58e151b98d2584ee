"""Exact integer sums that stay on fast 64-bit hash aggregation.

A ``bigint`` sum raises under ANSI mode once it passes 2^63, and a sum over
``decimal(38,0)`` is several times slower than a ``long`` sum because every
update goes through arbitrary-precision arithmetic.  We split each value into
three 21-bit limbs, sum each limb as a ``long`` (partial aggregation and
whole-stage codegen keep working), and recombine the three limb totals into a
``decimal(38,0)`` once per group.  The low and middle limbs are below 2^21, so
their sums cannot overflow before 2^42 rows land in one group; the high limb
lies in [-2^21, 2^21].
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"
_LIMB_BITS = 21
_LIMB_MASK = (1 << _LIMB_BITS) - 1


def _limbs(col: Column) -> list[Column]:
    high = F.shiftright(col, 2 * _LIMB_BITS)
    mid = F.shiftright(col, _LIMB_BITS).bitwiseAND(F.lit(_LIMB_MASK))
    low = col.bitwiseAND(F.lit(_LIMB_MASK))
    return [high, mid, low]


def exact_sum_parts(col: Column | str, name: str) -> list[Column]:
    """Aggregate expressions whose results ``exact_sum_of`` recombines."""
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("bigint")
    return [F.sum(part).alias(f"{name}__{i}") for i, part in enumerate(_limbs(c))]


def exact_sum_of(name: str) -> Column:
    """Recombine the limb totals made by ``exact_sum_parts``; null if no value."""
    high, mid, low = (F.col(f"{name}__{i}").cast(EXACT) for i in range(3))
    scale_high = F.lit(1 << (2 * _LIMB_BITS)).cast(EXACT)
    scale_mid = F.lit(1 << _LIMB_BITS).cast(EXACT)
    total = high * scale_high + mid * scale_mid + low
    return total.cast(EXACT)


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded once to the nearest double, null when ``count`` is zero.

    The total is scaled by a power of two so that its integer quotient has
    about 60 bits.  A last bit says whether a remainder is left, so turning
    the quotient into a double rounds as the exact fraction would, and taking
    the power of two back out is exact.
    """
    c = F.nullif(count, F.lit(0)).cast(EXACT)
    size = F.abs(total.cast(EXACT))
    log = F.floor(F.log2(F.greatest(size, F.lit(1).cast(EXACT)).cast("double") / c.cast("double")))
    power = F.least(F.greatest(F.lit(60) - log, F.lit(0)), F.lit(120)).cast("int")
    half = (power / 2).cast("int")
    one, two = F.expr("1L"), F.expr("1L")
    low, high = F.call_function("shiftleft", one, half), F.call_function("shiftleft", two, power - half)
    scaled = size * low.cast(EXACT) * high.cast(EXACT)
    rest = scaled % c
    quotient = ((scaled - rest) / c).cast(EXACT) * 2 + F.when(rest > 0, F.lit(1)).otherwise(F.lit(0))
    mean = quotient.cast("double") / 2 / low.cast("double") / high.cast("double")
    return F.when(total < 0, -mean).otherwise(mean)


def chunk_index(order: str, lo: str, hi: str, chunks: int) -> Column:
    """``floor((order - lo) * chunks / (hi - lo + 1))``, exact, as bigint.

    Arguments are column names.  When ``(hi - lo) * chunks`` stays well
    inside 64 bits (the usual case) this is one long multiplication and one
    integral division; only ranges near 2^63 take the decimal path.  ``CASE
    WHEN`` evaluates one branch per row, and SQL ``div`` is exact for both.
    """
    o, low, high = (f"`{c}`" for c in (order, lo, hi))
    limit = float(2 ** 61) / chunks
    return F.expr(
        f"CASE WHEN CAST({high} AS DOUBLE) - CAST({low} AS DOUBLE) < {limit!r} "
        f"THEN ({o} - {low}) * {chunks} DIV ({high} - {low} + 1) "
        f"ELSE CAST((CAST({o} AS DECIMAL(38,0)) - CAST({low} AS DECIMAL(38,0))) * {chunks} "
        f"DIV (CAST({high} AS DECIMAL(38,0)) - CAST({low} AS DECIMAL(38,0)) + 1) AS BIGINT) END"
    )


def literal_array(values: list[int]) -> Column:
    """An array literal of integers, built in one SQL expression.

    One ``F.lit`` per element would cost a round trip to the JVM each, which
    adds seconds to building a plan with 1,000-entry lookup tables.
    """
    return F.expr("array(" + ", ".join(str(int(v)) for v in values) + ")")
