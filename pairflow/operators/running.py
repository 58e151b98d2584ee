"""Values of all earlier rows of a group, with each group, however large, spread over many tasks.

A plain window keeps a whole group in one task.  Here the rows are first split
into parts by ranges of their order, a window runs inside each part, and what
the parts before it add comes from a table of one row for each group and part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairflow.storage import shared_dir


def in_parts(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` stored with a column ``part``: the number of the range of ``order`` that holds the row."""
    shared_dir(df.sparkSession)
    return df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()


def running(df: DataFrame, group: Sequence[str], order: Sequence[str], sums: Mapping[str, str] | None = None,
            latest: Mapping[str, str] | None = None) -> DataFrame:
    """``df`` with new columns over the earlier rows of each group; ``df`` comes from ``in_parts``.

    ``sums`` maps new names to columns to add up (0 without earlier rows),
    ``latest`` to columns without nulls whose last value is wanted (null
    without one).  ``order`` must be unique in a group and agree with that of
    the parts.  A null in ``group`` is a value like any other.
    """
    sums, latest = sums or {}, latest or {}
    inner = Window.partitionBy(*group, "part").orderBy(*order)
    outer = Window.partitionBy(*group).orderBy("part")
    earlier = (Window.unboundedPreceding, -1)
    rows = df.select(
        "*",
        *[F.coalesce(F.sum(c).over(inner.rowsBetween(*earlier)), F.lit(0)).alias(n) for n, c in sums.items()],
        *[F.lag(c).over(inner).alias(n) for n, c in latest.items()])
    ends = df.groupBy(*group, "part").agg(
        *[F.sum(c).alias(n) for n, c in sums.items()],
        *[F.max_by(c, F.struct(*order)).alias(n) for n, c in latest.items()])
    before = ends.select(
        *[F.col(c).alias(f"{c}_of_part") for c in (*group, "part")],
        *[F.coalesce(F.sum(n).over(outer.rowsBetween(*earlier)), F.lit(0)).alias(f"{n}_before") for n in sums],
        *[F.lag(n).over(outer).alias(f"{n}_before") for n in latest])
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"{c}_of_part")) for c in (*group, "part")))
    return rows.join(before, same).select(
        *df.columns,
        *[(F.col(n) + F.col(f"{n}_before")).alias(n) for n in sums],
        *[F.coalesce(n, f"{n}_before").alias(n) for n in latest])
