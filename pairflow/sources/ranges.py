"""Integer range sources.

Both produce one ``bigint`` column holding 1..n.  ``integer_range`` may spread
the rows over ``partitions`` partitions by a round-robin shuffle, as a caller
who wants a given parallelism for later stages would.  ``sliced_range`` makes
``partitions`` contiguous ascending slices straight from ``spark.range``, so
no shuffle ever moves a row: at any scale each task generates its own slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _validate(n: int, partitions: int | None) -> None:
    if n < 0:
        raise ValueError(f"n must be at least 0, got {n}")
    if partitions is not None and partitions < 1:
        raise ValueError(f"partitions must be at least 1, got {partitions}")


def integer_range(
    spark: SparkSession, n: int | None = None, partitions: int | None = None, column: str = "n"
) -> DataFrame:
    """Integers 1..n (default 1,000,000), shuffled over ``partitions`` if given."""
    n = 1_000_000 if n is None else n
    _validate(n, partitions)
    df = spark.range(1, n + 1).select(F.col("id").alias(column))
    if partitions is not None:
        df = df.repartition(partitions)
    return df


def sliced_range(
    spark: SparkSession, n: int | None = None, partitions: int | None = None, column: str = "n"
) -> DataFrame:
    """Integers 1..n (default 10,000,000) in ``partitions`` (default 200) contiguous slices."""
    n = 10_000_000 if n is None else n
    partitions = 200 if partitions is None else partitions
    _validate(n, partitions)
    return spark.range(1, n + 1, 1, partitions).select(F.col("id").alias(column))
