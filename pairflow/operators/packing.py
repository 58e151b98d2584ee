"""Assigning whole keys to partitions of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairflow.operators.running import in_parts, running

SENT_SIZES = 1 << 16


def deal(loads: list[int], size: int, items: int) -> list[int]:
    """How many of ``items`` equal items each bin gets if every item goes to a bin with the least load.

    Bin i takes its items at loads ``loads[i]``, ``loads[i] + size`` and so on,
    and the ``items`` smallest of all these loads are the ones used.
    """

    def below(level: int) -> list[int]:
        return [max(0, -((load - level) // size)) for load in loads]

    low, high = min(loads), max(loads) + size * items + 1  # ``low`` places too few items or just enough
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if sum(below(middle)) <= items else (low, middle)
    counts = below(low)
    left = items - sum(counts)
    for i, load in enumerate(loads):
        if left and load + counts[i] * size == low:
            counts[i] += 1
            left -= 1
    return counts


def plan_partitions(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """(key, freq, partition): every key with its rows and the partition for all of them.

    Keys are dealt from the most to the least frequent, each to the partition
    with the fewest rows so far.  So no partition exceeds another by more than
    the rows of its least frequent key.  Keys with equally many rows are dealt
    together: the caller's process sees one number for each different
    frequency, of which n rows have at most sqrt(2 n), and never the keys.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    counts = in_parts(df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("freq")), ["freq", "key"])
    loads, ends = [0] * partitions, []
    for freq, keys in counts.groupBy("freq").count().orderBy(F.desc("freq")).toLocalIterator():
        dealt = deal(loads, freq, keys)
        upto = 0
        ends.append((freq, [upto := upto + n for n in dealt]))
        loads = [load + n * freq for load, n in zip(loads, dealt)]
    shares = df.sparkSession.createDataFrame(ends, "freq bigint, ends array<bigint>")
    ranked = running(counts.withColumn("one", F.lit(1)), ["freq"], ["key"], sums={"rank": "one"})
    joined = ranked.join(F.broadcast(shares) if len(ends) <= SENT_SIZES else shares, "freq")
    place = F.size(F.filter("ends", lambda end: end <= F.col("rank")))
    return joined.select(F.col("key").alias(key), "freq", place.alias("partition"))
