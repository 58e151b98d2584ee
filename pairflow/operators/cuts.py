"""A search for cuts that change the result of a reducer.

A reducer may run in parallel only if folding two neighbouring stretches of a
key's values apart, and then their results, gives the same as one fold from the
left.  Here any binary Column function is tried at random cuts of every key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairflow.storage import job_dir, remove_own

CUTS = 24  # if half of a key's cuts change the result, all of these miss with a chance of 1 in 16 million


def _numbered(df: DataFrame, key: str, value: str, order_by: Sequence[str], chunk_width: int) -> DataFrame:
    """Non-null values as (key, i, v, n): i is the place among the key's n values, from 1.

    Places are counted within chunks of the first order column, after the
    number of values in earlier chunks, so a hot key is sorted by many tasks.
    """
    order = [f"o{i}" for i in range(len(order_by))]
    rows = df.where(F.col(value).isNotNull()).select(
        F.col(key).alias("key"), F.col(value).alias("v"), F.floor(F.col(order_by[0]) / F.lit(chunk_width)).alias("chunk"),
        *(F.col(c).alias(o) for c, o in zip(order_by, order)))
    whole = Window.partitionBy("k")
    earlier = whole.orderBy("c").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(F.col("key").alias("k"), F.col("chunk").alias("c")).agg(F.count("*").alias("size"))
    counts = counts.select("k", "c", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(whole).alias("n"))
    rows = rows.withColumn("i", F.row_number().over(Window.partitionBy("key", "chunk").orderBy(*order)))
    rows = rows.join(counts, rows["key"].eqNullSafe(counts["k"]) & rows["chunk"].eqNullSafe(counts["c"]))
    return rows.select("key", (F.col("i") + F.col("before")).alias("i"), "v", "n")


def breaking_cuts(
    df: DataFrame,
    key: str,
    value: str,
    order_by: Sequence[str],
    reducers: Mapping[str, Callable[[Column, Column], Column]],
    value_type: str,
    cuts: int = CUTS,
    stretch: int = 1 << 19,
    chunk_width: int = 1 << 16,
) -> DataFrame:
    """Per reducer and key a cut that changes the result: (reducer, key, n_before, whole, parts).

    ``whole`` is the fold of all values, ``parts`` that of the first
    ``n_before`` and the others apart.  Keys of up to ``cuts`` + 1 values are
    tried at every cut, larger ones at ``cuts`` random cuts, the same in every
    run.  A key has no row if none of them changes the result.

    A fold by an unknown function has to follow the order, so each step folds
    the next ``stretch`` values of the keys that have more and stores the
    results; there are as many steps as the largest key has stretches.
    """
    spark = df.sparkSession
    rows = _numbered(df, key, value, order_by, chunk_width).where("n > 1")
    step = F.floor((F.col("i") - 1) / F.lit(stretch)).cast("bigint").alias("step")
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("i", "v"))), lambda e: e["v"])
    folder = job_dir(spark, "breaking_cuts")
    grouped = rows.groupBy("key", "n", step).agg(ordered.alias("a"))
    grouped.write.partitionBy("step").parquet(folder)  # so each step reads only its own values
    values = spark.read.schema(grouped.schema).parquet(folder)
    last = (rows.agg(F.max("n")).first()[0] or 1) - 1
    some = F.transform(F.sequence(F.lit(1), F.lit(cuts)), lambda j: F.pmod(F.xxhash64("key", j), F.col("n") - 1) + 1)
    at = F.when(F.col("n") <= cuts + 1, F.sequence(F.lit(1).cast("bigint"), F.col("n") - 1)).otherwise(F.array_distinct(some))
    unset = F.lit(None).cast(value_type)
    start = F.struct(unset.alias("whole"), F.transform(at, lambda c: F.struct(c.alias("at"), unset.alias("x"), unset.alias("y"))).alias("cuts"))

    def search(name: str, fn: Callable[[Column, Column], Column]) -> DataFrame:
        def call(a: Column, b: Column) -> Column:
            return fn(a, b).cast(value_type)

        def from_first(a: Column, i: Column) -> Column:
            return F.aggregate(F.slice(a, i + 2, F.size(a)), F.get(a, i), call)

        def add(state: Column, before: int) -> Column:
            """``state`` after the values of column ``a``, which follow the key's first ``before`` ones."""
            def folded(a: Column) -> Column:
                def prefix(part: Column) -> Column:
                    return F.aggregate(part, state["whole"], call) if before else from_first(part, F.lit(0))

                def moved(c: Column) -> Column:
                    i = (c["at"] - F.lit(before)).cast("int")  # the cut's place in ``a``
                    x = F.when(i.between(1, F.size(a)), prefix(F.slice(a, F.lit(1), i))).otherwise(c["x"])
                    y = F.when(i < 0, F.aggregate(a, c["y"], call)).when(i < F.size(a), from_first(a, i))
                    return F.struct(c["at"].alias("at"), x.alias("x"), y.alias("y"))

                return F.struct(prefix(a).alias("whole"), F.transform(state["cuts"], moved).alias("cuts"))

            # As the only element of an array, the values are read once for all folds.
            return F.get(F.transform(F.array(F.transform("a", lambda v: v.cast(value_type))), folded), F.lit(0))

        # Stored, as the optimizer would otherwise repeat the fold for every use of its result.
        states = values.where("step = 0").select("key", "n", start.alias("s"), "a").select("key", "n", add(F.col("s"), 0).alias("s")).checkpoint()
        ended = []
        for i in range(1, last // stretch + 1):
            ended.append(states.where(F.col("n") <= i * stretch))
            more = values.where(F.col("step") == i).select(F.col("key").alias("k"), "a")
            joined = states.where(F.col("n") > i * stretch).join(more, F.col("key").eqNullSafe(F.col("k")))
            states = joined.select("key", "n", add(F.col("s"), i * stretch).alias("s")).checkpoint()
        states = reduce(DataFrame.unionByName, ended, states)
        results = F.transform("s.cuts", lambda c: F.struct(c["at"].alias("n_before"), call(c["x"], c["y"]).alias("parts")))
        found = states.select("key", F.col("s.whole").alias("whole"), results.alias("r"))
        found = found.select("key", "whole", F.get(F.filter("r", lambda c: ~c["parts"].eqNullSafe(F.col("whole"))), F.lit(0)).alias("r"))
        return found.where("r IS NOT NULL").select(F.lit(name).alias("reducer"), "key", "r.n_before", "whole", "r.parts")

    found = reduce(DataFrame.unionByName, [search(name, fn) for name, fn in reducers.items()])
    remove_own(spark, folder)
    return found
