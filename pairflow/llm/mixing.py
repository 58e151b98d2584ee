"""Mixing sources to target weights, with better documents more likely to be taken.

Every document draws an exponential key whose rate is its quality weight, so
taking a source in order of its keys is a weighted sample without
replacement.  Running sizes in that order fill the source's budget.  A budget
above the source's size takes complete passes first and samples the rest.
Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.sources.tables import read_table
from pairflow.storage import shared_dir

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2
BUCKET_DOCS = 20_000
SEED = 11


def text_size(text: Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def text_quality(text: Column) -> Column:
    """A weight in (0, 1]: lower for texts full of markup symbols."""
    symbols = F.regexp_count(text, F.lit("[#*$%&|<>]")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(1 / (1 + 20 * symbols), F.lit(1.0))


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, passes: int = MOST_PASSES) -> DataFrame:
    """Target of each (source, source_size, docs) row, with its number of complete passes.

    Sources in code-point order, null last, get the ``weights`` in turn and
    divide ``share`` times the total size.  A source stops at ``passes`` times
    its size and the others share the excess by weight: then every target is
    a common level times the weight, or the source's limit.  Filling sources
    in the order in which they reach their limits, the level is the greatest
    that the remaining budget per remaining weight takes.
    """
    everything = Window.partitionBy(F.lit(0))  # one row per source
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (place - 1) % len(weights))
    rows = sizes.withColumn("weight", weight).withColumn("limit", passes * F.col("source_size").cast("double"))
    order = everything.orderBy(F.col("limit") / F.col("weight"), "source")
    spent = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    rows = rows.withColumn("level", (share * total - spent) / left)
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    rows = rows.withColumn("target", target)
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return rows.select("source", "source_size", "docs", "rate", "target", full.cast("bigint").alias("passes"))


def mix(docs: DataFrame, size: Column, quality: Column, id_col: str = "doc_id", source_col: str = "source", seed: int = SEED) -> DataFrame:
    """How much of every document the mix takes; the same for every run and partitioning.

    Columns: the id, ``size``, ``source_size``, ``target`` (of its source)
    and ``taken``: the size times complete passes, plus what the sample takes.
    Only the last sampled document of a source is taken in part.  Documents of size 0,
    null texts among them, take nothing.  Rows with equal ids are told apart
    by size alone; fully equal rows keep an order of their own.
    """
    shared_dir(docs.sparkSession)
    draw = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), quality.alias("quality"), draw.alias("draw"))
    rows = rows.withColumn("key", -F.log("draw") / F.greatest("quality", F.lit(1e-6))).drop("draw").checkpoint()
    sizes = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("docs"), F.avg("quality").alias("rate"))
    targets = source_targets(sizes)
    joined = rows.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    # A bucket holds neighbouring keys; running sizes are taken per bucket and over the buckets' sums.
    count = F.ceil(F.col("docs") / BUCKET_DOCS)
    bucket = F.least(F.floor((1 - F.exp(-F.col("key") * F.col("rate"))) * count), count - 1)
    joined = joined.select("id", "r.source", "size", "key", "source_size", "target", "passes", bucket.alias("bucket"))
    sums = joined.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    over = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("total").over(over), F.lit(0)).alias("earlier"))
    own = Window.partitionBy("source", "bucket").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ran = joined.withColumn("ran", F.sum("size").over(own)).join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    budget = F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("bigint")
    sampled = F.greatest(F.lit(0), F.least("size", budget - (F.col("earlier") + F.col("ran") - F.col("size"))))
    return ran.select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("passes") + sampled).alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mix(read_table(spark, tables_dir, "documents"), text_size(F.col("text")), text_quality(F.col("text")))
