"""Connected components of links between integer ids, by repeated shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairflow.storage import shared_dir


def components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id in ``links`` (a, b): the smallest id reachable from it.

    Each pass hangs an id's larger neighbours, then all its neighbours, below
    the smallest one, until every id points at its component's smallest.  No
    step gathers an id's neighbours: minima are aggregated and joined back.
    Links of an id with itself, repeated links and nulls are ignored.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = edges.where("a != b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        joined = edges.join(least, "a")
        edges = joined.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = edges.select("e.*").where("a != b").distinct().checkpoint()
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
