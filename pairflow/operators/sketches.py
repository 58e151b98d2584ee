"""One-pass, bounded-memory summaries: distinct count, heavy hitters, quantiles, samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_GROUPS = 256

def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values: (distinct_keys double)."""
    return df.agg(F.approx_count_distinct(col, rsd=rsd).cast("double").alias("distinct_keys"))


def approx_quantiles(df: DataFrame, col: str, probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Values at the given ranks, rank error at most 1/accuracy: one row per q.

    Spark's Greenwald-Khanna summary returns values that occur in the input;
    without any, every value is null.
    """
    probs = [float(p) for p in probabilities]
    agg = df.agg(F.percentile_approx(col, probs, accuracy).alias("values"))
    rows = F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("i", "q")
    return agg.select("values", rows).select("q", F.get("values", F.col("i")).alias("value"))


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with estimated counts: (key, est_freq).

    Spark's frequent-items sketch follows ``tracked`` keys and over-counts one
    by at most 2.7 / tracked of all rows, so every key with ``share`` of the
    rows is reported.  Null keys are skipped.  Sketches of partitions are
    combined in groups first, then across groups.
    """
    keys = df.select(F.col(key).cast("string").alias("key")).where(F.col("key").isNotNull())
    groups = keys.groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(key, {tracked})").alias("sketch"))
    # At most 1 / share keys hold that much; twice as many leave room for over-counting.
    # Grouped by a constant, no keys give no row instead of a sketch without a type.
    best = groups.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch")).select(
        F.explode(F.expr(f"approx_top_k_estimate(sketch, {min(tracked, int(2 / share))})")).alias("top"))
    # A row count needs no columns: on Parquet it reads file metadata only.
    total = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    return best.where(F.col("top.count") >= F.lit(share) * total).select(
        F.col("top.item").alias("key"), F.col("top.count").alias("est_freq"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each stored row kept independently with probability ``fraction``.

    ``df`` is read from files.  The draw hashes the row's file name, its place
    in the file and the seed, so it doesn't depend on how files are split.
    """
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return df.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))
