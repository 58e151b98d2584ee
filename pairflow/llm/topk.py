"""Exact nearest vectors by inner product, from sorted lists with score bounds.

A block of vectors is read like one sorted list per component, from the end
that helps the query most.  What has been read of a vector gives its score
within a lower and an upper bound.  Reading stops once no other vector can
reach the k-th lower bound; the few left are scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.sources.tables import read_table

BLOCK_ROWS = 8192
BLOCK_QUERIES = 512
DEPTHS = (0.25, 0.5, 0.75, 1.0)  # of the lists, read one after the other
_LONG = (1 << 63) - 1


def block_top(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """The best ``k`` of a block for each query: yields (query id, vector id, score); ties to smaller ids."""
    n = len(vectors)
    x, q = vectors.astype(np.float64), queries.astype(np.float64)
    order = np.argsort(x, axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.broadcast_to(np.arange(n)[:, None], order.shape), axis=0)
    ascending = np.take_along_axis(x, order, axis=0)
    up, down = np.maximum(q, 0), np.minimum(q, 0)
    slack = 1e-9 * (np.abs(q) @ np.abs(x).max(axis=0))  # for sums past 2**53
    left = np.arange(len(q))
    for depth in DEPTHS:
        read = int(np.ceil(depth * n))
        high, low = rank >= n - read, rank < read  # read from the top, and from the bottom
        seen = np.where(high, x, 0) @ up[left].T + np.where(low, x, 0) @ down[left].T
        rest_high, rest_low = (~high).astype(np.float64), (~low).astype(np.float64)
        most = seen + rest_high @ (up[left] * ascending[n - read]).T + rest_low @ (down[left] * ascending[read - 1]).T
        least = seen + rest_high @ (up[left] * ascending[0]).T + rest_low @ (down[left] * ascending[-1]).T
        least[ids[:, None] == query_ids[left][None, :]] = -np.inf  # a query doesn't find itself
        bar = np.partition(least, -min(k, n), axis=0)[-min(k, n)] - slack[left]
        able = most >= bar
        done = (able.sum(axis=0) <= 4 * k) | (depth == 1.0)
        for i in np.flatnonzero(done):
            at = np.flatnonzero(able[:, i])
            at = at[ids[at] != query_ids[left[i]]]
            scores = vectors[at] @ queries[left[i]]
            for j in np.lexsort((ids[at], -scores))[:k] if scores.dtype != object else sorted(
                    range(len(at)), key=lambda j: (-scores[j], ids[at[j]]))[:k]:
                yield query_ids[left[i]], ids[at[j]], max(-_LONG - 1, min(_LONG, int(scores[j])))
        left = left[~done]
        if not len(left):
            return


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query row the ``k`` other rows of highest inner product: (query_id, rank, id, score).

    Components x become floor(scale * x), so scores are whole numbers; past the
    64-bit range they stop at its ends.  Vectors that are null, empty or hold a
    null or non-finite component, and rows without an id, take no part;
    vectors of different lengths don't meet.  Ties go to the smaller id.  Of
    query rows with the same id one is asked.
    """
    numbers = F.col(vector_col).cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & usable & (F.size(numbers) > 0)).select(
        F.col(id_col).cast("bigint").alias("id"), numbers.alias("v"), F.size(numbers).alias("width"), is_query.alias("asked"))
    n, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    parts, sets = -(-n // BLOCK_ROWS) or 1, -(-asked // BLOCK_QUERIES) or 1
    # Every block of queries meets every block of vectors once.
    own = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("bigint").alias("part")
    blocks = rows.select("width", own, F.explode(F.sequence(F.lit(0), F.lit(sets - 1))).alias("queries"), "id", "v")
    queries = rows.where("asked").groupBy("id", "width").agg(F.min("v").alias("v")).select(
        "width", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part"),
        F.pmod(F.xxhash64("id"), F.lit(sets)).cast("int").alias("queries"), "id", "v")

    def search(key, block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(asked):
            width = key[0].as_py()
            ids, query_ids = block.column("id").to_numpy(), asked.column("id").to_numpy()
            a, b = (np.floor(scale * t.column("v").combine_chunks().flatten().to_numpy().reshape(-1, width)) for t in (block, asked))
            exact = np.abs(a).max() * np.abs(b).max() * width < 2.0 ** 62
            a, b = (m.astype(np.int64) if exact else np.array([[int(x) for x in r] for r in m], object) for m in (a, b))
            found = list(block_top(a, ids, b, query_ids, k))
        q, v, s = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "id": pa.array(v, pa.int64()), "score": pa.array(s, pa.int64())})

    keys = ("width", "part", "queries")
    best = blocks.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
