"""Approximate summaries against exact answers on the stored pairs."""

import os

import pytest
from pyspark.sql import functions as F

from pairflow.plans import pairs

TABLES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=TABLES)
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_keys_within_five_percent(spark, tables_dir):
    exact = spark.read.parquet(f"{tables_dir}/kv_pairs.parquet").where(F.col("key").isNotNull()).select("key").distinct().count()
    estimate = pairs.approx_distinct_keys(spark, tables_dir).first()["distinct_keys"]
    assert abs(estimate - exact) <= 0.05 * exact


def test_heavy_hitters_guarantees(spark, tables_dir):
    kv = spark.read.parquet(f"{tables_dir}/kv_pairs.parquet")
    n = kv.count()
    exact = {r["key"]: r["count"] for r in kv.where(F.col("key").isNotNull()).groupBy("key").count().collect()}
    got = {r["key"]: r["est_freq"] for r in pairs.approx_heavy_hitters(spark, tables_dir).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.005 * n
        assert abs(est - exact[key]) <= 0.001 * n


def test_heavy_hitters_with_tiny_summaries(spark):
    """Forty tracked keys over a skewed bag still keep the hot ones (made-up keys)."""
    from pairflow.operators.sketches import heavy_hitters

    rows = [("hot",)] * 3000 + [("warm",)] * 800 + [(f"k{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "key string").repartition(7)
    got = {r["key"]: r["est_freq"] for r in heavy_hitters(df, "key", share=0.05, tracked=40).collect()}
    assert set(got) == {"hot", "warm"}
    n = len(rows)
    assert abs(got["hot"] - 3000) <= 2.7 / 40 * n and abs(got["warm"] - 800) <= 2.7 / 40 * n


def test_heavy_hitters_without_keys(spark):
    from pairflow.operators.sketches import heavy_hitters

    for rows in ([], [(None,), (None,)]):
        assert heavy_hitters(spark.createDataFrame(rows, "key string"), "key").collect() == []


def test_quantiles_rank_error(spark, tables_dir):
    values = sorted(r[0] for r in spark.read.parquet(f"{tables_dir}/kv_pairs.parquet").where(F.col("value").isNotNull()).select("value").collect())
    m = len(values)
    for r in pairs.approx_value_quantiles(spark, tables_dir).collect():
        q, v = r["q"], r["value"]
        assert v in set(values)
        at_most = sum(1 for x in values if x <= v)
        below = sum(1 for x in values if x < v)
        assert at_most >= (q - 0.01) * m and below <= (q + 0.01) * m


def test_sample_is_reproducible_and_sized(spark, tables_dir):
    kv = spark.read.parquet(f"{tables_dir}/kv_pairs.parquet")
    n = kv.count()
    a = pairs.sample_pairs(spark, tables_dir, seed=7)
    b = pairs.sample_pairs(spark, tables_dir, seed=7)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    assert rows_a == sorted(map(tuple, b.collect()), key=repr)
    assert abs(len(rows_a) - 0.01 * n) <= 5 * (0.0099 * n) ** 0.5
    assert a.columns == kv.columns
