"""Sources, partitioning, and the shape of the physical plans."""

import pytest
from pyspark.sql import functions as F

from pairflow.plans import numbers, pairs, words
from pairflow.sources.inline import inline_table
from pairflow.sources.ranges import integer_range, sliced_range


def test_integer_range(spark):
    df = integer_range(spark, 1000, 7)
    assert df.rdd.getNumPartitions() == 7
    assert sorted(r[0] for r in df.collect()) == list(range(1, 1001))
    assert integer_range(spark, 0).count() == 0
    with pytest.raises(ValueError):
        integer_range(spark, -1)
    with pytest.raises(ValueError):
        integer_range(spark, 10, 0)


def test_sliced_range_is_contiguous(spark):
    df = sliced_range(spark, 1003, 10)
    parts = df.rdd.glom().collect()
    assert len(parts) == 10
    flat = [r[0] for part in parts for r in part]
    assert flat == list(range(1, 1004))
    for part in parts:
        vals = [r[0] for r in part]
        assert vals == list(range(vals[0], vals[0] + len(vals)))
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_inline_empty_keeps_schema(spark):
    df = inline_table(spark, [], "ord bigint, word string")
    assert df.count() == 0 and df.dtypes == [("ord", "bigint"), ("word", "string")]


def test_repartition_count(spark, sf0001):
    df = pairs.repartition(spark, sf0001, 16)
    assert df.rdd.getNumPartitions() == 16
    assert df.count() == spark.read.parquet(f"{sf0001}/kv_pairs.parquet").count()


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    pairs.sort_pairs, pairs.reduce_by_key, pairs.concat_by_key, pairs.sum_by_key, numbers.digit_extremes,
    numbers.letter_extremes, numbers.tree_reduce, numbers.reduce_sensitivity, words.explode_characters,
])
def test_no_python_outside_callables(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node


def test_digit_and_letter_jobs_scan_once_and_prune(spark, sf0001):
    for job in (numbers.digit_extremes, numbers.letter_extremes):
        df = job(spark, sf0001)
        plan = plan_of(df)
        assert plan.count("FileScan parquet") == 1
        assert "ReadSchema: struct<n:bigint>" in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(words.mark_collisions(spark, sf0001))
    assert "PushedFilters: [IsNotNull(word), Not(EqualTo(word,))]" in plan
