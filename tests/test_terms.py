"""Central terms against a dense solution, index lookups, and merges of hot keys."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairflow.operators import reducers
from pairflow.plans import profile, results, terms


def _dense(texts):
    """Rank and number of neighbours of every term, from the linear system."""
    met = {}
    for text in texts:
        t = (text or "").lower().split()
        for a, b in zip(t, t[1:]):
            if a != b:
                met[a, b] = met.get((a, b), 0) + 1
                met[b, a] = met.get((b, a), 0) + 1
    names = sorted({a for a, _ in met})
    w = np.zeros((len(names), len(names)))
    for (a, b), n in met.items():
        w[names.index(a), names.index(b)] = n
    step = (w / w.sum(axis=1, keepdims=True)).T
    rank = np.linalg.solve(np.eye(len(names)) - 0.85 * step, np.full(len(names), 0.15 / len(names)))
    return {t: (int((w[i] > 0).sum()), rank[i]) for i, t in enumerate(names)}


def test_central_terms(spark):
    """Made-up texts: a hub, a chain, a part of its own, repeats, nulls and single words."""
    texts = [f"hub leaf{i}" for i in range(30)] * 3 + ["a b c d e f g", "X y", "x Y", "same same", "alone", "", None, " hub\ta  b "]
    found = terms.central_terms(spark.createDataFrame([(t,) for t in texts], "word string"), "word")
    got = {r["term"]: (r["n_neighbours"], r["rank"]) for r in found.collect()}
    want = _dense(texts)
    assert got.keys() == want.keys() and sum(r for _, r in got.values()) == pytest.approx(1, rel=0.01)
    for term, (n, rank) in want.items():
        assert got[term][0] == n and got[term][1] == pytest.approx(rank, rel=0.01)
    assert terms.central_terms(spark.createDataFrame([("alone",)], "word string"), "word").count() == 0


def test_central_terms_of_the_pairs_solve_their_equation(spark, sf0001):
    texts = spark.read.parquet(os.path.join(sf0001, "kv_pairs.parquet")).dropDuplicates(["pair_id"])
    want = _dense([r[0] for r in texts.select("word").collect()])
    got = {r["term"]: r["rank"] for r in terms.term_rank(spark, sf0001).collect()}
    assert got.keys() == want.keys() and all(got[t] == pytest.approx(want[t][1], rel=0.01) for t in want)


def test_key_terms_shuffle_their_counts_once(spark, tmp_path):
    """Made-up pairs with a null key, a null text, blanks and a copy; the counts per key and term are dealt out once."""
    rows = [(1, None, "a A b"), (2, "k", "a"), (2, "k", "a"), (3, "k", None), (4, "m", " \t"), (5, "n", "c")]
    spark.createDataFrame(rows, "pair_id bigint, key string, word string").write.parquet(str(tmp_path / "kv_pairs.parquet"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan is complete before it runs
    try:
        found = terms.key_terms(spark, str(tmp_path))
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = {tuple(r)[:5] for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert got == {(None, 1, "b", 1, 1), (None, 2, "a", 2, 2), ("k", 1, "a", 1, 2), ("n", 1, "c", 1, 1)}
    assert len(re.findall(r"^\W*Exchange hashpartitioning\(key#\d+, term#\d+,", plan, re.MULTILINE)) == 1


def test_index_is_sorted_and_replaced(spark, tmp_path):
    path = str(tmp_path / "index")
    terms.write_index(spark.createDataFrame([(1, "old words")], "doc_id bigint, text string"), path)
    docs = spark.createDataFrame([(1, "Cat, dog; cat2dog"), (2, None), (3, "42"), (4, "Éa")], "doc_id bigint, text string")
    terms.write_index(docs, path)
    index = spark.read.parquet(path)
    assert {tuple(r) for r in index.select("term", "doc_id", "freq", F.concat_ws(",", "positions")).collect()} == {
        ("cat", 1, 2, "1,3"), ("dog", 1, 2, "2,4"), ("éa", 4, 1, "1")}


def test_index_moves_only_finished_entries(spark, tmp_path, monkeypatch):
    """Terms are grouped inside their text: nothing is aggregated, and the only shuffle is the one that sorts."""
    plans = []
    frame = type(spark.range(0))
    by_range = frame.repartitionByRange
    monkeypatch.setattr(frame, "repartitionByRange", lambda df, *cols: plans.append(df) or by_range(df, *cols))
    terms.write_index(spark.createDataFrame([(1, "b a B")], "doc_id bigint, text string"), str(tmp_path / "index"))
    plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan


def test_rows_with_one_id_share_their_entries(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b a"), (1, "b a"), (2, "a")], "doc_id bigint, text string")
    terms.write_index(docs, str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert {(r["term"], r["doc_id"], r["freq"], tuple(r["positions"])) for r in index.collect()} == {
        ("a", 1, 3, (1, 2, 3)), ("a", 2, 1, (1,)), ("b", 1, 2, (1, 2))}


@pytest.mark.parametrize("group_rows", [2, 7, 4096])
def test_merge_by_key_in_small_groups(spark, group_rows):
    """Most rows under one key; the merge is a set union, then an exact sum."""
    df = spark.range(500).select(F.when(F.col("id") % 9 > 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 5)).alias("key"), "id")
    total = reducers.merge_by_key(df, "key", F.when(F.col("id") != 7, F.col("id")), lambda a, b: a + b, "id", group_rows)
    want = df.where("id <> 7").groupBy("key").agg(F.sum("id").alias("value"))
    assert {tuple(r) for r in total.collect()} == {tuple(r) for r in want.collect()}


def test_history_keeps_other_batches_and_results(spark, tmp_path):
    """Made-up batches recorded one by one, in another order and again give one history."""
    path = str(tmp_path / "results")
    rows = spark.sql("""SELECT * FROM VALUES (1L, 'a', 5L), (2L, 'a', NULL), (3L, CAST(NULL AS STRING), 7L), (4L, 'null', -12L)
                        AS t(num_id, batch, n)""").withColumn("loaded_at", F.lit("2026-01-05 01:02:03.000004").cast("timestamp_ntz"))
    results.write_results(spark, {"other": spark.range(3)}, path)
    for part in ("batch IS NULL", "batch = 'null'", "batch = 'a'", "batch IS NULL"):
        profile.record_batches(rows.where(part), path)
    history = results.read_results(spark, path, "batch string, n_rows bigint, loaded_to string").where(F.col("name") != "other")
    assert {(r["batch"], r["n_rows"], r["loaded_to"][-6:]) for r in history.collect()} == {
        ("a", 2, "000004"), (None, 1, "000004"), ("null", 1, "000004")}
    assert results.read_results(spark, path, "id bigint", ["other"]).count() == 3
