"""Results that must not depend on size, file splits or ties."""

import os
from fractions import Fraction

import pytest

from pairflow.operators import reducers, sketches
from pairflow.plans import ingest, pairs
from pairflow.sources.tables import SCHEMAS, SchemaMismatch


def test_means_are_rounded_once(spark):
    values = {f"k{i}": [9_007_199_254_740_993 * (i + 1) % 2**62 - 2**61 + j * 3**(i % 30) for j in range(i + 1)] for i in range(40)}
    values |= {"tiny": [1] + [0] * 998, "low": [-2**63] * 3, "high": [2**63 - 1] * 2, "zero": [0], "third": [1, 0, 0]}
    rows = [(k, v) for k, vs in values.items() for v in vs]
    got = {r["key"]: r["mean"] for r in reducers.mean_by_key(spark.createDataFrame(rows, "key string, value bigint")).collect()}
    assert got == {k: float(Fraction(sum(vs), len(vs))) for k, vs in values.items()}


def test_sample_ignores_file_splits(spark, sf001):
    def sample(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        return sorted(map(tuple, pairs.sample_pairs(spark, sf001, 3).collect()), key=repr)

    try:
        assert sample("64m") == sample("200k")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_quantiles_of_nothing(spark):
    rows = sketches.approx_quantiles(spark.createDataFrame([(None,)], "v bigint"), "v", [0.1, 0.5]).collect()
    assert [tuple(r) for r in rows] == [(0.1, None), (0.5, None)]


def _store(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_fractions_of_a_second_count_as_late(spark, tmp_path):
    import datetime as dt

    at = dt.datetime(2026, 1, 5, 12, 0, 0)
    rows = [(1, "k", 1, "w", 1, at + dt.timedelta(milliseconds=900)), (2, "k", 1, "w", 2, at + dt.timedelta(milliseconds=100))]
    _store(spark, tmp_path, "kv_pairs", rows, SCHEMAS["kv_pairs"])
    assert {tuple(r) for r in pairs.lateness_profile(spark, str(tmp_path)).collect()} == {(0, 1), (1, 1)}


def test_ingest_of_empty_and_conflicting_tables(spark, tmp_path):
    for name, rows in (("empty", []), ("conflict", [(1, "a", 1, "w", 1, None), (1, "b", 1, "w", 1, None)])):
        _store(spark, tmp_path / name, "kv_pairs", rows, SCHEMAS["kv_pairs"])
        clean = ingest.ingest_pairs(spark, str(tmp_path / name), str(tmp_path / name / "out"))
        assert clean.count() == 0 and clean.columns == ["pair_id", "key", "value", "word", "seq", "ts"]
    _store(spark, tmp_path / "more", "kv_pairs", [], SCHEMAS["kv_pairs"] + ", extra int")
    with pytest.raises(SchemaMismatch, match="undeclared column extra"):
        ingest.ingest_pairs(spark, str(tmp_path / "more"))
    failed = [(1, None, "h", 10, 1, "latency", "error", None)]
    _store(spark, tmp_path / "runs", "suite_runs", failed, SCHEMAS["suite_runs"])
    out = str(tmp_path / "runs" / "out")
    assert ingest.ingest_runs(spark, str(tmp_path / "runs"), out).count() == 0
    aside = ingest.read_outcome(spark, out, "quarantine", "run_id bigint, status string")
    assert [tuple(r) for r in aside.collect()] == [(1, "error")]
