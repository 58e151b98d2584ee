"""Ingestion with quarantine, declared schemas, and the results dataset."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pairflow import snapshots
from pairflow.plans import ingest, profile, results
from pairflow.sources.tables import SchemaMismatch, read_declared, schema_of

T0 = dt.datetime(2026, 1, 5, 12, 0)


def test_conflicting_pairs_are_quarantined(spark, tmp_path):
    # Made-up rows: pair 1 repeated identically, pair 2 delivered with two different values.
    rows = [
        (1, "k", 5, "w", 10, T0), (1, "k", 5, "w", 10, T0),
        (2, "k", 6, "x", 11, T0), (2, "k", 7, "x", 11, T0),
        (3, None, None, None, 12, T0), (4, "", 0, "", 13, T0),
    ]
    src = str(tmp_path / "raw")
    spark.createDataFrame(rows, schema_of("kv_pairs")).coalesce(1).write.parquet(src)
    out = str(tmp_path / "out")
    clean = ingest.ingest_pairs_table(spark, src, out)
    assert sorted(r["pair_id"] for r in clean.collect()) == [1, 3, 4]
    assert clean.where("pair_id = 3").first()["key"] is None
    assert clean.where("pair_id = 4").first()["word"] == ""
    quarantine = spark.read.parquet(os.path.join(out, "outcome=quarantine"))
    assert sorted(r["value"] for r in quarantine.collect()) == [6, 7]
    again = ingest.ingest_pairs_table(spark, src, out)
    assert again.count() == 3


def test_declared_schema_mismatch_fails(spark, tmp_path):
    src = str(tmp_path / "wrong")
    spark.createDataFrame([(1, "k", "five")], "pair_id bigint, key string, value string").write.parquet(src)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, src, schema_of("kv_pairs"))


def test_results_replace_only_written_names(spark, tmp_path):
    path = str(tmp_path / "results")
    a = spark.createDataFrame([("x", 1), ("y", 2)], "item string, freq bigint")
    b = spark.createDataFrame([("z", 3)], "item string, freq bigint")
    results.write_results(spark, {"a": a, "b": b}, path)
    results.write_results(spark, {"a": a.where("item = 'x'")}, path)
    results.write_results(spark, {"a": a.where("item = 'x'")}, path)
    got = sorted(map(tuple, results.read_results(spark, path, "item string, freq bigint").collect()))
    assert got == [("a", "x", 1), ("b", "z", 3)]
    results.write_results(spark, {"b": b.where("false")}, path)
    got = sorted(map(tuple, results.read_results(spark, path, "item string, freq bigint").collect()))
    assert got == [("a", "x", 1)]


def test_reader_keeps_the_version_it_opened(spark, tmp_path):
    """All names of a write change together, and half a write changes none."""
    path, schema = str(tmp_path / "results"), "n int"
    one, two = (spark.createDataFrame([(n,)], schema) for n in (1, 2))

    def rows(df):
        return sorted(map(tuple, df.collect()))

    assert rows(results.read_results(spark, path, schema)) == []
    results.write_results(spark, {"a": one, "b": one, "7e1": one}, path)
    opened = results.read_results(spark, path, schema)
    snapshots.store(two.selectExpr("to_json(struct(n)) AS payload", "'a' AS name"), path, "name")  # stopped before publishing
    assert rows(results.read_results(spark, path, schema)) == [("7e1", 1), ("a", 1), ("b", 1)]
    results.write_results(spark, {"a": two, "b": two}, path)
    assert rows(opened) == [("7e1", 1), ("a", 1), ("b", 1)]
    assert rows(results.read_results(spark, path, schema)) == [("7e1", 1), ("a", 2), ("b", 2)]
    last = snapshots.newest(spark, path)
    assert not snapshots.publish_as(spark, path, last)  # a number is given once
    assert len(snapshots.replaced_folders(spark, path)) == 3


def test_results_sink_rerun_keeps_rows_once(spark, sf0001, tmp_path):
    path = str(tmp_path / "sink")
    first = sorted(map(tuple, results.results_sink(spark, sf0001, path).collect()), key=repr)
    second = sorted(map(tuple, results.results_sink(spark, sf0001, path).collect()), key=repr)
    assert first == second


def test_column_profile_matches_brute_force(spark, sf001, tmp_path):
    from pairflow.functions.spelling import spell
    from pairflow.plans.profile import column_profile

    got = column_profile(spark, sf001, str(tmp_path / "p")).first().asDict()
    n = [r[0] for r in spark.read.parquet(f"{sf001}/numbers.parquet").select("n").collect()]
    values = [v for v in n if v is not None]
    assert got["n_rows"] == len(n) and got["n_values"] == len(values)
    assert int(got["total"]) == sum(values)
    assert got["mean"] == pytest.approx(sum(values) / len(values), rel=1e-15)
    digits = {}
    for v in values:
        for c in str(abs(v)):
            digits[c] = digits.get(c, 0) + 1
    most = min(digits.items(), key=lambda kv: (-kv[1], kv[0]))
    least = min(digits.items(), key=lambda kv: (kv[1], kv[0]))
    assert (got["digit_most"], got["digit_most_freq"], got["digit_least"], got["digit_least_freq"]) == (*most, *least)
    names = spark.read.parquet(f"{sf001}/numbers.parquet").select(spell("n").alias("w")).collect()
    letters = {}
    for r in names:
        for c in r["w"]:
            if c.isalpha():
                letters[c] = letters.get(c, 0) + 1
    most = min(letters.items(), key=lambda kv: (-kv[1], kv[0]))
    least = min(letters.items(), key=lambda kv: (kv[1], kv[0]))
    assert (got["letter_most"], got["letter_most_freq"], got["letter_least"], got["letter_least_freq"]) == (*most, *least)


def test_answer_suite_logs_every_question(spark, sf0001, tmp_path):
    from pairflow.plans.suite import answer_suite

    log = answer_suite(spark, sf0001, str(tmp_path / "suite"))
    names = {r["name"] for r in log.select("name").distinct().collect()}
    expected = {"last_characters", "mark_collisions", "row_count", "mean", "digit_extremes", "letter_extremes",
                "difference_by_key", "chunked_reduce_2", "chunked_reduce_5", "chunked_reduce_10", "last_by_key"}
    assert expected | {"empty_reduce"} <= names
    empty = log.where("name = 'empty_reduce'").collect()
    assert len(empty) == 1 and empty[0]["answer"] is None
    row_count = log.where("name = 'row_count'").first()["answer"]
    assert row_count == '{"n_rows":1500}'


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_results_in_text_formats(spark, tmp_path, fmt):
    path = str(tmp_path / fmt)
    # Made-up items with commas, quotes and a line break.
    a = spark.createDataFrame([('x,"y"', 1), ("line\nbreak", 2), (None, 3)], "item string, freq bigint")
    results.write_results(spark, {"a": a}, path, fmt)
    results.write_results(spark, {"a": a}, path, fmt)
    got = sorted(map(tuple, results.read_results(spark, path, "item string, freq bigint", fmt=fmt).collect()), key=repr)
    assert got == sorted([("a", 'x,"y"', 1), ("a", "line\nbreak", 2), ("a", None, 3)], key=repr)


def test_profile_reads_only_new_files(spark, tmp_path):
    """Made-up numbers arrive in two files; the first is then made unreadable, which nothing may notice."""
    source, folder = str(tmp_path / "numbers"), str(tmp_path / "partials")
    parts = [[5, None, -17, 2**62, 999_999], [100, 100, -(2**62), 20]]
    frames = [spark.createDataFrame([(n,) for n in p], "n bigint").coalesce(1) for p in parts]
    whole = [tuple(profile.profile(f, "n").first()) for f in (frames[0], frames[0].union(frames[1]), frames[1])]

    def updated():
        return tuple(profile.updated_profile(spark, source, "n", folder).first())

    frames[0].write.parquet(source)
    assert updated() == whole[0]
    first = next(p for p in (tmp_path / "numbers").glob("part-*.parquet"))
    kept, times = first.read_bytes(), first.stat()
    first.write_bytes(b"x" * len(kept))
    (tmp_path / "numbers" / f".{first.name}.crc").unlink()
    os.utime(first, ns=(times.st_atime_ns, times.st_mtime_ns))
    frames[1].write.mode("append").parquet(source)
    assert updated() == whole[1] and updated() == whole[1]
    first.unlink()  # a counted file is gone: all others are read again
    assert updated() == whole[2]
