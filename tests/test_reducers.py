"""Reducers against brute-force Python folds on small tables built here, odd rows included."""

import random
from functools import reduce

import pytest
from pyspark.sql import functions as F

from pairflow.operators import callables, cuts, reducers
from pairflow.operators.reducers import AffineModFold
from pairflow.sources.inline import inline_table

SCHEMA = "key string, value bigint, seq bigint, pair_id bigint"


def made_up_pairs(seed=1, n=3000):
    """Invented rows: a hot key, a one-row key, null keys and values, negatives and huge values."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice(["hot"] * 6 + ["a", "B", " a", None, "ünï", ""])
        value = rng.choice([rng.randint(-1000, 1000), rng.randint(0, 999), None, 4 * 10 ** 18, -(2 ** 62)])
        rows.append((key, value, rng.randint(0, 5000), i))
    rows.append(("solo", -(4 * 10 ** 18), 7, n))
    rows.append(("only-null", None, 8, n + 1))
    return rows


def python_fold(rows, fn):
    groups = {}
    for key, value, seq, pid in sorted((r for r in rows if r[1] is not None), key=lambda r: (r[2], r[3])):
        groups.setdefault(key, []).append(value)
    return {k: reduce(fn, vs) for k, vs in groups.items()}


@pytest.fixture(scope="module")
def pairs_rows():
    return made_up_pairs()


@pytest.fixture(scope="module")
def pairs(spark, pairs_rows):
    return inline_table(spark, pairs_rows, SCHEMA).repartition(5)


def as_dict(df):
    return {r["key"]: r["value"] for r in df.collect()}


@pytest.mark.parametrize("width,fan_in", [(1, 3), (37, 2), (37, 1024), (1 << 16, 1024)])
def test_affine_fold_matches_sequential_fold(pairs, pairs_rows, width, fan_in):
    fold = AffineModFold(31, 1_000_003)
    got = as_dict(reducers.affine_fold_by_key(pairs, "key", "value", ["seq", "pair_id"], fold,
                                              chunk_width=width, fan_in=fan_in))
    assert got == python_fold(pairs_rows, fold)


def test_affine_fold_with_composite_modulus(pairs, pairs_rows):
    fold = AffineModFold(10, 1_000_000)
    got = as_dict(reducers.affine_fold_by_key(pairs, "key", "value", ["seq", "pair_id"], fold, chunk_width=50))
    assert got == python_fold(pairs_rows, fold)


def test_python_reduce_matches(pairs, pairs_rows):
    def fn(a, b):
        return (31 * a + b) % 1_000_003

    got = as_dict(callables.python_reduce(pairs, "key", "value", fn, ["seq", "pair_id"], "bigint"))
    assert got == python_fold(pairs_rows, fn)


def test_python_reduce_associative_chunks(pairs, pairs_rows):
    got = as_dict(callables.python_reduce(pairs, "key", "value", min, ["seq", "pair_id"], "bigint",
                                          associative=True, chunk_width=100))
    assert got == python_fold(pairs_rows, min)


def test_associative_fold_splits_only_keys_that_need_it(spark, pairs, pairs_rows, monkeypatch):
    """Order values far apart: the hot key is folded by several tasks, and little more than a row for each key is left to combine."""
    left = []
    fold = callables._sequential_fold
    monkeypatch.setattr(callables, "_sequential_fold", lambda rows, *args, **more: left.append(rows) or fold(rows, *args, **more))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = pairs.withColumn("seq", F.col("seq") * 100_000).withColumn("value", F.array("value")).where("value[0] IS NOT NULL")
        got = as_dict(callables.python_reduce(spread, "key", "value", lambda a, b: [*a, *b], ["seq", "pair_id"], "array<bigint>", associative=True))
        stretches = [r["key"] for r in left[-1].collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == python_fold([(k, None if v is None else [v], *order) for k, v, *order in pairs_rows], lambda a, b: a + b)
    assert stretches.count("hot") > 1 and len(stretches) < len(got) + 8
    none = pairs.where("key = 'only-null'")
    assert callables.python_reduce(none, "key", "value", min, ["seq"], "bigint", associative=True).count() == 0


def test_python_reduce_commutative_combines_map_side(pairs, pairs_rows):
    got = as_dict(callables.python_reduce(pairs, "key", "value", max, ["seq", "pair_id"], "bigint", commutative=True))
    assert got == python_fold(pairs_rows, max)
    plan = callables.python_reduce(pairs, "key", "value", max, ["seq"], "bigint", commutative=True)
    text = plan._jdf.queryExecution().executedPlan().toString()
    # Root first: the merging fold, then the shuffle, then the map-side combine.
    assert text.count("MapInArrow") == 2
    assert text.index("MapInArrow") < text.index("Exchange") < text.rindex("MapInArrow")


def test_column_fold_matches(pairs, pairs_rows):
    def fn(a, b):
        return F.pmod(a * 31 + b, F.lit(1_000_003))

    small = pairs.where(F.abs("value") < 10 ** 9)
    rows = [r for r in pairs_rows if r[1] is None or abs(r[1]) < 10 ** 9]
    got = as_dict(reducers.fold_by_key(small, "key", "value", ["seq", "pair_id"], fn))
    assert got == python_fold(rows, lambda a, b: (a * 31 + b) % 1_000_003)


@pytest.mark.parametrize("width", [1, 100, 1 << 16])
def test_concat_in_order(spark, pairs_rows, width):
    rows = [(k, None if v is None else f"<{v}>", s, p) for k, v, s, p in pairs_rows]
    df = inline_table(spark, rows, "key string, value string, seq bigint, pair_id bigint")
    got = as_dict(reducers.concat_by_key(df, "key", "value", ["seq", "pair_id"], chunk_width=width))
    assert got == python_fold(rows, lambda a, b: a + b)


def test_exact_sums_and_means(pairs, pairs_rows):
    expected = python_fold(pairs_rows, lambda a, b: a + b)
    assert {k: int(v) for k, v in as_dict(reducers.sum_by_key(pairs)).items()} == expected
    means = {r["key"]: (r["n_values"], r["mean"]) for r in reducers.mean_by_key(pairs).collect()}
    for key, total in expected.items():
        count = sum(1 for r in pairs_rows if r[0] == key and r[1] is not None)
        assert means[key][0] == count
        assert means[key][1] == pytest.approx(total / count, rel=1e-15)
    assert "only-null" not in means


def test_global_sum_past_two_to_the_63(spark):
    df = inline_table(spark, [(4 * 10 ** 18,)] * 5 + [(None,)], "value bigint")
    assert int(reducers.global_sum(df).first()[0]) == 2 * 10 ** 19
    empty = inline_table(spark, [], "value bigint")
    assert reducers.global_sum(empty).first()[0] is None
    assert reducers.row_count(empty).first()[0] == 0


def brute_tree(values):
    level, levels = sorted(values), 0
    while len(level) > 1:
        level = [reduce(lambda a, b: a - b, level[i:i + 10]) for i in range(0, len(level), 10)]
        levels += 1
    return level[0], levels


@pytest.mark.parametrize("n", [1, 2, 10, 11, 99, 100, 101, 1234, 5000])
def test_tree_difference(spark, n):
    rng = random.Random(n)
    values = [rng.choice([rng.randint(-50, 50), rng.randint(0, 10 ** 12), 7]) for _ in range(n)]
    rows = [(v,) for v in values] + [(None,)]
    df = inline_table(spark, rows, "n bigint")
    got = {r["key"]: (int(r["value"]), r["levels"]) for r in
           reducers.tree_difference(df, F.pmod("n", F.lit(3)), "n", bits=8).collect()}
    groups = {}
    for v in values:
        groups.setdefault(v % 3, []).append(v)
    assert got == {k: brute_tree(vs) for k, vs in groups.items()}


def test_chunked_sum_is_stable(pairs, pairs_rows):
    results = reducers.chunked_sum(pairs, "key", "value", "seq", [2, 5, 10])
    sens = {r["key"]: r for r in reducers.sensitivity(results).collect()}
    expected = python_fold(pairs_rows, lambda a, b: a + b)
    assert set(sens) == set(expected)
    for key, total in expected.items():
        assert sens[key]["stable"] and int(sens[key]["min_value"]) == total and sens[key]["n_results"] == 1


def test_subtraction_is_unstable(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("n"))
    sens = reducers.sensitivity(reducers.chunked_difference(df, F.pmod("n", F.lit(3)), "n", [2, 5, 10]))
    assert all(not r["stable"] and r["n_results"] == 3 for r in sens.collect())


def test_results_do_not_depend_on_partitioning(spark, pairs_rows):
    fold = AffineModFold()
    outs = []
    for parts in (1, 3, 11):
        df = inline_table(spark, list(reversed(pairs_rows)), SCHEMA).repartition(parts)
        outs.append(as_dict(reducers.affine_fold_by_key(df, "key", "value", ["seq", "pair_id"], fold, chunk_width=64)))
    assert outs[0] == outs[1] == outs[2]


def _unlike_any_order(a, b):
    return (31 * a - b) % 1_000_003


@pytest.mark.parametrize("stretch_rows", [10**6, 700])
def test_fold_in_stretches(pairs, pairs_rows, stretch_rows, tmp_path):
    got = as_dict(callables.fold_in_stretches(
        pairs, "key", "value", _unlike_any_order, ["seq", "pair_id"], "bigint", str(tmp_path), stretch_rows))
    assert got == python_fold(pairs_rows, _unlike_any_order)


def test_stopped_fold_goes_on_after_its_last_stretch(spark, tmp_path):
    """A made-up function that fails at one value; then only the rows from that stretch on are folded again."""
    rows = [("k", i, i, i) for i in range(1000)]
    df = inline_table(spark, rows, SCHEMA)
    calls = spark.sparkContext.accumulator(0)

    def failing(a, b):
        if b == 777:
            raise ValueError("made-up failure")
        return a + b

    def counted(a, b):
        calls.add(1)
        return a + b

    with pytest.raises(Exception, match="made-up failure"):
        callables.fold_in_stretches(df, "key", "value", failing, ["seq"], "bigint", str(tmp_path), 250)
    assert as_dict(callables.fold_in_stretches(df, "key", "value", counted, ["seq"], "bigint", str(tmp_path), 250)) == {"k": 499500}
    assert 0 < calls.value <= 510


@pytest.mark.parametrize("width", [2, 50, 4096])
def test_merge_in_order(spark, pairs, pairs_rows, width):
    """Joining strings needs the order; a hot key is shared by many groups."""
    joined = reducers.merge_in_order_by_key(
        pairs, "key", F.concat(F.col("value").cast("string"), F.lit(",")), lambda a, b: F.concat(a, b), ["seq", "pair_id"], width)
    expected = python_fold([(k, None if v is None else f"{v},", s, p) for k, v, s, p in pairs_rows], lambda a, b: a + b)
    assert as_dict(joined) == expected
    assert reducers.merge_in_order_by_key(pairs.limit(0), "key", F.col("value"), lambda a, b: a, ["seq"]).count() == 0


def test_merge_combines_before_the_shuffle(spark):
    """200,000 rows of one key: few partial results are left for the first shuffle."""
    df = spark.range(200_000).select(F.lit("hot").alias("key"), "id").repartition(4).persist()
    rows = reducers._gathered(df.select("key", F.col("id").alias("value")))
    assert rows.count() <= 24
    assert as_dict(reducers.merge_by_key(df, "key", F.col("id"), lambda a, b: a + b, "id")) == {"hot": 200_000 * 199_999 // 2}
    df.unpersist()


def test_concatenation_in_parts(spark):
    """Made-up texts: a hot key, empty strings at a part's end, a null key, and a key with only an empty string."""
    rng = random.Random(5)
    rows = [(rng.choice(["hot", "hot", "b", None]), rng.choice(["", "ab", "é漢", "x" * 17, None]), i // 2, i) for i in range(400)]
    rows += [("even", "abcdefg", 0, 0), ("even", "", 999, 1), ("empty", "", 3, 2), ("none", None, 3, 3)]
    texts = {}
    for key, word, _, _ in rows:
        if word is not None:
            texts[key] = texts.get(key, "") + word
    df = spark.createDataFrame(rows, "key string, word string, seq bigint, pair_id bigint").repartition(3)
    got = reducers.concat_parts_by_key(df, "key", "word", ["seq", "pair_id"], part_chars=7, chunk_width=10).collect()
    expected = {(k, i // 7, i, t[i:i + 7]) for k, t in texts.items() for i in range(0, max(len(t), 1), 7)}
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_cuts_that_change_a_result(pairs, pairs_rows):
    """Every row states the two folds of its cut; safe functions have none, also over several stretches."""
    tried = {"add": lambda a, b: a + b, "subtract": lambda a, b: a - b, "last": lambda a, b: b, "mix": lambda a, b: (a * 3 + b) % 1009}

    def mix(a, b):  # the remainder has the sign of the dividend
        x = a * 3 + b
        return abs(x) % 1009 * (1 if x > 0 else -1)

    python = {"subtract": lambda a, b: a - b, "mix": mix}
    groups = {}
    for key, value, seq, pid in sorted((r for r in pairs_rows if r[1] is not None), key=lambda r: (r[2], r[3])):
        groups.setdefault(key, []).append(value)
    got = cuts.breaking_cuts(pairs, "key", "value", ["seq", "pair_id"], tried, "decimal(38,0)", stretch=700, chunk_width=900).collect()
    assert {(r["reducer"], r["key"]) for r in got} == {(f, k) for f in python for k, v in groups.items() if len(v) > 2}
    for r in got:
        fn, values = python[r["reducer"]], groups[r["key"]]
        n = r["n_before"]
        assert int(r["whole"]) == reduce(fn, values) != int(r["parts"]) == fn(reduce(fn, values[:n]), reduce(fn, values[n:]))


def test_ended_keys_leave_the_search_for_cuts(spark, monkeypatch):
    """Fifty keys of 5 values and one of 35: each later step stores the long key only."""
    stored = []
    frame = type(spark.range(0))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a: stored.append(checkpoint(df, *a)) or stored[-1])
    pairs = spark.range(285).select(F.when(F.col("id") < 250, F.col("id") % 50).otherwise(-1).cast("string").alias("key"), "id")
    found = cuts.breaking_cuts(pairs, "key", "id", ["id"], {"subtract": lambda a, b: a - b}, "decimal(38,0)", stretch=10)
    assert found.count() == 51
    assert [df.count() for df in stored] == [51, 1, 1, 1]
