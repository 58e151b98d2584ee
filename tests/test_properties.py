"""Properties over generated inputs: Spark results equal plain Python, whatever the partitioning."""

from functools import reduce

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairflow.functions import spelling
from pairflow.operators import frequency, reducers

LONGS = st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


TEN = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
DECADES = "twenty thirty forty fifty sixty seventy eighty ninety".split()
# Names of 0..99, then of 0..999, then of whole thousands: each table joins the one before.
TWO_DIGITS = TEN + TEENS + [f"{d}-{u}".removesuffix("-zero") for d in DECADES for u in TEN]
THREE_DIGITS = TWO_DIGITS + [f"{h} hundred {r}".removesuffix(" zero") for h in TEN[1:] for r in TWO_DIGITS]


def expected_name(n):
    """The documented name: thousands, then the rest; nothing outside 0..999,999."""
    if n is None or not 0 <= n <= 999_999:
        return ""
    return f"{THREE_DIGITS[n // 1000]} thousand {THREE_DIGITS[n % 1000]}".removeprefix("zero thousand ").removesuffix(" zero") or "zero"


@SETTINGS
@given(st.lists(st.one_of(LONGS, st.none(), st.integers(-5, 2_000_000)), min_size=0, max_size=60), st.integers(1, 5))
def test_digit_counts(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "n bigint").repartition(parts)
    got = {r["item"]: r["freq"] for r in frequency.digit_frequencies(df, "n").collect()}
    expected = {}
    for v in values:
        if v is not None:
            for c in str(abs(v)):
                expected[c] = expected.get(c, 0) + 1
    assert got == expected


@SETTINGS
@given(st.lists(st.one_of(st.integers(-3, 1_100_000), st.none(), LONGS), min_size=1, max_size=40))
def test_plain_names_and_letters(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, n bigint")
    names = {r["i"]: r["w"] for r in df.select("i", spelling.spell("n").alias("w")).collect()}
    assert names == {i: expected_name(v) for i, v in enumerate(values)}
    letters = {r["item"]: r["freq"] for r in frequency.spelled_letter_frequencies(df, "n").collect()}
    expected = {}
    for v in values:
        for c in expected_name(v):
            if c.isalpha():
                expected[c] = expected.get(c, 0) + 1
    assert letters == expected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(LONGS, st.none())), max_size=50),
       st.integers(1, 4))
def test_exact_sums(spark, rows, parts):
    df = spark.createDataFrame(rows, "key string, value bigint").repartition(parts)
    got = {r["key"]: int(r["value"]) for r in reducers.sum_by_key(df).collect()}
    expected = {}
    for k, v in rows:
        if v is not None:
            expected[k] = expected.get(k, 0) + v
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(-10 ** 6, 10 ** 6), st.integers(0, 50)),
                min_size=1, max_size=60, unique_by=lambda r: r[2]),
       st.integers(1, 4), st.integers(1, 9))
def test_ordered_folds_ignore_partitioning(spark, rows, parts, width):
    df = spark.createDataFrame(rows, "key string, value bigint, seq bigint").repartition(parts)
    fold = reducers.AffineModFold()
    got = {r["key"]: r["value"] for r in
           reducers.affine_fold_by_key(df, "key", "value", ["seq"], fold, chunk_width=width).collect()}
    groups = {}
    for k, v, s in sorted(rows, key=lambda r: r[2]):
        groups.setdefault(k, []).append(v)
    assert got == {k: reduce(fold, vs) for k, vs in groups.items()}
    text = df.select("key", F.col("value").cast("string").alias("value"), "seq")
    concat = {r["key"]: r["value"] for r in reducers.concat_by_key(text, "key", "value", ["seq"], chunk_width=width).collect()}
    assert concat == {k: "".join(str(v) for v in vs) for k, vs in groups.items()}
