"""Known answers of the frequency and reduce operators, and unit assertions, on fixtures built here."""

import pytest
from pyspark.sql import functions as F

from pairflow.functions.text import first_char, last_char
from pairflow.operators import frequency, mapping, reducers
from pairflow.sources.inline import inline_table
from pairflow.sources.ranges import integer_range, sliced_range

FOUR_WORDS = [(0, "cat"), (1, "dog"), (2, "cow"), (3, "zebra")]


@pytest.fixture(scope="module")
def four_words(spark):
    return inline_table(spark, FOUR_WORDS, "ord bigint, word string")


@pytest.fixture(scope="module")
def million(spark):
    return integer_range(spark, 1_000_000, 4).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_map_emitting_nothing_gives_no_rows(four_words):
    nothing = F.array().cast("array<struct<key:string,value:bigint>>")
    assert mapping.flat_map(four_words, nothing).count() == 0


def test_total_length_is_14(four_words):
    keyed = mapping.key_by(four_words, first_char("word"), F.length("word"))
    assert reducers.global_sum(keyed).first()["total"] == 14


def test_only_odd_lengths(four_words):
    parity = four_words.select(F.pmod(F.length("word"), F.lit(2)).alias("key")).distinct()
    assert rows(parity) == [(1,)]


def test_concatenation_and_length_sums(four_words):
    keyed = mapping.key_by(four_words, first_char("word"), "word", keep=["ord"])
    concat = reducers.concat_by_key(keyed, "key", "value", ["ord"])
    assert rows(concat) == [("c", "catcow"), ("d", "dog"), ("z", "zebra")]
    lengths = mapping.map_values(keyed, F.length("value").cast("bigint"))
    assert [(k, int(v)) for k, v in rows(reducers.sum_by_key(lengths))] == [("c", 6), ("d", 3), ("z", 5)]


def test_marker_replaces_collisions(four_words):
    keyed = mapping.key_by(four_words, first_char("word"), "word")
    assert rows(reducers.mark_collisions(keyed)) == [("c", "hello"), ("d", "dog"), ("z", "zebra")]


def test_last_characters_under_one_key(four_words):
    pairs = mapping.rekey(four_words, F.lit(1), last_char("word"))
    assert [tuple(r) for r in mapping.sort_pairs(pairs).collect()] == [(1, "a"), (1, "g"), (1, "t"), (1, "w")]


def test_count_and_mean(million):
    assert reducers.row_count(million).first()[0] == 1_000_000
    assert reducers.global_mean(million, "n").first()[0] == 500000.5


def test_digit_extremes_of_a_million(million):
    assert tuple(frequency.digit_extremes(million, "n").first()) == ("1", 600001, "0", 488895)


def test_letter_extremes_of_a_million(million):
    assert tuple(frequency.letter_extremes(million, "n").first()) == ("e", 6320000, "l", 40000)
    assert tuple(frequency.letter_extremes(million, "n", "documented").first()) == ("n", 7141002, "m", 1)


def test_full_plain_letter_counts_of_a_million(million):
    expected_thousands = {
        "a": 999, "d": 4599, "e": 6320, "f": 1420, "g": 600, "h": 3999, "i": 2620, "l": 40, "n": 5359,
        "o": 2359, "r": 3000, "s": 2199, "t": 4339, "u": 3199, "v": 1020, "w": 600, "x": 600, "y": 1600,
    }
    got = {r["item"]: r["freq"] for r in frequency.spelled_letter_frequencies(million, "n").collect()}
    assert set(got) == set(expected_thousands)
    for letter, thousands in expected_thousands.items():
        assert got[letter] // 1000 == thousands, letter


def test_ten_million_sliced(spark):
    big = sliced_range(spark, 10_000_000, 200)
    assert tuple(frequency.digit_extremes(big, "n").first()) == ("1", 7000001, "0", 5888896)
    assert tuple(frequency.letter_extremes(big, "n").first()) == ("e", 6320000, "l", 40000)


@pytest.mark.parametrize("n,digits,letters", [
    (1, ("1", 1, "1", 1), ("e", 1, "e", 1)),
    (10, ("1", 2, "0", 1), ("e", 9, "g", 1)),
    (1000, ("1", 301, "0", 192), ("e", 3161, "a", 1)),
])
def test_small_ranges(spark, n, digits, letters):
    df = integer_range(spark, n)
    assert tuple(frequency.digit_extremes(df, "n").first()) == digits
    assert tuple(frequency.letter_extremes(df, "n").first()) == letters


def test_empty_map_then_reduce(million):
    assert reducers.empty_reduce(million.select(F.col("n").cast("string").alias("key"), F.col("n").alias("value"))).count() == 0


@pytest.mark.parametrize("chunks,expected", [
    (1, {0: -166666833327, 1: -166667166665, 2: -166666499996}),
    (2, {0: 83332666671, 1: 83332666665, 2: 83331666664}),
    (5, {0: 153329566659, 1: 153329766653, 2: 153328966652}),
    (10, {0: 163324466637, 1: 163324733299, 2: 163324199968}),
])
def test_subtraction_by_chunks(million, chunks, expected):
    mod3 = F.pmod("n", F.lit(3))
    got = reducers.chunked_difference(million, mod3, "n", [chunks]).collect()
    assert {r["key"]: int(r["value"]) for r in got} == expected


def test_one_chunk_equals_difference(million):
    mod3 = F.pmod("n", F.lit(3))
    one = {r["key"]: r["value"] for r in reducers.chunked_difference(million, mod3, "n", [1]).collect()}
    plain = {r["key"]: r["value"] for r in reducers.difference_by_key(million, mod3, "n").collect()}
    assert one == plain


def test_last_value_wins_on_structs(spark):
    df = inline_table(spark, [(0, "k", ("apple", 1)), (1, "k", ("banana", 2)), (2, "k", ("cherry", 3))],
                      "ord bigint, key string, value struct<name:string,n:bigint>")
    got = reducers.last_by_key(df, "key", "value", ["ord"]).first()
    assert tuple(got["value"]) == ("cherry", 3)
    first = reducers.first_by_key(df, "key", "value", ["ord"]).first()
    assert tuple(first["value"]) == ("apple", 1)
