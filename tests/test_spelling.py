"""Number names in both styles."""

import pytest
from pyspark.sql import functions as F

from pairflow.functions import spelling
from pairflow.sources.inline import inline_table

CASES = [
    (0, "zero", "zero"),
    (7, "seven", "seven"),
    (19, "nineteen", "nineteen"),
    (20, "twenty", "twenty"),
    (71, "seventy-one", "seventy one"),
    (100, "one hundred", "one hundred"),
    (513, "five hundred thirteen", "five hundred and thirteen"),
    (1000, "one thousand", "one thousand"),
    (1001, "one thousand one", "one thousand one"),
    (20020, "twenty thousand twenty", "twenty thousand twenty"),
    (500501, "five hundred thousand five hundred one", "five hundred thousand five hundred and one"),
    (999999, "nine hundred ninety-nine thousand nine hundred ninety-nine",
     "nine hundred and ninety nine thousand nine hundred and ninety nine"),
    (1000000, "", "one million"),
    (1000500, "", "one million five hundred"),
    (999999999, "", "nine hundred and ninety nine million nine hundred and ninety nine thousand "
                    "nine hundred and ninety nine"),
    (1000000000, "", ""),
    (-1, "", ""),
    (None, "", ""),
    (-(2 ** 62), "", ""),
    (2 ** 62, "", ""),
]


@pytest.fixture(scope="module")
def spelled(spark):
    df = inline_table(spark, [(i, c[0]) for i, c in enumerate(CASES)], "i int, n bigint")
    out = df.select("i", spelling.spell("n", "plain").alias("p"), spelling.spell("n", "documented").alias("d"))
    return {r["i"]: (r["p"], r["d"]) for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_names(spelled, i):
    n, plain, documented = CASES[i]
    assert spelled[i] == (plain, documented), n


def test_block_codes_rebuild_every_name(spark):
    """Joining block names gives the same letters as spelling each number."""
    df = spark.range(0, 1_200_000, 997).select(F.col("id").alias("n"))
    for style in spelling.STYLES:
        direct = df.select(F.explode(F.regexp_extract_all(spelling.spell("n", style), F.lit("[a-z]"), 0)).alias("item"))
        expected = {r["item"]: r["count"] for r in direct.groupBy("item").count().collect()}
        from pairflow.operators.frequency import spelled_letter_frequencies
        got = {r["item"]: r["freq"] for r in spelled_letter_frequencies(df, "n", style).collect()}
        assert got == expected, style
