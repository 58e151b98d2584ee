"""Jobs over ``word_list``: words keyed by their first character, and their letters.

The most common word may hold a large share of the rows; every aggregation
here is partial before the shuffle, so its rows are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.functions.text import first_char, last_char
from pairflow.operators import frequency, mapping, reducers
from pairflow.sources.tables import read_table


def _words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_list")


def _present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a non-null, non-empty word."""
    return _words(spark, tables_dir).where(F.col("word").isNotNull() & (F.col("word") != ""))


def explode_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every code point of every word, counted: (item, freq)."""
    return frequency.character_frequencies(_words(spark, tables_dir), "word")


CHARACTER_FREQUENCIES_SQL = """
SELECT c AS item, count(*) AS freq
FROM (SELECT unnest(regexp_extract_all(word, '(?s).')) AS c FROM word_list WHERE word IS NOT NULL)
GROUP BY c
"""


def letter_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every letter of any script in every word, counted: (item, freq)."""
    return frequency.letter_frequencies(_words(spark, tables_dir), "word")


LETTER_FREQUENCIES_SQL = r"""
SELECT c AS item, count(*) AS freq
FROM (SELECT unnest(regexp_extract_all(word, '\p{L}')) AS c FROM word_list WHERE word IS NOT NULL)
GROUP BY c
"""


def key_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word keyed by its first character."""
    return mapping.key_by(_words(spark, tables_dir), first_char("word"), "word", keep=["word_id"])


KEY_BY_SQL = "SELECT word_id, left(word, 1) AS key, word AS value FROM word_list"


def rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every present word re-keyed to (1, last character), sorted."""
    words = _present(spark, tables_dir).select(F.lit(1).cast("bigint").alias("key"), last_char("word").alias("value"), "word_id")
    # The row id breaks ties, so that the rows of one frequent character are sorted in many tasks.
    return words.orderBy("key", "value", "word_id").drop("word_id")


REKEY_SQL = "SELECT 1::BIGINT AS key, right(word, 1) AS value FROM word_list WHERE word <> '' ORDER BY key, value"


def mark_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words keyed by first character; keys with two or more words get 'hello'."""
    keyed = mapping.key_by(_present(spark, tables_dir), first_char("word"), "word")
    return reducers.mark_collisions(keyed)


MARK_COLLISIONS_SQL = """
SELECT left(word, 1) AS key, CASE WHEN count(*) > 1 THEN 'hello' ELSE min(word) END AS value
FROM word_list WHERE word <> '' GROUP BY 1
"""


def initial_length_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words keyed by first character; total length in code points per key."""
    keyed = mapping.key_by(_present(spark, tables_dir), first_char("word"), F.length("word").cast("bigint"))
    return keyed.groupBy("key").agg(F.sum("value").alias("value"))


INITIAL_LENGTH_TOTALS_SQL = """
SELECT left(word, 1) AS key, sum(length(word))::BIGINT AS value FROM word_list WHERE word <> '' GROUP BY 1
"""


def length_parity_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parities of the word lengths (empty words have length 0)."""
    words = _words(spark, tables_dir).where(F.col("word").isNotNull())
    return words.select(F.pmod(F.length("word"), F.lit(2)).cast("int").alias("key")).distinct()


LENGTH_PARITY_KEYS_SQL = "SELECT DISTINCT (length(word) % 2)::INTEGER AS key FROM word_list WHERE word IS NOT NULL"
