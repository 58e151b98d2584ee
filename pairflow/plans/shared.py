"""Jobs over the shared tables: documents and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.operators import frequency
from pairflow.sources.tables import read_table


def document_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letters of any script per document language: (lang, item, freq)."""
    docs = read_table(spark, tables_dir, "documents").select("lang", "text")
    return frequency.letter_frequencies(docs, "text", ["lang"])


DOCUMENT_LETTER_COUNTS_SQL = r"""
SELECT lang, c AS item, count(*) AS freq
FROM (SELECT lang, unnest(regexp_extract_all(text, '\p{L}')) AS c FROM documents WHERE text IS NOT NULL)
GROUP BY 1, 2
"""


def entry_digit_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most and least common digit of the order keys."""
    return frequency.digit_extremes(read_table(spark, tables_dir, "orders"), "o_orderkey")


ORDER_KEY_DIGITS = "SELECT unnest(string_split(replace(o_orderkey::VARCHAR, '-', ''), '')) AS d FROM orders WHERE o_orderkey IS NOT NULL"

ENTRY_DIGIT_EXTREMES_SQL = f"""
WITH f AS (SELECT d AS item, count(*) AS freq FROM ({ORDER_KEY_DIGITS}) GROUP BY d)
SELECT (SELECT item FROM f ORDER BY freq DESC, item LIMIT 1) AS most_item, (SELECT max(freq) FROM f) AS most_freq,
       (SELECT item FROM f ORDER BY freq, item LIMIT 1) AS least_item, (SELECT min(freq) FROM f) AS least_freq
"""
