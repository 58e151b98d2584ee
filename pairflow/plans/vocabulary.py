"""One clean word list from many, with likely misspellings set aside for review."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.sources.tables import read_table
from pairflow.storage import job_dir, run_key

TIMES_MORE = 10


def merged_words(entries: DataFrame) -> DataFrame:
    """Each word once, trimmed and lower-cased: (word, n_entries, sources, first_added)."""
    word = F.lower(F.regexp_replace("word", r"^\s+|\s+$", ""))
    cleaned = entries.withColumn("word", word).where(F.col("word") != "")
    return cleaned.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_entries"), F.sort_array(F.collect_set("source")).alias("sources"),
        F.min("added_at").alias("first_added"))


def likely_meant(words: DataFrame) -> DataFrame:
    """(word, meant): the most frequent word one edit away, if it has over ten times the entries.

    Two words are at most one inserted, removed or replaced character apart
    only if they share a form: the word itself or the word without one of its
    characters.  So pairs are found by an equal join on forms, then measured.
    """
    least = words.agg(F.min("n_entries")).first()[0] or 0
    without = F.transform(F.sequence(F.lit(1), F.char_length("word")), lambda i: F.concat(
        F.substring("word", F.lit(1), i - 1), F.substr("word", i + 1)))
    forms = words.select("word", "n_entries", F.explode(F.array_distinct(F.concat(F.array("word"), without))).alias("form"))
    forms = forms.select("word", "n_entries", F.xxhash64("form").alias("form"))
    frequent = forms.where(F.col("n_entries") > TIMES_MORE * least).select(
        F.col("word").alias("other"), F.col("n_entries").alias("other_entries"), "form")
    close = forms.join(frequent, "form").where(
        (F.col("other_entries") > TIMES_MORE * F.col("n_entries")) & (F.levenshtein("word", "other") == 1))
    return close.groupBy("word").agg(F.min_by("other", F.struct(-F.col("other_entries"), F.col("other"))).alias("meant"))


def merge_word_lists(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """All different words with their sources, and the word that a likely misspelling stands for.

    Words without ``meant`` are written to ``clean`` below ``path``, the others
    to ``review``; a rerun replaces both.
    """
    path = path or job_dir(spark, "merge_word_lists", run=run_key(tables_dir))
    words = merged_words(read_table(spark, tables_dir, "word_list")).checkpoint()
    merged = words.join(likely_meant(words), "word", "left").checkpoint()
    merged.where(F.col("meant").isNull()).drop("meant").write.mode("overwrite").parquet(os.path.join(path, "clean"))
    merged.where(F.col("meant").isNotNull()).write.mode("overwrite").parquet(os.path.join(path, "review"))
    return merged


MERGE_WORD_LISTS_SQL = r"""
WITH c AS (SELECT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word, source, added_at FROM word_list),
w AS (SELECT word, count(*) AS n_entries, list_sort(list(DISTINCT source)) AS sources, min(added_at) AS first_added
      FROM c WHERE word <> '' GROUP BY word),
-- Lists of characters: the levenshtein function of DuckDB counts bytes.
p AS (SELECT a.word, b.word AS other, b.n_entries, string_split(a.word, '') AS x, string_split(b.word, '') AS y
      FROM w a JOIN w b ON b.n_entries > 10 * a.n_entries AND abs(length(a.word) - length(b.word)) <= 1),
e AS (SELECT *, coalesce(list_position(list_transform(range(1, greatest(len(x), len(y)) + 1), lambda i: x[i] IS DISTINCT FROM y[i]), true), 0) AS i FROM p),
m AS (SELECT word, arg_min(other, (-n_entries, other)) AS meant FROM e
      WHERE i > 0 AND (x[i + 1:] = y[i + 1:] OR x[i:] = y[i + 1:] OR x[i + 1:] = y[i:]) GROUP BY word)
SELECT w.*, meant FROM w LEFT JOIN m USING (word)
"""
