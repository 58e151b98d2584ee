"""The question suite: every question of the library's key/value workload answered in one log.

The log has one row per answer row: ``name`` says which question and
``answer`` holds the row as JSON; a question with an empty answer has one
row with a null answer.  Table answers therefore stay distributed; no answer
is gathered into one value.  The log is written to the results
dataset under ``suite.<question>`` names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.functions.text import first_char, last_char
from pairflow.operators import frequency, mapping, reducers
from pairflow.plans.results import results_path, stored_payloads, write_results
from pairflow.sources.tables import read_table
from pairflow.storage import shared_dir


def questions(numbers: DataFrame, words: DataFrame, records: DataFrame, col: str = "n",
              large: DataFrame | None = None) -> dict[str, DataFrame]:
    """The suite's answers as named DataFrames.

    ``numbers[col]`` is the integer input, ``words.word`` the word input and
    ``records`` has (key, ord, rec_id, value); ``large``, if given, is the
    larger integer input of the two 'large' questions.
    """
    mod3 = F.pmod(F.col(col), F.lit(3)).cast("bigint")
    present = words.where(F.col("word").isNotNull() & (F.col("word") != ""))
    keyed = mapping.key_by(present, first_char("word"), "word")
    answers = {
        "last_characters": mapping.rekey(keyed, F.lit(1).cast("bigint"), last_char("value")),
        "mark_collisions": reducers.mark_collisions(keyed),
        "row_count": reducers.row_count(numbers),
        "mean": reducers.global_mean(numbers, col),
        "digit_extremes": frequency.digit_extremes(numbers, col),
        "letter_extremes": frequency.letter_extremes(numbers, col, "plain"),
        "empty_reduce": reducers.empty_reduce(numbers.select(F.col(col).cast("string").alias("key"))),
        "difference_by_key": reducers.difference_by_key(numbers, mod3, col),
    }
    # A few rows, stored once and read for three answers.
    shared_dir(numbers.sparkSession)
    chunked = reducers.chunked_difference(numbers, mod3, col, [2, 5, 10]).checkpoint()
    for c in (2, 5, 10):
        answers[f"chunked_reduce_{c}"] = chunked.where(F.col("c") == c).drop("c")
    ordered = records.where(F.col("value").isNotNull() & F.col("ord").isNotNull())
    answers["last_by_key"] = reducers.last_by_key(ordered, "key", "value", ["ord", "rec_id"])
    if large is not None:
        answers["digit_extremes_large"] = frequency.digit_extremes(large, col)
        answers["letter_extremes_large"] = frequency.letter_extremes(large, col, "plain")
    return answers


def answer_log(answers: dict[str, DataFrame]) -> DataFrame:
    """(name, answer JSON) rows of all answers."""
    parts = [df.select(F.lit(name).alias("name"), F.to_json(F.struct(*df.columns)).alias("answer"))
             for name, df in answers.items()]
    return reduce(DataFrame.unionByName, parts)


def run_suite(spark: SparkSession, answers: dict[str, DataFrame], path: str, prefix: str = "suite") -> DataFrame:
    """Write the answers to the results dataset at ``path`` under ``prefix.<question>``; return the log read back."""
    write_results(spark, {f"{prefix}.{name}": df for name, df in answers.items()}, path)
    names = [f"{prefix}.{name}" for name in answers]
    stored = stored_payloads(spark, path, names)
    short = F.substring(F.col("name"), len(prefix) + 2, 1 << 16)
    rows = stored.where(F.col("payload").isNotNull()).select(short.alias("name"), F.col("payload").alias("answer"))
    # A question whose answer has no rows is logged once with a null answer.
    empty = stored.groupBy("name").agg(F.count("payload").alias("k")).where(F.col("k") == 0)
    return rows.unionByName(empty.select(short.alias("name"), F.lit(None).cast("string").alias("answer")))


def answer_suite(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The suite over numbers.n, word_list and nested_records, logged and read back."""
    numbers = read_table(spark, tables_dir, "numbers")
    answers = questions(
        numbers, read_table(spark, tables_dir, "word_list"), read_table(spark, tables_dir, "nested_records"), large=numbers)
    return run_suite(spark, answers, path or results_path(spark, tables_dir))
