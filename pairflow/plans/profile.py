"""One-row profile of an integer column, recorded in the results dataset."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.functions.exact import EXACT, exact_mean, exact_sum_of, exact_sum_parts
from pairflow.operators import frequency
from pairflow.plans import numbers
from pairflow.plans.results import read_results, results_path, write_each, write_results
from pairflow.sources.tables import read_table, table_path
from pairflow.storage import is_file, stored_files, subfolders

PROFILE_SCHEMA = (
    "n_rows bigint, n_values bigint, total decimal(38,0), mean double, "
    "digit_most string, digit_most_freq bigint, digit_least string, digit_least_freq bigint, "
    "letter_most string, letter_most_freq bigint, letter_least string, letter_least_freq bigint"
)


def profile(df: DataFrame, col: str) -> DataFrame:
    """Counts, exact sum and mean, digit extremes and letter extremes of ``col``.

    One scan computes counts, limb sums and the ten digit totals; a second
    counts name blocks for the letters.  The letter extremes are one row,
    read by the main aggregate as a scalar subquery.
    """
    per_row = frequency.with_digit_counts(df.select(F.col(col).cast("bigint").alias("v")), "v", ["v"])
    main = per_row.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("v").alias("n_values"),
        *exact_sum_parts("v", "s"),
        *[F.sum(f"d{d}").alias(f"d{d}") for d in "0123456789"],
    )
    digit_names = ("digit_most", "digit_most_freq", "digit_least", "digit_least_freq")
    main = main.select(
        "n_rows", "n_values",
        exact_sum_of("s").alias("total"),
        exact_mean(exact_sum_of("s"), F.col("n_values")).alias("mean"),
        *frequency.wide_extremes(names=digit_names),
    )
    letters = frequency.letter_extremes(df, col, "plain").select(F.struct("*").alias("e")).scalar()
    return main.select(
        "*",
        letters["most_item"].alias("letter_most"), letters["most_freq"].alias("letter_most_freq"),
        letters["least_item"].alias("letter_least"), letters["least_freq"].alias("letter_least_freq"),
    )


def partial_profile(df: DataFrame, col: str) -> DataFrame:
    """One row of counts and sums of ``col`` from which profiles of larger tables can be put together."""
    per_row = frequency.with_digit_counts(df.select(F.col(col).cast("bigint").alias("v")), "v", ["v"])
    letters = frequency.spelled_letter_frequencies(df, col, "plain")
    letters = letters.agg(F.map_from_entries(F.collect_list(F.struct("item", "freq"))).alias("m")).scalar()
    return per_row.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("v").alias("n_values"), *exact_sum_parts("v", "s"),
        *[F.sum(f"d{d}").alias(f"d{d}") for d in "0123456789"],
    ).select("n_rows", "n_values", exact_sum_of("s").alias("total"), *(f"d{d}" for d in "0123456789"), letters.alias("letters"))


def merged_profile(parts: DataFrame) -> DataFrame:
    """The profile of all rows behind the partial profiles in ``parts``, as ``profile`` gives it."""
    sums = ["n_rows", "n_values", *(f"d{d}" for d in "0123456789")]
    main = parts.agg(*(F.sum(c).alias(c) for c in sums), F.sum("total").cast(EXACT).alias("total")).select(
        *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in sums[:2]), "total",
        exact_mean(F.col("total"), F.col("n_values")).alias("mean"),
        *frequency.wide_extremes(names=("digit_most", "digit_most_freq", "digit_least", "digit_least_freq")))
    letters = parts.select(F.explode("letters").alias("item", "n")).groupBy("item").agg(F.sum("n").alias("freq"))
    found = frequency.extremes(letters).select(F.struct("*").alias("e")).scalar()
    return main.select("*", *(
        found[f"{side}_{part}"].alias(f"letter_{side}{end}") for side in ("most", "least") for part, end in (("item", ""), ("freq", "_freq"))))


def updated_profile(spark: SparkSession, source: str, col: str, folder: str) -> DataFrame:
    """The profile of ``col`` in the Parquet files at ``source``; only files that came since the last call are read.

    Each call stores the partial profile of the new files, with their names,
    in ``folder``.  Once a file that was counted has changed or gone, all are
    read anew.
    """
    files = stored_files(spark, source)
    listed = "array<struct<name: string, bytes: bigint, changed: bigint>>"
    runs = subfolders(spark, folder)
    run = runs[-1] if runs else "run-000000"
    path = os.path.join(folder, run)
    known = {tuple(f) for r in (spark.read.parquet(path).select("files").collect() if runs else []) for f in r[0]}
    if not known <= set(files):
        path, known = os.path.join(folder, f"run-{int(run.removeprefix('run-')) + 1:06d}"), set()
    new = [f for f in files if f not in known]
    if new:
        paths = [source] if is_file(spark, source) else [os.path.join(source, name) for name, _, _ in new]
        names = F.from_json(F.lit(json.dumps([dict(zip(("name", "bytes", "changed"), f)) for f in new])), listed)
        partial_profile(spark.read.parquet(*paths), col).withColumn("files", names).coalesce(1).write.mode("append").parquet(path)
    return merged_profile(spark.read.parquet(path))


def column_profile(spark: SparkSession, tables_dir: str, path: str | None = None, partials: str | None = None) -> DataFrame:
    """Profile of numbers.n, recorded as result 'column_profile' and read back.

    With a folder for ``partials``, later runs read only the files added since.
    """
    path = path or results_path(spark, tables_dir)
    if partials:
        result = updated_profile(spark, table_path(tables_dir, "numbers"), "n", partials)
    else:
        result = profile(read_table(spark, tables_dir, "numbers"), "n")
    write_results(spark, {"column_profile": result}, path)
    return read_results(spark, path, PROFILE_SCHEMA, ["column_profile"]).drop("name")


HISTORY = "column_profile_history."


def record_batches(rows: DataFrame, path: str) -> None:
    """Record the profile of n for every batch in ``rows``; a batch recorded before is replaced, all others stay.

    Each batch is a result of its own, named by a digest that tells a null
    batch from every label.
    """
    letters = frequency.extremes(frequency.spelled_letter_frequencies(rows, "n", "plain", ["batch"]), group_cols=["batch"])
    letters = letters.select(F.col("batch").alias("b"), *(
        F.col(f"{side}_{part}").alias(f"letter_{side}{end}") for side in ("most", "least") for part, end in (("item", ""), ("freq", "_freq"))))
    batches = numbers.profile_batches(rows, "loaded_at")
    batches = batches.join(letters, batches["batch"].eqNullSafe(letters["b"]), "left").drop("b")
    # As text, the times keep their microseconds in JSON.
    texts = {c: F.col(c).cast("string") for c in ("loaded_from", "loaded_to")}
    write_each(batches.withColumns(texts), F.concat(F.lit(HISTORY), F.md5(F.to_json(F.struct("batch")))), path)


def column_profile_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The recorded profiles of numbers.n, one per load batch, after recording those of the stored table."""
    path = path or results_path(spark, tables_dir)
    record_batches(read_table(spark, tables_dir, "numbers"), path)
    history = read_results(spark, path, f"batch string, loaded_from string, loaded_to string, {PROFILE_SCHEMA}")
    times = {c: F.col(c).cast("timestamp_ntz") for c in ("loaded_from", "loaded_to")}
    return history.where(F.col("name").startswith(HISTORY)).drop("name").withColumns(times)


COLUMN_PROFILE_HISTORY_SQL = f"""
WITH p AS ({numbers.COLUMN_PROFILE_BY_BATCH_SQL}),
t AS (SELECT batch, min(loaded_at) AS loaded_from, max(loaded_at) AS loaded_to FROM numbers GROUP BY batch),
s AS ({numbers.SPELL_NUMBERS_SQL}),
f AS (SELECT batch, c AS item, count(*) AS freq
      FROM (SELECT batch, unnest(regexp_extract_all(words, '[a-z]')) AS c FROM s JOIN numbers USING (num_id)) GROUP BY 1, 2),
l AS (SELECT batch, arg_min(item, (-freq, item)) AS letter_most, max(freq) AS letter_most_freq,
             arg_min(item, (freq, item)) AS letter_least, min(freq) AS letter_least_freq FROM f GROUP BY batch)
SELECT p.batch, loaded_from, loaded_to, p.* EXCLUDE (batch), l.* EXCLUDE (batch)
FROM p JOIN t ON p.batch IS NOT DISTINCT FROM t.batch LEFT JOIN l ON p.batch IS NOT DISTINCT FROM l.batch
"""


def _profile_sql() -> str:
    return f"""
SELECT b.n_rows, b.n_values, b.total, b.mean,
       d.most_item AS digit_most, d.most_freq AS digit_most_freq,
       d.least_item AS digit_least, d.least_freq AS digit_least_freq,
       l.most_item AS letter_most, l.most_freq AS letter_most_freq,
       l.least_item AS letter_least, l.least_freq AS letter_least_freq
FROM (SELECT count(*) AS n_rows, count(n) AS n_values, sum(n)::DECIMAL(38,0) AS total,
             sum(n)::DOUBLE / nullif(count(n), 0) AS mean FROM numbers) b,
     ({numbers.DIGIT_EXTREMES_SQL}) d,
     ({numbers.LETTER_EXTREMES_SQL}) l
"""


COLUMN_PROFILE_SQL = _profile_sql()
