"""Jobs over ``numbers``: digit and letter profiles and order-dependent folds of n.

Digit counts come from ten per-row counters summed per group, and letter
counts from block codes of the English names (see ``operators.frequency``),
so no job explodes a row or spells a number it only needs to count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.functions import spelling
from pairflow.functions.exact import exact_mean, exact_sum_of, exact_sum_parts
from pairflow.operators import frequency, reducers
from pairflow.operators.running import in_parts, running
from pairflow.sources.tables import read_table


def _numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "numbers")


def _mod3(col: str = "n") -> Column:
    return F.pmod(F.col(col), F.lit(3)).cast("bigint")


# --- digits -------------------------------------------------------------------

def digit_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each digit occurs in the decimal forms of n: (item, freq)."""
    return frequency.digit_frequencies(_numbers(spark, tables_dir), "n")


DIGITS_OF_N = "SELECT unnest(string_split(replace(n::VARCHAR, '-', ''), '')) AS d FROM numbers WHERE n IS NOT NULL"

DIGIT_FREQUENCIES_SQL = f"SELECT d AS item, count(*) AS freq FROM ({DIGITS_OF_N}) GROUP BY d"


def _extremes_sql(freqs: str) -> str:
    return f"""
SELECT (SELECT item FROM ({freqs}) ORDER BY freq DESC, item LIMIT 1) AS most_item,
       (SELECT max(freq) FROM ({freqs})) AS most_freq,
       (SELECT item FROM ({freqs}) ORDER BY freq, item LIMIT 1) AS least_item,
       (SELECT min(freq) FROM ({freqs})) AS least_freq
"""


def digit_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most and least common digit of n (ties to the smaller digit)."""
    return frequency.digit_extremes(_numbers(spark, tables_dir), "n")


DIGIT_EXTREMES_SQL = _extremes_sql(DIGIT_FREQUENCIES_SQL)


def digit_extremes_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most and least common digit of n per batch, for batches with a value."""
    df = _numbers(spark, tables_dir).where(F.col("n").isNotNull())
    return frequency.digit_extremes(df, "n", ["batch"])


DIGIT_EXTREMES_BY_BATCH_SQL = """
WITH f AS (
  SELECT batch, d AS item, count(*) AS freq FROM (
    SELECT batch, unnest(string_split(replace(n::VARCHAR, '-', ''), '')) AS d FROM numbers WHERE n IS NOT NULL)
  GROUP BY 1, 2)
SELECT batch,
       arg_min(item, (-freq, item)) AS most_item, max(freq) AS most_freq,
       arg_min(item, (freq, item)) AS least_item, min(freq) AS least_freq
FROM f GROUP BY batch
"""


def column_profile_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: counts, exact sum and mean of n, and its digit extremes."""
    return profile_batches(_numbers(spark, tables_dir))


def profile_batches(df: DataFrame, times: str | None = None) -> DataFrame:
    """The profile of n per batch; with ``times`` also that column's range, as loaded_from and loaded_to."""
    span = [F.min(times).alias("loaded_from"), F.max(times).alias("loaded_to")] if times else []
    per_row = frequency.with_digit_counts(df, "n", ["batch", "n", *([times] if times else [])])
    wide = per_row.groupBy("batch").agg(
        *span,
        F.count(F.lit(1)).alias("n_rows"),
        F.count("n").alias("n_values"),
        *exact_sum_parts("n", "s"),
        *[F.sum(f"d{d}").alias(f"d{d}") for d in "0123456789"],
    )
    names = ("digit_most", "digit_most_freq", "digit_least", "digit_least_freq")
    return wide.select(
        "batch", *(["loaded_from", "loaded_to"] if times else []), "n_rows", "n_values",
        exact_sum_of("s").alias("total"),
        exact_mean(exact_sum_of("s"), F.col("n_values")).alias("mean"),
        *frequency.wide_extremes(names=names),
    )


COLUMN_PROFILE_BY_BATCH_SQL = """
WITH base AS (
  SELECT batch, count(*) AS n_rows, count(n) AS n_values, sum(n)::DECIMAL(38,0) AS total,
         sum(n)::DOUBLE / nullif(count(n), 0) AS mean
  FROM numbers GROUP BY batch),
f AS (
  SELECT batch, d AS item, count(*) AS freq FROM (
    SELECT batch, unnest(string_split(replace(n::VARCHAR, '-', ''), '')) AS d FROM numbers WHERE n IS NOT NULL)
  GROUP BY 1, 2),
e AS (
  SELECT batch, arg_min(item, (-freq, item)) AS digit_most, max(freq) AS digit_most_freq,
         arg_min(item, (freq, item)) AS digit_least, min(freq) AS digit_least_freq
  FROM f GROUP BY batch)
SELECT base.batch, n_rows, n_values, total, mean, digit_most, digit_most_freq, digit_least, digit_least_freq
FROM base LEFT JOIN e ON base.batch IS NOT DISTINCT FROM e.batch
"""


# --- means ---------------------------------------------------------------------

def global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum of n over its count, rounded once to a double."""
    return reducers.global_mean(_numbers(spark, tables_dir), "n")


GLOBAL_MEAN_SQL = "SELECT sum(n)::DOUBLE / count(n) AS mean FROM numbers"


# --- subtraction folds ---------------------------------------------------------

def difference_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n grouped by n mod 3, folded by subtraction in ascending order."""
    return reducers.difference_by_key(_numbers(spark, tables_dir), _mod3(), "n")


DIFFERENCE_BY_KEY_SQL = """
SELECT ((n % 3 + 3) % 3)::BIGINT AS key,
       (2 * min(n)::HUGEINT - sum(n))::DECIMAL(38,0) AS value
FROM numbers WHERE n IS NOT NULL GROUP BY 1
"""


def chunked_reduce(spark: SparkSession, tables_dir: str, chunks: int = 2) -> DataFrame:
    """Subtraction folded within ``chunks`` contiguous value chunks, then across them."""
    result = reducers.chunked_difference(_numbers(spark, tables_dir), _mod3(), "n", [chunks])
    return result.select("key", "value")


def _chunked_sql(chunks: int) -> str:
    return f"""
WITH b AS (SELECT min(n)::HUGEINT AS lo, max(n)::HUGEINT AS hi FROM numbers),
p AS (
  SELECT ((n % 3 + 3) % 3)::BIGINT AS key, ((n - lo) * {chunks}) // (hi - lo + 1) AS chunk,
         2 * min(n)::HUGEINT - sum(n) AS p
  FROM numbers, b WHERE n IS NOT NULL GROUP BY 1, 2)
SELECT key, (2 * arg_min(p, chunk) - sum(p))::DECIMAL(38,0) AS value FROM p GROUP BY key
"""


CHUNKED_REDUCE_SQL = _chunked_sql(2)


def reduce_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: whether subtraction over 2, 5 and 10 chunks gives one result."""
    return reducers.difference_sensitivity(_numbers(spark, tables_dir), _mod3(), "n", [2, 5, 10])


REDUCE_SENSITIVITY_SQL = f"""
WITH r AS (SELECT * FROM ({_chunked_sql(2)}) UNION ALL SELECT * FROM ({_chunked_sql(5)})
           UNION ALL SELECT * FROM ({_chunked_sql(10)}))
SELECT key, min(value) AS min_value, max(value) AS max_value, count(DISTINCT value) AS n_results,
       count(DISTINCT value) = 1 AS stable
FROM r GROUP BY key
"""


def tree_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtraction in runs of ten, level by level, per n mod 3."""
    return reducers.tree_difference(_numbers(spark, tables_dir), _mod3(), "n")


# --- spelling -------------------------------------------------------------------

def spell_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row with the plain English name of n."""
    df = _numbers(spark, tables_dir)
    return df.select("num_id", "n", spelling.spell("n", "plain").alias("words"))


def spell_numbers_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row with the English name of n, with 'and' and millions."""
    df = _numbers(spark, tables_dir)
    return df.select("num_id", "n", spelling.spell("n", "documented").alias("words"))


def spelled_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letters a..z over the plain names of n: (item, freq)."""
    return frequency.spelled_letter_frequencies(_numbers(spark, tables_dir), "n", "plain")


def letter_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most and least common letter of the plain names of n."""
    return frequency.letter_extremes(_numbers(spark, tables_dir), "n", "plain")


def letter_extremes_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most and least common letter of the documented-style names of n."""
    return frequency.letter_extremes(_numbers(spark, tables_dir), "n", "documented")


# The names of 0..999 for the SQL statements below, built by joining tables of
# unit and tens names, so the statements do not mirror the Column expressions.
def _names_below_thousand_sql(style: str) -> str:
    units = ", ".join(f"({i}, '{w}')" for i, w in enumerate(spelling.UNITS))
    tens = ", ".join(f"({i}, '{w}')" for i, w in enumerate(spelling.TENS) if w)
    joiner = "-" if style == "plain" else " "
    glue = " " if style == "plain" else " and "
    return f"""
units(i, w) AS (VALUES {units}),
tens(i, w) AS (VALUES {tens}),
below100(i, w) AS (
  SELECT i, w FROM units
  UNION ALL SELECT t.i * 10, t.w FROM tens t
  UNION ALL SELECT t.i * 10 + u.i, t.w || '{joiner}' || u.w FROM tens t, units u WHERE u.i BETWEEN 1 AND 9),
below1000(i, w) AS (
  SELECT i, w FROM below100
  UNION ALL SELECT h.i * 100, h.w || ' hundred' FROM units h WHERE h.i BETWEEN 1 AND 9
  UNION ALL SELECT h.i * 100 + r.i, h.w || ' hundred{glue}' || r.w
  FROM units h, below100 r WHERE h.i BETWEEN 1 AND 9 AND r.i >= 1)
"""


def _spelled_sql(style: str) -> str:
    upper = spelling.UPPER[style]
    million = ""
    if style == "documented":
        million = "LEFT JOIN below1000 m ON m.i = (x.n // 1000000) % 1000 AND (x.n // 1000000) % 1000 > 0 AND x.n > 0"
    parts = "concat_ws(' ', " + ("CASE WHEN m.w IS NOT NULL THEN m.w || ' million' END, " if million else "")
    parts += "CASE WHEN t.w IS NOT NULL THEN t.w || ' thousand' END, CASE WHEN l.i > 0 OR x.n = 0 THEN l.w END)"
    return f"""
WITH {_names_below_thousand_sql(style)}
SELECT x.num_id, x.n,
       CASE WHEN x.n BETWEEN 0 AND {upper} THEN {parts} ELSE '' END AS words
FROM numbers x
LEFT JOIN below1000 l ON l.i = x.n % 1000 AND x.n >= 0
LEFT JOIN below1000 t ON t.i = (x.n // 1000) % 1000 AND (x.n // 1000) % 1000 > 0 AND x.n > 0
{million}
"""


SPELL_NUMBERS_SQL = _spelled_sql("plain")
SPELL_NUMBERS_DOCUMENTED_SQL = _spelled_sql("documented")


def _letters_sql(style: str) -> str:
    return f"""
SELECT c AS item, count(*) AS freq FROM (
  SELECT unnest(regexp_extract_all(words, '[a-z]')) AS c FROM ({_spelled_sql(style)}))
GROUP BY c
"""


SPELLED_LETTER_COUNTS_SQL = _letters_sql("plain")
LETTER_EXTREMES_SQL = _extremes_sql(_letters_sql("plain"))
LETTER_EXTREMES_DOCUMENTED_SQL = _extremes_sql(_letters_sql("documented"))


# Level by level, as the definition says: each level folds runs of ten
# neighbouring items (2 * first - sum) until a key has one item left.
TREE_REDUCE_SQL = """
WITH RECURSIVE lvl(key, level, pos, val, cnt) AS (
  SELECT key, 0, (row_number() OVER (PARTITION BY key ORDER BY n) - 1)::BIGINT, n::HUGEINT,
         count(*) OVER (PARTITION BY key)
  FROM (SELECT ((n % 3 + 3) % 3)::BIGINT AS key, n FROM numbers WHERE n IS NOT NULL)
  UNION ALL
  SELECT key, level + 1, pos, val, count(*) OVER (PARTITION BY key) FROM (
    SELECT key, level, pos // 10 AS pos, 2 * arg_min(val, pos) - sum(val) AS val
    FROM lvl WHERE cnt > 1 GROUP BY key, level, pos // 10)
)
SELECT key, val::DECIMAL(38,0) AS value, level::INTEGER AS levels FROM lvl WHERE cnt = 1
"""


def batch_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load batch, the greatest gap between its distribution and that of all other batches, and where it is."""
    return drift(_numbers(spark, tables_dir), "batch", "n")


def drift(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: (group, n_values, drift, at_n, score), comparing its values with those of all other groups.

    The gap at x is the share of the group's values up to x, less that of the
    others.  It is greatest at a value of the group or at the last value before
    one, so only these are looked at.  ``score`` makes groups of different
    sizes comparable; without other groups the last three are null.
    """
    counts = in_parts(df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).alias("v")).agg(
        F.count(F.lit(1)).alias("k")), ["v"])
    own = running(counts, ["g"], ["v"], sums={"own_before": "k"})
    everything = running(counts.groupBy("v", "part").agg(F.sum("k").alias("all_k")), [], ["v"],
                         sums={"all_before": "all_k"}, latest={"v_before": "v"}).drop("part")
    sizes = counts.groupBy("g").agg(F.sum("k").alias("size"))
    total = counts.agg(F.coalesce(F.sum("k"), F.lit(0))).first()[0]
    placed = own.join(everything, "v").join(sizes.withColumnRenamed("g", "of"), F.col("g").eqNullSafe(F.col("of")))

    def gap(mine, upto):
        return F.abs(mine / F.col("size") - F.try_divide(upto - mine, total - F.col("size")))

    at = gap(F.col("own_before") + F.col("k"), F.col("all_before") + F.col("all_k"))
    before = F.when(F.col("v_before").isNotNull(), gap(F.col("own_before"), F.col("all_before")))
    most = F.greatest(F.struct(at.alias("gap"), F.col("v")), F.struct(before.alias("gap"), F.col("v_before").alias("v")))
    rest = total - F.col("size")
    return placed.groupBy("g", "size").agg(F.max(most).alias("most")).select(
        F.col("g").alias(group), F.col("size").alias("n_values"), F.col("most.gap").alias("drift"),
        F.when(rest > 0, F.col("most.v")).alias("at_n"),
        (F.col("most.gap") * F.sqrt(F.col("size") * F.try_divide(rest.cast("double"), F.lit(total)))).alias("score"))


# Without at_n: several values can share the greatest gap.
BATCH_DRIFT_SQL = """
WITH c AS (SELECT batch, n, count(*) AS k FROM numbers WHERE n IS NOT NULL GROUP BY ALL),
s AS (SELECT batch, sum(k) AS size, (SELECT sum(k) FROM c) - sum(k) AS rest FROM c GROUP BY batch),
g AS (SELECT s.batch, size, rest, v.n, v.k AS all_k, coalesce(c.k, 0) AS k
      FROM s CROSS JOIN (SELECT n, sum(k) AS k FROM c GROUP BY n) v
      LEFT JOIN c ON c.n = v.n AND c.batch IS NOT DISTINCT FROM s.batch),
r AS (SELECT batch, size, rest, sum(k) OVER w AS mine, sum(all_k) OVER w AS upto FROM g WINDOW w AS (PARTITION BY batch ORDER BY n))
SELECT batch, size::BIGINT AS n_values, max(abs(mine / size - (upto - mine) / rest)) AS drift,
       max(abs(mine / size - (upto - mine) / rest)) * sqrt(size * rest / (size + rest)) AS score
FROM r GROUP BY batch, size, rest
"""
