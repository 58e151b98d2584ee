"""Jobs over ``kv_pairs``: the keyed bag of (key, value, word) pairs.

Keys compare exactly as stored (case, white space and accents count); a null
key is one group.  One key may hold a large share of all rows, so every
aggregation here is partial before the shuffle and no job gathers a key's
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.operators import callables, cuts, mapping, packing, reducers, sketches
from pairflow.operators.frequency import count_by, extremes
from pairflow.operators.reducers import AffineModFold
from pairflow.sources.tables import read_table
from pairflow.storage import job_dir

ORDER = ["seq", "pair_id"]
PART_CHARS = 1 << 20  # characters of a part of a key's joined words
# The fixed-order reducer of the reduce jobs: f(a, b) = (31 a + b) mod 1000003.
HASH_FOLD = AffineModFold(multiplier=31, modulus=1_000_003)


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kv_pairs")


# --- maps -------------------------------------------------------------------

def sort_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs (key, word) ascending by key then word, nulls first."""
    return mapping.sort_pairs(_pairs(spark, tables_dir).select("key", F.col("word").alias("value")))


SORT_PAIRS_SQL = "SELECT key, word AS value FROM kv_pairs ORDER BY key NULLS FIRST, value NULLS FIRST"


def distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (key, word) combinations."""
    return mapping.distinct_pairs(_pairs(spark, tables_dir), "key", "word")


DISTINCT_PAIRS_SQL = "SELECT DISTINCT key, word AS value FROM kv_pairs"


def flat_map_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pair per space-separated term of the word: (term, pair_id)."""
    return mapping.term_pairs(_pairs(spark, tables_dir), "word", "pair_id")


TERM_PAIRS_SQL = """
SELECT t.key, p.pair_id AS value
FROM kv_pairs p, unnest(string_split(p.word, ' ')) AS t(key)
WHERE t.key <> ''
"""


def map_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair keeps its key; the value becomes the word's length in code points."""
    return mapping.map_values(_pairs(spark, tables_dir), F.length("word"), keep=["pair_id"])


WORD_LENGTHS_SQL = "SELECT pair_id, key, length(word)::INTEGER AS value FROM kv_pairs"


def project_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the value of each pair."""
    return mapping.project_values(_pairs(spark, tables_dir))


VALUES_SQL = "SELECT value FROM kv_pairs"


def filter_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose value is a whole multiple of three (zero and negatives too)."""
    df = _pairs(spark, tables_dir).select("pair_id", "key", "value")
    return mapping.filter_pairs(df, F.pmod(F.col("value"), F.lit(3)) == 0)


MULTIPLES_OF_THREE_SQL = "SELECT pair_id, key, value FROM kv_pairs WHERE value % 3 = 0"


def repartition(spark: SparkSession, tables_dir: str, partitions: int = 16) -> DataFrame:
    """The same rows spread round-robin over ``partitions`` partitions."""
    return _pairs(spark, tables_dir).repartition(partitions)


ALL_PAIRS_SQL = "SELECT pair_id, key, value, word, seq, ts FROM kv_pairs"


# --- Python callables -------------------------------------------------------

def _word_length(word):
    return None if word is None else len(word)


def _word_terms(word, pair_id):
    if not word:
        return []
    return [(piece, pair_id) for piece in word.split(" ") if piece]


def _hash_step(result, value):
    return (31 * result + value) % 1_000_003


def _chain(first, second):
    """Two hash folds one after the other; ``factor`` is what the second multiplies an earlier result by."""
    return {
        "factor": first["factor"] * second["factor"] % 1_000_003,
        "value": (first["value"] * second["factor"] + second["value"]) % 1_000_003,
    }


def python_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word length through a user Python function; equals ``map_values``."""
    return callables.python_map(_pairs(spark, tables_dir), _word_length, "int", ["word"], "value",
                                keep=["pair_id", "key"])


def python_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of the word through a user Python function; equals ``flat_map_pairs``."""
    return callables.python_flat_map(_pairs(spark, tables_dir), _word_terms, ["word", "pair_id"],
                                     "key string, value bigint")


def python_reduce(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """The hash fold through a user Python function in (seq, pair_id) order; equals ``reduce_by_key``.

    With the name of a ``run`` that was stopped, it goes on after that run's last stored results.
    """
    folder = job_dir(spark, "python_reduce", run)
    return callables.fold_in_stretches(_pairs(spark, tables_dir), "key", "value", _hash_step, ORDER, "bigint", folder)


def reduce_by_key_python_associative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hash fold as an associative Python function on (factor, value), so that stretches of a hot key run in parallel.

    A value v enters as (31, v); a key with one value keeps it unchanged.
    """
    entry = F.when(F.col("value").isNotNull(), F.struct(F.lit(31).cast("bigint").alias("factor"), "value"))
    rows = _pairs(spark, tables_dir).select("key", entry.alias("entry"), *ORDER)
    folded = callables.python_reduce(rows, "key", "entry", _chain, ORDER, "struct<factor: bigint, value: bigint>", associative=True)
    return folded.select("key", "value.factor", "value.value")


HASH_FOLD_FACTORS_SQL = """
WITH n AS (SELECT key, count(value) AS n FROM kv_pairs WHERE value IS NOT NULL GROUP BY key),
f AS (SELECT key, list_reduce(list_transform(range(n), lambda i: 31::BIGINT), lambda a, b: a * b % 1000003) AS factor FROM n),
v AS (SELECT key, list_reduce(list(value ORDER BY seq, pair_id),
                              lambda a, b: (((31::HUGEINT * a + b) % 1000003 + 1000003) % 1000003)::BIGINT) AS value
      FROM kv_pairs WHERE value IS NOT NULL GROUP BY key)
SELECT f.key, factor, value FROM f JOIN v ON f.key IS NOT DISTINCT FROM v.key
"""


# --- reductions -------------------------------------------------------------

def reduce_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values folded with (31 a + b) mod 1000003 in (seq, pair_id) order, seeded by the first."""
    return reducers.affine_fold_by_key(_pairs(spark, tables_dir), "key", "value", ORDER, HASH_FOLD)


HASH_FOLD_SQL = """
SELECT key,
       list_reduce(list(value ORDER BY seq, pair_id),
                   lambda a, b: (((31::HUGEINT * a + b) % 1000003 + 1000003) % 1000003)::BIGINT) AS value
FROM kv_pairs WHERE value IS NOT NULL GROUP BY key
"""


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum of the non-null values per key."""
    return reducers.sum_by_key(_pairs(spark, tables_dir))


SUM_BY_KEY_SQL = "SELECT key, sum(value)::DECIMAL(38,0) AS value FROM kv_pairs WHERE value IS NOT NULL GROUP BY key"


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per key."""
    return reducers.count_by_key(_pairs(spark, tables_dir))


COUNT_BY_KEY_SQL = "SELECT key, count(*) AS freq FROM kv_pairs GROUP BY key"


def mean_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and exact mean of the non-null values per key."""
    return reducers.mean_by_key(_pairs(spark, tables_dir))


MEAN_BY_KEY_SQL = """
SELECT key, count(value) AS n_values, sum(value)::DOUBLE / count(value) AS mean
FROM kv_pairs WHERE value IS NOT NULL GROUP BY key
"""


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored rows."""
    return reducers.row_count(_pairs(spark, tables_dir))


ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM kv_pairs"


def global_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum of all non-null values."""
    return reducers.global_sum(_pairs(spark, tables_dir))


GLOBAL_SUM_SQL = "SELECT sum(value)::DECIMAL(38,0) AS total FROM kv_pairs"


def concat_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's words joined in (seq, pair_id) order."""
    return reducers.concat_by_key(_pairs(spark, tables_dir), "key", "word", ORDER)


CONCAT_BY_KEY_SQL = """
SELECT key, string_agg(word, '' ORDER BY seq, pair_id) AS value
FROM kv_pairs WHERE word IS NOT NULL GROUP BY key
"""


def concat_parts_by_key(spark: SparkSession, tables_dir: str, part_chars: int = PART_CHARS) -> DataFrame:
    """Each key's words joined in (seq, pair_id) order, in numbered parts, so that no key is too long for a row."""
    return reducers.concat_parts_by_key(_pairs(spark, tables_dir), "key", "word", ORDER, part_chars)


CONCAT_PARTS_BY_KEY_SQL = f"""
SELECT key, part, part * {PART_CHARS} AS start, substr(value, part * {PART_CHARS} + 1, {PART_CHARS}) AS value
FROM (SELECT *, unnest(range(greatest(1, (length(value) + {PART_CHARS} - 1) // {PART_CHARS}))) AS part FROM ({CONCAT_BY_KEY_SQL}))
"""


def breaking_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, a cut of its values at which addition, subtraction or 'keep the last' gives another result in two parts.

    A reducer with any row here must not run in parallel.
    """
    tried = {"add": lambda a, b: a + b, "subtract": lambda a, b: a - b, "last": lambda a, b: b}
    return cuts.breaking_cuts(_pairs(spark, tables_dir), "key", "value", ORDER, tried, "decimal(38,0)")


def empty_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair mapped to nothing, then summed per key: no rows."""
    return reducers.empty_reduce(_pairs(spark, tables_dir))


EMPTY_REDUCE_SQL = "SELECT key, sum(value)::DECIMAL(38,0) AS value FROM kv_pairs WHERE false GROUP BY key"


def sum_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: sums over 2, 5 and 10 contiguous seq chunks agree (addition is associative)."""
    return reducers.sum_sensitivity(_pairs(spark, tables_dir), "key", "value", "seq", [2, 5, 10])


SUM_SENSITIVITY_SQL = """
SELECT key, sum(value)::DECIMAL(38,0) AS min_value, sum(value)::DECIMAL(38,0) AS max_value,
       1::BIGINT AS n_results, true AS stable
FROM kv_pairs WHERE value IS NOT NULL GROUP BY key
"""


# --- frequencies --------------------------------------------------------------

def _key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = _pairs(spark, tables_dir).where(F.col("key").isNotNull())
    return count_by(pairs, "key", "item")


def most_frequent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key with the most rows (ties to the smallest key) and its count."""
    return extremes(_key_counts(spark, tables_dir)).select(
        F.col("most_item").alias("item"), F.col("most_freq").alias("freq")
    )


MOST_FREQUENT_SQL = """
SELECT t.item, t.freq FROM (SELECT 1) AS one LEFT JOIN (
  SELECT key AS item, count(*) AS freq FROM kv_pairs WHERE key IS NOT NULL
  GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1) AS t ON true
"""


def least_frequent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key with the fewest rows among keys that occur (ties to the smallest)."""
    return extremes(_key_counts(spark, tables_dir)).select(
        F.col("least_item").alias("item"), F.col("least_freq").alias("freq")
    )


LEAST_FREQUENT_SQL = """
SELECT t.item, t.freq FROM (SELECT 1) AS one LEFT JOIN (
  SELECT key AS item, count(*) AS freq FROM kv_pairs WHERE key IS NOT NULL
  GROUP BY 1 ORDER BY 2, 1 LIMIT 1) AS t ON true
"""


def key_frequency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each row count c, how many keys have exactly c rows."""
    counts = _key_counts(spark, tables_dir)
    hist = counts.groupBy("freq").agg(F.count(F.lit(1)).alias("n_keys"))
    return hist.select("freq", "n_keys", (F.col("freq") * F.col("n_keys")).alias("n_pairs"))


KEY_FREQUENCY_HISTOGRAM_SQL = """
SELECT freq, count(*) AS n_keys, freq * count(*) AS n_pairs
FROM (SELECT key, count(*) AS freq FROM kv_pairs WHERE key IS NOT NULL GROUP BY key)
GROUP BY freq
"""


def top_keys(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most rows, ranked (ties by key)."""
    counts = _key_counts(spark, tables_dir)
    top = counts.orderBy(F.col("freq").desc(), F.col("item").asc()).limit(k)
    # At most k rows remain, so one ranking task is enough.
    ranked = top.select(F.collect_list(F.struct((-F.col("freq")).alias("f"), F.col("item").alias("key"), "freq")).alias("a"))
    return ranked.select(F.posexplode(F.sort_array("a")).alias("pos", "e")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.key").alias("key"), F.col("e.freq").alias("freq")
    )


TOP_KEYS_SQL = """
SELECT (row_number() OVER (ORDER BY freq DESC, key))::INTEGER AS rank, key, freq
FROM (SELECT key, count(*) AS freq FROM kv_pairs WHERE key IS NOT NULL GROUP BY key)
QUALIFY rank <= 10
"""


def top_values_by_key(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` greatest values of each key (ties by pair_id): (key, rank, value, pair_id).

    Short sorted lists are merged like any other reduce; equal entries are
    copies of one pair and count once.
    """
    # The complement orders values downwards without overflow.
    entry = F.when(F.col("value").isNotNull(), F.array(F.struct(F.bitwise_not("value").alias("down"), "pair_id")))

    def merge(a, b):
        return F.slice(F.array_sort(F.array_distinct(F.concat(a, b))), 1, k)

    best = reducers.merge_by_key(_pairs(spark, tables_dir), "key", entry, merge, "pair_id")
    return best.select("key", F.posexplode("value").alias("at", "e")).select(
        "key", (F.col("at") + 1).alias("rank"), F.bitwise_not("e.down").alias("value"), "e.pair_id")


TOP_VALUES_BY_KEY_SQL = """
SELECT key, (row_number() OVER (PARTITION BY key ORDER BY value DESC, pair_id))::INTEGER AS rank, value, pair_id
FROM (SELECT DISTINCT key, value, pair_id FROM kv_pairs WHERE value IS NOT NULL)
QUALIFY rank <= 10
"""


# --- approximate summaries ----------------------------------------------------

def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct non-null keys (HyperLogLog++, 1% standard error)."""
    return sketches.approx_distinct(_pairs(spark, tables_dir), "key")


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with at least 1% of the rows, with estimated counts (Misra-Gries)."""
    return sketches.heavy_hitters(_pairs(spark, tables_dir), "key", share=0.01)


QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of the non-null values, rank error at most 0.0001."""
    return sketches.approx_quantiles(_pairs(spark, tables_dir), "value", QUANTILES)


def sample_pairs(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible 1% Bernoulli sample of the rows."""
    return sketches.bernoulli_sample(_pairs(spark, tables_dir), 0.01, seed)


# --- arrival quality ------------------------------------------------------------

def lateness_profile(spark: SparkSession, tables_dir: str, chunk_width: int = 1 << 16,
                     fan_in: int = 1024) -> DataFrame:
    """How late rows arrive: rows per whole hour behind the latest earlier arrival.

    A row's lateness is the greatest ``ts`` among rows with a smaller ``seq``
    minus its own ``ts``, when positive; ``late_hours`` is that lateness
    rounded up to whole hours (0 for rows on time).  This is the allowance a
    streaming watermark needs.  The running maximum over arrival order is a
    prefix scan: rows are cut into ``chunk_width`` consecutive seq values, a
    window gives the maximum within each chunk, and the chunk maxima give the
    maximum of all earlier chunks, combined in groups of ``fan_in`` chunks.
    """
    df = _pairs(spark, tables_dir).select("seq", "ts", F.floor(F.col("seq") / chunk_width).cast("bigint").alias("chunk"))
    second = F.extract(F.lit("SECOND"), F.col("ts"))
    epoch = F.unix_timestamp("ts") * 1_000_000 + ((second - F.floor(second)) * 1_000_000).cast("bigint")
    timed = df.withColumn("t", epoch)
    within = Window.partitionBy("chunk").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    local = timed.select("chunk", "t", F.max("t").over(within).alias("local_before"))
    chunk_max = timed.groupBy("chunk").agg(F.max("t").alias("chunk_max"))
    # Earlier chunks in two levels: within groups of ``fan_in`` chunks, then
    # across groups, so no window holds more than fan_in rows or one row per group.
    grouped = chunk_max.withColumn("group", F.floor(F.col("chunk") / F.lit(fan_in)).cast("bigint"))
    in_group = Window.partitionBy("group").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    group_max = grouped.groupBy("group").agg(F.max("chunk_max").alias("group_max"))
    earlier_groups = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups_before = group_max.select("group", F.max("group_max").over(earlier_groups).alias("groups_before"))
    prefix = grouped.select("chunk", "group", F.max("chunk_max").over(in_group).alias("in_group_before")).join(
        groups_before, "group"
    ).select("chunk", F.greatest("in_group_before", "groups_before").alias("chunks_before"))
    joined = local.join(prefix, "chunk")
    before = F.greatest(F.col("local_before"), F.col("chunks_before"))
    late = F.when(before > F.col("t"), before - F.col("t")).otherwise(F.lit(0))
    hours = F.ceil(late / 3_600_000_000).cast("int")
    return joined.groupBy(hours.alias("late_hours")).agg(F.count(F.lit(1)).alias("n_rows"))


LATENESS_PROFILE_SQL = """
SELECT ceil(greatest(coalesce(epoch(before) - epoch(ts), 0), 0) / 3600)::INTEGER AS late_hours, count(*) AS n_rows
FROM (SELECT ts, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM kv_pairs)
GROUP BY 1
"""


def key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys that differ only in case or surrounding white space.

    One row per normalised key (trimmed of spaces and tabs, lower-cased) that
    is stored in two or more forms: n_variants forms and n_rows rows in all.
    Keys compare as stored everywhere else; this shows where that matters.
    """
    keys = _pairs(spark, tables_dir).where(F.col("key").isNotNull())
    normalised = F.lower(F.regexp_replace("key", r"^[ \t]+|[ \t]+$", ""))
    per_form = keys.groupBy(normalised.alias("norm_key"), "key").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_form.groupBy("norm_key").agg(
        F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_rows")
    )
    return grouped.where(F.col("n_variants") > 1)


KEY_VARIANTS_SQL = r"""
SELECT norm_key, count(DISTINCT key) AS n_variants, count(*) AS n_rows
FROM (SELECT key, lower(regexp_replace(key, '^[ \t]+|[ \t]+$', '', 'g')) AS norm_key FROM kv_pairs WHERE key IS NOT NULL)
GROUP BY norm_key HAVING count(DISTINCT key) > 1
"""


def partition_plan(spark: SparkSession, tables_dir: str, partitions: int = 16) -> DataFrame:
    """A partition for each key, so that all partitions get nearly the same number of pairs."""
    return packing.plan_partitions(_pairs(spark, tables_dir), "key", partitions)
