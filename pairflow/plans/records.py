"""Jobs over ``nested_records``: struct values and label lists per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.operators import reducers
from pairflow.operators.running import in_parts, running
from pairflow.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "nested_records")


def _ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir).where(F.col("value").isNotNull() & F.col("ord").isNotNull())


def last_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the value struct of the record with the greatest (ord, rec_id)."""
    return reducers.last_by_key(_ordered(spark, tables_dir), "key", "value", ["ord", "rec_id"])


LAST_BY_KEY_SQL = """
SELECT key, arg_max(value, (ord, rec_id)) AS value
FROM nested_records WHERE value IS NOT NULL AND ord IS NOT NULL GROUP BY key
"""


def first_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the value struct of the record with the smallest (ord, rec_id)."""
    return reducers.first_by_key(_ordered(spark, tables_dir), "key", "value", ["ord", "rec_id"])


FIRST_BY_KEY_SQL = """
SELECT key, arg_min(value, (ord, rec_id)) AS value
FROM nested_records WHERE value IS NOT NULL AND ord IS NOT NULL GROUP BY key
"""


def nested_value_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, how many records carry value.n and the sum of value.n."""
    df = _records(spark, tables_dir).where(F.col("value.n").isNotNull())
    return df.groupBy("key").agg(F.count(F.lit(1)).alias("n_records"), F.sum("value.n").alias("total"))


NESTED_VALUE_SUM_SQL = """
SELECT key, count(*) AS n_records, sum(value.n)::BIGINT AS total
FROM nested_records WHERE value.n IS NOT NULL GROUP BY key
"""


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each label occurs across all label lists."""
    tags = _records(spark, tables_dir).select(F.explode("tags").alias("tag")).where(F.col("tag").isNotNull())
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("freq"))


TAG_COUNTS_SQL = """
SELECT tag, count(*) AS freq FROM (SELECT unnest(tags) AS tag FROM nested_records) WHERE tag IS NOT NULL GROUP BY tag
"""


def value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, every value it has had, numbered, with the stretch of ``ord`` for which it held.

    Neighbouring records with equal values are one version; ``ord_to`` is where
    the next version begins, null for the newest.
    """
    order = ["ord", "rec_id"]
    records = _ordered(spark, tables_dir).dropDuplicates(["rec_id"]).select("key", *order, "value")
    rows = running(in_parts(records, ["key", *order]), ["key"], order, latest={"previous": "value"})
    begins = F.when(F.col("previous").isNull() | (F.col("previous") != F.col("value")), 1).otherwise(0)
    numbered = running(rows.withColumn("begins", begins), ["key"], order, sums={"earlier": "begins"})
    versions = numbered.groupBy("key", (F.col("earlier") + F.col("begins")).alias("version")).agg(
        F.first("value").alias("value"), F.count(F.lit(1)).alias("n_records"), F.min("ord").alias("ord_from"))
    following = versions.select(
        F.col("key").alias("next_key"), (F.col("version") - 1).alias("next_version"), F.col("ord_from").alias("ord_to"))
    is_next = F.col("key").eqNullSafe(F.col("next_key")) & (F.col("version") == F.col("next_version"))
    return versions.join(following, is_next, "left").select("key", "version", "value", "n_records", "ord_from", "ord_to")


VALUE_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT rec_id, key, ord, value FROM nested_records WHERE value IS NOT NULL AND ord IS NOT NULL),
p AS (SELECT *, lag(value) OVER w AS previous, row_number() OVER w AS i FROM r WINDOW w AS (PARTITION BY key ORDER BY ord, rec_id)),
b AS (SELECT *, (i = 1 OR previous.name IS DISTINCT FROM value.name OR previous.n IS DISTINCT FROM value.n)::INT AS begins FROM p),
v AS (SELECT *, sum(begins) OVER (PARTITION BY key ORDER BY ord, rec_id)::BIGINT AS version FROM b),
g AS (SELECT key, version, arg_min(value, i) AS value, count(*) AS n_records, min(ord) AS ord_from FROM v GROUP BY ALL)
SELECT *, lead(ord_from) OVER (PARTITION BY key ORDER BY version) AS ord_to FROM g
"""
