"""The results dataset: named result tables in one Parquet dataset split by name.

Each result row is stored as a JSON payload under its result name, so tables
of any shape share one dataset.  A write replaces the names that it writes as a
whole and leaves every other name untouched.  All its names become current
together, by one small file (see ``pairflow.snapshots``): a reader sees either
all old or all new rows, and one that opened the dataset before a write keeps
the old ones.  Every name also gets one row with a null payload, so an empty
result still replaces the earlier rows of its name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairflow.operators.frequency import count_by, digit_frequencies
from pairflow.snapshots import newest, publish, read_version, store
from pairflow.sources.tables import read_table
from pairflow.storage import job_dir, run_key


FORMATS = ("parquet", "csv", "json")
OPTIONS = {"csv": {"header": "true", "escape": '"'}}


def write_results(spark: SparkSession, results: dict[str, DataFrame], path: str, fmt: str = "parquet") -> None:
    """Write each named result to ``path``, replacing only those names.

    ``fmt`` is the file format of the dataset (parquet, csv or json); the
    payload is one JSON text column, so every format holds any result shape.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown results format {fmt!r}; expected one of {FORMATS}")
    parts = []
    for name, df in results.items():
        rows = df.select(F.to_json(F.struct(*df.columns)).alias("payload"))
        marker = spark.range(1).select(F.lit(None).cast("string").alias("payload"))
        parts.append(rows.unionByName(marker).withColumn("name", F.lit(name)))
    _write_named(reduce(DataFrame.unionByName, parts), path, fmt)


def write_each(rows: DataFrame, name: Column, path: str, fmt: str = "parquet") -> None:
    """Write rows under the result ``name`` that each has, replacing the names that occur."""
    _write_named(rows.select(F.to_json(F.struct(*rows.columns)).alias("payload"), name.alias("name")), path, fmt)


def _write_named(rows: DataFrame, path: str, fmt: str) -> None:
    publish(rows.sparkSession, path, store(rows, path, "name", fmt, **OPTIONS.get(fmt, {})))


def stored_payloads(spark: SparkSession, path: str, names: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Current rows (payload, name) of the named results (all if None), with the null payload that each name has."""
    options = OPTIONS.get(fmt, {}) | ({"multiLine": "true"} if fmt == "csv" else {})
    rows = read_version(spark, path, newest(spark, path), "payload string, name string", fmt, **options)
    return rows if names is None else rows.where(F.col("name").isin(names))


def read_results(spark: SparkSession, path: str, schema: StructType | str, names: list[str] | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Rows of the named results (all names if None), payload parsed by ``schema``; none if nothing was written."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = stored_payloads(spark, path, names, fmt).where(F.col("payload").isNotNull())
    parsed = rows.select("name", F.from_json("payload", schema).alias("r"))
    return parsed.select("name", *[F.col("r").getField(f.name).alias(f.name) for f in schema.fields])


def results_path(spark: SparkSession, tables_dir: str) -> str:
    """The default results dataset for the tables in ``tables_dir``, below the shared folder."""
    return job_dir(spark, "results", run=run_key(tables_dir))


def results_sink(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write key counts of kv_pairs ('keys') and digit counts of numbers.n ('digits'), read back."""
    path = path or results_path(spark, tables_dir)
    keys = count_by(read_table(spark, tables_dir, "kv_pairs"), "key", "item")
    digits = digit_frequencies(read_table(spark, tables_dir, "numbers"), "n")
    write_results(spark, {"keys": keys, "digits": digits}, path)
    return read_results(spark, path, "item string, freq bigint", ["keys", "digits"])


RESULTS_SINK_SQL = """
SELECT 'keys' AS name, key AS item, count(*) AS freq FROM kv_pairs GROUP BY key
UNION ALL
SELECT 'digits' AS name, d AS item, count(*) AS freq
FROM (SELECT unnest(string_split(replace(n::VARCHAR, '-', ''), '')) AS d FROM numbers WHERE n IS NOT NULL)
GROUP BY d
"""
