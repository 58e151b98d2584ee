"""Ingestion: declared-schema reads, duplicate removal and quarantine.

Each ingest writes one dataset split by ``outcome``: ``outcome=clean`` is the
clean table and ``outcome=quarantine`` holds the rows set aside.  The write
replaces the whole dataset, so a rerun over the same input leaves the same
tables, never a second copy.  All work after the read is one shuffle on the
table's id column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.sources.tables import read_declared, schema_of, table_path
from pairflow.storage import job_dir, path_exists, run_key


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").partitionBy("outcome").parquet(path)


def read_outcome(spark: SparkSession, path: str, outcome: str, schema) -> DataFrame:
    """The 'clean' or 'quarantine' rows at ``path``; an outcome that no row had is an empty table."""
    folder = os.path.join(path, f"outcome={outcome}")
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def split_conflicts(df: DataFrame, id_col: str) -> DataFrame:
    """Tag rows: one 'clean' row per id whose rows are all identical, else 'quarantine'.

    Identity is tested by comparing the least and greatest whole row within
    the id (null-safe), so no group is ever collected.
    """
    cols = df.columns
    row = F.struct(*cols)
    by_id = Window.partitionBy(id_col)
    first = Window.partitionBy(id_col).orderBy(*cols)
    tagged = df.select(
        *cols,
        F.min(row).over(by_id).eqNullSafe(F.max(row).over(by_id)).alias("same"),
        F.row_number().over(first).alias("copy"),
    )
    kept = tagged.where(~F.col("same") | (F.col("copy") == 1))
    return kept.select(*cols, F.when(F.col("same"), F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"))


def ingest_pairs_table(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Ingest Parquet pairs at ``source`` into ``path``; returns the clean table."""
    schema = schema_of("kv_pairs")
    raw = read_declared(spark, source, schema)
    _write(split_conflicts(raw, "pair_id"), path)
    return read_outcome(spark, path, "clean", schema)


def ingest_pairs(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Clean kv_pairs: one row per pair_id, conflicting pair_ids quarantined."""
    path = path or job_dir(spark, "ingest_pairs", run=run_key(tables_dir))
    return ingest_pairs_table(spark, table_path(tables_dir, "kv_pairs"), path)


INGEST_PAIRS_SQL = """
SELECT DISTINCT pair_id, key, value, word, seq, ts FROM kv_pairs
WHERE pair_id IN (
  SELECT pair_id FROM (SELECT DISTINCT * FROM kv_pairs) GROUP BY pair_id HAVING count(*) = 1)
"""

CLEAN_RUNS_SCHEMA = (
    "run_id bigint, started_at timestamp_ntz, host string, n_items bigint, partitions int, "
    "timer string, latency_s double, items_per_s double"
)


def ingest_runs(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Clean suite runs: one row per ok run with a measure, latency and throughput split."""
    path = path or job_dir(spark, "ingest_runs", run=run_key(tables_dir))
    raw = read_declared(spark, table_path(tables_dir, "suite_runs"), schema_of("suite_runs"))
    runs = raw.dropDuplicates(["run_id"])
    ok = (F.col("status") == "ok") & F.col("measure").isNotNull()
    out = runs.select(
        "run_id", "started_at", "host", "n_items", "partitions", "timer",
        F.when(ok & (F.col("timer") == "latency"), F.col("measure")).alias("latency_s"),
        F.when(ok & (F.col("timer") == "throughput"), F.col("measure")).alias("items_per_s"),
        "status", "measure",
        F.when(ok, F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    _write(out, path)
    return read_outcome(spark, path, "clean", CLEAN_RUNS_SCHEMA)


INGEST_RUNS_SQL = """
SELECT run_id, started_at, host, n_items, partitions, timer,
       CASE WHEN timer = 'latency' THEN measure END AS latency_s,
       CASE WHEN timer = 'throughput' THEN measure END AS items_per_s
FROM (SELECT DISTINCT * FROM suite_runs) WHERE status = 'ok' AND measure IS NOT NULL
"""
