"""Streaming keyed state over arriving pairs.

Each job reads the pairs as a file stream, keeps its per-key state in the
checkpointed state store, and writes changed rows to a Parquet sink.  The
state is per key (or per key and hour window), never per row, except for the
pair ids of the dedup jobs.  The state store keeps both on disk (RocksDB).

Each ``*_job`` function runs the stream until it has caught up with the
input, then returns the current result read from the sink.  A stop at any
point followed by a rerun resumes from the checkpoint: committed batches are
never reprocessed, and a batch cut short is replayed without leaving rows twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.sources.tables import SCHEMAS, table_path
from pairflow.storage import job_dir, path_exists, run_key
from pairflow.streaming.runner import (
    batch_writer, current_rows, event_time, file_stream, in_stored_order, merge_writer, run_folder,
    run_until_caught_up, sink_rows, to_wall_clock,
)

PAIRS = SCHEMAS["kv_pairs"]
EXACT = "decimal(38,0)"


# --- stream transformations -----------------------------------------------------

def running_counts(pairs: DataFrame) -> DataFrame:
    """Rows per key so far: (key, freq)."""
    return pairs.groupBy("key").agg(F.count(F.lit(1)).alias("freq"))


def distinct_pair_totals(pairs: DataFrame) -> DataFrame:
    """Per key over distinct pair_id: n_pairs, exact value_sum, last_seq.

    Repeated deliveries are dropped by pair_id across the whole stream,
    however late they come.
    """
    unique = pairs.select("pair_id", "key", "value", "seq").dropDuplicates(["pair_id"])
    return unique.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum(F.col("value").cast(EXACT)).cast(EXACT).alias("value_sum"),
        F.max("seq").alias("last_seq"),
    )


def latest_words(pairs: DataFrame) -> DataFrame:
    """Per key, the word of the row with the greatest (ts, seq, pair_id).

    The aggregate keeps one candidate per key; a late row loses the
    comparison and never replaces a newer one.
    """
    live = pairs.where(F.col("word").isNotNull())
    best = live.groupBy("key").agg(
        F.max_by(F.struct("word", "ts"), F.struct("ts", "seq", "pair_id")).alias("r")
    )
    return best.select("key", F.col("r.word").alias("word"), F.col("r.ts").alias("ts"))


LATENESS = "4 days"


def hourly_distinct_counts(pairs: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Distinct pair_id per key and one-hour event-time window, in append mode.

    The watermark trails the greatest event time by ``lateness``; dedup state
    and window counts older than it are dropped, so state stays bounded, and
    each window is emitted once, when the watermark passes its end.
    """
    timed = pairs.withColumn("event", event_time("ts")).withWatermark("event", lateness)
    unique = timed.dropDuplicates(["pair_id", "event"])
    counts = unique.groupBy("key", F.window("event", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n_pairs"))
    return counts.select(
        "key",
        to_wall_clock(F.col("w.start")).alias("window_start"),
        to_wall_clock(F.col("w.end")).alias("window_end"),
        "n_pairs",
    )


# --- jobs -----------------------------------------------------------------------

# Bumped whenever a job's state layout changes, so a new layout never
# resumes from a checkpoint written by an older one.
STATE_VERSION = "4"


def _folders(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """Sink and checkpoint folders for ``job`` over ``source``; reruns resume there while the files read are unchanged."""
    base = run_folder(spark, job_dir(spark, job, run=run_key(STATE_VERSION, source)), source)
    return os.path.join(base, "sink"), os.path.join(base, "checkpoint")


def _pairs_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    return file_stream(spark, source, PAIRS, max_files_per_trigger)


def count_job(spark: SparkSession, source: str, sink: str, checkpoint: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(running_counts(_pairs_stream(spark, source, max_files_per_trigger)),
                        "update", merge_writer(sink, ["key"]), checkpoint)
    return current_rows(spark, sink, "key string, freq bigint")


def dedup_sum_job(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(distinct_pair_totals(_pairs_stream(spark, source, max_files_per_trigger)),
                        "update", merge_writer(sink, ["key"]), checkpoint)
    return current_rows(spark, sink, "key string, n_pairs bigint, value_sum decimal(38,0), last_seq bigint")


def latest_word_job(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(latest_words(_pairs_stream(spark, source, max_files_per_trigger)),
                        "update", merge_writer(sink, ["key"]), checkpoint)
    return current_rows(spark, sink, "key string, word string, ts timestamp_ntz")


WINDOW_SCHEMA = "key string, window_start timestamp_ntz, window_end timestamp_ntz, n_pairs bigint"


def window_count_job(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Closed windows from the sink plus the windows still open in the state store.

    The sink receives each window once, when the watermark passes it.  When
    the input is exhausted the newest windows are still open; they are read
    from the checkpoint's state (Spark's ``statestore`` data source), so the
    result covers every window without waiting for more data.
    """
    for files in in_stored_order(spark, source, max_files_per_trigger):
        run_until_caught_up(hourly_distinct_counts(_pairs_stream(spark, files, max_files_per_trigger)),
                            "append", batch_writer(sink), checkpoint)
    closed = sink_rows(spark, sink, WINDOW_SCHEMA).select("key", "window_start", "window_end", "n_pairs")
    if not path_exists(spark, os.path.join(checkpoint, "state")):
        return closed
    operators = spark.read.format("state-metadata").load(checkpoint)
    aggregate = operators.where(F.col("operatorName") == "stateStoreSave").select("operatorId").first()
    if aggregate is None:
        return closed
    state = spark.read.format("statestore").option("operatorId", aggregate[0]).load(checkpoint)
    open_windows = state.select(
        F.col("key.key").alias("key"),
        to_wall_clock(F.col("key.window.start")).alias("window_start"),
        to_wall_clock(F.col("key.window.end")).alias("window_end"),
        F.col("value.count").alias("n_pairs"),
    )
    return closed.unionByName(open_windows)


def _kv_stream_folders(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, str, str]:
    source = table_path(tables_dir, "kv_pairs")
    sink, checkpoint = _folders(spark, job, source)
    return source, sink, checkpoint


def streaming_count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per key over kv_pairs arriving as a stream."""
    return count_job(spark, *_kv_stream_folders(spark, tables_dir, "streaming_count_by_key"))


def streaming_dedup_sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pairs and their exact value sum per key over the stream of pairs."""
    result = dedup_sum_job(spark, *_kv_stream_folders(spark, tables_dir, "streaming_dedup_sum_by_key"))
    return result.select("key", "n_pairs", "value_sum")


def streaming_last_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest word per key by event time over the stream of pairs."""
    return latest_word_job(spark, *_kv_stream_folders(spark, tables_dir, "streaming_last_by_key"))


def streaming_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pairs per key and hour window, rows accepted up to four days late."""
    return window_count_job(spark, *_kv_stream_folders(spark, tables_dir, "streaming_window_counts"))


def upsert_key_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key running totals over arrival batches, each pair_id counted once."""
    return dedup_sum_job(spark, *_kv_stream_folders(spark, tables_dir, "upsert_key_totals"))


STREAM_COUNTS_SQL = "SELECT key, count(*) AS freq FROM kv_pairs GROUP BY key"

DISTINCT_PAIR_TOTALS_SQL = """
SELECT key, count(*) AS n_pairs, sum(value)::DECIMAL(38,0) AS value_sum
FROM (SELECT DISTINCT pair_id, key, value FROM kv_pairs) GROUP BY key
"""

KEY_TOTALS_SQL = """
SELECT key, count(*) AS n_pairs, sum(value)::DECIMAL(38,0) AS value_sum, max(seq) AS last_seq
FROM (SELECT DISTINCT pair_id, key, value, seq FROM kv_pairs) GROUP BY key
"""

LATEST_WORDS_SQL = """
SELECT key, arg_max(word, (ts, seq, pair_id)) AS word, max(ts) AS ts
FROM kv_pairs WHERE word IS NOT NULL GROUP BY key
"""

# Over a table that arrives in one micro-batch no row is late, so every row counts.
HOURLY_DISTINCT_COUNTS_SQL = """
SELECT key, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT pair_id) AS n_pairs
FROM kv_pairs GROUP BY 1, 2, 3
"""
