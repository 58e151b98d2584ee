"""Sources, sinks and the run loop shared by the streaming jobs.

Sinks are Parquet tables written by ``foreachBatch``, exactly-once together
with the checkpoint.  Rows that are final when emitted land in a ``batch_id=N``
partition of their batch.  Keyed rows that later batches revise are merged into
one table with a row per key, split into parts by a hash of the key: batch N
writes the parts that it changes and publishes them as version N, so readers
never see half a batch.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from pairflow.snapshots import Version, newest, publish_as, read_version, store
from pairflow.storage import is_file, path_exists, remove_own, stored_files, subfolders

# An instant for a timestamp_ntz read as UTC wall-clock time, whatever the
# session time zone; watermarks and windows need an instant.
EPOCH_NTZ = "1970-01-01 00:00:00"


# A micro-batch takes files of this many bytes together, however small they are, so their number grows with the data only.
MAX_BYTES = 4 << 30

# State is kept on disk with bounded memory, as the ids of all pairs outgrow a heap; settings of the session come first.
_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",  # would read before every write
}

# Parts of a merged table; a batch rewrites those in which a key changed.
PARTS = 32


def event_time(ts: str = "ts") -> Column:
    """The stored wall-clock ``ts`` as an instant (UTC), second precision."""
    return F.timestamp_seconds(F.unix_timestamp(F.col(ts)))


def to_wall_clock(instant: Column) -> Column:
    """Inverse of ``event_time``: an instant as UTC wall-clock timestamp_ntz."""
    return F.lit(EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.unix_seconds(instant).cast("decimal(18,6)")
    )


def file_stream(spark: SparkSession, path: str, schema: StructType | str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving at ``path`` (a folder or a glob), in arrival order.

    A single file is read through a glob that matches only it.  No file is
    passed over because it is much older than another.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES)
    if is_file(spark, path):
        folder, name = os.path.split(path)
        reader = reader.option("basePath", folder)
        path = os.path.join(folder, name[:-1] + f"[{name[-1]}]")
    return reader.parquet(path)


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to ``path/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    return write


def merge_writer(path: str, keys: Sequence[str], parts: int = PARTS) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that keeps one current row per key of ``keys`` in a table of ``parts`` parts.

    Batch N publishes version N, in which only parts with changed keys are
    written anew.  A batch that was published before and is replayed changes
    nothing.  Of what this writer wrote, the current rows of a part and those
    before them stay; older ones are removed.  ``parts`` must be the same in all runs.
    """
    written: set[str] = set()  # parts stored by this writer
    replaced: list[str] = []  # those of them that the last batch replaced

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = newest(spark, path)
        if before.number >= batch_id:
            return
        schema = StructType([*batch.schema.fields]).add("part", IntegerType())
        part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias("part")
        drafts = os.path.join(f"{path}-changes", uuid.uuid4().hex)
        # Stored, as the stream's plan must run once, not per use; gathered by part first, else each task writes a file for every part.
        changed = store(batch.select("*", part).repartition("part"), drafts, "part")
        merged = current = read_version(spark, drafts, Version(batch_id, changed), schema)
        older = {p: before.parts[p] for p in changed if p in before.parts}
        if older:
            stored = read_version(spark, path, Version(before.number, older), schema)
            same = reduce(and_, (stored[k].eqNullSafe(current[k]) for k in keys))
            merged = stored.join(current, same, "left_anti").unionByName(current)
        new = store(merged.repartition("part"), path, "part") if changed else {}
        publish_as(spark, path, Version(batch_id, before.parts | new))
        for folder in [*replaced, drafts]:
            remove_own(spark, folder)
        replaced[:] = [f for p, w in older.items() if (f := os.path.join(path, w, p)) in written]
        written.difference_update(replaced)
        written.update(os.path.join(path, w, p) for p, w in new.items())
    return write


def current_rows(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The newest version of a merged table; no rows with ``schema`` before the first batch."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    stored = StructType([*schema.fields]).add("part", IntegerType())
    return read_version(spark, path, newest(spark, path), stored).drop("part")


def run_folder(spark: SparkSession, base: str, source: str) -> str:
    """The folder below ``base`` in which to process the files at ``source``.

    The last run's folder is resumed while every file it was given is still
    there unchanged; after a replaced or removed file a new run starts afresh.
    """
    files = stored_files(spark, source)
    runs = subfolders(spark, base)
    last = runs[-1] if runs else "run-000000"
    listing = os.path.join(base, last, "files")
    schema = "name string, bytes bigint, changed bigint"
    known = {tuple(r) for f in subfolders(spark, listing) for r in spark.read.schema(schema).parquet(os.path.join(listing, f)).collect()}
    if not known <= set(files):
        last = f"run-{int(last.removeprefix('run-')) + 1:06d}"
        known = set()
    if new := [f for f in files if f not in known]:
        spark.createDataFrame(new, schema).coalesce(1).write.parquet(os.path.join(base, last, "files", uuid.uuid4().hex))
    return os.path.join(base, last)


def in_stored_order(spark: SparkSession, source: str, max_files: int | None = None) -> list[str]:
    """``source`` as paths to stream one after the other: its files by name, with numbers in names by their value.

    A file stream takes files by modification time, which says little about
    files written side by side.  Each path matches the files of one micro-batch.
    """
    if is_file(spark, source):
        return [source]
    files = [(name, size) for name, size, _ in stored_files(spark, source)]
    files += [(name, 0) for name in subfolders(spark, source) if not name.startswith(("_", "."))]
    files.sort(key=lambda f: [(part.isdecimal(), int(part) if part.isdecimal() else part) for part in re.split("([0-9]+)", f[0])])
    groups: list[list[str]] = []
    held = 0
    for name, size in files:
        if not groups or held + size > MAX_BYTES or len(groups[-1]) == max_files:
            groups.append([])
            held = 0
        groups[-1].append(re.sub(r"([\\{}\[\]*?,])", r"\\\1", name))
        held += size
    return [os.path.join(source, "{" + ",".join(g) + "}") for g in groups] or [source]


def run_until_caught_up(stream: DataFrame, output_mode: str, write: Callable[[DataFrame, int], None],
                        checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    conf = stream.sparkSession.conf
    unset = [name for name in STATE_STORE if conf.get(name, None) is None]
    for name in unset:
        conf.set(name, STATE_STORE[name])
    try:
        query = (stream.writeStream.outputMode(output_mode)
                 .foreachBatch(write)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
    finally:
        for name in unset:
            conf.unset(name)
    query.awaitTermination()
    return query


def sink_rows(spark: SparkSession, sink: str, schema: StructType | str) -> DataFrame:
    """All rows of a sink; an empty sink gives no rows with ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)  # no file need exist yet

