"""From raw documents to token ids: quality rules, clean lines, no near-copies, mixed sources, encoded text.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir) and
returns a table that is written as Parquet and read again as the next step's
``docs``.

Every step judges each row for itself, also with a null or repeated doc_id, and
an empty table gives an empty one.  A null or empty text breaks the quality
rules.  Columns besides those of ``documents`` are kept as they are up to the
last step; only names that begin with ``_corpus_`` are the pipeline's own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.llm import bpe, lines, mixing, neardup, quality
from pairflow.llm.joins import small_side
from pairflow.sources.tables import read_table
from pairflow.storage import job_dir


ROW = "_corpus_row"


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ROW: the rows counted in order of doc_id, those without one last.

    It tells rows apart whose doc_id is missing or repeated.  The rows are
    stored with it, so that verdicts find the row they were made for; a table
    that has it already is returned as it is.
    """
    if ROW in docs.columns:
        return docs
    path = job_dir(spark, "rows")
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    ordered.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    # The upper bits are the number of the part that wrote the row, the lower 33 its place there.
    part = F.shiftright(ROW, 33)
    sizes = dict(stored.groupBy(part.alias("part")).count().collect())
    before = [0]
    for i in range(max(sizes, default=0)):
        before.append(before[-1] + sizes.get(i, 0))
    earlier = F.get(F.lit(before).cast("array<bigint>"), part.cast("int"))
    return stored.withColumn(ROW, earlier + F.col(ROW).bitwiseAND(F.lit((1 << 33) - 1)))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` less those of ``rows``."""
    gone = small_side(rows.select(F.col(ROW).alias("gone")).checkpoint())
    return docs.join(gone, docs[ROW] == gone["gone"], "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that neither break the quality rules nor lie far outside their language and source."""
    docs = numbered(spark, docs)
    return _without(docs, quality.judge(docs).where("NOT kept"))


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which a line that many of them share stays only where it stands first."""
    docs = numbered(spark, docs)
    own = {c: f"_corpus_{c}" for c in ("n_lines", "n_dropped") if c in docs.columns}  # names that the counts take
    kept = lines.drop_repeated_lines(docs.withColumnsRenamed(own), id_col=ROW, keep_first=True)
    kept = kept.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-copies."""
    docs = numbered(spark, docs)
    return _without(docs, neardup.near_duplicates(docs, id_col=ROW).where("NOT kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, the last of a source in full if half of it is taken."""
    docs = numbered(spark, docs)
    taken = mixing.mix(docs, mixing.text_size(F.col("text")), mixing.text_quality(F.col("text")), id_col=ROW)
    times = taken.where("size > 0").select(
        F.col(ROW).alias("_corpus_taken"), F.round(F.col("taken") / F.col("size")).cast("int").alias("_corpus_times"))
    times = small_side(times.where("_corpus_times > 0").checkpoint())
    joined = docs.join(times, docs[ROW] == times["_corpus_taken"])
    copies = joined.withColumn("_corpus_copy", F.explode(F.sequence(F.lit(1), "_corpus_times")))
    return copies.select(*(c for c in docs.columns if c != ROW))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, with the byte offset at which each token ends."""
    return bpe.encode(docs, bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)))


STAGES = [
    ("quality", keep_good),
    ("lines", clean_lines),
    ("near_duplicates", keep_distinct),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; returns the last one's table, read from the shared folder."""
    folder = job_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
