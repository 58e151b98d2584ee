"""Removal of passages that an earlier document already has.

A passage is repeated where ``WIDTH`` consecutive words also begin in a
document with a smaller id.  Every such run of words is a suffix of its
text, and repeats are the nodes at that depth of a suffix tree over all texts.
The tree is never built whole:

* Suffixes are split by a prefix of variable length: it ends with the
  ``ANCHOR`` consecutive words of least hash among the first ``WIDTH``.  Equal
  suffixes have equal prefixes, so a group holds whole subtrees, and
  neighbouring suffixes mostly share one, so that their words travel once.
* Groups that only one document reaches are dropped before any text moves.
* Each remaining group's subtree keeps its nodes at depth ``WIDTH`` with the
  smallest document below them; documents stream past in order of their id.

Exact copies of a text are found by digest first, so a group of copies of any
size takes part as one document.

The id only orders documents.  What is found in a text belongs to its id and
``key``, a hash of the text, so texts without an id or with the same one stay apart.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.llm import arrays
from pairflow.sources.tables import read_table

WIDTH = 13
ANCHOR = 4
_NO_ID = (1 << 63) - 1  # where rows without an id stand in the order


def _runs(block: arrays.Block, w: arrays.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring suffixes with one prefix end: its hash, the text, the first word, and how many suffixes."""
    grams = arrays.windows(arrays.hashes(block.data, w.starts, w.ends), ANCHOR)
    least = arrays.sliding_min(grams, WIDTH - ANCHOR + 1)
    counts = np.maximum(np.diff(w.bounds) - WIDTH + 1, 0)
    at = arrays.ragged(w.bounds[:-1], counts)
    key = least[at]
    heads = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (np.diff(at) != 1)))[:len(at)]
    owner = np.repeat(np.arange(len(counts)), counts)[heads]
    return key[heads].view(np.int64), owner, at[heads], np.diff(np.append(heads, len(at)))


def _prefixes(texts: DataFrame) -> DataFrame:
    """Rows (id, key, prefix) of (id, text, copy, key): the prefix ends of all suffixes of texts that aren't copies."""

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.compute.invert(batch.column(2)))
            for block in arrays.blocks(batch.column(1)):
                key, owner, _, _ = _runs(block, arrays.words(block))
                ids, keys = (batch.column(c).slice(block.first, len(block.offsets) - 1).take(pa.array(owner)) for c in (0, 3))
                yield pa.RecordBatch.from_arrays([ids, keys, pa.array(key)], names=["id", "key", "prefix"])

    return texts.mapInArrow(run, "id bigint, key bigint, prefix bigint")


def _shared(prefixes: DataFrame) -> DataFrame:
    """The distinct rows whose prefix two or more texts have; one row is held at a time."""

    def run(batches):
        held, told = np.zeros((3, 0), np.int64), False
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if not rows.shape[1]:
                continue
            rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))]
            same = rows[2, 1:] == rows[2, :-1]
            share = np.append(False, same) | np.append(same, False)
            share[0] |= told
            held, last = rows[:, -1:], bool(share[-1])
            share[0] &= not told
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows[:, share]], names=["id", "key", "prefix"])
            told = last

    ordered = prefixes.repartition("prefix").sortWithinPartitions("prefix", "id", "key")
    return ordered.mapInArrow(run, "id bigint, key bigint, prefix bigint")


def _suffixes(texts: DataFrame) -> DataFrame:
    """Rows (prefix, id, key, start, words) of (id, text, prefixes, key): the words of neighbouring suffixes, joined by spaces."""

    def run(batches):
        for batch in batches:
            wanted = batch.column(2)
            batch = batch.filter(wanted.is_valid())
            for block in arrays.blocks(batch.column(1)):
                n = len(block.offsets) - 1
                w = arrays.words(block)
                key, owner, start, count = _runs(block, w)
                lists = batch.column(2).slice(block.first, n)
                pairs = np.stack([np.repeat(np.arange(n), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()])
                # A prefix asked for by one text of the block may stand in another: both parts must match.
                have = arrays.windows(np.concatenate([pairs[1].view(np.uint64) ^ pairs[0].astype(np.uint64)]), 1)
                hit = np.isin(arrays.windows(key.view(np.uint64) ^ owner.astype(np.uint64), 1), have)
                owner, start, count, key = owner[hit], start[hit], count[hit], key[hit]
                sizes = w.ends - w.starts + 1
                spaced = np.append(block.data, np.uint8(32))[arrays.ragged(w.starts, sizes)]
                ends = np.cumsum(sizes)
                spaced[ends - 1] = 32
                yield pa.RecordBatch.from_arrays([
                    pa.array(key), *(batch.column(c).slice(block.first, n).take(pa.array(owner)) for c in (0, 3)),
                    pa.array((start - w.bounds[owner]).astype(np.int32)),
                    arrays.slices(spaced, ends[start] - sizes[start], ends[start + count + WIDTH - 2] - 1, pa.binary()),
                ], names=["prefix", "id", "key", "start", "words"])

    return texts.mapInArrow(run, "prefix bigint, id bigint, key bigint, start int, words binary")


def _repeats(suffixes: DataFrame) -> DataFrame:
    """Rows (id, key, start, stop): words covered by suffixes whose node a smaller document reached first."""

    def rows(batches):
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def subtree(group):
        nodes: dict[bytes, int] = {}  # node at depth WIDTH, by its path -> smallest document
        whole: dict[bytes, int] = {}  # neighbouring suffixes met before
        for _, doc, key, start, text in group:
            if whole.setdefault(text, doc) < doc:
                yield doc, key, start, start + text.count(b" ") + 1
                continue
            words = text.split(b" ")
            for i in range(len(words) - WIDTH + 1):
                if nodes.setdefault(b" ".join(words[i:i + WIDTH]), doc) < doc:
                    yield doc, key, start + i, start + i + WIDTH

    def batch_of(found):
        columns = zip(*found) if found else ((), (), (), ())
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "key", "start", "stop"])

    def run(batches):
        found = []
        for _, group in groupby(rows(batches), key=lambda r: r[0]):
            for doc, key, start, stop in subtree(group):
                if found and found[-1][:2] == (doc, key) and found[-1][2] <= start <= found[-1][3]:
                    found[-1] = (doc, key, found[-1][2], max(stop, found[-1][3]))
                    continue
                if len(found) >= 50_000:
                    yield batch_of(found)
                    found = []
                found.append((doc, key, start, stop))
        yield batch_of(found)

    ordered = suffixes.repartition("prefix").sortWithinPartitions("prefix", "id")
    return ordered.mapInArrow(run, "id bigint, key bigint, start int, stop int")


def _kept(texts: DataFrame) -> DataFrame:
    """Rows (id, text, n_words, n_removed) of (id, text, copy, spans)."""

    def run(batches):
        for batch in batches:
            spans = batch.column(3)
            for block in arrays.blocks(batch.column(1)):
                n = len(block.offsets) - 1
                w = arrays.words(block)
                counts = np.diff(w.bounds)
                own = spans.slice(block.first, n)
                per_text = own.value_lengths().fill_null(0).to_numpy()
                flat = own.flatten()
                base = np.repeat(w.bounds[:-1], per_text)
                change = np.zeros(len(w.starts) + 1, np.int64)
                np.add.at(change, base + flat.field("start").to_numpy(), 1)
                np.add.at(change, base + flat.field("stop").to_numpy(), -1)
                copy = batch.column(2).slice(block.first, n).to_numpy(zero_copy_only=False) & (counts >= WIDTH)
                keep = (np.cumsum(change)[:-1] == 0) & ~np.repeat(copy, counts)
                left = np.add.reduceat(np.append(keep, False).astype(np.int64), w.bounds[:-1]) * (counts > 0)
                starts, sizes = w.starts[keep], (w.ends - w.starts + 1)[keep]
                data = np.append(block.data, np.uint8(32))[arrays.ragged(starts, sizes)]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                data[ends[1:] - 1] = 32
                bounds = ends[np.concatenate([[0], np.cumsum(left)])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, n),
                    arrays.slices(data, bounds[:-1], np.maximum(bounds[1:] - 1, bounds[:-1]), pa.string()),
                    pa.array(counts), pa.array(counts - left),
                ], names=["id", "text", "n_words", "n_removed"])

    return texts.mapInArrow(run, "id bigint, text string, n_words bigint, n_removed bigint")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages that a document with a smaller id also has.

    Columns: the id (bigint), ``text`` (kept words joined by one space),
    ``n_words`` and ``n_removed``; others are not carried.  Words are split at
    ASCII white space and compared as they are.  Passages are judged on the
    texts as given.  A null text has no words; rows with the same id are one
    document and lose nothing to each other; a null id comes last.
    """
    text = F.col(text_col).cast("string")
    texts = docs.select(
        F.coalesce(F.col(id_col), F.lit(_NO_ID)).cast("bigint").alias("id"), text.alias("text"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("key"))
    digests = texts.select("id", "key", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"))
    copies = digests.join(firsts, "digest").where(F.col("id") > F.col("first")).select("id", "key").distinct().withColumn("copy", F.lit(True))
    # Left joins on the same two columns, so that the shuffled texts are one exchange used three times.
    own = ["id", "key"]
    copy = F.coalesce("copy", F.lit(False)).alias("copy")
    first_pass = texts.join(copies, own, "left").select("id", "text", copy, "key")
    shared = _shared(_prefixes(first_pass)).groupBy(own).agg(F.collect_list("prefix").alias("prefixes"))
    found = _repeats(_suffixes(texts.join(shared, own, "left").select("id", "text", "prefixes", "key")))
    spans = found.groupBy(own).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    last = texts.join(copies, own, "left").join(spans, own, "left").select("id", "text", copy, "spans")
    return _kept(last).select(F.when(F.col("id") != _NO_ID, F.col("id")).alias(id_col), "text", "n_words", "n_removed")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, how many repeated an earlier document, and a digest of the rest."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
