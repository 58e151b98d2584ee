"""Removal of lines that stand in many documents (menus, licence texts, notices).

Two Bloom filters hold the hashes of lines seen once and seen again.  Only
lines in the second filter are shuffled as text, counted exactly and, where
enough documents have them, removed.  The filters have a fixed size: with
more lines than they can tell apart, more lines are counted exactly and the
result stays the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.llm import arrays
from pairflow.sources.tables import read_table

FILTER_BITS = 1 << 26  # of each filter, 8 MB; sent to every task
SEGMENTS = 64
_SEGMENT_BITS = FILTER_BITS // SEGMENTS


def _keys(block: arrays.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct lines with a word: hash, owning text, start, end."""
    data = arrays.lower_ascii(block.data)
    starts, ends, bounds = arrays.lines(block)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    full = np.flatnonzero(ends > starts)
    key = arrays.hashes(data, starts[full], ends[full])
    order = np.lexsort((key, owner[full]))
    key, at = key[order], full[order]
    new = np.append(True, (key[1:] != key[:-1]) | (owner[at][1:] != owner[at][:-1]))[:len(key)]
    return key[new], owner[at[new]], starts[at[new]], ends[at[new]]


def _bits(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places of a hash within its segment of a filter."""
    return (key >> np.uint64(6)) % np.uint64(_SEGMENT_BITS), (key >> np.uint64(34)) % np.uint64(_SEGMENT_BITS)


def repeated_filter(texts: DataFrame) -> np.ndarray:
    """The filter of lines seen in more than one text, as SEGMENTS rows of packed bits."""

    def send(batches):
        for batch in batches:
            for block in arrays.blocks(batch.column(0)):
                key = _keys(block)[0]
                part = key & np.uint64(SEGMENTS - 1)
                order = np.argsort(part, kind="stable")
                ids, first = np.unique(part[order], return_index=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids.astype(np.int32)),
                    pa.array([k.tobytes() for k in np.split(key[order], first[1:])][:len(ids)], pa.binary()),
                ], names=["segment", "hashes"])

    def add(batches):
        once, again = {}, {}
        for batch in batches:
            for segment, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                one = once.setdefault(segment, np.zeros(_SEGMENT_BITS, bool))
                two = again.setdefault(segment, np.zeros(_SEGMENT_BITS, bool))
                key, n = np.unique(np.frombuffer(row.as_buffer(), np.uint64), return_counts=True)
                a, b = _bits(key)
                known = (one[a] & one[b]) | (n > 1)
                two[a[known]] = two[b[known]] = True
                one[a] = one[b] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(again), pa.int32()), pa.array([np.packbits(x).tobytes() for x in again.values()], pa.binary())],
            names=["segment", "bits"])

    rows = texts.mapInArrow(send, "segment int, hashes binary").repartition("segment").mapInArrow(add, "segment int, bits binary")
    out = np.zeros((SEGMENTS, _SEGMENT_BITS // 8), np.uint8)
    for r in rows.toLocalIterator():
        out[r["segment"]] = np.frombuffer(r["bits"], np.uint8)
    return out


def suspected_lines(docs: DataFrame, seen_again: np.ndarray) -> DataFrame:
    """Rows (id, line) for the distinct lines of each (id, text) row that the filter holds."""
    sent = docs.sparkSession.sparkContext.broadcast(seen_again)

    def run(batches):
        bits = sent.value
        for batch in batches:
            for block in arrays.blocks(batch.column(1)):
                key, owner, starts, ends = _keys(block)
                part = key & np.uint64(SEGMENTS - 1)
                hit = np.ones(len(key), bool)
                for place in _bits(key):
                    hit &= (bits[part, place >> np.uint64(3)] >> (7 - (place & np.uint64(7)).astype(np.uint8))) & 1 == 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block.offsets) - 1).take(pa.array(owner[hit])),
                    arrays.slices(arrays.lower_ascii(block.data), starts[hit], ends[hit], pa.string()),
                ], names=["id", "line"])

    return docs.mapInArrow(run, f"id {docs.schema[0].dataType.simpleString()}, line string")


def drop_repeated_lines(
        docs: DataFrame, least_docs: int = 10, id_col: str = "doc_id", text_col: str = "text", keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines that at least ``least_docs`` of its rows have.

    With ``keep_first`` each such line stays in the document with the smallest
    id that has it, so no text is lost from the whole; a null id comes last.

    Lines are compared without outer white space and with A-Z lower-cased;
    empty lines stay.  All columns are kept; ``n_lines`` (before) and
    ``n_dropped`` are added, or replaced where ``docs`` has columns of those
    names.  A null text stays null and counts as one empty line.  Every row counts as a document;
    rows that share an id lose the same lines.
    """
    pairs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    suspected = suspected_lines(pairs, repeated_filter(pairs.select("text")))
    frequent = suspected.groupBy("line").agg(F.count("*").alias("count"), F.min("id").alias("first")).where(F.col("count") >= least_docs)
    lost = suspected.join(frequent, "line")
    if keep_first:
        lost = lost.where(~F.col("id").eqNullSafe(F.col("first")))
    doomed = lost.groupBy("id").agg(F.collect_set("line").alias("doomed"))
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"))
    rows = rows.join(doomed, rows["row"][id_col].eqNullSafe(doomed["id"]), "left").select("row.*", F.col("doomed").alias("\0doomed"))
    place = kept.index(text_col)

    def run(batches):
        for batch in batches:
            out, total, gone = [], [], []
            for text, lines in zip(batch.column(place), batch.column(len(kept)).to_pylist()):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                total.append(data.count(b"\n") + 1)
                if not lines:
                    out.append(data if text.is_valid else None)
                    gone.append(0)
                    continue
                lines = {line.encode() for line in lines}
                left = [x for x in data.split(b"\n") if x.strip(arrays.WHITE_SPACE).lower() not in lines]
                out.append(b"\n".join(left))
                gone.append(total[-1] - len(left))
            columns = batch.columns[:-1]
            columns[place] = pa.array(out, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(total, pa.int64()), pa.array(gone, pa.int64())], names=[*kept, "n_lines", "n_dropped"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(run, f"{kinds}, n_lines bigint, n_dropped bigint")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines before and dropped, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
