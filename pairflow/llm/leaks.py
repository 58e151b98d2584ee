"""Benchmark questions and answers inside training texts.

Benchmark items and texts are normalised alike: A-Z lower-cased, words made
of letters, digits and non-ASCII characters.  Every ten consecutive words of
an item are a pattern of one Aho-Corasick automaton, whose symbols are word
numbers.  A text is read once: words that no item has are skipped, all others
run through the automaton, and what it finds is mapped back to the original
text.

Words are compared by a 64-bit hash, so a word of a text passes for another
one of the benchmark with a chance of about one in 10^19 per pair.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.llm import arrays
from pairflow.sources.tables import read_table
from pairflow.storage import job_dir, shared_dir

WINDOW = 10  # words of a pattern; a shorter item is one pattern
PATTERNS_SENT = 1 << 18  # of one automaton, about 150 MB in a task; more are searched in further passes

_IN_WORD = np.ones(256, bool)
for _first, _last in ((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)):
    _IN_WORD[_first:_last + 1] = False

_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_FOUND = "n_words bigint, n_hit bigint, spans array<struct<start: int, end: int>>, items array<string>"


def words(block: arrays.Block) -> tuple[np.ndarray, arrays.Words]:
    """Hash and position of every normalised word of the block."""
    data = arrays.lower_ascii(block.data)
    w = arrays.runs(_IN_WORD[data], block.offsets)
    return arrays.hashes(data, w.starts, w.ends), w


def patterns(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """Rows (words, items) for (id, text): each distinct word window with the ids (string) of the items that have it.

    An item of fewer words is one window; one without words has none.
    """

    def run(batches):
        for batch in batches:
            for block in arrays.blocks(batch.column(1)):
                key, w = words(block)
                size = np.diff(w.bounds)
                n = np.where(size > width, size - width + 1, np.minimum(size, 1))
                begins = arrays.ragged(w.bounds[:-1], n)
                long = np.minimum(np.repeat(size, n), width)
                bounds = np.concatenate([[0], np.cumsum(long)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(key.view(np.int64)[arrays.ragged(begins, long)]))
                owner = block.first + np.repeat(np.arange(len(size)), n)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), lists], names=["item", "words"])

    rows = items.mapInArrow(run, "item string, words array<bigint>")
    return rows.groupBy("words").agg(F.collect_set("item").alias("items"))


class Search:
    """An automaton over word numbers, with the vocabulary that numbers them."""

    def __init__(self, found: pa.Table):
        lists = found["words"].combine_chunks()
        size = np.diff(lists.offsets.to_numpy())
        self.vocabulary, number = np.unique(lists.values.to_numpy().view(np.uint64), return_inverse=True)
        self.size, self.items = size, found["items"].to_pylist()
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for i, part in enumerate(np.split(number + 1, np.cumsum(size)[:-1])):
            self.automaton.add_word(tuple(part.tolist()), i)
        if len(size):
            self.automaton.make_automaton()

    def find(self, key: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of a pattern in texts of hashed words: pattern, first word, word after the last."""
        if not len(self.size) or not len(key):
            return (np.zeros(0, np.int64),) * 3
        at = np.minimum(np.searchsorted(self.vocabulary, key), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == key
        stretch = arrays.runs(known, bounds)
        long = np.flatnonzero(stretch.ends - stretch.starts >= self.size.min())
        # Long enough stretches of known words, each followed by a number that no pattern has.
        sizes = stretch.ends[long] - stretch.starts[long] + 1
        place = arrays.ragged(stretch.starts[long], sizes)
        symbols = at[np.minimum(place, len(at) - 1)] + 1
        symbols[np.cumsum(sizes) - 1] = 0
        hits = np.array(list(self.automaton.iter(tuple(symbols.tolist()))) if len(symbols) else [], np.int64).reshape(-1, 2)
        last, pattern = place[hits[:, 0]] + 1, hits[:, 1]
        return pattern, last - self.size[pattern], last


def _scan(batches, search: Search, more: bool):
    """Adds what ``search`` finds to batches of (id, text, and the columns of _FOUND from an earlier pass).

    Texts are passed on only if there are more passes to come.
    """
    for batch in batches:
        for block in arrays.blocks(batch.column(1)):
            n = len(block.offsets) - 1
            before = batch.slice(block.first, n)
            key, w = words(block)
            points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            origin = points[block.offsets[:-1]]
            starts, ends = points[w.starts], points[w.ends]
            step = np.zeros(len(key) + 1, np.int64)
            spans = before.column("spans")
            if len(spans.flatten()):  # whole words that an earlier pass has marked
                shift = np.repeat(origin, spans.value_lengths().to_numpy())
                old = spans.flatten()
                np.add.at(step, np.searchsorted(starts, old.field("start").to_numpy() + shift), 1)
                np.add.at(step, np.searchsorted(starts, old.field("end").to_numpy() + shift), -1)
            pattern, first, last = search.find(key, w.bounds)
            np.add.at(step, first, 1)
            np.add.at(step, last, -1)
            hit = np.cumsum(step[:-1]) > 0
            passages = arrays.runs(hit, w.bounds)
            items = before.column("items").to_pylist()
            text = np.searchsorted(w.bounds, first, "right") - 1
            for i, p in np.unique(np.stack([text, pattern], axis=1), axis=0).tolist():
                items[i] = {*items[i], *search.items[p]}
            own = np.searchsorted(w.bounds, passages.starts, "right") - 1
            marked = np.concatenate([[0], np.cumsum(hit)])[w.bounds]
            yield pa.RecordBatch.from_arrays([
                before.column(0), before.column(1) if more else pa.nulls(n, pa.string()), pa.array(np.diff(w.bounds)), pa.array(np.diff(marked)),
                pa.ListArray.from_arrays(pa.array(passages.bounds.astype(np.int32)), pa.StructArray.from_arrays([
                    pa.array((starts[passages.starts] - origin[own]).astype(np.int32)),
                    pa.array((ends[passages.ends - 1] - origin[own]).astype(np.int32))], fields=list(_SPANS.value_type))),
                pa.array([sorted(i) for i in items], pa.list_(pa.string())),
            ], names=batch.schema.names)


def find_leaks(
        docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
        item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where texts repeat ``width`` consecutive words of a benchmark item, or a whole shorter item.

    One row per row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside
    repeated passages), ``spans`` (start, end) of these passages in code points
    of the original text, and ``items``, the sorted ids of the items found.
    Null and empty texts have no words, and an item without words is found
    nowhere; one without an id marks words but isn't listed.  Other columns are
    not carried.  More than PATTERNS_SENT patterns are dealt over several
    automata, and the texts are stored between their passes.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).cast("string").alias("text"))
    known = patterns(items, width).checkpoint()
    passes = max(1, -(-known.count() // PATTERNS_SENT))
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.lit(0).cast("bigint").alias("n_words"),
        F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
        F.array().cast("array<string>").alias("items"))
    kind = rows.schema["id"].dataType.simpleString()
    for i in range(passes):
        part = known.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == i)
        sent = spark.sparkContext.broadcast(Search(part.toArrow()))
        more = i + 1 < passes
        rows = rows.mapInArrow(lambda batches, sent=sent, more=more: _scan(batches, sent.value, more), f"id {kind}, text string, {_FOUND}")
        if more:
            path = job_dir(spark, "leaks")
            rows.write.parquet(path)
            rows = spark.read.parquet(path)
    return rows.select(F.col("id").alias(id_col), "n_words", "n_hit", "spans", "items")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, those that stand in a benchmark item too, and a digest of these items."""
    found = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
