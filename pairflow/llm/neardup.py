"""Near-duplicate documents: groups linked by the similarity of their word shingles.

Documents with the same shingle set are one class from the start.  Classes
meet in the nodes of random trees: a node picks one or two of a document's
minwise tokens, and each picked token leads to the child that all documents
with this token share.  Similar documents stay together on some path, others
part after a few steps.  Small nodes are compared exhaustively, larger ones
branch again, and ``TREES`` independent trees bring the chance to miss a pair
at the threshold below 0.1%.

The comparison by short sketches only gathers candidates.  Links are confirmed
on the full shingle sets and reported as a spanning set of links, never as all
pairs.  A large group is compared in blocks that share some documents, which
joins most of it; only documents that stay outside meet all of its blocks.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.llm import arrays
from pairflow.llm.components import components
from pairflow.llm.joins import small_side
from pairflow.sources.tables import read_table
from pairflow.storage import shared_dir

TREES = 8
DEPTH = 3
TOKENS = 128
SMALL_NODE = 256
HELD_ROWS = 1 << 15  # of one node; a larger node is read in overlapping stretches of neighbours
BLOCK_DOCS = 512
_SEEDS = np.random.default_rng(20260105).integers(1, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: arrays.Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted per text, and n + 1 bounds.

    A text of fewer than ``width`` words has one shingle, all its words.
    """
    data = arrays.lower_ascii(block.data)
    w = arrays.words(block)
    word = arrays.hashes(data, w.starts, w.ends)
    counts = np.diff(w.bounds)
    full = np.maximum(counts - width + 1, 0)
    values, owners = [arrays.windows(word, width)[arrays.ragged(w.bounds[:-1], full)]], [np.repeat(np.arange(len(counts)), full)]
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        values.append(arrays.windows(word, n)[w.bounds[short]] ^ np.uint64(n) if len(short) else np.zeros(0, np.uint64))
        owners.append(short)
    value, owner = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.append(True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1]))[:len(value)]
    return value[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _paths(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that each row of minwise tokens reaches, with the row; two children at one node in four."""
    mix = np.uint64(0x9E3779B97F4A7C15)
    row = np.tile(np.arange(len(tokens)), TREES)
    node = np.repeat(_SEEDS[:TREES], len(tokens))
    for _ in range(DEPTH):
        draw = node * mix
        draw ^= draw >> np.uint64(31)
        forks = np.flatnonzero(draw >> np.uint64(62) == 0)
        row, node = np.append(row, row[forks]), np.append(node, node[forks])
        pick = (np.append(draw, (draw[forks] * mix)) >> np.uint64(40)) % np.uint64(TOKENS)
        node = (node ^ tokens[row, pick] ^ pick) * mix
        node ^= node >> np.uint64(29)
    return row, node


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Rows (id, n_shingles, digest, sketch, nodes) of (id, text); texts without words have no digest."""

    def run(batches):
        for batch in batches:
            for block in arrays.blocks(batch.column(1)):
                value, bounds = shingle_sets(block, width)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                tokens = np.empty((len(full), TOKENS), np.uint64)
                for i, seed in enumerate(_SEEDS if len(full) else ()):
                    tokens[:, i] = np.minimum.reduceat(value * seed, bounds[full])
                tokens ^= tokens >> np.uint64(32)
                tokens *= np.uint64(0x9E3779B97F4A7C15)
                top = (tokens >> np.uint64(60)).astype(np.uint8)
                sketch = top[:, ::2] << 4 | top[:, 1::2]
                row, node = _paths(tokens)
                order = np.argsort(row, kind="stable")
                digests, sketches = [None] * len(sizes), [None] * len(sizes)
                for i, j in enumerate(full):
                    digests[j] = blake2b(value[bounds[j]:bounds[j + 1]].tobytes(), digest_size=16).digest()
                    sketches[j] = sketch[i].tobytes()
                per_text = np.zeros(len(sizes), np.int64)
                per_text[full] = np.bincount(row, minlength=len(full))
                ends = np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(sizes)), pa.array(sizes), pa.array(digests, pa.binary()),
                    pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(node[order].view(np.int64))),
                ], names=["id", "n_shingles", "digest", "sketch", "nodes"])

    return docs.mapInArrow(run, "id bigint, n_shingles bigint, digest binary, sketch binary, nodes array<bigint>")


class _Groups:
    """Union-find over the rows of one group."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, others: np.ndarray) -> None:
        for j in others.tolist():
            a, b = self.find(i), self.find(j)
            if a != b:
                self.parent[max(a, b)] = min(a, b)

    def links(self, ids: np.ndarray) -> list[tuple[int, int]]:
        return [(int(ids[i]), int(ids[r])) for i in range(len(ids)) if (r := self.find(i)) != i]


def _similar(tokens: np.ndarray, least: int, groups: _Groups, rows: np.ndarray, seed: int = 0) -> None:
    """Joins rows with at least ``least`` equal tokens; large nodes branch on further tokens, again and again."""
    if len(rows) <= SMALL_NODE:
        own = tokens[rows]
        for i in range(len(rows) - 1):
            near = np.flatnonzero((own[i + 1:] == own[i]).sum(axis=1) >= least)
            groups.join(int(rows[i]), rows[i + 1 + near])
        return
    draw = np.random.default_rng([seed, len(rows)])
    for _ in range(TREES):
        keys = tokens[rows][:, draw.choice(TOKENS, 8, replace=False)]
        order = rows[np.lexsort(keys.T[::-1])]
        # Sorted by the picked tokens, the children of the node are neighbours; long runs are cut with an overlap.
        for at in range(0, len(order), SMALL_NODE // 2):
            _similar(tokens, least, groups, order[at:at + SMALL_NODE])


def candidates(classes: DataFrame, similarity: float, held_rows: int = HELD_ROWS) -> DataFrame:
    """Links (a, b) between classes (id, sketch, nodes) whose sketches suggest the similarity; a spanning set per node."""
    chance = similarity + (1 - similarity) / 16
    least = int(TOKENS * chance - 4 * (TOKENS * chance * (1 - chance)) ** 0.5)

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*held, batch]).combine_chunks()
            node = table.column(0).to_numpy()
            heads = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            yield links(table.slice(0, heads[-1]), heads) if len(node) else links(table, [])
            last = table.slice(heads[-1]) if len(node) else table
            if len(last) > held_rows:
                yield links(last, [0])
                last = last.slice(len(last) - held_rows // 2)
            held = last.to_batches()
        if held:
            yield links(pa.Table.from_batches(held).combine_chunks(), [0])

    def links(table, heads):
        found = []
        if len(table):
            ids = table.column(1).to_numpy()
            packed = np.frombuffer(b"".join(table.column(2).to_pylist()), np.uint8).reshape(len(ids), TOKENS // 2)
            ends = np.unique(np.append(heads, len(ids)))
            for a, b in zip(ends[:-1], ends[1:]):
                if b - a > 1:
                    groups = _Groups(b - a)
                    _similar(np.concatenate([packed[a:b] >> 4, packed[a:b] & 15], axis=1), least, groups, np.arange(b - a))
                    found += groups.links(ids[a:b])
        a, b = zip(*set(found)) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    rows = classes.select(F.explode("nodes").alias("node"), "id", "sketch")
    # Within a node similar sketches are neighbours, by other tokens in each node.
    order = F.substring("sketch", (F.pmod("node", F.lit(TOKENS // 2 - 8)) + 1).cast("int"), F.lit(8))
    return rows.repartition("node").sortWithinPartitions("node", order, "id").mapInArrow(run, "a bigint, b bigint")


def _compared(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the documents of (id, text) that share a block in ``members`` (id, component, blocks)."""

    def sets(batches):
        for batch in batches:
            for block in arrays.blocks(batch.column(2)):
                value, bounds = shingle_sets(block, width)
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(i).slice(block.first, n) for i in (0, 1, 3)),
                    arrays.slices(value.view(np.uint8), bounds[:-1] * 8, bounds[1:] * 8, pa.binary()),
                ], names=["component", "id", "blocks", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, which = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(which, kind="stable")
        holders, heads = owner[order], np.concatenate([[0], np.cumsum(np.bincount(which))])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        groups = _Groups(len(ids))
        for i in range(len(ids)):
            mine = which[bounds[i]:bounds[i + 1]]
            shared = np.bincount(holders[arrays.ragged(heads[mine], heads[mine + 1] - heads[mine])], minlength=len(ids))
            near = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes - shared))
            groups.join(i, near[near > i])
        a, b = zip(*found) if (found := groups.links(ids)) else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    full = docs.join(small_side(members), "id").select("component", "id", "text", "blocks")
    full = full.mapInArrow(sets, "component bigint, id bigint, blocks array<struct<i: int, j: int>>, shingles binary")
    spread = full.select("component", F.explode("blocks").alias("block"), "id", "shingles")
    return spread.groupBy("component", "block").applyInArrow(compare, "a bigint, b bigint")


def confirmed(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) confirmed on full shingle sets of (id, text) within each group (id, component).

    They connect all documents of a group that any chain of similar ones connects.
    """
    def blocks(i, j):
        return F.struct(F.lit(i).cast("int").alias("i"), F.lit(j).cast("int").alias("j"))

    def each(count, block):
        return F.transform(F.sequence(F.lit(0), count - 1), block)

    def dealt(count):
        return F.pmod(F.xxhash64("id"), count).cast("int")

    n = F.col("n_blocks")
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("n_blocks"))
    members = groups.join(sizes, "component").checkpoint()
    # One document in eight of a block's size stands in all blocks of its group and so joins their parts.
    everywhere = F.pmod(F.xxhash64("id", F.lit(1)), 8 * n) == 0
    first = members.select("id", "component", F.when(everywhere, each(n, lambda i: blocks(i, 0))).otherwise(
        F.array(blocks(dealt(n), 0))).alias("blocks"))
    parts = components(_compared(docs, first.checkpoint(), width, percent))
    # What isn't in the largest part of a group of several blocks may still be linked with any of its documents.
    split = members.where("n_blocks > 1").join(parts.withColumnRenamed("component", "part"), "id", "left").withColumn(
        "part", F.coalesce("part", "id"))
    counts = split.groupBy("component", "part").agg(F.count("*").alias("docs"))
    counts = counts.groupBy("component").agg(
        F.max_by("part", F.struct("docs", "part")).alias("largest"),
        F.ceil((F.sum("docs") - F.max("docs")) / BLOCK_DOCS).cast("int").alias("n_outside")).where("n_outside > 0")
    outside = F.col("n_outside")
    own = dealt(outside)
    second = split.join(counts, "component").select("id", "component", F.when(
        F.col("part") == F.col("largest"), each(outside, lambda j: blocks(dealt(n), j))).otherwise(F.concat(
            each(n, lambda i: blocks(i, own)),
            each(outside, lambda j: blocks(-1 - F.least(own, j), F.greatest(own, j))))).alias("blocks"))
    rest = _compared(docs, second.checkpoint(), width, percent)
    return parts.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(rest)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked when their sets of ``width``-word shingles (A-Z
    lower-cased) share at least ``percent`` % of their union.  Columns: the
    id (bigint), ``n_shingles``, ``component_id`` (the smallest id reachable
    over links) and ``kept`` (it is that document); others are not carried.
    A null text and one without words have no shingles and link with nothing.
    Rows with the same id count as one document; rows without an id are left
    alone, with a null component, and kept.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    marked = signatures(texts, width).checkpoint()
    classes = marked.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest").agg(
        F.min_by(F.struct("id", "sketch", "nodes"), "id").alias("c"), F.count("*").alias("n"))
    guessed = components(candidates(classes.select("c.*"), percent / 100))
    linked = components(confirmed(texts, guessed, width, percent)).withColumnRenamed("id", "first")
    classes = classes.select("digest", F.col("c.id").alias("first")).join(linked, "first", "left")
    classes = classes.select("digest", F.coalesce("component", "first").alias("component"))
    found = marked.select("id", "n_shingles", "digest").join(classes, "digest", "left")
    found = found.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates over four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4)
