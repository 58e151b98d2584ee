"""Byte-level BPE encoding and decoding of whole text columns.

Text is cut into pieces without a regular expression.  Every code point gets
a class (letter, number, white space, other, plus what a one- or two-letter
look-ahead adds); each class is a transition function between the states of
a small automaton, and because composing functions is associative, one scan
over columns of characters gives the state before every character and with
it the piece boundaries.  Distinct pieces are merged once per task and kept
in a bounded cache; the offsets of the tokens stay with their ids, so any
run of tokens can be traced back to its bytes.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.llm import arrays
from pairflow.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES = 1 << 18
_LONG_PIECE = 48
_NONE = np.int64(1) << 40

# Code points with the Unicode property White_Space.
WHITE_SPACE = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Character classes as the automaton reads them.
LETTER, NUMBER, OTHER, SPACE_RUN, SPACE_LAST, BLANK_LAST, SHORT_CUT, LONG_CUT, PAD = range(9)
# States: what the piece before the current character is.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACES, BLANK, ONE_LEFT, TWO_LEFT = range(8)


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at the character."""
    if kind == PAD:
        return state, False
    if kind in (SHORT_CUT, LONG_CUT) and state in (OTHERS, BLANK):
        kind = OTHER  # an apostrophe inside a piece is an ordinary character
    if kind == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (CLOSED if state == ONE_LEFT else ONE_LEFT), False
    if kind <= OTHER:
        run = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS}[kind]
        return run, state not in (run, BLANK)
    if kind == SPACE_RUN:
        return SPACES, state != SPACES
    return {SPACE_LAST: CLOSED, BLANK_LAST: BLANK, SHORT_CUT: ONE_LEFT, LONG_CUT: TWO_LEFT}[kind], True


class Automaton(NamedTuple):
    """Transition functions closed under composition; function 0 changes nothing."""

    functions: np.ndarray  # function, state -> state
    compose: np.ndarray  # first function, second function -> function
    symbols: np.ndarray  # class (+ 9 at the start of a text) -> function
    begins: np.ndarray  # class (+ 9), state -> a piece begins here


def automaton() -> Automaton:
    """The piece automaton's tables, from its step rule."""
    kinds = [(kind, fresh) for fresh in (False, True) for kind in range(9)]
    base = [tuple(_step(CLOSED if fresh else s, kind)[0] for s in range(8)) for kind, fresh in kinds]
    known = {tuple(range(8)): 0}
    queue = [tuple(range(8))]
    for f in queue:
        for g in base:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(known)
                queue.append(h)
    functions = np.array(queue, np.uint8)
    compose = np.array([[known[tuple(g[s] for s in f)] for g in queue] for f in queue], np.uint16)
    begins = np.array([[_step(CLOSED if fresh else s, kind)[1] for s in range(8)] for kind, fresh in kinds])
    return Automaton(functions, compose, np.array([known[b] for b in base], np.uint16), begins)


def scan(table: np.ndarray, items: np.ndarray, width: int = 64) -> np.ndarray:
    """Composition of all functions before each item, by blocks of ``width`` and a scan over the blocks."""
    rows = -(-len(items) // width)
    grid = np.zeros((rows, width), items.dtype)
    grid.reshape(-1)[:len(items)] = items
    columns = np.ascontiguousarray(grid.T)
    before = np.empty_like(columns)
    total = np.zeros(rows, items.dtype)
    for column, out in zip(columns, before):
        out[:] = total
        total = table[total, column]
    if rows > 1:
        before = table[scan(table, total, width)[None, :], before]
    return before.T.reshape(-1)[:len(items)]


class Encoder:
    """Cuts and merges blocks of texts; holds the cache of merged pieces of one task."""

    def __init__(self, tables: dict):
        self.t = tables
        self.classes = np.full(0x110000, 255, np.uint8)
        self.classes[WHITE_SPACE] = SPACE_RUN
        self.known = np.zeros(0, np.uint64)
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int64)

    def kinds(self, points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The automaton's class of every code point; ``firsts``: where texts begin, and the end."""
        new = self.classes[points] == 255
        if new.any():
            for p in np.unique(points[new]):
                major = unicodedata.category(chr(p))[0]
                self.classes[p] = LETTER if major == "L" else NUMBER if major == "N" else OTHER
        kinds = self.classes[points]
        space = np.append(kinds == SPACE_RUN, True)
        space[firsts] = True  # a text's end doesn't count as a following character
        last = np.flatnonzero(space[:-1] & (kinds == SPACE_RUN) & ~space[1:])
        kinds[last] = np.where(points[last] == 32, BLANK_LAST, SPACE_LAST)
        quotes = np.flatnonzero(points == 39)
        if len(quotes):
            padded = np.append(points, [0, 0])
            room = firsts[np.searchsorted(firsts, quotes, "right")] - quotes
            one, two = padded[quotes + 1], padded[quotes + 2]
            short = (room > 1) & np.isin(one, [ord(c) for c in "stmd"])
            pair = (one == ord("r")) & (two == ord("e")) | (one == ord("v")) & (two == ord("e"))
            pair |= (one == ord("l")) & (two == ord("l"))
            kinds[quotes[short]] = SHORT_CUT
            kinds[quotes[(room > 2) & pair]] = LONG_CUT
        return kinds

    def pieces(self, block: arrays.Block) -> np.ndarray:
        """Byte offsets at which the pieces of the block's texts begin."""
        if not len(block.data):
            return np.zeros(0, np.int64)
        text = block.data.tobytes().decode("utf-8", "surrogateescape")
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        if len(points) == len(block.data):
            at = np.arange(len(points) + 1)
        else:
            sizes = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
            sizes[(points >= 0xDC80) & (points <= 0xDCFF)] = 1  # a byte that isn't UTF-8
            at = np.concatenate([[0], np.cumsum(sizes)])
        firsts = np.searchsorted(at, block.offsets)
        a = self.t["automaton"]
        kinds = self.kinds(points, firsts)
        fresh = np.unique(firsts[firsts < len(points)])
        kinds[fresh] += 9
        before = a.functions[scan(a.compose, a.symbols[kinds]), CLOSED]
        return at[:-1][a.begins[kinds, before]]

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each piece back to back, and how many each has."""
        sizes = ends - starts
        long = np.flatnonzero(sizes > _LONG_PIECE)
        short = np.flatnonzero(sizes <= _LONG_PIECE)
        owners, tokens = [], []
        for i in long:
            ids = self._merge_long(data[starts[i]:ends[i]])
            owners.append(np.full(len(ids), i))
            tokens.append(ids)
        owner = np.repeat(short, sizes[short])
        token = self.t["bytes"][data[arrays.ragged(starts[short], sizes[short])]]
        rank = self._ranks(token, owner)
        while len(token):
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            least = np.minimum.reduceat(rank, heads)
            least = np.repeat(least, np.diff(np.append(heads, len(token))))
            done = least == _NONE
            owners.append(owner[done])
            tokens.append(token[done])
            owner, token, rank, least = owner[~done], token[~done], rank[~done], least[~done]
            hit = np.flatnonzero(rank == least)
            hit = hit[np.append(True, owner[hit][1:] != owner[hit][:-1])] if len(hit) else hit
            token[hit] = rank[hit]
            keep = np.ones(len(token), bool)
            keep[hit + 1] = False
            moved = hit - np.arange(len(hit))  # each hit's place once the absorbed tokens are gone
            owner, token, rank = owner[keep], token[keep], rank[keep]
            touched = np.unique(np.concatenate([moved, np.maximum(moved - 1, 0)]))
            rank[touched] = self._ranks(token, owner, touched)
        owner, token = np.concatenate(owners or [np.zeros(0, int)]), np.concatenate(tokens or [np.zeros(0, int)])
        order = np.argsort(owner, kind="stable")
        return token[order].astype(np.int64), np.bincount(owner, minlength=len(starts))

    def _ranks(self, token: np.ndarray, owner: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """The id that each token makes with its right neighbour, or none."""
        at = np.arange(len(token)) if at is None else at
        if not len(at):
            return np.zeros(0, np.int64)
        right = np.minimum(at + 1, len(token) - 1)
        key = token[at] << 32 | token[right]
        found = np.minimum(np.searchsorted(self.t["pairs"], key), len(self.t["pairs"]) - 1)
        good = (self.t["pairs"][found] == key) & (owner[at] == owner[right]) & (right > at)
        return np.where(good, self.t["merged"][found], _NONE)

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        """One long piece: the lowest pair first, from a heap over linked tokens."""
        token = self.t["bytes"][piece]
        n = len(token)
        rank = self._ranks(token, np.zeros(n, int)).tolist()
        token, right, left = token.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i, r in enumerate(rank) if r != _NONE]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if token[i] < 0 or rank[i] != r:
                continue
            gone = right[i]
            token[i], token[gone], right[i] = r, -1, right[gone]
            if right[i] < n:
                left[right[i]] = i
            for j in (left[i], i):
                if j >= 0:
                    pair = np.array([token[j], token[right[j]]]) if right[j] < n else None
                    rank[j] = int(self._ranks(pair, np.zeros(2, int), np.zeros(1, int))[0]) if pair is not None else _NONE
                    if rank[j] != _NONE:
                        heapq.heappush(heap, (rank[j], j))
        return np.array([t for t in token if t >= 0], np.int64)

    def encode(self, block: arrays.Block) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts of the block back to back, and how many each text has."""
        starts = self.pieces(block)
        ends = np.append(starts[1:], len(block.data))[:len(starts)]
        distinct, first, which = np.unique(arrays.hashes(block.data, starts, ends), return_index=True, return_inverse=True)
        spot = np.searchsorted(self.known, distinct)
        fresh = np.ones(len(distinct), bool)
        inside = spot < len(self.known)
        fresh[inside] = self.known[spot[inside]] != distinct[inside]
        new, sizes = self.merge(block.data, starts[first[fresh]], ends[first[fresh]])
        # Pieces of the cache, then the new ones: begin and size of each distinct piece's ids.
        pool = np.concatenate([self.ids, new])
        begin, size = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
        begin[~fresh] = self.ends[spot[~fresh]]
        size[~fresh] = self.ends[spot[~fresh] + 1] - begin[~fresh]
        size[fresh] = sizes
        begin[fresh] = len(self.ids) + np.cumsum(sizes) - sizes
        per_piece = size[which]
        out = pool[arrays.ragged(begin[which], per_piece)]
        total = np.concatenate([[0], np.cumsum(per_piece)])
        counts = np.diff(total[np.searchsorted(starts, block.offsets)])
        self._keep(distinct, fresh, begin, size, pool)
        return out, counts

    def _keep(self, distinct, fresh, begin, size, pool) -> None:
        if len(self.known) + fresh.sum() > CACHED_PIECES:  # start again from the last block's pieces
            known, begin, size = distinct, begin, size
        else:
            old = np.diff(self.ends)
            known = np.concatenate([self.known, distinct[fresh]])
            begin = np.concatenate([self.ends[:-1], begin[fresh]])
            size = np.concatenate([old, size[fresh]])
        order = np.argsort(known)
        self.known, size = known[order], size[order]
        self.ids = pool[arrays.ragged(begin[order], size)]
        self.ends = np.concatenate([[0], np.cumsum(size)])


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file."""
    with open(path, "rb") as fh:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in fh if line.strip())}


def build_tables(ranks: dict[bytes, int]) -> dict:
    """Arrays for encoding and decoding; bounded by the vocabulary."""
    pairs = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
            if a is not None and b is not None:
                pairs[a << 32 | b] = rank
    keys = np.array(sorted(pairs), np.int64)
    by_id = {rank: token for token, rank in ranks.items()}
    lengths = np.array([len(by_id.get(i, b"")) for i in range(max(by_id) + 1)], np.int64)
    return {
        "automaton": automaton(),
        "bytes": np.array([ranks[bytes([b])] for b in range(256)], np.int64),
        "pairs": keys,
        "merged": np.array([pairs[k] for k in keys.tolist()], np.int64),
        "text": np.frombuffer(b"".join(by_id.get(i, b"") for i in range(max(by_id) + 1)), np.uint8),
        "ends": np.concatenate([[0], np.cumsum(lengths)]),
    }


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, and the byte offset at which each token ends.

    Columns: the id, ``ids`` array<int>, ``offsets`` array<int>.  A null or
    empty text has no tokens.  Special tokens are ordinary text.  Other
    columns of ``docs`` are not carried; repeated rows are encoded each.
    """
    tables = docs.sparkSession.sparkContext.broadcast(build_tables(ranks))

    def run(batches):
        encoder = Encoder(tables.value)
        lengths = np.diff(encoder.t["ends"])
        for batch in batches:
            for block in arrays.blocks(batch.column(1)):
                ids, counts = encoder.encode(block)
                ends = np.cumsum(lengths[ids])
                ends -= np.repeat(block.offsets[:-1], counts)
                bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(counts)),
                    pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32))),
                    pa.ListArray.from_arrays(bounds, pa.array(ends.astype(np.int32))),
                ], names=["id", "ids", "offsets"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids array<int>, offsets array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a binary column ``decoded``: the bytes that the ids stand for, one id after the other."""
    tables = encoded.sparkSession.sparkContext.broadcast(build_tables(ranks))
    place = encoded.columns.index(ids_col)

    def run(batches):
        t = tables.value
        lengths = np.diff(t["ends"])
        for batch in batches:
            lists = batch.column(place)
            for at in range(0, len(lists), 256):
                part = lists.slice(at, 256)
                ids = part.flatten().to_numpy(zero_copy_only=False)
                sizes = lengths[ids]
                data = t["text"][arrays.ragged(t["ends"][ids], sizes)]
                counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                total = np.concatenate([[0], np.cumsum(sizes)])
                bounds = total[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(at, 256) for c in batch.columns), texts], names=[*batch.schema.names, "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{kinds}, decoded binary")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = encode(read_table(spark, tables_dir, "documents"), ranks).select("doc_id", "ids")
    return decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
