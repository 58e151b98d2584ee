"""Which tokens of two tokenizers cover the same stretch of text, and which pairs of tokens belong together.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the text can be cut for both.  These cuts are found by divide and
conquer: bisect the other tokenizer's ends for a common one near the middle
of an interval, then go on with both halves; an interval without an inner cut
is one group of tokens.  Tokens whose bytes overlap are linked, and over the
whole corpus it is counted how many texts link each pair of ids.
"""

from __future__ import annotations

import json
import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairflow.llm import arrays, bpe
from pairflow.sources.tables import read_table
from pairflow.storage import job_dir, shared_dir

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SMALL = 16
BLOCK_BYTES = 1 << 19  # of texts encoded together; each byte takes about 100 in passing
ROW_GROUP_BYTES = 8 << 20  # of the stored tokens, so that several tasks share a file and each gets small batches
ROWS_TOKENS = 1 << 17  # of the texts whose links are looked at together
PAIRS_HELD = 1 << 20  # counts in a task before they are added up
PAIRS_SENT = 1 << 20  # counts sent to every task, about 20 MB
SPACE = "▁"  # how pieces write a space


def load_byte_level(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary in JSON, without its special tokens.

    The file writes bytes as printable characters: those of Latin-1 that are
    printable stand for themselves, all others for 256, 257 and so on.
    """
    with open(path, encoding="utf-8") as fh:
        stored = json.load(fh)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in stored.get("added_tokens", [])}
    return {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}


class PieceEncoder(bpe.Encoder):
    """Encodes by a sentencepiece model, each distinct word once.

    No piece of the usual vocabularies goes on after a word's end, so texts
    can be cut before each run of spaces; with another vocabulary every text
    stays whole.  Texts begin with the space that the library adds itself.
    """

    def __init__(self, model: bytes):
        super().__init__({})
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.space = self.library.piece_to_id(SPACE)
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]

    def pieces(self, block: arrays.Block) -> np.ndarray:
        if not self.by_word:
            return block.offsets[:-1][np.diff(block.offsets) > 0]
        return arrays.runs(block.data == 32, block.offsets).starts

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        whole = data.tobytes()
        words = [whole[a + 1:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        ids = [i or [self.space] for i in self.library.encode(words, num_threads=1)]
        return np.array([i for word in ids for i in word], np.int64), np.array([len(i) for i in ids], np.int64)


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` whose value is in ``b`` too; both ascend strictly and have the same last value.

    All pending intervals of ``a`` advance together.  Each looks for a common
    value around its middle, in a stretch that doubles until one is found and
    splits the interval, or until none is left to try.  Of intervals of at most
    SMALL values all are tried at once.
    """
    if not len(a):
        return np.zeros(0, np.int64)
    found = [np.array([len(a) - 1])]
    low, high, reach = np.array([0]), np.array([len(a) - 1]), np.array([1])
    while len(low):
        small = high - low <= SMALL
        tried = arrays.ragged(low[small], (high - low)[small])
        found.append(tried[b[np.searchsorted(b, a[tried])] == a[tried]])
        low, high, reach = low[~small], high[~small], reach[~small]
        middle = (low + high) // 2
        first, size = middle - np.minimum(reach, middle - low), np.minimum(reach, middle - low) + np.minimum(reach, high - middle)
        tried = arrays.ragged(first, size)
        common = np.where(b[np.searchsorted(b, a[tried])] == a[tried], tried, len(a))
        cut = np.minimum.reduceat(common, np.cumsum(size) - size) if len(size) else first
        split, more = cut < len(a), (cut == len(a)) & (size < high - low)
        found.append(cut[split])
        low, high, reach = (np.concatenate(x) for x in (
            (low[split], cut[split] + 1, low[more]), (cut[split], high[split], high[more]),
            (np.ones(2 * split.sum(), np.int64), 2 * reach[more])))
    return np.sort(np.concatenate(found))


class Vocabulary:
    """The bytes of every token id."""

    def __init__(self, tokens: dict[int, bytes]):
        listed = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([len(t) for t in listed], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.text = np.frombuffer(b"".join(listed), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self.text[arrays.ragged(self.begins[ids], self.sizes[ids])]


def _same_text(block: arrays.Block, vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether the bytes of each text's tokens are the text."""
    ends = np.concatenate([[0], np.cumsum(vocabulary.sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])]
    joined = arrays.hashes(vocabulary.join(ids), ends[:-1], ends[1:])
    return (np.diff(ends) == np.diff(block.offsets)) & (joined == arrays.hashes(block.data, block.offsets[:-1], block.offsets[1:]))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values.astype(np.int32)))


def group_digests(a: np.ndarray, n_a: np.ndarray, a_groups: np.ndarray, b: np.ndarray, b_groups: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2``; empty for a text without tokens."""
    tokens = np.empty(len(a) + len(b), np.int64)
    before_a = np.repeat(np.cumsum(b_groups) - b_groups, a_groups)
    before_b = np.repeat(np.cumsum(a_groups), b_groups)
    tokens[np.arange(len(a)) + before_a] = a
    tokens[np.arange(len(b)) + before_b] = b
    size = np.ones(len(tokens), np.int64)
    for power in range(1, 10):
        size += tokens >= 10 ** power
    ends = np.cumsum(size + 1)
    out = np.full(int(ends[-1]) if len(ends) else 0, ord(","), np.uint8)
    for place in range(int(size.max(initial=0))):
        has = size > place
        out[ends[has] - 2 - place] = 48 + tokens[has] // 10 ** place % 10
    last = np.cumsum(a_groups + b_groups)
    out[ends[last - b_groups - 1] - 1] = ord("|")
    out[ends[last - 1] - 1] = ord(";")
    whole = np.concatenate([[0], ends[last - 1]])
    ends = whole[np.searchsorted(np.cumsum(a_groups), np.cumsum(n_a), "right")]
    starts = np.append(0, ends[:-1])[:len(ends)]
    return [sha256(out[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(starts.tolist(), ends.tolist())]


class Tokenizers:
    """Both encoders, and the bytes of their tokens.

    A Python worker that gets one in a broadcast keeps it, with the words it
    has encoded, for all its tasks.
    """

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.files = ranks, model
        self.a, self.b = bpe.Encoder(bpe.build_tables(ranks)), PieceEncoder(model)
        self.a_bytes, self.b_bytes = Vocabulary({i: t for t, i in ranks.items()}), Vocabulary(dict(enumerate(self.b.bytes)))

    def __reduce__(self):
        return Tokenizers, self.files

    def align(self, block: arrays.Block) -> list[pa.Array]:
        """Per text: ids of both tokenizers, how many tokens of each every group has, and a digest of the groups."""
        out, sizes = [], []
        for encoder, known in ((self.a, self.a_bytes), (self.b, self.b_bytes)):
            ids, counts = encoder.encode(block)
            out.append((ids, counts, known))
            sizes.append(_same_text(block, known, ids, counts))
        good = sizes[0] & sizes[1]
        a, b = ((ids[np.repeat(good, counts)], np.where(good, counts, 0)) for ids, counts, _ in out)
        a_ends, b_ends = np.cumsum(self.a_bytes.sizes[a[0]]), np.cumsum(self.b_bytes.sizes[b[0]])
        a_cuts = shared_cuts(a_ends, b_ends)
        b_cuts = np.searchsorted(b_ends, a_ends[a_cuts])
        groups = np.diff(np.searchsorted(a_cuts, np.concatenate([[0], np.cumsum(a[1])])))
        a_sizes, b_sizes = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
        digests = group_digests(a[0], a[1], a_sizes, b[0], b_sizes)
        return [_lists(*a), _lists(*b), _lists(a_sizes, groups), _lists(b_sizes, groups), pa.array(digests, pa.string())]


def align(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's token ids under both tokenizers, cut into groups at their common ends.

    Columns: the id, ``row`` (a number of its own for every row), ``a`` and
    ``b`` (ids of the byte-level and of the piece vocabulary), ``a_sizes`` and
    ``b_sizes`` (tokens in each group), ``digest``, by which the groups of two
    runs can be compared, and the lengths ``n_a``, ``n_b`` and ``n_groups``.  Both encode the text behind one
    space.  Null and empty texts have no tokens, nor has a text that either
    tokenizer doesn't give back byte for byte.  The table is stored, so later
    steps don't encode again; other columns are not carried.
    """
    spark = docs.sparkSession
    with open(piece_file, "rb") as fh:
        sent = spark.sparkContext.broadcast(Tokenizers(load_byte_level(byte_file), fh.read()))

    def run(batches):
        both = sent.value
        for batch in batches:
            for block in arrays.blocks(batch.column(1), BLOCK_BYTES):
                ids = batch.column(0).slice(block.first, len(block.offsets) - 1)
                yield pa.RecordBatch.from_arrays([ids, *both.align(block)], names=["id", "a", "b", "a_sizes", "b_sizes", "digest"])

    text = F.col(text_col).cast("string")
    source = docs.select(F.col(id_col).alias("id"), F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).otherwise("").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    path = job_dir(spark, "alignment")
    found = source.mapInArrow(run, f"id {kind}, a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>, digest string")
    sizes = (F.size(c).cast("bigint").alias(n) for c, n in (("a", "n_a"), ("b", "n_b"), ("a_sizes", "n_groups")))
    found.select(
        F.col("id").alias(id_col), F.monotonically_increasing_id().alias("row"), "a", "b", "a_sizes", "b_sizes", "digest", *sizes
    ).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.parquet(path)


def token_sizes(byte_file: str, piece_file: str) -> tuple[np.ndarray, np.ndarray]:
    """The byte lengths of all tokens of both vocabularies, by id."""
    with open(piece_file, "rb") as fh:
        pieces = PieceEncoder(fh.read()).bytes
    return Vocabulary({i: t for t, i in load_byte_level(byte_file).items()}).sizes, np.array([len(p) for p in pieces])


def _ends(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum(sizes[ids])
    return ends - sizes[ids], ends


def _parts(batches, columns: tuple[int, ...]):
    """List columns of the batches in short stretches of rows, each as (values, lengths); and the stretch itself."""
    for batch in batches:
        n = np.cumsum(batch.column(columns[0]).value_lengths().to_numpy(zero_copy_only=False))
        first = 0
        while first < len(n):
            last = max(first + 1, int(np.searchsorted(n, (n[first - 1] if first else 0) + ROWS_TOKENS, "right")))
            part = batch.slice(first, last - first)
            yield part, [(part.column(c).flatten().to_numpy().astype(np.int64), part.column(c).value_lengths().to_numpy()) for c in columns]
            first = last


def _links(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all tokens of aligned texts back to back: the pairs of ids whose bytes overlap, and how many each ``a`` has."""
    (a_starts, a_ends), (b_starts, b_ends) = _ends(a, a_sizes), _ends(b, b_sizes)
    first = np.searchsorted(b_ends, a_starts, "right")
    n = np.searchsorted(b_starts, a_ends, "left") - first
    return np.repeat(a, n) << 32 | b[arrays.ragged(first, n)], n


def _owners(n: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many links each text has."""
    return np.diff(np.concatenate([[0], np.cumsum(n)])[np.concatenate([[0], np.cumsum(counts)])])


def count_links(aligned: DataFrame, a_sizes: np.ndarray, b_sizes: np.ndarray) -> DataFrame:
    """Rows (pair, docs, best): in how many texts two ids are linked, and whether none of the first id's pairs has more.

    ``a_sizes`` and ``b_sizes`` are the byte lengths of all tokens; ``pair`` is
    the first id times 2^32 plus the second.  Every task adds up its texts
    before anything is shuffled.
    """

    def packed(keys, counts):
        keys, which = np.unique(np.concatenate(keys), return_inverse=True)
        return keys, np.bincount(which, np.concatenate(counts), len(keys)).astype(np.int64)

    def run(batches):
        keys, counts, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for _, ((a, n_a), (b, _)) in _parts(batches, (0, 1)):
            key, n = _links(a, b, a_sizes, b_sizes)
            distinct, number = np.unique(key, return_inverse=True)
            text = np.repeat(np.arange(len(n_a)), _owners(n, n_a))
            once = np.unique(text * len(distinct) + number) % max(len(distinct), 1)
            keys.append(distinct)
            counts.append(np.bincount(once, minlength=len(distinct)))
            held += len(distinct)
            if held > PAIRS_HELD:
                key, n = packed(keys, counts)
                keys, counts, held = [key], [n], 0
                if len(key) > PAIRS_HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], names=["pair", "docs"])
                    keys, counts = [key[:0]], [n[:0]]
        key, n = packed(keys, counts)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], names=["pair", "docs"])

    rows = aligned.select("a", "b").mapInArrow(run, "pair bigint, docs bigint").groupBy("pair").agg(F.sum("docs").alias("docs"))
    # One id has at most as many partners as the other vocabulary has ids.
    most = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    return rows.select("pair", "docs", (F.col("docs") == most).alias("best"))


def link_texts(aligned: DataFrame, pairs: DataFrame, a_sizes: np.ndarray, b_sizes: np.ndarray) -> DataFrame:
    """Per row of ``aligned``: its links, how many are best ones, and their summed counts.

    Columns: ``row``, ``n_links``, ``n_best`` and ``count_sum``.  Counts of frequent pairs are
    looked up in place; only rarer pairs meet ``pairs`` in a join.
    """
    total = pairs.count()
    share = 1 - PAIRS_SENT / max(total, 1)
    least = pairs.agg(F.percentile_approx("docs", share, 10000)).first()[0] if share > 0 else 0
    frequent = pairs.where(F.col("docs") > least).orderBy("pair").toArrow()
    sent = aligned.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "docs", "best")))
    names = ["row", "pair", "n_links", "n_best", "count_sum"]

    def run(batches):
        known, docs, best = sent.value
        for part, ((a, n_a), (b, _)) in _parts(batches, (1, 2)):
            key, n = _links(a, b, a_sizes, b_sizes)
            key, number = np.unique(key, return_inverse=True)
            at = np.minimum(np.searchsorted(known, key), max(len(known) - 1, 0))
            held = known[at] == key if len(known) else np.zeros(len(key), bool)
            count, top = (np.where(held, x[at], 0) if len(known) else np.zeros(len(key), np.int64) for x in (docs, best))
            links = _owners(n, n_a)
            heads = np.concatenate([[0], np.cumsum(links)])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[number])])[heads]) for x in (top.astype(np.int64), count)]
            row = part.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(-1 - row), pa.array(links), pa.array(sums[0]), pa.array(sums[1])], names=names)
            rare = np.flatnonzero(~held[number])
            owner = np.searchsorted(heads, rare, "right") - 1
            one = pa.array(np.ones(len(rare), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(row[owner]), pa.array(key[number[rare]]), one, one, one], names=names)

    rows = aligned.select("row", "a", "b").mapInArrow(
        run, "row bigint, pair bigint, n_links bigint, n_best bigint, count_sum bigint")
    # A text's own row has a negative pair, which no count has; all others are links.
    joined = rows.join(pairs, "pair", "left")
    own = F.col("pair") < 0
    return joined.groupBy("row").agg(
        F.sum(F.when(own, F.col("n_links"))).alias("n_links"),
        F.sum(F.when(own, F.col("n_best")).otherwise(F.col("best").cast("bigint"))).alias("n_best"),
        F.sum(F.when(own, F.col("count_sum")).otherwise(F.col("docs"))).alias("count_sum"))


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens under two tokenizers, their common groups and links, and how usual the links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    shared_dir(spark)
    files = os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE)
    aligned = align(read_table(spark, tables_dir, "documents"), *files)
    sizes = token_sizes(*files)
    pairs = count_links(aligned, *sizes).checkpoint()
    counted = aligned.select("doc_id", "row", "n_a", "n_b", "n_groups", F.col("digest").alias("groups_sha256"))
    return counted.join(link_texts(aligned, pairs, *sizes), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
