"""A class-based bigram language model over word classes found by exchange clustering.

A word's probability is that of its class after the class before it, times
that of the word within its class::

    P(w | previous) = P(class(w) | class(previous)) * (count(w) + 1) / (N_class + V_class + 1)

Every training word has a class of its own choice.  The most frequent words
are clustered first, one by one in memory, beside groups of all other words
with the same last two bytes.  Then each other word leaves its group for the
class that raises the likelihood most, by a table of how often it stands
before and after each class.  That table and the words' classes are Spark
tables that grow with the vocabulary; only the totals of class pairs and a
bounded number of frequent words are held in every task.  A word never seen in
training belongs to the class of its ending.

Words are keyed by a 64-bit hash; with a billion distinct words the chance
that any two share one is about 3%, and such a pair would share its count.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.functions.exact import literal_array
from pairflow.llm import arrays
from pairflow.sources.tables import read_table
from pairflow.storage import shared_dir

FREQUENT_WORDS = 1 << 19  # at most so many counts are sent to every task
CLUSTERED_WORDS = 1024  # clustered in memory, before all others
ENDING_GROUPS = 255
CLASSES = 64
SWEEPS = 5
VOCABULARY_SWEEPS = 1  # a second one no longer helps texts outside training
ENTRIES = 1 << 15  # counts weighed against all classes at a time
UNIGRAM_SHARE = 0.05
UNITS = 1 + ENDING_GROUPS + CLUSTERED_WORDS  # unit 0 is the end of a text
END = np.uint64(0x5BD1E995)


class Known(NamedTuple):
    """The words that every task can look up in place; all others are in the word table."""

    frequent: np.ndarray  # sorted hashes of frequent words
    counts: np.ndarray  # the count of each
    kinds: np.ndarray  # the class of each
    endings: np.ndarray  # the class of each ending group, for words not in training


class Model(NamedTuple):
    """What scoring needs in every task; its size is bounded by the module's constants."""

    tokens: int
    distinct: int
    known: Known
    transition: np.ndarray  # log10 P(class | class before)
    size: np.ndarray  # log10(N + V + 1) of each class


def _tokens(block: arrays.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending group of every token, an end after each text, and each text's first token."""
    data = arrays.lower_ascii(block.data)
    w = arrays.words(block)
    last = data[w.ends - 1].astype(np.int64)
    before = np.where(w.ends - w.starts > 1, data[w.ends - 2], 0)
    groups = 1 + (last * 31 + before) % ENDING_GROUPS
    ends = w.bounds[1:]
    return (np.insert(arrays.hashes(data, w.starts, w.ends), ends, END), np.insert(groups, ends, 0),
            w.bounds + np.arange(len(w.bounds)))


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: np.ndarray | int) -> np.ndarray:
    """The value of each wanted key, or the default; ``keys`` is sorted."""
    if not len(keys):
        return np.broadcast_to(default, wanted.shape)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def count_tokens(texts: DataFrame) -> DataFrame:
    """Counts of all tokens of a one-column table of texts: (word, ending, n)."""

    def run(batches):
        for batch in batches:
            for block in arrays.blocks(batch.column(0)):
                word, ending, _ = _tokens(block)
                word, first, n = np.unique(word, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(ending[first]), pa.array(n)], names=["word", "ending", "n"])

    rows = texts.mapInArrow(run, "word bigint, ending bigint, n bigint")
    return rows.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def count_neighbours(texts: DataFrame, clustered: np.ndarray, units: np.ndarray) -> np.ndarray:
    """How often each unit follows each other one, as a UNITS x UNITS array.

    Every task adds up one bounded array and sends its rows packed; rows of
    one unit are added up before anything reaches the caller.
    """
    sent = texts.sparkSession.sparkContext.broadcast((clustered, units))

    def count(batches):
        total = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            for block in arrays.blocks(batch.column(0)):
                word, ending, _ = _tokens(block)
                unit = _lookup(*sent.value, word, ending)
                pair, n = np.unique(np.append(0, unit[:-1]) * UNITS + unit, return_counts=True)
                total[pair] += n
        yield from packed(total.reshape(UNITS, UNITS))

    def packed(table):
        rows = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows), pa.array([table[r].tobytes() for r in rows], pa.binary())], names=["unit", "row"])

    def add(batches):
        total = np.zeros((UNITS, UNITS), np.int64)
        for batch in batches:
            for r, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[r] += np.frombuffer(row.as_buffer(), np.int64)
        yield from packed(total)

    rows = texts.mapInArrow(count, "unit bigint, row binary").repartition("unit").mapInArrow(add, "unit bigint, row binary")
    out = np.zeros((UNITS, UNITS), np.int64)
    for r in rows.toLocalIterator():
        out[r["unit"]] += np.frombuffer(r["row"], np.int64)
    return out


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit: each in turn moves to the class that raises the likelihood most.

    Class 0 belongs to the end of a text.  Units without a count stay where
    they were dealt.
    """
    pairs = pairs.astype(np.float64)
    n = len(pairs)
    weight = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-weight[1:], kind="stable") + 1
    which = np.zeros(n, np.int64)
    which[order] = 1 + np.arange(n - 1) % (classes - 1)
    member = np.eye(classes)[which]
    joint = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for u in order[weight[order] > 0]:
            own = pairs[u, u]
            out = np.bincount(which, pairs[u], classes)
            into = np.bincount(which, pairs[:, u], classes)
            a = which[u]
            out[a] -= own
            into[a] -= own
            joint[a] -= out
            joint[:, a] -= into
            joint[a, a] -= own
            held = _entropy(joint)
            rows = _entropy(joint + out) - held
            columns = _entropy(joint + into[:, None]) - held
            corner = np.diag(joint)
            gain = rows.sum(axis=1) - np.diag(rows) + columns.sum(axis=0) - np.diag(columns)
            gain += _entropy(corner + out + into + own) - _entropy(corner)
            # The other words' totals as first and second of a pair; those pairs that hold this unit are out of ``joint``.
            firsts, seconds = joint.sum(axis=1) + into, joint.sum(axis=0) + out
            for total, more in ((firsts, out.sum() + own), (seconds, into.sum() + own)):
                gain -= _entropy(total + more) - _entropy(total)
            gain[0] = -np.inf
            b = int(np.argmax(gain)) if gain.max() > gain[a] + 1e-6 else a
            joint[b] += out
            joint[:, b] += into
            joint[b, b] += own
            which[u] = b
            moved += b != a
        if not moved:
            break
    return which


def _kinds(known: Known, word: np.ndarray, ending: np.ndarray) -> np.ndarray:
    """The class of each token, or -1 - c for a word to look up in the table, with c the class of its ending."""
    found = _lookup(known.frequent, known.kinds, word, -1 - known.endings[ending])
    return np.where(ending == 0, 0, found)


def count_contexts(texts: DataFrame, known: Known, settled: np.ndarray) -> DataFrame:
    """How often each word stands before class c (slot c) and after it (slot CLASSES + c): (word, contexts).

    Words of ``settled`` (sorted hashes) are left out.  A neighbour that tasks
    can't look up counts with the class of its ending.
    """
    sent = texts.sparkSession.sparkContext.broadcast((known, settled))

    def run(batches):
        known, settled = sent.value
        for batch in batches:
            for block in arrays.blocks(batch.column(0)):
                word, ending, _ = _tokens(block)
                kind = _kinds(known, word, ending)
                kind = np.where(kind < 0, -1 - kind, kind)
                at = np.flatnonzero((ending > 0) & (_lookup(settled, np.ones(len(settled), bool), word, False) == 0))
                # An end follows every word; the first word of a block follows one, too.
                slot = np.concatenate([kind[np.minimum(at + 1, len(kind) - 1)], CLASSES + np.append(0, kind)[at]])
                both = np.tile(word[at], 2)
                _, first, n = np.unique(both ^ (slot.astype(np.uint64) + np.uint64(1)) * END, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both[first].view(np.int64)), pa.array(slot[first].astype(np.int32)), pa.array(n)],
                    names=["word", "slot", "times"])

    rows = texts.mapInArrow(run, "word bigint, slot int, times bigint")
    # One shuffle, by word, serves both groupings; the words with the most rows are settled.
    summed = rows.repartition("word").groupBy("word", "slot").agg(F.sum("times").alias("times"))
    return summed.groupBy("word").agg(F.collect_list(F.struct("slot", "times")).alias("contexts"))


def best_classes(joint: np.ndarray, present: np.ndarray, owner: np.ndarray, slot: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The class that suits each word best while all others keep theirs.

    ``present`` holds the words' classes; ``owner``, ``slot`` and ``times``
    their counts beside each class, ordered by owner, with at least one for
    each word.  Ties go to the present class, then to the smallest.
    """
    joint = joint.astype(np.float64)
    side, other = np.divmod(slot, len(joint))
    more = times[:, None].astype(np.float64)
    here = present[owner]
    held = np.stack([joint.T, joint])[side, other]  # a row for each count: the pairs of every class with ``other``
    entries = np.arange(len(slot))
    held[entries, here] = np.maximum(held[entries, here] - times, 0)
    heads = np.searchsorted(owner, np.arange(len(present)))
    gain = np.add.reduceat(_entropy(held + more) - _entropy(held), heads)
    words = np.arange(len(present))
    for which, totals in ((0, joint.sum(axis=1)), (1, joint.sum(axis=0))):
        own = np.bincount(owner, times * (side == which), len(present))
        rest = np.tile(totals, (len(present), 1))
        rest[words, present] = np.maximum(rest[words, present] - own, 0)
        gain -= _entropy(rest + own[:, None]) - _entropy(rest)
    gain[:, 0] = -np.inf
    best = gain.argmax(axis=1)
    return np.where(gain[words, best] > gain[words, present] + 1e-6, best, present)


def move_words(words: DataFrame, contexts: DataFrame, joint: np.ndarray) -> DataFrame:
    """The word table (word, n, kind) with each word that has contexts in its best class."""

    def run(batches):
        for batch in batches:
            lists = batch.column("contexts")
            kind = batch.column("kind").to_numpy().copy()
            sizes = np.array(lists.value_lengths().fill_null(0))
            moving = np.flatnonzero(sizes)
            flat = lists.flatten()
            slot, times = flat.field("slot").to_numpy(), flat.field("times").to_numpy()
            ends = np.cumsum(sizes[moving])
            done = 0
            while done < len(moving):
                start = ends[done - 1] if done else 0
                upto = max(done + 1, int(np.searchsorted(ends, start + ENTRIES, "right")))
                part, span = moving[done:upto], slice(start, ends[upto - 1])
                kind[part] = best_classes(joint, kind[part], np.repeat(np.arange(len(part)), sizes[part]), slot[span], times[span])
                done = upto
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(kind)], names=["word", "n", "kind"])

    joined = words.join(contexts, "word", "left").select("word", "n", "kind", "contexts")
    return joined.mapInArrow(run, "word bigint, n bigint, kind bigint")


PAIR = "first bigint, second bigint, before bigint, after bigint"


def _open_pairs(known: Known, word: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[pa.Array]]:
    """Classes before and at each token, the tokens for which one must be looked up, and these as columns of PAIR.

    The side of a pair that needs no look-up carries the other side's word, so
    that no frequent word gathers rows in a join.
    """
    kind = _kinds(known, word, ending)
    before, previous = np.append(0, kind[:-1]), np.append(END, word[:-1])
    at = np.flatnonzero((before < 0) | (kind < 0))
    first = np.where(before[at] < 0, previous[at], word[at])
    second = np.where(kind[at] < 0, word[at], previous[at])
    return before, kind, at, [pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), pa.array(before[at]), pa.array(kind[at])]


def look_up(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Rows with PAIR's columns, open classes filled in, and ``seen``: the count of an open second word, if it has one."""
    for key, kind in (("first", "before"), ("second", "after")):
        stored = words.select(F.col("word").alias(key), F.col("n").alias("stored_n"), F.col("kind").alias("stored_kind"))
        is_open = F.col(kind) < 0
        rows = rows.join(stored, key, "left").select(
            *[c for c in rows.columns if c not in (key, kind)],
            F.when(is_open, F.coalesce("stored_kind", -1 - F.col(kind))).otherwise(F.col(kind)).alias(kind),
            *([F.when(is_open, F.col("stored_n")).alias("seen")] if key == "second" else []))
    return rows


def count_classes(texts: DataFrame, known: Known, words: DataFrame) -> np.ndarray:
    """How often each class follows each other one, as a CLASSES x CLASSES array."""
    sent = texts.sparkSession.sparkContext.broadcast(known)
    names = ["first", "second", "before", "after", "times"]

    def run(batches):
        for batch in batches:
            for block in arrays.blocks(batch.column(0)):
                word, ending, _ = _tokens(block)
                before, kind, at, pairs = _open_pairs(sent.value, word, ending)
                yield pa.RecordBatch.from_arrays([*pairs, pa.array(np.ones(len(at), np.int64))], names=names)
                closed = np.delete(np.arange(len(word)), at)
                pair, example, n = np.unique(before[closed] * CLASSES + kind[closed], return_index=True, return_counts=True)
                spread = pa.array((word[closed][example] + example.astype(np.uint64) * END).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [spread, spread, pa.array(pair // CLASSES), pa.array(pair % CLASSES), pa.array(n)], names=names)

    rows = look_up(texts.mapInArrow(run, f"{PAIR}, times bigint"), words)
    joint = np.zeros((CLASSES, CLASSES), np.int64)
    for r in rows.groupBy("before", "after").agg(F.sum("times")).collect():  # at most CLASSES ** 2 rows
        joint[r[0], r[1]] = r[2]
    return joint


def fit(texts: DataFrame) -> tuple[Model, DataFrame]:
    """The model of a one-column table of training texts, and its table of all words: (word, n, kind).

    Without texts every word is unseen and every class equally likely.
    """
    spark = texts.sparkSession
    shared_dir(spark)
    words = count_tokens(texts).checkpoint()
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = 1  # the smallest count with at most FREQUENT_WORDS words at or above it
    held = 0
    for n, k in words.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        held += k
        if held > FREQUENT_WORDS:
            least = n + 1
            break
    head = words.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(CLUSTERED_WORDS + 1).toArrow()
    settled = np.sort(head["word"].to_numpy().view(np.uint64))
    settled = settled[settled != END][:CLUSTERED_WORDS]
    units = 1 + ENDING_GROUPS + np.arange(len(settled))
    pairs = count_neighbours(texts, settled, units)
    classes = exchange(pairs)
    member = np.eye(CLASSES)[classes]
    joint = member.T @ pairs @ member
    endings = classes[:1 + ENDING_GROUPS]
    own = spark.createDataFrame(
        list(zip(settled.view(np.int64).tolist(), classes[units].tolist())), "word bigint, own bigint")
    group = F.get(literal_array(endings), F.col("ending").cast("int")).cast("bigint")
    words = words.join(F.broadcast(own), "word", "left").select("word", "n", F.coalesce("own", group).alias("kind"))

    def known() -> Known:
        rows = words.where(F.col("n") >= least).toArrow()
        word = rows["word"].to_numpy().view(np.uint64)
        order = np.argsort(word)
        return Known(word[order], rows["n"].to_numpy()[order], rows["kind"].to_numpy()[order], endings)

    sent = known()
    for _ in range(VOCABULARY_SWEEPS):
        words = move_words(words, count_contexts(texts, sent, settled), joint).checkpoint()
        sent = known()
        joint = count_classes(texts, sent, words)
    size = np.zeros((CLASSES, 2))
    for r in words.groupBy("kind").agg(F.sum("n"), F.count("*")).collect():
        size[r[0]] = r[1:]
    single = (size[:, 0] + 1) / (tokens + CLASSES)
    after = joint.sum(axis=1, keepdims=True)
    likely = np.where(after > 0, (1 - UNIGRAM_SHARE) * joint / np.maximum(after, 1) + UNIGRAM_SHARE * single, single)
    return Model(tokens, distinct, sent, np.log10(likely), np.log10(size.sum(axis=1) + 1)), words


def score(docs: DataFrame, model: Model, words: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under the class model and under add-one word frequencies.

    Columns: the id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score``, ``score``.  A null text is an empty one: just its end.
    Rows with the same id are scored together.  Frequent words are looked up
    in place; only pairs with a rarer word meet the word table in a join.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(model)
    names = ["id", "first", "second", "before", "after", "n_tokens", "n_known", "counted", "given"]

    def run(batches):
        m = sent.value
        for batch in batches:
            for block in arrays.blocks(batch.column(1)):
                word, ending, bounds = _tokens(block)
                n = _lookup(m.known.frequent, m.known.counts, word, 0)
                before, kind, at, pairs = _open_pairs(m.known, word, ending)
                given = m.transition[before, kind] - m.size[kind]
                given[at] = 0
                heads, texts = bounds[:-1], len(bounds) - 1
                ids = batch.column(0).slice(block.first, texts)
                known = np.add.reduceat((n > 0).astype(np.int64), heads)
                # The summary row of a text carries hashes only to be spread evenly, and no classes.
                spread = pa.array((word[heads] + heads.astype(np.uint64) * END).view(np.int64))
                none = pa.nulls(texts, pa.int64())
                yield pa.RecordBatch.from_arrays([
                    ids, spread, spread, none, none, pa.array(np.diff(bounds)), pa.array(known),
                    pa.array(np.add.reduceat(np.log10(n + 1.0), heads)), pa.array(np.add.reduceat(given, heads)),
                ], names=names)
                owner = np.searchsorted(bounds, at, "right") - 1
                zero = np.zeros(len(at))
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(owner)), *pairs, pa.array(zero.astype(np.int64)), pa.array(zero.astype(np.int64)),
                    pa.array(zero), pa.array(zero),
                ], names=names)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    rows = source.mapInArrow(run, f"id {kind}, {PAIR}, n_tokens bigint, n_known bigint, counted double, given double")
    likely = spark.createDataFrame(
        [(b, a, float(model.transition[b, a] - model.size[a])) for b in range(CLASSES) for a in range(CLASSES)],
        "before bigint, after bigint, likely double")
    return (
        look_up(rows, words).join(F.broadcast(likely), ["before", "after"], "left")
        .groupBy("id").agg(
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("n_known") + F.count("seen")).alias("n_known"),
            F.sum(F.col("counted") + F.coalesce(F.log10(F.col("seen") + 1), F.lit(0.0))).alias("counted"),
            F.sum(F.col("given") + F.coalesce("likely", F.lit(0.0))).alias("given"))
        .select(
            F.col("id").alias(id_col), "n_tokens", "n_known",
            (F.col("counted") - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
            (F.col("counted") + F.col("given")).alias("score"))
    )


def is_held_out(id_col: str = "doc_id", folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept out of training: one fold of a hash of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored by a model that has not seen the held-out ones."""
    docs = read_table(spark, tables_dir, "documents")
    model, words = fit(docs.where(~is_held_out()).select("text"))
    return score(docs, model, words).select(
        "doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
